"""Small file-system operations through Hadoop's FileSystem API.

They work on whatever file system the path names (local, HDFS, object
stores) and only touch metadata or tiny marker files; no data passes through
the Spark driver.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def total_size(spark: SparkSession, path: str) -> int:
    """Bytes under a path; 0 when it does not exist."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """A digest of the names, sizes and modification times of files or folders.

    ``path`` may be a pattern. A folder counts with its own time and the number
    and total size of its files, so that no long listing passes through the driver.
    """
    seen = []
    for one in [path] if isinstance(path, str) else path:
        hpath, fs = _path_and_fs(spark, one)
        for status in fs.globStatus(hpath) or []:
            summary = fs.getContentSummary(status.getPath())
            seen.append(
                f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"
            )
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file, such as a commit marker."""
    hpath, fs = _path_and_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly under a directory, sorted by name.

    Hidden and bookkeeping files (``_SUCCESS``, ``.crc``) are left out.
    """
    hpath, fs = _path_and_fs(spark, path)
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders directly under a directory, sorted."""
    hpath, fs = _path_and_fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_subfolders(spark: SparkSession, path: str) -> bool:
    """Whether a directory holds at least one visible sub-folder."""
    return exists(spark, path) and bool(list_folders(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    hsrc, fs = _path_and_fs(spark, src)
    hdst, _ = _path_and_fs(spark, dst)
    return bool(fs.rename(hsrc, hdst))


def mkdirs(spark: SparkSession, path: str) -> None:
    hpath, fs = _path_and_fs(spark, path)
    fs.mkdirs(hpath)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
