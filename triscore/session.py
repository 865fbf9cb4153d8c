"""Session settings and the shared working folder.

Stage outputs and lineage cuts go to the folder the cluster names in
``spark.checkpoint.dir``. Only on a local master, where that setting is
unset, does the library make a folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from triscore.sources import fs

# Settings the jobs are written for; see the README for sizing at scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "triscore", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage outputs: ``spark.checkpoint.dir``.

    On a local master without the setting, a fresh folder is made and set as
    the checkpoint directory; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="triscore-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh run directory under the shared folder."""
    return f"{work_root(spark)}/triscore-runs/{fs.unique_name(label)}"
