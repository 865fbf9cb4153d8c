"""Writing the ordered model as text and reading an export back.

The ordered model is ``w1 w2 w3 TAB p`` lines by ``w1``, ``w2`` and rank.

* ``partitioned``: a parallel range-partitioned sort; the files, read in
  file-name order, concatenate to the single-file model.
* ``single``: one file, as one task must write it. The sort is the same
  parallel one; the one task takes its files whole, in order, and only
  appends them to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.session import new_run_dir
from triscore.sources.stages import parse_score_lines, score_line
from triscore.sources.text import read_lines_with_positions

_ORDER = ["w1", "w2", "rank"]

# Lines in one of the files that are joined, a few tens of megabytes.
LINES_PER_PIECE = 500_000


def ordered_lines(
    ranked: DataFrame, line: Column | None = None, parts: int | None = None, order: list[str] = _ORDER
) -> DataFrame:
    """``value``: the lines of the model in ``parts`` sorted partitions, which follow each other in order too."""
    parts = parts or int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not 1 <= parts <= 100_000:
        raise ValueError("an ordered export has 1 to 100000 files")
    lines = ranked.select(*order, (score_line() if line is None else line).alias("value"))
    return lines.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("value")


def joined_pieces(spark: SparkSession, path: str) -> DataFrame:
    """``value``: the text files under ``path``, one row each, in the order of their names in one partition.

    The line end that closes a file is left out, as writing the row adds it again.
    """
    pieces = spark.read.format("binaryFile").load(path).where("length > 0")
    text = F.expr("substring(content, 1, int(length) - 1)").cast("string")
    return pieces.select("path", text.alias("value")).repartition(1).sortWithinPartitions("path").select("value")


def export_single_file(
    ranked: DataFrame, path: str, line: Column | None = None, order: list[str] = _ORDER
) -> None:
    """Write the ranked model in model order, or another table in its ``order``, as exactly one text file.

    ``line`` is the text of a row; without it, ``w1 w2 w3 TAB p`` is printed.
    """
    spark = ranked.sparkSession
    pieces = new_run_dir(spark, "ordered-pieces")
    ordered_lines(ranked, line, order=order).write.option("maxRecordsPerFile", LINES_PER_PIECE).text(pieces)
    joined_pieces(spark, pieces).write.text(path)


def export_partitioned(ranked: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write the ranked model in model order as several ordered text files.

    File names carry the partition number zero-padded to five digits, so more
    than 100000 files, whose name order would differ from model order, are refused.
    """
    ordered_lines(ranked, parts=num_files).write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, w1, w2, w3, p`` from an export, lines numbered across files."""
    lines = read_lines_with_positions(spark, path)
    return parse_score_lines(lines).select("line_no", "w1", "w2", "w3", "p")
