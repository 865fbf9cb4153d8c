"""Stage outputs under a run directory, each committed by a marker file.

A step writes into a fresh attempt folder ``<run>/<step>/attempt-<id>`` and,
only after Spark's write has succeeded, records that folder's name in
``<run>/<step>/_COMMITTED``. Readers follow the marker, so an attempt that
stopped midway is never read; a rerun writes a new attempt beside it. Nothing
is deleted.

Formats:

* counts: Snappy-compressed lines ``ngram TAB cnt``, one folder per order ``n=<n>`` so that a
  lookup of one order reads only its files; ``n=0`` and ``n=-1`` hold figures of
  the input and its malformed lines, from the same pass
* total: one line holding C0, or no line when no record had a valid first word
* evidence, scores, ranked: Parquet
* score_lines: lines ``w1 w2 w3 TAB p``, p printed as a Java double
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triscore.functions.text import java_double, parse_java_double
from triscore.session import new_run_dir
from triscore.sources import fs

MARKER = "_COMMITTED"
SETTINGS = "_SETTINGS"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet in a fresh folder, named after ``label``, of the shared folder and reads it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunDir:
    """A run directory whose steps commit through marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self, step: str) -> str | None:
        """Path of the committed attempt of ``step``, or None."""
        name = fs.read_small_text(self.spark, f"{self.path}/{step}/{MARKER}")
        if not name:
            return None
        name = name.strip()
        # A marker may adopt an output committed elsewhere, named by full path.
        return name if "/" in name else f"{self.path}/{step}/{name}"

    def new_attempt(self, step: str) -> str:
        return f"{self.path}/{step}/{fs.unique_name('attempt')}"

    def commit(self, step: str, attempt: str) -> str:
        fs.write_small_text(self.spark, f"{self.path}/{step}/{MARKER}", attempt.rsplit("/", 1)[-1])
        return attempt

    def adopt(self, step: str, committed_path: str) -> str:
        """Commit ``step`` to an output that another run or store already committed."""
        fs.write_small_text(self.spark, f"{self.path}/{step}/{MARKER}", committed_path)
        return committed_path

    def settle(self, step: str, settings: dict) -> None:
        """Save what the output of ``step`` depends on, or compare it when the step is committed.

        Raises ``ValueError`` when the committed output was made with other settings.
        """
        path, text = f"{self.path}/{step}/{SETTINGS}", json.dumps(settings, sort_keys=True)
        if self.committed(step) is None:
            fs.write_small_text(self.spark, path, text)
        elif (fs.read_small_text(self.spark, path) or text) != text:
            raise ValueError(f"{self.path} holds the step {step!r} of another input or other settings")

    def require(self, step: str) -> str:
        path = self.committed(step)
        if path is None:
            raise FileNotFoundError(f"step {step!r} has no committed output under {self.path}")
        return path


# --- counts -----------------------------------------------------------------

def write_counts(counts: DataFrame, path: str) -> None:
    counts.select(
        "n", F.concat_ws("\t", F.col("ngram"), F.col("cnt").cast("string")).alias("value")
    ).write.partitionBy("n").text(path, compression="snappy")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``n, ngram, cnt`` from saved count lines; ``n`` comes from the folder. Only n-grams are read."""
    if not fs.has_subfolders(spark, path):
        return spark.createDataFrame([], "n int, ngram string, cnt bigint")
    raw = spark.read.schema("value string, n int").text(path).where("n > 0")
    cut = F.split("value", "\t", -1)
    return raw.select(
        F.col("n"),
        cut[0].alias("ngram"),
        cut[1].cast("bigint").alias("cnt"),
    )


def read_input_figures(spark: SparkSession, path: str) -> DataFrame:
    """``valid, records``: how many of the counted records have so many valid words in front."""
    if not fs.has_subfolders(spark, path):
        return spark.createDataFrame([], "valid long, records long")
    raw = spark.read.schema("value string, n int").text(path).where("n = 0")
    cut = F.split("value", "\t", -1)
    return raw.select(cut[0].cast("long").alias("valid"), cut[1].cast("long").alias("records"))


def read_malformed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The malformed lines saved beside the counts, each as often as it came."""
    if not fs.has_subfolders(spark, path):
        return spark.createDataFrame([], schema)
    raw = spark.read.schema("value string, n int").text(path).where("n = -1")
    copies = F.sequence(F.lit(1), F.substring_index("value", "\t", -1).cast("int"))
    line = F.from_json(F.substring_index("value", "\t", 1), schema)
    return raw.select(line.alias("line"), F.explode(copies)).select("line.*")


def write_total(total: DataFrame, path: str) -> None:
    total.where(F.col("c0").isNotNull()).select(F.col("c0").cast("string")).coalesce(1).write.text(path)


def read_total(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string").text(path).select(F.col("value").cast("bigint").alias("c0"))


# --- score lines ------------------------------------------------------------

def score_line(w1="w1", w2="w2", w3="w3", p="p"):
    """``w1 w2 w3 TAB p`` with the score printed as a Java double."""
    return F.concat(F.concat_ws(" ", F.col(w1), F.col(w2), F.col(w3)), F.lit("\t"), java_double(F.col(p)))


def parse_score_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``w1, w2, w3, p`` (plus the other columns) from ``w1 w2 w3 TAB p`` lines."""
    tab = F.split(F.col(line_col), "\t", 2)
    words = F.split(tab[0], " ", -1)
    return lines.select(
        "*",
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.get(words, 2).alias("w3"),
        parse_java_double(F.get(tab, 1)).alias("p"),
    )


def write_score_lines(model: DataFrame, path: str) -> None:
    model.select(score_line().alias("value")).write.text(path)


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.schema("value string").option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return parse_score_lines(raw).select("w1", "w2", "w3", "p")
