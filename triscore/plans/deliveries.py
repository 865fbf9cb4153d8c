"""Counts over files that are delivered again corrected, or withdrawn.

A delivery brings one whole version of one file, and the highest delivery of a file
replaces its earlier ones. Each merge saves the new lines and what they change in the
counts: the lines of the version that now holds are added, those of the one before are
taken back. Only files in the merge are counted; the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.operators import ingest
from triscore.operators.prefixes import valid_prefixes
from triscore.sources import fs
from triscore.sources.stages import RunDir

LINES = "delivery long, shard string, offset long, line string"
CHANGES = "n int, ngram string, cnt long, records long"


class DeliveredCounts:
    """The current counts of all delivered files, kept under ``path``.

    A merge that stops midway leaves no trace; merging lines again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, alphabet: Alphabet, count_field: int = 1):
        self.spark, self.alphabet, self.count_field = spark, alphabet, count_field
        self.run = RunDir(spark, path)

    def _saved(self, name: str, schema: str) -> DataFrame:
        steps = fs.list_folders(self.spark, self.run.path) if fs.exists(self.spark, self.run.path) else []
        paths = [f"{path}/{name}" for path in map(self.run.committed, steps) if path is not None]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, lines: DataFrame) -> None:
        """Takes in delivered ``lines`` (``delivery, shard, offset, line``) of any number of files.

        Lines equal in delivery, shard and offset are copies. A null line holds nothing,
        so a version of null lines only withdraws its file.
        """
        steps = fs.list_folders(self.spark, self.run.path) if fs.exists(self.spark, self.run.path) else []
        step = f"merge-{len(steps):06d}"
        attempt = self.run.new_attempt(step)
        key = ["delivery", "shard", "offset"]
        held = self._saved("lines", LINES)
        new = lines.select(*key, "line").dropDuplicates(key).join(held, key, "left_anti")
        new.write.parquet(f"{attempt}/lines")
        new = self.spark.read.schema(LINES).parquet(f"{attempt}/lines")
        before = held.join(new.select("shard").distinct(), "shard", "left_semi").select(new.columns)
        parsed = ingest.parse_lines(new.where("line is not null"), "line", self.count_field)
        ingest.quarantine(parsed, key, "line").write.parquet(f"{attempt}/quarantine")
        changes = self._counted(before.unionByName(new), 1).unionByName(self._counted(before, -1))
        changes = changes.groupBy("n", "ngram").agg(F.sum("cnt").alias("cnt"), F.sum("records").alias("records"))
        changes.where("cnt <> 0 or records <> 0").write.parquet(f"{attempt}/changes")
        self.run.commit(step, attempt)

    def _counted(self, lines: DataFrame, sign: int) -> DataFrame:
        """The counts of the highest delivery of each file, times ``sign``."""
        last = lines.groupBy("shard").agg(F.max("delivery").alias("delivery"))
        current = lines.join(last, ["shard", "delivery"], "left_semi").where("line is not null")
        recs = ingest.records(ingest.parse_lines(current, "line", self.count_field))
        prefixes = valid_prefixes(recs, self.alphabet).groupBy("n", "ngram")
        return prefixes.agg((sign * F.sum("cnt")).alias("cnt"), (sign * F.count("*")).alias("records"))

    def counts(self) -> DataFrame:
        """``n, ngram, cnt`` over the versions that hold now. An n-gram stays as long as a line has it."""
        summed = self._saved("changes", CHANGES).groupBy("n", "ngram").agg(
            F.sum("cnt").alias("cnt"), F.sum("records").alias("records")
        )
        return summed.where("records > 0").drop("records")

    def quarantine(self) -> DataFrame:
        """The malformed lines of all deliveries: ``delivery, shard, offset, line, reason``."""
        return self._saved("quarantine", f"{LINES}, reason string")
