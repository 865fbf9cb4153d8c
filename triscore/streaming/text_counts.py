"""Live n-gram counts over text shards as they arrive.

New files in the source folder are read as lines, parsed and expanded into
valid prefixes, and summed per n-gram by a stateful streaming aggregation. Its
state, one row per n-gram ever seen, is kept by RocksDB on the executors' disks
and saved in the checkpoint, so it may outgrow their memory. Each micro-batch
emits the new totals of the n-grams it touched (update mode); the batch is
written once, so after a restart from the checkpoint no line is lost or counted
twice. The current table is, per n-gram, its total from the latest batch that
touched it. From time to time the batches so far are folded into one table, and
only later ones are read beside it.
Malformed lines go to a quarantine written by a second query on the same
source.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.operators import counting, ingest
from triscore.sources.stages import RunDir
from triscore.streaming.batches import batch_writer, committed_batches, committed_paths

UPDATE_SCHEMA = "n int, ngram string, cnt bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Micro-batches that are read one by one before they are folded.
MAX_BATCHES = 32
# Micro-batches that one run makes at most, however many files have arrived.
RUN_BATCHES = 8


def _source(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    lines = (
        spark.readStream.schema("value string")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .text(source_dir)
    )
    return lines.select(F.col("_metadata.file_name").alias("shard"), F.col("value").alias("line"))


def run_text_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    alphabet: Alphabet,
    count_field: int = 1,
    files_per_batch: int | None = None,
    max_batches: int = MAX_BATCHES,
) -> None:
    """Process every file now in ``source_dir`` and stop; rerun to resume.

    Every micro-batch saves its progress and state, which takes time however little it reads.
    So, unless ``files_per_batch`` is given, many files are taken in few batches.
    A stream goes on with the state store that it began with.
    """
    if files_per_batch is None:
        files_per_batch = -(-len(spark.read.text(source_dir).inputFiles()) // RUN_BATCHES) or 1
    parsed = ingest.parse_lines(_source(spark, source_dir, files_per_batch), "line", count_field)
    totals = counting.ngram_counts(ingest.records(parsed), alphabet)
    counts_writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/updates", lambda batch, _id: batch))
        .option("checkpointLocation", f"{out_dir}/checkpoints/counts")
        .trigger(availableNow=True)
    )
    with _disk_state(spark):
        counts_query = counts_writer.start()
    bad = ingest.quarantine(parsed, keep=["shard"], line_col="line")
    quarantine_query = (
        bad.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    counts_query.awaitTermination()
    quarantine_query.awaitTermination()
    if len(committed_paths(spark, f"{out_dir}/updates", _folded_until(spark, out_dir))) > max_batches:
        fold_updates(spark, out_dir)


@contextmanager
def _disk_state(spark: SparkSession):
    """Lets queries that start inside keep their state in RocksDB, unless the session has chosen a store."""
    before = spark.conf.get(STATE_STORE)
    if before.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _folded_until(spark: SparkSession, out_dir: str) -> int:
    """The last micro-batch in the newest folded table; -1 without one."""
    path = RunDir(spark, out_dir).committed("folded")
    return -1 if path is None else int(path.rsplit("-until-", 1)[1])


def fold_updates(spark: SparkSession, out_dir: str) -> None:
    """Save the current totals as one table that stands for all micro-batches so far."""
    last = max(committed_paths(spark, f"{out_dir}/updates"), default=-1)
    if last > _folded_until(spark, out_dir):
        run = RunDir(spark, out_dir)
        attempt = f"{run.new_attempt('folded')}-until-{last}"
        _totals(spark, out_dir).where(F.col("batch_id") <= last).write.parquet(attempt)
        run.commit("folded", attempt)


def _totals(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = committed_batches(spark, f"{out_dir}/updates", UPDATE_SCHEMA, _folded_until(spark, out_dir))
    folded = RunDir(spark, out_dir).committed("folded")
    if folded is not None:
        updates = updates.unionByName(spark.read.schema(updates.schema).parquet(folded))
    return updates.groupBy("n", "ngram").agg(F.max_by("cnt", "batch_id").alias("cnt"), F.max("batch_id").alias("batch_id"))


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``n, ngram, cnt``: the latest total of every n-gram."""
    return _totals(spark, out_dir).drop("batch_id")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("shard string, line string, reason string").parquet(f"{out_dir}/quarantine")
