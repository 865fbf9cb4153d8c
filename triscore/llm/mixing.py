"""A training order in which every source keeps to its target weight.

Each source's documents, in a shuffled order, are cut into blocks. A source with
share ``w`` of the total weight may place its ``j``-th block (from 0) in the slots
from its release ``floor(j / w)`` up to its deadline ``ceil((j + 1) / w)``, and each
slot takes, of the released blocks, the one with the earliest deadline. So at every
slot a source's number of blocks is less than one off its target share, for any
weights and any number of sources.

The order of the blocks is worked out from the sizes of the sources alone, in whole
numbers without rounding; all documents are then placed by it in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triscore.session import new_run_dir


@dataclass(frozen=True)
class MixSettings:
    """``power`` sets the default weights: a source of ``n`` documents weighs
    ``n ** power``, which raises the share of small sources.

    ``slots_at_once`` bounds the part of the order that is held in memory.
    """

    block_documents: int = 16
    power: float = 0.7
    bucket_documents: int = 10_000
    slots_at_once: int = 1 << 19
    seed: int = 7


SCHEDULE = pa.schema([("lane", pa.int64()), ("block", pa.int64()), ("slot", pa.int64()), ("on_target", pa.bool_())])


def tempered_weights(docs: DataFrame, power: float) -> DataFrame:
    """``source``, ``weight``: the number of documents of each source to the given power."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Adds ``slot``, ``position`` and ``on_target`` to every row of ``docs``.

    Reading by ``position`` gives the mixed order; ``slot`` numbers the blocks.
    ``on_target`` marks the slots before a source with a weight runs out of
    documents: there every source is less than one block off its share, and after
    it the sources left keep their order. No row is dropped or repeated.
    ``weights`` has ``source`` and ``weight``; sources absent from it, or with a
    weight that is null, infinite or not above 0, have no share and come after all
    others, mixed by their sizes. A null ``source`` is a source of its own. Columns
    of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("slot", "position", "on_target")
    weights = tempered_weights(docs, settings.power) if weights is None else weights
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    weighed = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    weight = F.col("weight").cast("double")
    usable = (weight > 0) & (weight < F.lit(float("inf")))
    lanes = weighed.select(_lane("s.source").alias("lane"), "n", F.when(usable, weight).alias("weight")).toArrow()
    documents = sum(lanes["n"].to_pylist())
    schedule = _saved_schedule(docs.sparkSession, lanes.sort_by("lane"), settings)
    return _placed(docs, schedule, max(256, documents // settings.bucket_documents), settings)


def _lane(source: str) -> F.Column:
    return F.xxhash64(source, F.lit("lane"))


def block_order(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int, bool]]:
    """Yields source, block and ``on_target`` for one slot after the other, until all ``blocks`` are placed."""
    ratios = [weight.as_integer_ratio() for weight in weights]
    # The denominators are powers of two, so the largest is a multiple of all.
    common = max((below for _, below in ratios), default=1)
    units = [above * (common // below) for above, below in ratios]
    total = sum(units)
    ready = [(-(-total // unit), source, 0) for source, unit in enumerate(units)]
    heapify(ready)
    waiting: list[tuple[int, int, int]] = []
    time, on_target = 0, True
    while ready or waiting:
        if not ready:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            _, source, block = heappop(waiting)
            heappush(ready, (-(-(block + 1) * total // units[source]), source, block))
        _, source, block = heappop(ready)
        if block == blocks[source]:
            on_target = False
            continue
        yield source, block, on_target
        time += 1
        heappush(waiting, ((block + 1) * total // units[source], source, block + 1))


def _saved_schedule(spark: SparkSession, lanes: pa.Table, settings: MixSettings) -> DataFrame:
    """The slot of every block of every lane, written part by part."""
    path = new_run_dir(spark, "schedule")
    spark.createDataFrame(SCHEDULE.empty_table()).write.mode("append").parquet(path)
    rows, first = lanes.to_pylist(), 0
    for weighted in (True, False):
        group = [row for row in rows if (row["weight"] is not None) == weighted]
        blocks = [-(-row["n"] // settings.block_documents) for row in group]
        order = block_order(blocks, [row["weight"] if weighted else float(row["n"]) for row in group])
        while part := list(islice(order, settings.slots_at_once)):
            source, block, on_target = zip(*part)
            columns = [
                [group[i]["lane"] for i in source],
                block,
                range(first, first + len(part)),
                [weighted and held for held in on_target],
            ]
            table = pa.table([pa.array(c, kind) for c, kind in zip(columns, SCHEDULE.types)], schema=SCHEDULE)
            spark.createDataFrame(table).write.mode("append").parquet(path)
            first += len(part)
    return spark.read.schema("lane long, block long, slot long, on_target boolean").parquet(path)


def _placed(docs: DataFrame, schedule: DataFrame, buckets: int, settings: MixSettings) -> DataFrame:
    """Numbers each lane's documents in a shuffled order, in buckets so that a large lane is not sorted in one task.

    The documents travel as one column, so theirs and the working columns cannot clash.
    """
    shuffled = F.xxhash64("doc_id", F.lit(settings.seed))
    spread = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        _lane("source").alias("lane"),
        shuffled.alias("order"),
        F.pmod(shuffled, F.lit(buckets)).alias("bucket"),
    )
    filled = spread.groupBy("lane", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = filled.select("lane", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("lane", "bucket").orderBy("order", "doc_id")
    ranked = spread.withColumn("line", F.row_number().over(within)).join(offsets, ["lane", "bucket"])
    ranked = ranked.withColumn("line", F.col("line") - 1 + F.col("before"))
    ranked = ranked.withColumn("block", F.expr(f"line div {settings.block_documents}"))
    position = F.col("slot") * settings.block_documents + F.col("line") % settings.block_documents
    return ranked.join(schedule, ["lane", "block"]).select("row.*", "slot", position.alias("position"), "on_target")
