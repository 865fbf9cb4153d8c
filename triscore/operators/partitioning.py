"""Input spreading for scans that yield fewer tasks than the cluster has cores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan is too coarse.

    A Parquet file written as one row group is read by one task however large
    it is, so parsing and tokenising would run on one core. Inputs made of
    many files or row groups already give enough tasks and are left as they
    are, so no shuffle is added where it is not needed.

    Rows are spread by a hash of their position in the scan, which unlike a
    round-robin repartition needs no sort to be repeatable on retry.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.xxhash64(F.monotonically_increasing_id()))
    return df


def rows_where(df: DataFrame, condition: Column, *columns: str | Column) -> DataFrame:
    """The ``columns`` of the rows meeting ``condition``, selected by a generator.

    The optimizer pushes filters down towards the scan, past a spread; a
    costly condition such as line parsing would then run in the few scan
    tasks again. A generator is never moved, so the condition is evaluated
    where the rows already are, after the spread.
    """
    packed = F.struct(*columns)
    return df.select(F.inline(F.filter(F.array(packed), lambda _row: condition)))
