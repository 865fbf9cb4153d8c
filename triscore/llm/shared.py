"""Tables kept in the cluster's shared folder between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.session import new_run_dir


# About 100 MB of ids and hashes.
BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder and reads it back.

    Later steps start from the written files, so a lost executor costs only
    the step that was running.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Marks ``rows``, a saved table of a few short columns, for broadcasting if it has at most ``most`` rows.

    The other side of a join then stays where it is. With more rows Spark shuffles both sides.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: one row per linked ``node`` with the
    smallest node it can reach, ``component``.

    Alternates two rewrites, each of which points the larger ends of a node's
    links at the smallest node next to it, until nothing changes. Hot nodes
    only meet map-side minima and joins that adaptive execution can split.
    """
    edges = _downward(edges).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = smaller.unionByName(least.select("a", F.col("low").alias("b")))
        edges = saved(_downward(smaller).distinct(), "links")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"))
        )
        # Done once every node that points at another points at one only, and nothing points at it.
        unfinished = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
        if unfinished.where("ups > 1 or ups = 1 and least = 0").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
