"""Parquet tables of a tables folder, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triscore.operators.partitioning import spread_input


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, spread over the cores when its scan is too coarse."""
    return spread_input(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def gram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SequenceFile n-gram rows as a table: ``row_key, value``."""
    return read_table(spark, tables_dir, "gram_rows").select("row_key", "value")


def gram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-counted text lines as a table: ``shard, offset, line``."""
    return read_table(spark, tables_dir, "gram_lines").select("shard", "offset", "line")


def context_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "context_requests").select("request_id", "asked_at", "w1", "w2", "k")


def typed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests sent while the second word is being typed: ``request_id, w1, typed, k``."""
    return read_table(spark, tables_dir, "typed_requests").select("request_id", "w1", "typed", "k")


def rebuilt_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rebuilt_model_lines").select("shard", "line")


def model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_lines").select("shard", "line")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def mistyped_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mistyped_requests").select("request_id", "asked_at", "w1", "w2", "k")


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of files delivered in several versions: ``delivery, shard, offset, line``."""
    return read_table(spark, tables_dir, "delivered_lines").select("delivery", "shard", "offset", "line")
