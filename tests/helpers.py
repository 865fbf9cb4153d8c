"""Small builders for test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triscore.operators import ingest


def raw_rows(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "row_key bigint, value string")


def records(spark: SparkSession, lines: list[str], count_field: int = 1) -> DataFrame:
    return ingest.seq_records(raw_rows(spark, lines), count_field)


def rows(df: DataFrame, *order: str) -> list[tuple]:
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]
