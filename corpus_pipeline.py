"""Cleans and mixes a corpus of documents in five stages.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of the documents table; the last adds the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.llm.decontamination import drop_leaks
from triscore.llm.mixing import mix_sources
from triscore.llm.near_duplicates import near_duplicates
from triscore.llm.secrets import redact_secrets
from triscore.llm.shared import broadcast_if_small, free_name, saved, table
from triscore.llm.toxicity import score_toxicity, train_toxicity

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents whose toxicity score is ``TOXIC_FROM`` or more."""
    model = train_toxicity(docs, table(spark, tables_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < TOXIC_FROM).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, the one with the smallest ``doc_id``.

    A ``doc_id`` may be null or repeated, so rows are told apart by a hash of their id
    and text. The whole rows stay where they are; only the hashes of those to be
    dropped are sent to them. Rows without words are no duplicates and all stay.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    ids = keyed.groupBy(F.col(key).alias("doc_id")).agg(F.first(docs["doc_id"]).alias("id"), F.count("*").alias("rows"))
    groups = saved(groups.join(ids, "doc_id"), "near-duplicate-groups")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_id")).alias("first")
    firsts = groups.groupBy("component_id").agg(first, F.count("*").alias("texts")).where("texts > 1")
    others = groups.join(firsts, "component_id").where("doc_id <> first.doc_id").select(F.col("doc_id").alias(key))
    kept = keyed.join(broadcast_if_small(saved(others, "later-duplicates")), key, "left_anti")
    repeated = saved(groups.where("rows > 1 and n_shingles > 0").select(F.col("doc_id").alias(key)), "repeated-rows")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces the secrets in the texts; every document stays."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts all documents in a training order that keeps sources to their target weights."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet and read back by the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
