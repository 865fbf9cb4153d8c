"""Ready-made jobs over a folder of corpus tables, each with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.llm import (
    decontamination,
    languages,
    licenses,
    manifest,
    mixing,
    near_duplicates,
    repeated_passages,
    resampling,
    secrets,
    suffix_repeats,
    target_sampling,
    toxicity,
    vector_search,
)
from triscore.llm.shared import table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order of all documents in which sources keep to tempered weights."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    settings = near_duplicates.NearDuplicateSettings(shingle_words=4)
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), settings)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return vector_search.top_inner_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stand in more than one place of the documents."""
    return repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train_languages(docs.where(~held_out), languages.read_pieces())
    return languages.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weights of all documents against those labelled good, and the sampled ones."""
    good = table(spark, tables_dir, "labels").where("quality = 1")
    return resampling.resample(table(spark, tables_dir, "documents"), good)


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest of the whole documents table, and for every document whether its row still leads to it.

    To show that the proofs tell changed rows from sound ones, the length stored
    with about one document in seven is changed before its row is checked.
    """

    def digest(n_chars):
        return manifest.row_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = table(spark, tables_dir, "documents").withColumn("leaf", digest(F.col("n_chars"))).select(
        "doc_id", "lang", "leaf", F.when(changed, digest(F.col("n_chars") + 1)).otherwise(F.col("leaf")).alias("received")
    )
    proved = manifest.prove(leaves, "lang", "doc_id", "leaf")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("steps")), 256).alias("proof_sha256"),
        manifest.folded(F.col("received"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of all documents for a corpus that reads like the benchmark, and a quarter drawn by it."""
    return target_sampling.sample_like_target(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has."""
    cut = suffix_repeats.cut_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
