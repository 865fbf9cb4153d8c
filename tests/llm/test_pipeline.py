"""The whole pipeline on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TAKEN = ["lane", "block", "score", "_row", "_key", "_spans", "toxicity", "key", "line", "bucket", "order", "row"]


def sentence(seed, count=60):
    picked = random.Random(seed)
    return " ".join(f"w{picked.randrange(5000)}" for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # The insults and credentials are made up for the test.
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, sentence(i), "en", f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, f"{sentence(300 + i)} idiot {sentence(i + 900, 4)} moron", "en", "s0") for i in range(60)]
    rows += [(300, sentence(7), "en", "s1"), (301, sentence(8) + " more", "en", "s2")]
    rows += [(302, f"{sentence(500)} {sentence(1000, 30)} {sentence(501)}", "en", "s1")]
    rows += [(303, f"{sentence(502)} password: 0123abcdXYZ98765", "en", None), (304, None, None, None), (304, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0, 0) for i in range(120)] + [(200 + i, 0, 1) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(i, sentence(1000 + i, 30)) for i in range(5)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


def test_pipeline_takes_out_what_it_should_and_no_more(spark, tables):
    found = {(r.doc_id, r.text) for r in corpus_pipeline.run(spark, tables).collect()}
    kept = {(i, sentence(i)) for i in range(120)}
    assert found == kept | {(303, f"{sentence(502)} [SECRET]"), (304, None), (304, "")}


def test_no_stage_changes_other_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 40 or doc_id > 290")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in TAKEN})
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        assert found.columns[: len(docs.columns)] == docs.columns, name
        rows = found.collect()
        assert len(rows) > 35 and all(r[column] == f"{column}{r.doc_id}" for r in rows for column in TAKEN), name


def test_every_stage_takes_no_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
