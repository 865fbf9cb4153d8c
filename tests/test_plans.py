"""Physical plans: no Python in the hot path, pruned scans, bounded top-k."""

import os

from pyspark.sql import functions as F

from tests.helpers import records
from triscore import HEBREW, LATIN_LOWER, jobs
from triscore.operators import counting, evidence, ranking
from triscore.plans import export
from triscore.plans.model_build import build_model
from triscore.sources import fs
from triscore.sources.stages import score_line


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_counting_stays_in_the_jvm(spark, data_dir):
    plan = _plan(jobs.ngram_counts(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    # Partial aggregation runs before the shuffle.
    assert plan.count("HashAggregate") >= 2


def test_evidence_reads_only_the_orders_it_needs(spark):
    run = build_model(spark, records(spark, ["a b c\t2", "a b d\t1", "b c a\t1", "c a b\t1"]), LATIN_LOWER)
    ev = evidence.trigram_evidence(run.counts(), run.total(), broadcast_words=True)
    plan = _plan(ev)
    assert not any(node in plan for node in PYTHON_NODES)
    # Each side scans only its order's folder of the saved count table.
    scans = [line for line in plan.splitlines() if "FileScan text" in line and ",n#" in line]
    assert scans and all("PartitionFilters: [isnotnull(n#" in line for line in scans)
    assert all(any(f"= {n})" in line for line in scans) for n in (1, 2, 3))
    assert "BroadcastHashJoin" in plan


def test_top_k_plans_a_group_limit(spark):
    model = spark.createDataFrame(
        [("a", "b", f"w{i}", i / 10) for i in range(10)], "w1 string, w2 string, w3 string, p double"
    )
    plan = _plan(ranking.top_next_words(model, 5))
    assert "WindowGroupLimit" in plan


def test_table_scan_prunes_columns(spark, data_dir):
    df = jobs.word_counts(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in text or "struct<value:string>" in text


def test_word_lookup_broadcast_is_size_checked(spark):
    from triscore.plans import model_build

    run = build_model(spark, records(spark, ["a b c\t2"]), LATIN_LOWER)
    counts_path = run.run.require("counts")
    assert model_build.broadcast_words(run.run, counts_path, max_bytes=1 << 20)
    assert not model_build.broadcast_words(run.run, counts_path, max_bytes=0)


def test_hebrew_alphabet_rejects_marks_and_latin(spark):
    df = spark.createDataFrame(
        [("אבג",), ("אָב",), ("abc",), ("אב‏",), ("",), ("ﬠב",)], "t string"
    )
    got = [r.ok for r in df.select(HEBREW.is_valid(F.col("t")).alias("ok")).collect()]
    assert got == [True, False, False, False, False, False]


def test_corpus_total_equals_sum_of_words(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    total = jobs.corpus_total(spark, tables_dir).first().c0
    words = jobs.word_counts(spark, tables_dir).agg(F.sum("cnt")).first()[0]
    assert total == words


def test_no_single_task_sorts_an_exported_model(spark, scratch):
    model = spark.range(3000).selectExpr(
        "concat('a', id % 7) w1", "concat('b', id % 11) w2", "concat('c', id) w3", "int(id) rank", "id / 7 p"
    )
    ordered = _plan(export.ordered_lines(model))
    assert "rangepartitioning" in ordered and "SinglePartition" not in ordered and "partitioning(1)" not in ordered
    export.export_single_file(model, f"{scratch}/model")
    export.ordered_lines(model).write.text(f"{scratch}/pieces")
    # The one task that writes the file puts whole files in order, not lines.
    joined = _plan(export.joined_pieces(spark, f"{scratch}/pieces"))
    assert "FileScan binaryFile" in joined and "Sort [path" in joined
    names = [name for name in os.listdir(f"{scratch}/model") if name.startswith("part-")]
    with open(f"{scratch}/model/{names[0]}", encoding="utf-8") as file:
        lines = file.read().split("\n")
    expected = [r.value for r in model.orderBy("w1", "w2", "rank").select(score_line().alias("value")).collect()]
    assert len(names) == 1 and lines == expected + [""]


def test_a_few_contexts_are_scored_from_their_own_counts(spark):
    lines = ["a b c\t2", "a b d\t1", "b c a\t1", "c a b\t1", "x y z\t9", "y z q\t4", "d\t5"]
    counts = counting.ngram_counts(records(spark, lines), LATIN_LOWER)
    asked = spark.createDataFrame([("a", "b"), ("a", "b"), ("no", "such")], "w1 string, w2 string")
    part = evidence.counts_for_contexts(counts, asked)
    assert {r.ngram for r in part.collect()} == {"a b c", "a b d", "b", "c", "d", "a b", "b c"}
    total = counting.corpus_total(counts)
    whole = {tuple(r) for r in evidence.trigram_evidence(counts, total).where("w1 = 'a'").collect()}
    assert {tuple(r) for r in evidence.trigram_evidence(part, total).collect()} == whole and len(whole) == 2


def test_counts_are_not_shuffled_to_find_a_few_contexts(spark):
    run = build_model(spark, records(spark, ["a b c\t2", "b c a\t1"]), LATIN_LOWER)
    asked = spark.createDataFrame([("a", "b")], "w1 string, w2 string")
    plan = _plan(evidence.counts_for_contexts(run.counts(), asked))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    files = fs.list_data_files(spark, f"{run.run.require('counts')}/table/n=3")
    assert files and all(name.endswith(".snappy") for name in files)


def test_trigrams_are_shuffled_for_three_lookups(spark):
    run = build_model(spark, records(spark, ["a b c\t2", "b c a\t1"]), LATIN_LOWER)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(evidence.trigram_evidence(run.counts(), run.total()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The lookups of the context, the suffix and the last word, and that of the context's last word.
    assert plan.count("SortMergeJoin") == 4 and plan.count("hashpartitioning(w2#") == 2
