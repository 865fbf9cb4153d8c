"""Text positions, SequenceFiles, stage files and model exports."""

import os

from pyspark.sql import functions as F

from tests.helpers import raw_rows, records
from triscore import LATIN_LOWER, jobs
from triscore.operators import ingest
from triscore.plans import export
from triscore.plans.model_build import build_model
from triscore.sources import fs


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_single_file_export_is_one_ordered_file(spark):
    run = build_model(spark, records(spark, ["x y y\t3", "x y u\t1", "x y v\t1", "a b c\t2", "b c d\t1"]), LATIN_LOWER, layout="single")
    folder = run.model_path()
    assert len(fs.list_data_files(spark, folder)) == 1
    back = export.read_export(spark, folder).orderBy("line_no").collect()
    ranked = run.ranked().orderBy("w1", "w2", "rank").collect()
    assert [(r.w1, r.w2, r.w3) for r in back] == [(r.w1, r.w2, r.w3) for r in ranked]


def test_partitioned_export_concatenates_to_single(spark):
    lines = [f"w{i % 13} v{i % 11} u{i % 7}\t{i % 9 + 1}".replace("0", "a") for i in range(500)]
    recs = ingest.seq_records(raw_rows(spark, lines))
    alphabet = LATIN_LOWER.__class__("a-z0-9", "test")
    single = build_model(spark, recs, alphabet, layout="single")
    many = build_model(spark, recs, alphabet, layout="partitioned", num_files=4)
    assert len(fs.list_data_files(spark, many.model_path())) > 1
    one = [tuple(r) for r in export.read_export(spark, single.model_path()).orderBy("line_no").collect()]
    parts = [tuple(r) for r in export.read_export(spark, many.model_path()).orderBy("line_no").collect()]
    assert one == parts


def test_score_lines_print_java_doubles(spark):
    run = build_model(spark, records(spark, ["p q r\t1", "a b c\t1000000"]), LATIN_LOWER, layout="single")
    folder = run.model_path()
    text = spark.read.text(folder).collect()
    assert any(r.value.endswith("\tNaN") for r in text)


def test_stage_roundtrip_equals_count_stage(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    a = jobs.stage_roundtrip(spark, tables_dir)
    b = jobs.count_stage(spark, tables_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_and_records_partition_the_input(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    rows = jobs.gram_row_records(spark, tables_dir).count()
    bad = jobs.malformed_seq_rows(spark, tables_dir).count()
    total = spark.read.parquet(f"{tables_dir}/gram_rows.parquet").count()
    assert rows + bad == total
    assert jobs.malformed_seq_rows(spark, tables_dir).where(
        ~F.col("reason").isin("missing_field", "bad_count")
    ).count() == 0
