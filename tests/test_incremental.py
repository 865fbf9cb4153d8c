"""Streaming restarts, count upserts and resumed builds give the batch result."""

import os

import pytest

from tests.helpers import raw_rows
from triscore import HEBREW, LATIN_LOWER, jobs
from triscore.operators import counting, ingest, scoring
from triscore.plans.model_build import build_model, count_step, evidence_step
from triscore.plans.upsert import CountStore
from triscore.session import new_run_dir
from triscore.sources import fs
from triscore.sources.stages import RunDir
from triscore.streaming import text_counts

# Made-up shards for the test, with deliberately malformed lines.
SHARDS = {
    "shard-000.tsv": ["a b c\t2", "a b d\t1", "bad line", "b c a\t3"],
    "shard-001.tsv": ["a b c\t5", "c a b\t1", "a b\t12x"],
    "shard-002.tsv": ["a b c\t1", "d e f\t2", "a , b\t4"],
}


def _write_shards(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(SHARDS[name]) + "\n")


def _batch_counts(spark):
    lines = [line for name in sorted(SHARDS) for line in SHARDS[name]]
    return counting.ngram_counts(ingest.seq_records(raw_rows(spark, lines)), LATIN_LOWER)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_counts_survive_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    _write_shards(source, ["shard-000.tsv"])
    text_counts.run_text_counts(spark, source, out, LATIN_LOWER)
    _write_shards(source, ["shard-001.tsv", "shard-002.tsv"])
    text_counts.run_text_counts(spark, source, out, LATIN_LOWER)
    # A third run with nothing new changes nothing.
    text_counts.run_text_counts(spark, source, out, LATIN_LOWER)
    assert _same(text_counts.current_counts(spark, out).select("n", "ngram", "cnt"), _batch_counts(spark))
    assert sorted(r.reason for r in text_counts.quarantined(spark, out).collect()) == ["bad_count", "missing_field"]


def test_upsert_skips_merged_shards(spark, scratch):
    folder = os.path.join(scratch, "shards")
    _write_shards(folder, sorted(SHARDS))
    files = [os.path.join(folder, n) for n in sorted(SHARDS)]
    store = CountStore(spark, new_run_dir(spark, "store-test"))
    assert store.upsert(files[:1], LATIN_LOWER) == files[:1]
    assert store.upsert(files[:1], LATIN_LOWER) == []
    store.upsert(files[1:], LATIN_LOWER)
    assert len(store.layers) == 2
    assert _same(store.counts(), _batch_counts(spark))
    assert store.merged_shards == files
    compacted = store.compact()
    assert store.layers == [compacted]
    assert _same(store.counts(), _batch_counts(spark))
    assert store.upsert(files, LATIN_LOWER) == []


def test_upsert_compacts_past_the_layer_limit(spark, scratch):
    folder = os.path.join(scratch, "shards")
    _write_shards(folder, sorted(SHARDS))
    store = CountStore(spark, new_run_dir(spark, "store-limit"), max_layers=2)
    for name in sorted(SHARDS):
        store.upsert([os.path.join(folder, name)], LATIN_LOWER)
    assert len(store.layers) == 1
    assert _same(store.counts(), _batch_counts(spark))
    assert sorted(r.reason for r in store.quarantine().collect()) == ["bad_count", "missing_field"]


def test_upsert_tells_shards_of_one_name_apart(spark, scratch):
    store = CountStore(spark, new_run_dir(spark, "store-names"))
    for folder in ("d1", "d2"):
        os.makedirs(os.path.join(scratch, folder))
        path = os.path.join(scratch, folder, "part-0.tsv")
        with open(path, "w", encoding="utf-8") as file:
            file.write("a b c\t2\n")
        assert store.upsert([path], LATIN_LOWER) == [path]
    assert store.total().first().c0 == 4


def test_files_are_written_only_on_request(spark):
    run = build_model(spark, ingest.seq_records(raw_rows(spark, ["a b c\t2"])), LATIN_LOWER)
    assert run.ranked().count() == 1 and run.run.committed("model") is None


def test_resume_ignores_partial_attempt(spark):
    lines = ["a b c\t2", "a b d\t1", "b c a\t3", "c a b\t1"]
    recs = ingest.seq_records(raw_rows(spark, lines))
    run = RunDir(spark, new_run_dir(spark, "resume-test"))
    count_step(run, recs, LATIN_LOWER)
    evidence_step(run)
    partial = run.new_attempt("scores")
    ev = spark.read.parquet(run.require("evidence"))
    scoring.with_probability(ev).write.parquet(f"{partial}/table")
    resumed = build_model(spark, None, None, run_dir=run.path)
    fresh = build_model(spark, recs, LATIN_LOWER)
    assert resumed.run.require("scores") != partial
    assert _same(resumed.ranked(), fresh.ranked())


def test_many_batches_are_folded_into_one_table(spark, scratch):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for names in (["shard-000.tsv", "shard-001.tsv"], ["shard-002.tsv"]):
        _write_shards(source, names)
        text_counts.run_text_counts(spark, source, out, LATIN_LOWER, max_batches=1)
        assert spark.conf.get(text_counts.STATE_STORE).endswith("HDFSBackedStateStoreProvider")
    counts = text_counts.current_counts(spark, out)
    assert _same(counts.select("n", "ngram", "cnt"), _batch_counts(spark))
    read = {os.path.basename(os.path.dirname(os.path.dirname(name))) for name in counts.inputFiles()}
    # The first two batches are read from the folded table.
    assert read == {"folded", "batch-000000000002"}
    with open(os.path.join(out, "checkpoints", "counts", "offsets", "0"), encoding="utf-8") as offsets:
        assert "RocksDB" in offsets.read()


def test_a_cut_off_state_leaves_the_one_before(spark, scratch):
    _write_shards(scratch, sorted(SHARDS))
    store = CountStore(spark, new_run_dir(spark, "store-cut"))
    first, second = (os.path.join(scratch, name) for name in ("shard-000.tsv", "shard-001.tsv"))
    store.upsert([first], LATIN_LOWER)
    # Made up for the test: the next state file, as a stopped write leaves it.
    fs.write_small_text(spark, f"{store.path}/states/{2:012d}.json", "")
    assert store.merged_shards == [first] and store.total().first().c0 == 6
    assert store.upsert([second], LATIN_LOWER) == [second]
    assert store.merged_shards == [first, second]


def test_a_run_folder_refuses_other_input_and_settings(spark, scratch):
    _write_shards(scratch, sorted(SHARDS))
    path = os.path.join(scratch, "shard-000.tsv")
    run = jobs.model_from_files(spark, path, "text")
    again = jobs.model_from_files(spark, path, "text", run_dir=run.path)
    assert _same(run.ranked(), again.ranked())
    for other, settings in ((path, {"alphabet": HEBREW}), (path, {"layout": "partitioned"}), (scratch, {})):
        with pytest.raises(ValueError):
            jobs.model_from_files(spark, other, "text", run_dir=run.path, **settings)


def test_malformed_lines_can_fail_the_build(spark, scratch):
    _write_shards(scratch, sorted(SHARDS))
    run_dir = new_run_dir(spark, "strict-model")
    with pytest.raises(ValueError, match="bad line"):
        jobs.model_from_files(spark, os.path.join(scratch, "shard-000.tsv"), "text", run_dir=run_dir, on_malformed="fail")
    assert RunDir(spark, run_dir).committed("counts") is None
    clean = jobs.model_from_files(spark, os.path.join(scratch, "shard-002.tsv"), "text", on_malformed="fail")
    assert clean.ranked().count() == 2
    with pytest.raises(ValueError, match="format"):
        jobs.model_from_files(spark, scratch, "csv")
