"""Hand-computed examples: counts, lookups, scores, ties and bad input."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_rows, records, rows
from triscore import HEBREW, LATIN_LOWER
from triscore.functions.scoring import probability
from triscore.operators import counting, ingest, ordering, prefixes, profile, ranking
from triscore.plans.model_build import build_model

# Alphabet a-z; repeated records and an invalid token in each position.
F1 = ["a b c\t4", "a b c\t3", "a b d\t3", "a b ,\t2", "b c a\t5", "b d ,\t2", "c a b\t6", ", a b\t9", "d 7 a\t1"]

# Repeated words, missing counts, undefined scores and ties.
F2 = ["x x x\t2", "x y y\t3", "x y u\t1", "x y v\t1", "y x x\t4", "p q r\t1", "p q s\t2"]


@pytest.fixture(scope="module")
def f1_run(spark):
    return build_model(spark, records(spark, F1), LATIN_LOWER)


@pytest.fixture(scope="module")
def f2_run(spark):
    return build_model(spark, records(spark, F2), LATIN_LOWER)


def test_f1_counts(spark, f1_run):
    counts = {(r.n, r.ngram): r.cnt for r in f1_run.counts().collect()}
    assert {k[1]: v for k, v in counts.items() if k[0] == 1} == {"a": 12, "b": 7, "c": 6, "d": 1}
    assert {k[1]: v for k, v in counts.items() if k[0] == 2} == {"a b": 12, "b c": 5, "b d": 2, "c a": 6}
    assert f1_run.total().first().c0 == 26


def test_f1_scores_and_evidence(f1_run):
    got = rows(f1_run.ranked().select("w1", "w2", "w3", "c1", "n1", "c2", "n2", "n3", "p"), "w1", "w2", "rank")
    expected = [
        ("a", "b", "c", 7, 6, 12, 5, 7, 0.584175280),
        ("a", "b", "d", 7, 1, 12, 2, 3, 0.236982707),
        ("b", "c", "a", 6, 12, 5, 6, 5, 0.964011254),
        ("c", "a", "b", 12, 7, 6, 12, 6, 0.959430739),
    ]
    assert [g[:8] for g in got] == [e[:8] for e in expected]
    for g, e in zip(got, expected):
        assert round(g[8], 9) == pytest.approx(e[8], abs=1e-9)


def test_f1_profile(spark):
    run = build_model(spark, None, LATIN_LOWER, lines=ingest.parse_lines(raw_rows(spark, [*F1, "no count"])))
    stats = profile.count_stats(run.counts()).first()
    inputs = profile.input_stats(run.input_figures(), run.quarantine(), run.total()).first()
    assert (inputs.records, inputs.malformed, inputs.valid_prefixes, inputs.c0) == (9, 1, 20, 26)
    assert (stats.unigrams, stats.bigrams, stats.trigrams, stats.lookups) == (4, 4, 4, 16)


def test_one_pass_gives_the_counts_and_the_malformed_lines(spark, f1_run):
    # Deliberately malformed lines, two of them equal in all columns.
    bad = ["", "a b c", "a\tb\tc", 'say "é" \\ \u2028 \r end', "a b\t12x\t"]
    lines = raw_rows(spark, [*F1, *bad])
    lines = lines.unionByName(lines.where("value = 'a b c'")).unionByName(spark.createDataFrame([(None, None)], lines.schema))
    run = build_model(spark, None, LATIN_LOWER, lines=ingest.parse_lines(lines))
    assert sorted(map(str, run.quarantine().collect())) == sorted(map(str, ingest.seq_quarantine(lines).collect()))
    assert run.quarantine().count() == 7
    assert rows(run.counts(), "ngram") == rows(f1_run.counts(), "ngram")
    empty = build_model(spark, None, LATIN_LOWER, lines=ingest.parse_lines(lines.limit(0)))
    assert empty.ranked().count() == empty.quarantine().count() == empty.input_figures().count() == 0


def test_f2_undefined_and_ties(f2_run):
    got = rows(f2_run.ranked().select("w1", "w2", "w3", "c1", "n1", "c2", "n2", "n3", "p"), "w1", "w2", "rank")
    assert [g[:3] for g in got] == [
        ("p", "q", "r"), ("p", "q", "s"), ("x", "x", "x"), ("x", "y", "y"), ("x", "y", "u"), ("x", "y", "v"),
        ("y", "x", "x"),
    ]
    p = {g[:3]: g[8] for g in got}
    assert p[("p", "q", "r")] is None and p[("p", "q", "s")] is None
    assert p[("x", "x", "x")] == pytest.approx(0.791800241, abs=1e-9)
    assert p[("x", "y", "y")] == pytest.approx(0.465002032, abs=1e-9)
    assert p[("x", "y", "u")] == pytest.approx(0.125737442, abs=1e-9)
    assert p[("x", "y", "u")] == p[("x", "y", "v")]
    assert p[("y", "x", "x")] == pytest.approx(0.821265707, abs=1e-9)
    counts = {g[:3]: g[3:8] for g in got}
    assert counts[("x", "y", "y")] == (4, 4, 5, 0, 3)
    assert counts[("p", "q", "r")] == (0, 0, 3, 0, 1)


def test_f2_collapse_and_top_words(f2_run):
    ranked = f2_run.ranked()
    collapsed = ordering.collapse_ties(ranked.select("w1", "w2", "w3", "p"))
    kept = {tuple(r) for r in collapsed.select("w1", "w2", "w3").collect()}
    assert len(kept) == 5
    assert ("p", "q", "s") not in kept and ("x", "y", "v") not in kept
    top = rows(ranking.top_next_words(ranked, 2).where("w1 = 'x' and w2 = 'y'").select("w3"), "rank")
    assert top == [("y",), ("u",)]
    assert ranking.top_next_words(ranked, 2).where("w1 = 'p'").count() == 0


# Hebrew, five fields; the n-gram is the first field.
F3 = [
    "אבא לא היה\t1990\t3\t3\t2",
    "אבא לא היה\t1991\t4\t4\t3",
    "אבא לא ידע\t1990\t2\t2\t2",
    "לא היה בית\t1990\t5\t5\t4",
    "לא ידע ,\t1992\t1\t1\t1",
    '" אבא לא\t1990\t9\t9\t7',
]


@pytest.mark.parametrize(
    "count_field, expected",
    [
        (1, {"אבא לא היה": (9953, 3982, 0, 5971, 1990, 3981, 0.645433846),
             "אבא לא ידע": (9953, 3982, 0, 5971, 1992, 1990, 0.345245546),
             "לא היה בית": (9953, 0, 0, 1990, 0, 1990, None)}),
        (2, {"אבא לא היה": (15, 6, 0, 9, 5, 7, 0.737522443),
             "אבא לא ידע": (15, 6, 0, 9, 1, 2, 0.184321056),
             "לא היה בית": (15, 0, 0, 5, 0, 5, None)}),
    ],
)
def test_f3_hebrew_count_fields(spark, count_field, expected):
    run = build_model(spark, records(spark, F3, count_field), HEBREW)
    got = {
        " ".join([r.w1, r.w2, r.w3]): (r.c0, r.c1, r.n1, r.c2, r.n2, r.n3, r.p)
        for r in run.ranked().collect()
    }
    assert set(got) == set(expected)
    for key, want in expected.items():
        assert got[key][:6] == want[:6]
        if want[6] is None:
            assert got[key][6] is None
        else:
            assert got[key][6] == pytest.approx(want[6], abs=1e-9)


def test_f4_worked_example(spark):
    df = spark.createDataFrame([(100, 11, 8, 12, 14, 7)], "c0 long, c1 long, n1 long, c2 long, n2 long, n3 long")
    p = df.select(probability(*[F.col(c) for c in ("c0", "c1", "n1", "c2", "n2", "n3")]).alias("p")).first().p
    k2 = (math.log(15) + 1) / (math.log(15) + 2)
    k3 = (math.log(8) + 1) / (math.log(8) + 2)
    assert k2 == pytest.approx(0.787597847, abs=1e-9)
    assert k3 == pytest.approx(0.754868408, abs=1e-9)
    assert p == pytest.approx(0.690224459, abs=1e-9)


def test_f6_malformed_and_unusual(spark):
    # Deliberately malformed lines, made up for the test.
    lines = ["a b c", "", "a b c\tx", "a b c \t2", "a  b\t2", "a b\t2", "a b c d\t2", "a b c\t12x", "a b c\t-", "a b c\t5\r"]
    raw = raw_rows(spark, lines)
    bad = {r.row_key: r.reason for r in ingest.seq_quarantine(raw).collect()}
    assert bad == {0: "missing_field", 1: "missing_field", 2: "bad_count", 7: "bad_count", 8: "bad_count",
                   9: "bad_count"}
    recs = ingest.seq_records(raw)
    got = {r.row_key: (list(r.tokens), r.cnt) for r in recs.collect()}
    assert got[3] == (["a", "b", "c"], 2)
    assert got[4] == (["a", "", "b"], 2)
    counts = {(r.ngram): r.cnt for r in counting.ngram_counts(recs, LATIN_LOWER).collect()}
    # The doubled space counts only "a"; "a b" counts "a" and "a b"; "a b c d" all four prefixes.
    assert counts["a"] == 8
    assert counts["a b"] == 6
    assert counts["a b c"] == 4
    assert counts["a b c d"] == 2
    assert "a " not in counts


def test_no_valid_record_gives_empty_model(spark):
    run = build_model(spark, records(spark, ["1 2 3\t4", ", a b\t2"]), LATIN_LOWER)
    assert run.total().count() == 0
    assert run.ranked().count() == 0


def test_strict_ingest_fails_on_bad_line(spark):
    parsed = ingest.parse_lines(raw_rows(spark, ["a b c\t1", "a b c\tx"]), "value", 1)
    with pytest.raises(Exception, match="malformed"):
        ingest.strict_records(parsed, keep=["row_key"]).collect()


def test_count_field_must_follow_ngram(spark):
    with pytest.raises(ValueError):
        ingest.parse_lines(raw_rows(spark, ["a\t1"]), "value", 0)


def test_shorter_clean_prefix_survives(spark):
    recs = records(spark, ["a , c\t3"])
    got = rows(prefixes.expand_prefixes(recs, LATIN_LOWER).select("n", "ngram", "cnt", "valid"), "n")
    assert got == [(1, "a", 3, True), (2, "a ,", 3, False), (3, "a , c", 3, False)]
