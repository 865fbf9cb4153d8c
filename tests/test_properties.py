"""Properties of prefix counts and scores on generated corpora."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import raw_rows
from triscore import LATIN_LOWER
from triscore.operators import counting, evidence, ingest, scoring

WORDS = ["a", "b", "c", "d", "", ",", "A", "é"]

line = st.tuples(
    st.lists(st.sampled_from(WORDS), min_size=1, max_size=5),
    st.integers(min_value=1, max_value=50),
).map(lambda t: (" ".join(t[0]) + "\t" + str(t[1])))


def _model(spark, lines):
    recs = ingest.seq_records(raw_rows(spark, lines))
    counts = counting.ngram_counts(recs, LATIN_LOWER)
    total = counting.corpus_total(counts)
    return counts, evidence.trigram_evidence(counts, total)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=25))
def test_count_laws_hold(spark, lines):
    counts, ev = _model(spark, lines)
    scored = scoring.with_probability(ev).collect()
    for r in scored:
        assert r.n3 <= r.c2 and r.n2 <= r.c1 and r.n1 <= r.c0
        assert r.n3 > 0
        if r.c1 == 0:
            assert r.n2 == 0 and r.p is None
        else:
            assert 0 < r.p <= 1
    keys = [(r.w1, r.w2, r.w3) for r in scored]
    assert len(keys) == len(set(keys))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=20), st.randoms())
def test_order_and_weight_splitting_change_nothing(spark, lines, rnd):
    shuffled = list(lines)
    rnd.shuffle(shuffled)
    split = []
    for text in shuffled:
        ngram, weight = text.rsplit("\t", 1)
        w = int(weight)
        if w > 1:
            first = rnd.randint(1, w - 1)
            split += [f"{ngram}\t{first}", f"{ngram}\t{w - first}"]
        else:
            split.append(text)
    a = _model(spark, lines)[0]
    b = _model(spark, split)[0]
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_repartitioned_input_gives_same_counts(spark):
    rng = random.Random(7)
    lines = [" ".join(rng.choice("abcd") for _ in range(3)) + f"\t{rng.randint(1, 9)}" for _ in range(300)]
    rows = raw_rows(spark, lines)
    one = counting.ngram_counts(ingest.seq_records(rows.coalesce(1)), LATIN_LOWER)
    many = counting.ngram_counts(ingest.seq_records(rows.repartition(7)), LATIN_LOWER)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.where(F.col("n") == 1).agg(F.sum("cnt")).first()[0] == sum(int(x.split("\t")[1]) for x in lines)


@pytest.mark.parametrize("n", [0, 1, 10, 1000])
def test_interpolation_weight_range(spark, n):
    from triscore.functions.scoring import interpolation_weight

    k = spark.range(1).select(interpolation_weight(F.lit(n)).alias("k")).first().k
    assert 0.5 <= k < 1
    if n == 0:
        assert k == 0.5
