"""Pruning of the back-off model, against the relative entropy worked out word by word."""

import math
import random
from collections import defaultdict

import pytest

from triscore import jobs
from triscore.operators import backoff, pruning


def rows_of(model):
    return {tuple(r.ngram.split(" ")): (r.p, r.backoff) for r in model.collect()}


def chance(rows, gram):
    if gram in rows or len(gram) == 1:
        return rows[gram][0]
    return (rows[gram[:-1]][1] if gram[:-1] in rows else 1.0) * chance(rows, gram[1:])


def without(rows, gram):
    """The model without one trigram, its context's back-off worked out anew from all words."""
    rest = {g: value for g, value in rows.items() if g != gram}
    listed = [g for g in rest if len(g) == 3 and g[:2] == gram[:2]]
    free = 1 - sum(rest[g][0] for g in listed)
    spread = 1 - sum(chance(rest, g[1:]) for g in listed)
    rest[gram[:2]] = (rest[gram[:2]][0], free / spread)
    return rest


@pytest.fixture(scope="module")
def built(spark):
    picked = random.Random(5)
    counts = defaultdict(int)
    for _ in range(300):
        counts[tuple(picked.choices("abcdefgh", range(8, 0, -1), k=3))] += picked.randrange(1, 5)
    trigrams = spark.createDataFrame([(*g, n) for g, n in counts.items()], "w1 string, w2 string, w3 string, n3 long")
    model = backoff.backoff_model(trigrams)
    return counts, model, pruning.trigram_losses(model, trigrams).cache()


def test_losses_are_relative_entropies(built):
    counts, model, losses = built
    rows, total = rows_of(model), sum(counts.values())
    words = [g[0] for g in rows if len(g) == 1]
    found = {(r.w1, r.w2, r.w3): r.loss for r in losses.collect()}
    assert set(found) == set(counts)
    for gram in sorted(counts)[::9]:
        context, smaller = gram[:2], without(rows, gram)
        share = sum(n for g, n in counts.items() if g[:2] == context) / total
        before = {w: chance(rows, (*context, w)) for w in words}
        distance = sum(p * math.log(p / chance(smaller, (*context, w))) for w, p in before.items() if p)
        assert found[gram] == pytest.approx(math.expm1(share * distance), rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("least_loss", [0.0001, 0.001, 1.0])
def test_pruned_chances_add_up_to_one(built, least_loss):
    counts, model, losses = built
    rows, small = rows_of(model), rows_of(pruning.pruned_model(model, losses, least_loss))
    kept = {(r.w1, r.w2, r.w3) for r in losses.collect() if r.loss >= least_loss}
    assert {g for g in small if len(g) == 3} == kept and len(kept) < len(counts)
    assert {g for g in small if len(g) < 3} == {g for g in rows if len(g) < 3}
    words = [g[0] for g in rows if len(g) == 1]
    for context in {g[:2] for g in counts}:
        assert sum(chance(small, (*context, w)) for w in words) == pytest.approx(1.0)


def test_job_keeps_the_telling_trigrams(spark, data_dir):
    small = jobs.pruned_model_build(spark, f"{data_dir}/sf0.001", 1e-4)
    sizes = {r["n"]: r["count"] for r in small.groupBy("n").count().collect()}
    whole = {r["n"]: r["count"] for r in jobs.normalised_model_build(spark, f"{data_dir}/sf0.001").groupBy("n").count().collect()}
    assert sizes[1] == whole[1] and sizes[2] == whole[2] and 0 < sizes[3] < whole[3]
