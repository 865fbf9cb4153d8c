"""Words used alike, against every pair of words compared in plain Python."""

import math
import re
from collections import defaultdict

import pytest

from tests.test_model_views import dated
from triscore import jobs


def pair_counts(folder):
    counts = defaultdict(int)
    for _, tokens, weight in dated(folder, year_needed=False):
        if weight >= 1 and len(tokens) > 1 and all(re.fullmatch("[א-ת]+", t) for t in tokens[:2]):
            counts[tuple(tokens[:2])] += weight
    return counts


def similarities(counts, fewest):
    """Similar words of each word, best first, from all pairs of words."""
    first, second, followers, total = defaultdict(int), defaultdict(int), defaultdict(int), sum(counts.values())
    for (a, b), n in counts.items():
        first[a] += n
        second[b] += n
        followers[a] += 1
    ties = defaultdict(dict)
    for (a, b), n in counts.items():
        if followers[a] >= fewest and n * total > first[a] * second[b]:
            ties[a][b] = math.log(n * total / (first[a] * second[b]))
    length = {a: math.sqrt(sum(t * t for t in own.values())) for a, own in ties.items()}
    found = {}
    for a in ties:
        scored = []
        for c in ties:
            shared = sum(t * ties[c][b] for b, t in ties[a].items() if b in ties[c])
            if c != a and shared > 0:
                scored.append((-round(shared / length[a] / length[c], 9), c))
        found[a] = sorted(scored)
    return found


def by_word(df):
    found = defaultdict(list)
    for row in sorted(df.collect(), key=lambda r: (r.word, r.rank)):
        found[row.word].append((row.rank, row.similar, row.similarity))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_the_most_similar_words(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    found = by_word(jobs.words_used_alike(spark, folder))
    expected = {a: scored[:5] for a, scored in similarities(pair_counts(folder), 10).items() if scored}
    assert set(found) == set(expected)
    for word, scored in expected.items():
        assert [(rank, similar) for rank, similar, _ in found[word]] == [(i, c) for i, (_, c) in enumerate(scored, 1)]
        assert [s for _, _, s in found[word]] == pytest.approx([-s for s, _ in scored], abs=1e-8)
