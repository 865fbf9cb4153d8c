"""Tables made from the ranked model, compared with plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest

from tests.test_model_views import by_year_weight, count, same, score
from triscore import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def counts(folder):
    return count(by_year_weight(folder))


@pytest.fixture(scope="module")
def contexts(counts):
    """All words of every context in model order, undefined scores first."""
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    found = defaultdict(list)
    for gram in [g for g in counts if len(g) == 3]:
        p = score(counts, total, gram[1], gram[2], counts[gram], counts[gram[:2]])
        found[gram[:2]].append((p is not None, -round(p or 0, 9), gram[2], p))
    return {context: [(w3, p) for *_, w3, p in sorted(words)] for context, words in found.items()}


def test_continuations(spark, folder, counts, contexts):
    got = {(r.w1, r.w2): r for r in jobs.context_continuations(spark, folder).collect()}
    assert got and set(got) == set(contexts)
    for context, words in contexts.items():
        assert got[context].words == [w3 for w3, _ in words] and got[context].c2 == counts[context]
        assert got[context].probs == pytest.approx([p for _, p in words])


def test_probability_mass(spark, folder, contexts):
    got = {(r.w1, r.w2): r for r in jobs.context_probability_mass(spark, folder).collect()}
    assert set(got) == set(contexts)
    for context, words in contexts.items():
        scores = [p for _, p in words if p is not None]
        assert (got[context].trigrams, got[context].undefined) == (len(words), len(words) - len(scores))
        assert got[context].mass == (pytest.approx(sum(scores)) if scores else None)


def test_fanout(spark, folder, counts, contexts):
    order = sorted((-len(words), *context) for context, words in contexts.items())[:20]
    expected = [(rank, w1, w2, -n, counts[w1, w2]) for rank, (n, w1, w2) in enumerate(order, 1)]
    assert [tuple(r) for r in jobs.context_fanout(spark, folder).orderBy("rank").collect()] == expected


def test_rows_by_first_word(spark, folder, contexts):
    rows = defaultdict(list)
    for w1, w2 in sorted(contexts):
        rows[w1] += [(w2, w3, p) for w3, p in contexts[w1, w2]]
    expected = [(w1, pos, *row) for w1, held in rows.items() for pos, row in enumerate(held[:5], 1)]
    got = jobs.rows_by_first_word(spark, folder)
    same(got.where("p is not null"), [row for row in expected if row[-1] is not None])
    assert got.count() == len(expected)


def test_first_word_volume(spark, folder, counts, contexts):
    trigrams, pairs = Counter(), Counter()
    for (w1, _), words in contexts.items():
        trigrams[w1] += len(words)
        pairs[w1] += 1
    whole = trigrams.total()
    same(jobs.first_word_volume(spark, folder), [(w, pairs[w], n, counts[w,], n / whole) for w, n in trigrams.items()])


def test_estimated_profile_is_near_the_exact_one(spark, folder, counts):
    exact = Counter(len(gram) for gram in counts)
    got = {r.metric: r.value for r in jobs.approx_volume_profile(spark, folder).collect()}
    assert got == {name: pytest.approx(exact[n], rel=0.05) for n, name in ((1, "unigrams"), (2, "bigrams"), (3, "trigrams"))}
