"""Jobs on built models, compared with plain Python over the same rows."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from triscore import jobs
from triscore.operators import comparison

FOLDERS = ["sf0.001", "odd"]


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def whole(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63 else None


def dated(folder, year_needed=True):
    """(year, tokens, match count) of the well-formed rows."""
    for row in read(folder, "gram_rows"):
        fields = (row["value"] or "").rstrip("\t").split("\t")
        if len(fields) > 2 and (whole(fields[1]) is not None or not year_needed) and whole(fields[2]) is not None:
            yield whole(fields[1]), fields[0].rstrip(" ").split(" "), whole(fields[2])


def by_year_weight(folder):
    """(tokens, year) of the rows whose year, used as the weight, is a number."""
    for row in read(folder, "gram_rows"):
        fields = (row["value"] or "").rstrip("\t").split("\t")
        if len(fields) > 1 and whole(fields[1]) is not None:
            yield fields[0].rstrip(" ").split(" "), whole(fields[1])


def count(records):
    counts = Counter()
    for tokens, weight in records:
        for n, token in enumerate(tokens, 1):
            if not re.fullmatch("[א-ת]+", token):
                break
            counts[tuple(tokens[:n])] += weight
    return counts


def score(counts, total, w2, w3, n3, c2):
    share = lambda n: (math.log(n + 1) + 1) / (math.log(n + 1) + 2)
    n2, c1, n1 = counts[(w2, w3)], counts[(w2,)], counts[(w3,)]
    if not (c1 and c2 and total):
        return None
    k2, k3 = share(n2), share(n3)
    return k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / total


def model(counts):
    """The scored words of every context, best first."""
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    found = defaultdict(list)
    for gram in [g for g in counts if len(g) == 3]:
        p = score(counts, total, gram[1], gram[2], counts[gram], counts[gram[:2]])
        if p is not None:
            found[gram[:2]].append((-round(p, 9), gram[2], p))
    return {context: sorted(words) for context, words in found.items()}


def asked(folder, name, second):
    """request_id -> (w1, w2, k) of the requests with both words and a k of 1 or more."""
    out = {}
    for row in read(folder, name):
        w1, w2 = ((row[c] or "").strip(" \t") for c in ("w1", second))
        k = 5 if row["k"] is None else row["k"]
        if w1 and w2 and k >= 1:
            out[row["request_id"]] = (w1, w2, k)
    return out


def same(df, expected):
    """Equal rows in any order; the last column is a score."""
    got = sorted((tuple(r) for r in df.collect()), key=str)
    expected = sorted(expected, key=str)
    assert expected
    assert [r[:-1] for r in got] == [r[:-1] for r in expected]
    assert [r[-1] for r in got] == pytest.approx([r[-1] for r in expected], abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_half_typed_requests(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    found = model(count(by_year_weight(folder)))
    expected = []
    for request_id, (w1, typed, k) in asked(folder, "typed_requests", "typed").items():
        rows = sorted((key, w3, w2, p) for (a, w2), ws in found.items() if a == w1 and w2.startswith(typed) for key, w3, p in ws)
        expected += [(request_id, rank, w2, w3, p) for rank, (_, w3, w2, p) in enumerate(rows[:k], 1)]
    same(jobs.context_lookup_by_prefix(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unseen_contexts(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    counts = count(by_year_weight(folder))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    seen = {gram[:2] for gram in counts if len(gram) == 3}
    followers = defaultdict(list)
    for gram in [g for g in counts if len(g) == 2]:
        p = score(counts, total, gram[0], gram[1], 0, 1)
        if p is not None:
            followers[gram[0]].append((-round(p, 9), gram[1], p))
    expected = [
        (request_id, rank, w3, p)
        for request_id, (w1, w2, k) in asked(folder, "context_requests", "w2").items()
        if (w1, w2) not in seen
        for rank, (_, w3, p) in enumerate(sorted(followers[w2])[:k], 1)
    ]
    same(jobs.unseen_context_answers(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_phrases(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    best = {context: words[0] for context, words in model(count(by_year_weight(folder))).items()}
    expected = []
    for context in best:
        at, words, product = context, [], 1.0
        while at in best and len(words) < 8:
            _, w3, p = best[at]
            words.append(w3)
            product *= p
            at = (at[1], w3)
        expected.append((*context, " ".join(words), len(words), product))
    same(jobs.phrase_completion(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_likeliest_words_by_decade(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    decades = defaultdict(list)
    for year, tokens, weight in dated(folder):
        decades[year // 10 * 10].append((tokens, weight))
    last, expected = {}, []
    for decade in sorted(decades):
        for context, words in model(count(decades[decade])).items():
            _, w3, p = words[0]
            expected.append((decade, *context, w3, last.get(context), p))
            last[context] = w3
    got = jobs.next_word_by_decade(spark, folder).select("decade", "w1", "w2", "w3", "prev_w3", "p")
    same(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_accuracy_by_year(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    found = model(count((tokens, weight) for year, tokens, weight in dated(folder) if year < 1980))
    years = defaultdict(lambda: [0, 0, 0, 0])
    for year, tokens, weight in dated(folder):
        if year >= 1980 and len(tokens) >= 3 and all(re.fullmatch("[א-ת]+", t) for t in tokens[:3]):
            words = [w3 for _, w3, _ in found.get(tuple(tokens[:2]), [])]
            hits = (True, bool(words), tokens[2] in words[:1], tokens[2] in words[:5])
            years[year] = [n + weight * hit for n, hit in zip(years[year], hits)]
    got = {r[0]: list(r)[1:] for r in jobs.model_accuracy_by_year(spark, folder).collect()}
    assert got and got == years


def test_model_diff(spark):
    schema = "w1 string, w2 string, w3 string, p double"
    old = [("a", "b", "c", 0.5), ("a", "b", "c", 0.1), ("a", "b", "d", 0.4), ("a", "b", "e", None), ("x", "y", "z", 0.2)]
    new = [("a", "b", "c", 0.5), ("a", "b", "d", 0.6), ("a", "b", "e", None), ("q", "r", "s", None), ("x", "y", "z", 0.2 + 1e-12)]
    old, new = (spark.createDataFrame(rows, schema) for rows in (old, new))
    got = {tuple(r) for r in comparison.model_diff(old, new).collect()}
    assert got == {
        ("a", "b", "c", 2, 3, 0.5, 0.5),
        ("a", "b", "d", 3, 2, 0.4, 0.6),
        ("q", "r", "s", None, 1, None, None),
    }
    swapped = {(*r[:3], r[4], r[3], r[6], r[5]) for r in comparison.model_diff(new, old).collect()}
    assert swapped == got
