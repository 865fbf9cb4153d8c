"""Usage over time, set phrases, the back-off model, corrected deliveries and respelled requests, against plain Python."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_model_views import FOLDERS, asked, by_year_weight, count, dated, model, read, same, score, whole
from triscore import LATIN_LOWER, jobs
from triscore.operators import backoff
from triscore.plans import export
from triscore.plans.deliveries import DeliveredCounts


def positive(folder):
    return [row for row in dated(folder) if row[2] >= 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_usage_curves(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    years = defaultdict(list)
    for year, tokens, weight in positive(folder):
        years[year].append((tokens, weight))
    counts = {year: found for year, recs in years.items() if (found := count(recs))}
    totals = {year: sum(n for gram, n in found.items() if len(gram) == 1) for year, found in counts.items()}
    expected = []
    for year, found in counts.items():
        near = [y for y in range(year - 3, year + 4) if y in counts]
        for gram, n in found.items():
            smoothed = sum(counts[y][gram] / totals[y] for y in near) / len(near)
            expected.append((year, len(gram), " ".join(gram), n, smoothed))
    found = jobs.usage_curves(spark, folder)
    same(found.drop("share"), expected)
    shares = found.where("n = 1").groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1) for r in shares)


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_phrases(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    decades = defaultdict(Counter)
    for year, tokens, weight in positive(folder):
        if len(tokens) > 1 and all(re.fullmatch("[א-ת]+", t) for t in tokens[:2]):
            decades[year // 10 * 10][tuple(tokens[:2])] += weight
    expected = []
    for decade, pairs in decades.items():
        first, second, total = Counter(), Counter(), sum(pairs.values())
        for (a, b), n in pairs.items():
            first[a] += n
            second[b] += n
        scored = []
        for (a, b), n in pairs.items():
            if n * total > first[a] * second[b]:
                cells = [
                    (n, first[a], second[b]),
                    (first[a] - n, first[a], total - second[b]),
                    (second[b] - n, total - first[a], second[b]),
                    (total - first[a] - second[b] + n, total - first[a], total - second[b]),
                ]
                ratio = 2 * sum(o * math.log(o * total / (r * c)) for o, r, c in cells if o)
                scored.append((-round(ratio, 2), a, b, n, ratio))
        expected += [(decade, i, a, b, n, s) for i, (_, a, b, n, s) in enumerate(sorted(scored)[:100], 1)]
    got = {tuple(r)[:5]: r.score for r in jobs.set_phrases_by_decade(spark, folder).collect()}
    assert set(got) == {row[:5] for row in expected}
    assert all(got[row[:5]] == pytest.approx(row[5], rel=1e-6, abs=1e-3) for row in expected)


def test_backoff_model_adds_up_to_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.ngram: r for r in jobs.normalised_model_build(spark, folder).collect()}
    trigrams = {g: n for g, n in count((t, w) for _, t, w in positive(folder)).items() if len(g) == 3}
    words = {w for gram in trigrams for w in gram}
    pairs = {gram[:2] for gram in trigrams} | {gram[1:] for gram in trigrams}
    assert set(rows) == words | {" ".join(g) for g in pairs} | {" ".join(g) for g in trigrams}

    def chance(gram):
        if " ".join(gram) in rows or len(gram) == 1:
            return rows[" ".join(gram)].p
        context = rows.get(" ".join(gram[:-1]))
        return (context.backoff if context else 1.0) * chance(gram[1:])

    some = sorted(pairs)[::max(1, len(pairs) // 12)]
    for context in [(), *((w,) for w, _ in some), *some]:
        assert sum(chance((*context, word)) for word in words) == pytest.approx(1.0)


def test_backoff_chances_by_hand_and_their_file(spark, scratch):
    trigrams = [("a", "b", "c", 3), ("a", "b", "d", 1), ("x", "b", "c", 2)]
    model = backoff.backoff_model(spark.createDataFrame(trigrams, "w1 string, w2 string, w3 string, n3 long"))
    rows = {r.ngram: (r.p, r.backoff) for r in model.collect()}
    # Two words stand before `b c` and one before `b d`; half of the distinct pairs end in either.
    assert rows["c"] == (0.5, 1.0) and rows["a"] == (0.0, 1.0) and rows["b"] == (0.0, pytest.approx(0.75 * 2 / 3))
    assert rows["b c"] == (pytest.approx(1.25 / 3 + 0.5 * 0.5), 1.0)
    assert rows["a b"] == (0.0, pytest.approx(0.75 * 2 / 4))
    assert rows["a b c"] == (pytest.approx(2.25 / 4 + 0.375 * rows["b c"][0]), None)
    export.export_single_file(backoff.arpa_lines(model), f"{scratch}/arpa", F.col("value"), ["section", "ngram"])
    lines = [r.value for r in spark.read.text(f"{scratch}/arpa").collect()]
    assert lines[:6] == ["\\data\\", "ngram 1=5", "ngram 2=4", "ngram 3=3", "", "\\1-grams:"] and lines[-1] == "\\end\\"
    assert lines[6] == "-99.0000000\ta\t0.0000000" and lines[lines.index("\\3-grams:") + 1].count("\t") == 1


def current_model(rows):
    """The model of the lines that the highest delivery of each file holds."""
    last = {}
    for row in rows:
        last[row["shard"]] = max(last.get(row["shard"], row["delivery"]), row["delivery"])
    lines = {(r["shard"], r["offset"]): r["line"] for r in rows if r["delivery"] == last[r["shard"]]}
    counts = Counter()
    for line in lines.values():
        fields = (line or "").rstrip("\t").split("\t")
        if line is not None and len(fields) > 1 and whole(fields[1]) is not None:
            tokens = fields[0].rstrip(" ").split(" ")
            for n, token in enumerate(tokens, 1):
                if not re.fullmatch("[a-z]+", token):
                    break
                counts[tuple(tokens[:n])] += whole(fields[1])
    return counts


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_after_corrections(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    counts = current_model(read(folder, "delivered_lines"))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    got = {(r.w1, r.w2, r.w3): r for r in jobs.model_after_corrections(spark, folder).collect()}
    assert got and set(got) == {gram for gram in counts if len(gram) == 3}
    for gram, r in got.items():
        assert (r.c0, r.c1, r.n1, r.c2, r.n2, r.n3) == (
            total, counts[gram[1:2]], counts[gram[2:]], counts[gram[:2]], counts[gram[1:]], counts[gram]
        )
        if r.c1 and r.c2:
            assert r.p == pytest.approx(score(counts, total, gram[1], gram[2], r.n3, r.c2))


def test_merges_in_any_batches_give_the_same_counts(spark, scratch):
    # Made-up deliveries: a correction, a withdrawal, one taken back, and copies that arrive late.
    rows = [
        (1, "a", 0, "x y z\t5"), (1, "a", 8, "x y q\t1"), (1, "b", 0, "x y z\t2"), (2, "a", 0, "x y z\t0"), (3, "b", 0, None),
        (4, "c", 0, "p q r\t1"), (5, "c", 0, None), (6, "c", 0, "p q s\t7"), (6, "c", 8, "bad"), (1, "a", 0, "x y z\t5"), (6, "c", 0, "p q s\t7"),
    ]
    lines = spark.createDataFrame(rows, "delivery long, shard string, offset long, line string")
    kept = {("x", 0), ("x y", 0), ("x y z", 0), ("p", 7), ("p q", 7), ("p q s", 7)}
    for name, batches in {"one": [rows], "each": [[r] for r in rows[:4]] + [rows[4:], rows]}.items():
        store = DeliveredCounts(spark, f"{scratch}/{name}", LATIN_LOWER)
        for batch in batches:
            store.merge(spark.createDataFrame(batch, lines.schema))
        assert {(r.ngram, r.cnt) for r in store.counts().collect()} == kept
        assert [r.line for r in store.quarantine().collect()] == ["bad"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_respelled_requests(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    counts = count(by_year_weight(folder))
    known, found = {gram[0] for gram in counts if len(gram) == 1}, model(counts)

    def one_slip(a, b):
        if len(a) == len(b):
            differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
            swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
            return len(differ) == 1 or swapped
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    options = lambda word: {word} if word in known else {other for other in known if one_slip(word, other)}
    expected = []
    for request_id, (w1, w2, k) in asked(folder, "mistyped_requests", "w2").items():
        if w1 in known and w2 in known:
            continue
        seconds = options(w2)
        reached = [(-counts[c], c) for c in ((a, b) for a in options(w1) for b in seconds) if c in found]
        if reached:
            context = min(reached)[1]
            expected += [(request_id, rank, *context, w3, p) for rank, (_, w3, p) in enumerate(found[context][:k], 1)]
    same(jobs.respelled_request_answers(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fitted_weights(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    counts = count((t, w) for year, t, w in positive(folder) if year < 1980)
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    groups = defaultdict(list)
    for year, tokens, weight in positive(folder):
        if year >= 1980 and len(tokens) >= 3 and all(re.fullmatch("[א-ת]+", t) for t in tokens[:3]):
            a, b, c = tokens[:3]
            if counts[(c,)]:
                n3, c2, n2, c1 = counts[(a, b, c)], counts[(a, b)], counts[(b, c)], counts[(b,)]
                k2, k3 = ((math.log(n + 1) + 1) / (math.log(n + 1) + 2) for n in (n2, n3))
                parts = [n3 / c2 if c2 else 0, n2 / c1 if c1 else 0, counts[(c,)] / total]
                formula = k3 * parts[0] + (1 - k3) * k2 * parts[1] + (1 - k3) * (1 - k2) * parts[2]
                groups[len(str(c2)) if c2 else 0].append((weight, formula, *parts))
    found = {r.digits: r for r in jobs.fitted_interpolation_weights(spark, folder).collect()}
    assert found and set(found) == set(groups)
    for digits, rows in groups.items():
        weight, formula, *parts = np.array(rows, dtype=float).T
        parts, r = np.array(parts), found[digits]
        mean_loss = lambda chance: -(weight @ np.log(chance)) / weight.sum()
        fitted = np.array([r.t, r.b, r.u])
        assert fitted.min() >= 0 and fitted.sum() == pytest.approx(1) and r.total == weight.sum()
        assert r.loss == pytest.approx(mean_loss(fitted @ parts)) and r.formula_loss == pytest.approx(mean_loss(formula))
        # No weights can be better by more than the steepest slope says.
        gap = (parts / (fitted @ parts) @ weight / weight.sum()).max() - 1
        assert gap <= 1e-5 * r.loss
