"""Sampling towards a target text, against plain Python sums."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from triscore.llm import queries
from triscore.llm.target_sampling import gain_planes, sample_like_target, weighted_sums


def buckets(text):
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(split), Counter(crc32(f.encode()) % 10_000 for f in split + [" ".join(p) for p in zip(split, split[1:])])


def expected(docs, target):
    held = {doc_id: buckets(text) for doc_id, text in docs}
    have, want = Counter(), Counter()
    for _, counts in held.values():
        have.update(counts)
    for text in target:
        want.update(buckets(text)[1])
    s, t = have.total(), want.total()
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000))))
    out = {}
    for doc_id, (n_words, counts) in held.items():
        weight = sum(gain(b) * n for b, n in counts.items()) // max(1, counts.total())
        noise = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        out[doc_id] = [doc_id, counts.total(), weight, score, None, n_words]
    fit = sorted((r for r in out.values() if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: 25 * len(fit) // 100], 1):
        row[4] = rank
    return {tuple(row[:5]) for row in out.values()}


def test_sample_equals_plain_sums(spark, scratch):
    picked = random.Random(4)
    docs = [(i, " ".join(f"Wörd{picked.randrange(60)}," for _ in range(picked.randrange(50)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "!?"), (903, "one"), (904, "long" * 50_000 + " word" * 40_000)]
    target = [" ".join(f"wörd{i}" for i in range(10)) for _ in range(5)] + [None]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    assert {tuple(r) for r in queries.benchmark_like_sample(spark, scratch).collect()} == expected(docs, target)


def test_odd_tables_are_sampled(spark):
    kind = "doc_id long, text string, score string, weight string"
    rows = [(None, "a b " * 20, "x", "y"), (None, "a b " * 20, "x", "y"), (1, "a b " * 20, None, None), (1, None, None, None)]
    docs = spark.createDataFrame(rows, kind)
    found = sample_like_target(docs, docs.limit(0)).collect()
    assert len(found) == 4 and len({r.weight for r in found if r.n_features}) == 1
    assert sample_like_target(docs.limit(0), docs).count() == 0


def test_sums_on_bit_planes_are_exact():
    numbers = np.random.default_rng(1)
    counts, gains = numbers.integers(0, 3000, (5, 10_000)), numbers.integers(-12_000, 9_000, 10_000)
    assert (weighted_sums(counts, gain_planes(gains)) == counts @ gains).all()
