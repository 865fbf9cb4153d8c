"""Removal of repeats, against a plain search of every stretch of bytes."""

import random
from hashlib import sha256

import numpy as np
import pytest

from triscore.llm import queries
from triscore.llm.suffix_repeats import SuffixSettings, cut_repeats, multikey_order


def expected(docs, length=50):
    first = {}
    for doc_id, text in docs:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1 if doc_id is not None else 0):
            held = raw[i : i + length]
            first[held] = min(first.get(held, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        raw = (text or "").encode()
        gone = bytearray(len(raw) + 1)
        for i in range(len(raw) - length + 1 if doc_id is not None else 0):
            if first[raw[i : i + length]] < doc_id:
                gone[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, cut in zip(raw, gone) if not cut)
        spans = sum(cut and not before for before, cut in zip(b"\0" + gone, gone))
        out.append((doc_id, len(raw), sum(gone), spans, kept))
    return sorted(map(repr, out))


def texts():
    picked = random.Random(8)
    line = lambda seed, size: "".join(random.Random(seed).choices("abcdé ", k=size))
    docs = []
    for i in range(150):
        parts = [line(picked.randrange(25), picked.choice([20, 49, 50, 51, 70, 140])) for _ in range(picked.randrange(7))]
        docs.append((i, line(1000 + i, picked.randrange(60)).join(parts)))
    docs += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 50), (204, "x" * 3000), (205, "xy" * 500), (206, "xy" * 30)]
    docs += [(207, docs[5][1]), (208, docs[5][1] + "!"), (209, line(1, 140)[:55]), (210, "é" * 300_000)]
    return docs


@pytest.mark.parametrize("size", [1 << 20, 300])
def test_repeats_equal_a_plain_search(spark, size):
    docs = texts()
    docs += [(None, docs[3][1]), (7, docs[9][1]), (7, docs[9][1]), (7, docs[11][1])]
    random.Random(1).shuffle(docs)
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, text_key string").repartition(5)
    found = cut_repeats(table, SuffixSettings(range_suffixes=size, part_bytes=2000))
    assert sorted(repr((*tuple(r)[:4], bytes(r.kept))) for r in found.collect()) == expected(docs)


def test_query_names_what_is_kept(spark, scratch):
    rows = [(1, "a" * 60 + "b"), (2, "a" * 60 + "c"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in queries.texts_without_repeats(spark, scratch).collect()} == {
        (1, 61, 0, 0, digest("a" * 60 + "b")), (2, 61, 60, 1, digest("c")), (3, 0, 0, 0, digest(""))
    }
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_order_by_several_keys():
    keys = [np.random.default_rng(i).integers(0, 4, 500) for i in range(3)]
    rows = list(zip(*(key[multikey_order(*keys)] for key in keys)))
    assert rows == sorted(rows) and not len(multikey_order(keys[0][:0], keys[1][:0]))
