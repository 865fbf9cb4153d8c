"""Proofs of the dataset manifest, against a plain Python hash tree."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from triscore.llm import manifest, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def join(digests):
    return sha256("".join(digests).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proofs(leaves):
    """The root over ``leaves``, and for each leaf its siblings and a way to fold another digest in its place."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([join(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    ways = []
    for place in range(len(leaves)):
        way = []
        for level in levels[:-1]:
            run = level[place // 2 * 2 : place // 2 * 2 + 2]
            way.append((run, place % 2))
            place //= 2
        ways.append(way)
    return levels[-1][0], ways


def fold(digest, way):
    for run, place in way:
        digest = join([*run[:place], digest, *run[place + 1 :]])
    return digest


def expected(rows):
    leaf = lambda d, text, lang, source, n: join(map(framed, (d, source, lang, n, text)))
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [proofs([leaf(*r) for r in group]) for group in groups]
    root, upper = proofs([subroot for subroot, _ in trees])
    out = set()
    for group, (subroot, ways), above in zip(groups, trees, upper):
        for row, way in zip(group, ways):
            way = way + above
            received = list(row)
            if crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None:
                received[4] += 1
            siblings = join([*(digest for run, place in way for i, digest in enumerate(run) if i != place)])
            top = fold(leaf(*received), way)
            out.add((row[0], leaf(*row), subroot, root, siblings, top, top == root))
    return out


def test_proofs_of_a_table_equal_a_plain_tree(spark, scratch):
    rows = [(i, f"text é {i}", "en" if i % 3 else "de", "s", i) for i in range(700)]
    rows += [(1000, None, None, None, None), (1001, "", None, "", 0), (1002, "alone", "fr", None, None), (1003, "x" * 300_000, "é", "s", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(r) for r in queries.dataset_proofs(spark, scratch).collect()}
    assert found == expected(rows) and sum(not r[-1] for r in found) > 50


@pytest.mark.parametrize("count", [0, 1, 2, 257])
def test_rows_may_repeat_and_have_any_columns(spark, count):
    leaves = spark.range(count).select(
        F.lit(5).alias("at"), F.lit(None).cast("string").alias("tree"), F.lit("r").alias("row"), F.sha2(F.lit("x"), 256).alias("digest")
    )
    found = manifest.prove(leaves, "tree", "at", "digest")
    assert found.columns == ["at", "tree", "row", "digest", "subroot", "root", "steps"]
    rows = found.withColumn("top", manifest.folded(F.col("digest"), F.col("steps"))).collect()
    assert len(rows) == count and all(r.top == r.root and r.row == "r" and r["at"] == 5 for r in rows)
