"""Exact top-k inner products by Fagin's threshold algorithm.

Candidates are dealt into blocks and queries into groups; every group meets every
block once. A block keeps its vectors in one sorted list per dimension. A query
walks all lists at once from the end that favours it, scores the vectors it
meets in full, and stops when even a vector made of the best components not yet
reached could not beat its k-th score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SearchSettings:
    """``scale`` turns components into integers, ``floor(scale * x)``."""

    k: int = 5
    scale: int = 256
    block_vectors: int = 2048
    group_queries: int = 2048
    first_depth: int = 8


HIT = "query_id long, vec_id long, score long"


def top_inner_products(vectors: DataFrame, is_query, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The ``k`` best-scoring other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them. Ties go to the smaller ``vec_id``, and a query with fewer candidates gets
    them all. Vectors that are null or hold a null or non-finite component take no
    part. A shorter vector counts as ending in zeros. Of several rows with one
    ``vec_id`` the smallest vector counts. Integer components and scores must fit
    in 64 bits.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where("vec_id is not null and embedding is not null").where(~bad)
    sound = sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * settings.scale))
    sound = sound.select("vec_id", whole.alias("v"), is_query.alias("asks"))
    n, asking = sound.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-n // settings.block_vectors) or 1, -(-asking // settings.group_queries) or 1
    deal = lambda size, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(size))
    every = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")))
    candidates = sound.select("vec_id", "v", deal(blocks, 1).alias("block"), every(groups).alias("group"))
    queries = sound.where("asks").select("vec_id", "v", deal(groups, 2).alias("group"), every(blocks).alias("block"))
    hits = (
        queries.groupBy("group", "block")
        .cogroup(candidates.groupBy("group", "block"))
        .applyInArrow(lambda asked, held: _search(asked, held, settings), HIT)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for row, values in enumerate(column):
        out[row, : len(values)] = values.values.to_numpy()
    return out


def _search(asked: pa.Table, held: pa.Table, settings: SearchSettings) -> pa.Table:
    found = []
    if asked.num_rows and held.num_rows:
        width = max(max(map(len, asked["v"])), max(map(len, held["v"])))
        ids, vectors = held["vec_id"].to_numpy(), _matrix(held["v"], width)
        lists = np.argsort(vectors, axis=0, kind="stable")
        for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["v"], width)):
            best = threshold_search(query, vectors, lists, ids, query_id, settings)
            found += [(query_id, int(ids[row]), int(score)) for row, score in best]
    columns = list(zip(*found)) or [()] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def threshold_search(query, vectors, lists, ids, query_id, settings: SearchSettings) -> list[tuple[int, int]]:
    """Rows and scores of the ``k`` best vectors of one block.

    ``lists`` holds, for each dimension, the rows in ascending order of that component.
    """
    size, dimensions = len(vectors), np.flatnonzero(query)
    descending = query[dimensions] > 0
    seen = ids == query_id
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    done, depth = 0, settings.first_depth
    while done < size:
        depth = min(depth, size)
        steps = np.arange(done, depth)[:, None]
        places = np.where(descending, size - 1 - steps, steps)
        # A query of zeros scores every vector 0, and no list can rule any out.
        met = np.unique(lists[places, dimensions]) if len(dimensions) else np.arange(size)
        met = met[~seen[met]]
        seen[met] = True
        rows, scores = np.append(rows, met), np.append(scores, vectors[met] @ query)
        best = np.lexsort((ids[rows], -scores))[: settings.k]
        rows, scores = rows[best], scores[best]
        reached = vectors[lists[places[-1], dimensions], dimensions] if len(dimensions) else np.zeros(0, np.int64)
        bound = int(reached @ query[dimensions])
        # At an equal bound a smaller id could still tie.
        if len(rows) == settings.k and bound < scores[-1] or seen.all():
            break
        done, depth = depth, depth * 4
    return list(zip(rows.tolist(), scores.tolist()))
