"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of the whole corpus and one of
texts known to be good, give every document the log of its importance weight. Adding
Gumbel noise and keeping the largest values samples documents without replacement
in proportion to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.llm import words
from triscore.llm.shared import saved


@dataclass(frozen=True)
class ResamplingSettings:
    """``keep`` is the share of documents to select; ``target_rows`` bounds the good texts learned from."""

    buckets: int = 1 << 14
    target_rows: int = 20_000
    keep: float = 0.85
    smoothing: float = 1.0
    bins: int = 4096


def resample(docs: DataFrame, good: DataFrame, settings: ResamplingSettings = ResamplingSettings()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``log_weight``, ``sample_key`` and ``selected``.

    ``good`` lists the ``doc_id`` of good texts. ``log_weight`` is the log ratio of
    the two models over the whole text, 0 for a null or empty one. The rows with the
    largest ``sample_key``, the log weight plus Gumbel noise drawn from the
    ``doc_id``, are selected; rows tied at the cut are all selected.
    """
    docs = docs.select("doc_id", "text")
    chosen = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.target_rows)
    marked = docs.join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")
    counts = marked.mapInArrow(lambda batches: _count(batches, settings), "bucket long, raw long, target long")
    counts = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    totals = np.zeros((2, settings.buckets))
    totals[:, counts["bucket"].to_numpy()] = counts["raw"].to_numpy(), counts["target"].to_numpy()
    totals += settings.smoothing
    raw, target = np.log(totals / totals.sum(axis=1, keepdims=True))
    ratios = target - raw
    noise = -F.log(-F.log((F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 52)) + 0.5) / (1 << 52)))
    weighed = docs.mapInArrow(lambda batches: _weigh(batches, ratios, settings), "doc_id long, log_weight double")
    weighed = saved(weighed.withColumn("sample_key", F.col("log_weight") + noise), "importance-weights")
    wanted = int(weighed.count() * settings.keep)
    cut = kth_largest(weighed, "sample_key", wanted, settings.bins) if wanted else float("inf")
    return weighed.withColumn("selected", F.col("sample_key") >= cut)


def kth_largest(df: DataFrame, column: str, k: int, bins: int) -> float:
    """The exact ``k``-th largest value of a column of finite doubles, 1 being the largest.

    Counts values in bins and looks closer at the bin that holds the wanted one;
    only bin counts reach the driver.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        part = df.where(F.col(column).between(low, high))
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        found = part.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda row: -row.bin):
            if k <= row.n:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            # Neighbouring doubles cannot be split further.
            top = part.where(F.col(column) == high).count()
            return high if k <= top else low
        low, high = row.low, row.high
    return low


def _buckets(part: pa.RecordBatch, settings: ResamplingSettings) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the single words and word pairs of each text, and the row each belongs to."""
    found = words.find_words(*words.text_bytes(part["text"]), words.SPACED)
    pairs, offsets = words.shingles(found.hashes, found.offsets, 2)
    rows = np.append(*(np.repeat(np.arange(part.num_rows), np.diff(o)) for o in (found.offsets, offsets)))
    return (np.append(found.hashes, pairs) % np.uint64(settings.buckets)).astype(np.int64), rows


def _count(batches, settings: ResamplingSettings):
    raw, target = np.zeros(settings.buckets, np.int64), np.zeros(settings.buckets, np.int64)
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 2 << 20):
            buckets, rows = _buckets(part, settings)
            raw += np.bincount(buckets, minlength=settings.buckets)
            good = part["good"].is_valid().to_numpy(zero_copy_only=False)
            target += np.bincount(buckets[good[rows]], minlength=settings.buckets)
    used = np.flatnonzero(raw)
    yield pa.record_batch({"bucket": pa.array(used), "raw": pa.array(raw[used]), "target": pa.array(target[used])})


def _weigh(batches, ratios: np.ndarray, settings: ResamplingSettings):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 2 << 20):
            buckets, rows = _buckets(part, settings)
            weights = np.bincount(rows, ratios[buckets], part.num_rows)
            yield pa.record_batch({"doc_id": part["doc_id"], "log_weight": pa.array(weights, pa.float64())})
