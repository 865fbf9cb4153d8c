"""Samples documents so that their words and word pairs resemble those of a target text.

Every word and every pair of neighbouring words falls into one of many buckets. A
bucket's gain says how much more often the target fills it than the documents do,
and a document weighs the mean gain of its features. Random noise is added to the
weights, and the documents that score highest are drawn, which samples them in
proportion to their importance.

Weights are summed on bits: a document's counts per bucket are held as one bit
plane for each power of two, and so are the signed gains. A plane of counts AND a
plane of gains, with the bits that remain counted, gives the share of that pair of
powers in the sum, so the sum is exact whatever the counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triscore.llm import words
from triscore.llm.shared import saved


@dataclass(frozen=True)
class TargetSettings:
    """Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn."""

    buckets: int = 10_000
    least_words: int = 20
    percent: int = 25
    seed: int = 7


ROWS_AT_ONCE = 128
TOGETHER = 64
SPACE = np.uint8(ord(" "))


def sample_like_target(docs: DataFrame, target: DataFrame, settings: TargetSettings = TargetSettings()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``docs`` and ``target`` need ``text``, ``docs`` also ``doc_id``; other columns
    are ignored. Null and empty texts have no features and weigh 0. ``rank`` counts
    the drawn documents from 1, ties going to the smaller ``doc_id``, and is null for
    the others. Rows without a ``doc_id`` share one noise value; repeated rows are
    drawn one by one. With no rows in ``target`` every gain is still defined.
    """
    gains = bucket_gains(bucket_counts(docs, settings.buckets), bucket_counts(target, settings.buckets))
    planes = gain_planes(gains)
    weighed = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _weights(batches, planes, settings),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long",
    )
    name = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "scores")
    return _drawn(scored, settings)


def _drawn(scored: DataFrame, settings: TargetSettings) -> DataFrame:
    """Ranks documents within each score; the better scores are counted beforehand, so nothing is sorted as a whole.

    Scores are whole numbers within a few ten thousand of 0, so there are few of them.
    """
    scored = scored.withColumn("eligible", F.col("n_words") >= settings.least_words)
    sizes = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = sizes.select(
        "score",
        F.lit(True).alias("eligible"),
        F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(everything) * settings.percent / 100).alias("places"),
    )
    within = Window.partitionBy("eligible", "score").orderBy("doc_id")
    place = F.col("before") + F.row_number().over(within)
    return scored.join(sizes, ["eligible", "score"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= F.col("places"), place).alias("rank")
    )


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. One small row per task and bucket is combined."""

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in words.batches_by_size(batch, "text"):
                totals += np.bincount(features(part["text"], buckets)[0], minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": pa.array(filled), "n": pa.array(totals[filled])})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = rows.toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents."""
    buckets = len(held)
    above = (wanted + 1.0) * (held.sum() + float(buckets))
    below = (held + 1.0) * (wanted.sum() + float(buckets))
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every word and every pair of neighbours, and the number of words of each text.

    A bucket is the CRC-32 of the lower-cased words, joined by one space, modulo ``buckets``.
    """
    raw, offsets = words.text_bytes(texts)
    found = words.find_words(raw, offsets, words.ALPHANUMERIC)
    raw, counts = words.LOWER[raw], np.diff(found.offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    singles = crc32_spans(raw, found.starts, found.ends, np.zeros(len(row), np.uint32))
    first = np.flatnonzero(row[:-1] == row[1:])
    spaced = crc32_step(singles[first], SPACE)
    pairs = crc32_spans(raw, found.starts[first + 1], found.ends[first + 1], spaced)
    return np.concatenate([singles, pairs]) % buckets, np.concatenate([row, row[first]]), counts


def _crc32_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


CRC32_TABLE = _crc32_table()


def crc32_step(sums: np.ndarray, byte) -> np.ndarray:
    """CRC-32 of texts that have the given ``sums`` and go on with one more ``byte`` each."""
    sums = ~sums
    return ~(CRC32_TABLE[(sums ^ byte) & np.uint32(0xFF)] ^ (sums >> np.uint32(8)))


def crc32_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``raw``, taken on from ``sums``.

    All spans advance by one byte at a time; what few have beyond ``TOGETHER`` bytes is added one by one.
    """
    sums, lengths = sums.copy(), ends - starts
    longest_first = np.argsort(-lengths, kind="stable")
    ordered = -lengths[longest_first]
    for step in range(min(TOGETHER, int(lengths.max(initial=0)))):
        going = longest_first[: np.searchsorted(ordered, -step, "left")]
        sums[going] = crc32_step(sums[going], raw[starts[going] + step])
    for span in np.flatnonzero(lengths > TOGETHER):
        sums[span] = crc32(raw[starts[span] + TOGETHER : ends[span]], int(sums[span]))
    return sums


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """The gains in two's complement, one row of bits for each power of two; the last row counts negatively."""
    width = int(np.abs(gains).max(initial=0)).bit_length() + 1
    return np.stack([_packed((gains >> power) & 1) for power in range(width)])


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits packed into 64-bit words along the last axis."""
    packed = np.packbits(bits.astype(bool), axis=-1)
    missing = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, missing)]).view(np.uint64)


def weighted_sums(counts: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """For every row of ``counts``, the sum of each bucket's count times its gain."""
    totals = np.zeros(len(counts), np.int64)
    for power in range(int(counts.max(initial=0)).bit_length()):
        held = _packed((counts >> power) & 1)
        for gain_power, plane in enumerate(planes):
            common = np.bitwise_count(held & plane).sum(axis=1, dtype=np.int64) << (power + gain_power)
            totals += -common if gain_power == len(planes) - 1 else common
    return totals


def _weights(batches, planes: np.ndarray, settings: TargetSettings):
    for batch in batches:
        for part in words.batches_by_size(batch, "text"):
            for start in range(0, part.num_rows, ROWS_AT_ONCE):
                rows = part.slice(start, ROWS_AT_ONCE)
                bucket, row, n_words = features(rows["text"], settings.buckets)
                cells = rows.num_rows * settings.buckets
                counts = np.bincount(row * settings.buckets + bucket, minlength=cells).reshape(rows.num_rows, -1)
                n_features = n_words + np.maximum(n_words - 1, 0)
                weight = weighted_sums(counts, planes) // np.maximum(n_features, 1)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n_words": pa.array(n_words),
                        "n_features": pa.array(n_features),
                        "weight": pa.array(weight),
                    }
                )
