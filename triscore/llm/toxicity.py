"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its hashed character n-grams (taken over UTF-8 bytes, lower
case). Each n-gram is scaled by how much more often it occurs in toxic than in
clean training texts, on a log scale, and a logistic regression over the scaled
features gives the score. Training reads a bounded sample of the labelled rows;
scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.llm import words


@dataclass(frozen=True)
class ToxicitySettings:
    """``sample_rows`` bounds the training rows taken per label. An n-gram seen in fewer than
    ``least_texts`` training texts, or about as often in both labels (a log-count ratio
    under ``least_ratio``), has no weight."""

    sizes: tuple[int, ...] = (4, 5)
    feature_bits: int = 18
    sample_rows: int = 1500
    least_texts: int = 4
    least_ratio: float = 0.7
    ridge: float = 1e-3
    steps: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """``ratios`` scale the features; ``weights`` apply to the scaled features of length one."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    settings: ToxicitySettings


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Learns from ``docs`` (``doc_id``, ``text``) whose ``labels`` row has ``toxic`` 0 or 1.

    At most ``sample_rows`` labelled ids of either label are used, chosen by a hash
    of the id. Rows with a null id, label or text are not learned from. Without
    rows of both labels the model scores every text 0.
    """
    chosen = None
    for toxic in (0, 1):
        part = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
        part = part.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The sample's size is bounded, so it can be sent to every task.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("text", "toxic").toArrow()
    raw, offsets = words.text_bytes(rows["text"].combine_chunks())
    marked = rows["toxic"].to_numpy() == 1
    size = 1 << settings.feature_bits
    if marked.all() or not marked.any():
        return ToxicityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), -40.0, settings)
    sets = [np.unique(_features(raw[lo:hi], settings)) for lo, hi in zip(offsets[:-1], offsets[1:])]
    in_toxic, in_clean = np.zeros(size), np.zeros(size)
    for held, toxic in zip(sets, marked):
        (in_toxic if toxic else in_clean)[held] += 1
    ratios = np.log((in_toxic + 1) / (marked.sum() + 2)) - np.log((in_clean + 1) / ((~marked).sum() + 2))
    ratios[(in_toxic + in_clean < settings.least_texts) | (np.abs(ratios) < settings.least_ratio)] = 0
    # Only n-grams that tell the labels apart are kept for the fit.
    sets = [held[ratios[held] != 0] for held in sets]
    counts, flat = np.array([len(held) for held in sets]), np.concatenate(sets)
    weights, bias = _fit(flat, counts, ratios[flat], marked, size, settings)
    return ToxicityModel(ratios.astype(np.float32), (ratios * weights).astype(np.float32), bias, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Adds ``column``, from 0 to 1, to every row of ``docs``, read from its whole ``text``.

    Null and empty texts, and texts without a known n-gram, get the score of no
    evidence. A column of that name is replaced; all others stay as they are.
    """
    kept = [name for name in docs.columns if name != column]
    schema = docs.select(*kept).withColumn(column, F.lit(0.0)).schema
    return docs.select(*kept).mapInArrow(lambda batches: _score(batches, model, column), schema)


def _features(raw: np.ndarray, settings: ToxicitySettings) -> np.ndarray:
    """Feature numbers of all n-grams in the bytes of a text."""
    letters = words.LOWER[raw].astype(np.uint32)
    found = []
    rolled = np.zeros(len(letters), np.uint32)
    for size in range(1, max(settings.sizes) + 1):
        if size > len(letters):
            break
        rolled = rolled[: len(letters) - size + 1] * np.uint32(0x01000193) + letters[size - 1 :] + np.uint32(1)
        if size in settings.sizes:
            spread = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append(spread >> np.uint32(32 - settings.feature_bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _fit(flat, counts, scaled, marked, size, settings):
    """Logistic regression by accelerated gradient steps; both labels weigh the same."""
    rows = np.repeat(np.arange(len(counts)), counts)
    lengths = np.sqrt(np.bincount(rows, scaled**2, len(counts)))
    values = scaled / np.maximum(lengths, 1e-9)[rows]
    share = np.where(marked, 0.5 / marked.sum(), 0.5 / (~marked).sum())
    weights, ahead = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(settings.steps):
        guess = 1 / (1 + np.exp(-(np.bincount(rows, ahead[flat] * values, len(counts)) + ahead[-1])))
        error = (guess - marked) * share
        slope = np.append(np.bincount(flat, error[rows] * values, size), error.sum())
        slope[:-1] += settings.ridge * ahead[:-1]
        before, weights = weights, ahead - 2.0 * slope
        ahead = weights + step / (step + 3) * (weights - before)
    return weights[:-1], float(weights[-1])


def _score(batches, model: ToxicityModel, column: str):
    seen = np.zeros(len(model.ratios), np.float32)
    squares = model.ratios**2
    for batch in batches:
        raw, offsets = words.text_bytes(batch["text"])
        scores = np.empty(batch.num_rows)
        for row, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:])):
            held = _features(raw[lo:hi], model.settings)
            seen[held] = 1
            length = np.sqrt(seen @ squares)
            evidence = (seen @ model.weights) / length if length > 0 else 0.0
            seen[held] = 0
            scores[row] = 1 / (1 + np.exp(-(evidence + model.bias)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])
