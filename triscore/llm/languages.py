"""Language identification with unigram piece models summed over all segmentations.

The pieces come from a public byte-level vocabulary. Each language has a
probability for every piece, and a word's probability is the sum, over all ways to
cut it into pieces, of the product of their probabilities. A forward pass over the
word gives that sum; it runs over all distinct words of a batch at once.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.llm import words

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20


@dataclass(frozen=True)
class LanguageSettings:
    """``sample_rows`` bounds, for each language, the expected number of texts learned from.
    Longer words are scored in stretches of ``longest_word`` bytes."""

    sample_rows: int = 1500
    longest_piece: int = 12
    longest_word: int = 24
    smoothing: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """``slots`` leads from a hash to a piece; ``chances`` has a row per piece, a column per language."""

    languages: list[str]
    hashes: np.ndarray
    slots: np.ndarray
    chances: np.ndarray
    settings: LanguageSettings


def read_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of a rank file, by default the multilingual one in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def train_languages(
    docs: DataFrame, pieces: list[bytes], settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Learns from ``docs`` (``text``, ``lang``) the share of every piece among all piece occurrences.

    Rows with a null text or language are not learned from. Without any row the
    model knows no language.
    """
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).toArrow()
    languages = sorted(sizes["lang"].to_pylist())
    rates = {lang: settings.sample_rows / n for lang, n in zip(sizes["lang"].to_pylist(), sizes["n"].to_pylist())}
    pieces = sorted({piece.lower() for piece in pieces if len(piece) <= settings.longest_piece})
    hashes = _piece_hashes(pieces)
    slots = np.full(1 << _TABLE_BITS, -1, np.int32)
    order = np.argsort(hashes)
    hashes = hashes[order]
    # A slot holds the first of the sorted pieces that share its leading bits.
    leading = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    slots[leading[::-1]] = np.arange(len(hashes), dtype=np.int32)[::-1]
    empty = LanguageModel(languages, hashes, slots, np.ones((len(hashes), 1)), settings)
    if not languages:
        return empty
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate * (1 << 30))
    counts = sample.mapInArrow(lambda batches: _count(batches, empty), "lang string, piece long, n long")
    counts = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    totals = np.full((len(hashes), len(languages)), settings.smoothing)
    columns = np.searchsorted(np.array(languages), np.array(counts["lang"].to_pylist(), dtype=str))
    totals[counts["piece"].to_numpy(), columns] += counts["n"].to_numpy()
    return LanguageModel(languages, hashes, slots, totals / totals.sum(axis=0), settings)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``, the language's probability.

    The language is ``und``, with score 0, if the text is null or has no letter.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select("doc_id", "text", has_letter.alias("has_letter"))
    return texts.mapInArrow(lambda batches: _predict(batches, model), "doc_id long, lang_pred string, score double")


def _piece_hashes(pieces: list[bytes]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for row, piece in enumerate(pieces):
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        out[row] = value
    return words.mix(out)


def _distinct_words(part: pa.RecordBatch, longest: int):
    """Distinct lower-cased words, each behind a space, as rows of bytes; their lengths; the row of
    every word of the batch; and where each text's words begin."""
    raw, offsets = words.text_bytes(part["text"])
    found = words.find_words(raw, offsets, words.SPACED)
    lengths = found.ends - found.starts
    cuts = -(-lengths // longest)
    place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.repeat(found.starts, cuts) + place * longest
    keys = np.repeat(found.hashes, cuts) + place.astype(np.uint64)
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    sizes = np.minimum(np.repeat(found.ends, cuts)[first] - starts[first], longest)
    at = np.minimum(starts[first][:, None] + np.arange(longest), max(len(raw) - 1, 0))
    letters = np.full((len(first), longest + 1), ord(" "), np.uint8)
    letters[:, 1:] = words.LOWER[raw[at]] if len(first) else 0
    return letters, sizes + 1, inverse, np.append(0, np.cumsum(cuts))[found.offsets]


def _pieces_ending(letters: np.ndarray, lengths: np.ndarray, model: LanguageModel):
    """For every end and piece length, the rows of ``letters`` with a piece there, and the pieces."""
    width = letters.shape[1]
    prefixes = np.zeros((width + 1, len(letters)), np.uint64)
    for place in range(width):
        prefixes[place + 1] = prefixes[place] * _BASE + letters[:, place] + np.uint64(1)
    powers = np.cumprod(np.append(np.uint64(1), np.full(width, _BASE)), dtype=np.uint64)
    for end in range(1, width + 1):
        alive = np.flatnonzero(lengths >= end)
        for size in range(1, min(end, model.settings.longest_piece) + 1):
            value = words.mix(prefixes[end, alive] - prefixes[end - size, alive] * powers[size])
            piece = model.slots[(value >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
            rows = np.flatnonzero(piece >= 0)
            piece, value = piece[rows], value[rows]
            # Pieces that share a slot stand next to each other.
            while (behind := (model.hashes[piece] < value) & (piece < len(model.hashes) - 1)).any():
                piece += behind
            true = model.hashes[piece] == value
            yield end, size, alive[rows[true]], piece[true]


def _count(batches, model: LanguageModel):
    for batch in batches:
        for part in words.batches_by_size(batch, "text"):
            letters, lengths, inverse, offsets = _distinct_words(part, model.settings.longest_word)
            text_languages = part["lang"].to_numpy(zero_copy_only=False)
            for lang in set(text_languages):
                mine = np.repeat(text_languages == lang, np.diff(offsets))
                times = np.bincount(inverse[mine], minlength=len(letters))
                counts = np.zeros(len(model.hashes), np.int64)
                for _, _, rows, pieces in _pieces_ending(letters, lengths, model):
                    counts += np.bincount(pieces, times[rows], len(counts)).astype(np.int64)
                used = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(used), pa.string()), "piece": pa.array(used), "n": pa.array(counts[used])}
                )


def word_chances(letters: np.ndarray, lengths: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log probability of every word in every language, summed over all its segmentations."""
    reached = np.zeros((letters.shape[1] + 1, len(letters), model.chances.shape[1]))
    reached[0] = 1
    for end, size, rows, pieces in _pieces_ending(letters, lengths, model):
        reached[end, rows] += reached[end - size, rows] * model.chances[pieces]
    return np.log(np.maximum(reached[lengths, np.arange(len(letters))], 1e-300))


def _predict(batches, model: LanguageModel):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 2 << 20):
            letters, lengths, inverse, offsets = _distinct_words(part, model.settings.longest_word)
            logs = word_chances(letters, lengths, model)
            sums = np.zeros((part.num_rows, logs.shape[1]))
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                sums[filled] = np.add.reduceat(logs[inverse], offsets[filled])
            best = sums.argmax(axis=1)
            scores = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            known = part["has_letter"].to_numpy(zero_copy_only=False) & bool(model.languages)
            names = [model.languages[place] if sure else "und" for place, sure in zip(best, known)]
            yield pa.record_batch(
                {"doc_id": part["doc_id"], "lang_pred": pa.array(names), "score": pa.array(np.where(known, scores, 0.0))}
            )
