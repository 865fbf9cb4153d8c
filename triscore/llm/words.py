"""Words and shingles of whole Arrow text columns as 64-bit hashes.

The functions work on the UTF-8 bytes of a batch at once. Bytes of non-ASCII
characters are 0x80 and above, so a class of characters that treats all
non-ASCII characters alike is a table over single bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A to Z become a to z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Words split at ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Words made of digits, letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_WORDS_AT_ONCE = 1 << 16


class Words(NamedTuple):
    """Words of a batch: hashes, byte spans in the batch, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; nulls are empty."""
    column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def find_words(raw: np.ndarray, text_offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The lower-cased words of each text; a word is a run of ``word_bytes`` within one text."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(text_offsets), np.int64))
    inside = word_bytes[raw]
    breaks = np.zeros(len(raw) + 1, dtype=bool)
    breaks[text_offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~breaks[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~breaks[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.zeros(len(starts), np.uint64)
    for lo in range(0, len(starts), _WORDS_AT_ONCE):
        hi = min(lo + _WORDS_AT_ONCE, len(starts))
        hashes[lo:hi] = _hash_spans(raw, inside, starts[lo:hi], ends[lo:hi])
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def _hash_spans(raw, inside, starts, ends):
    origin, stop = starts[0], ends[-1]
    longest = int((ends - starts).max())
    powers = np.full(longest, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    gaps = np.diff(np.append(starts, stop))
    place = np.arange(stop - origin) - np.repeat(starts - origin, gaps)
    values = (LOWER[raw[origin:stop]].astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, longest - 1)]
    values *= inside[origin:stop]
    return mix(np.add.reduceat(values, starts - origin))


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and where each text's runs begin.

    A text with fewer words gives its whole sequence as one run; one without
    words gives none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    places = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
    lengths = np.repeat(np.minimum(counts, size), runs)
    rolled = np.zeros(len(places), np.uint64)
    for step in range(size):
        held = step < lengths
        word = hashes[np.minimum(places + step, max(len(hashes) - 1, 0))]
        rolled = np.where(held, rolled * _SHINGLE_BASE + word, rolled)
    return mix(rolled + lengths.astype(np.uint64)), out_offsets


def batches_by_size(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Slices of a batch whose texts hold about ``limit`` bytes each, so work arrays stay small."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1, start + 1)
        yield batch.slice(start, stop - start)
        start = stop
