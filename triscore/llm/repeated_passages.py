"""Passages that repeat across or within documents, by content-defined chunking.

A gear rolling hash is taken over the last words up to every word, and a chunk
begins at each word where it is smallest among its neighbours. Where chunks
begin so depends only on the words around, and text inserted before a passage
does not shift them. Two chunks in a row are known by the digest of their words;
digests seen more than once are merged into the longest repeated passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triscore.llm import words


@dataclass(frozen=True)
class ChunkSettings:
    """A chunk begins at a word whose hash is smallest among ``reach`` words on either side.

    Spans of whole chunks with at least ``least_words`` words are reported. A
    repeated passage loses up to about 20 words at its ragged ends, so all but
    very few passages of over 50 words are found.
    """

    window: int = 2
    reach: int = 3
    longest_chunk: int = 32
    least_words: int = 25


CHUNK = "doc_id long, start long, end long, first_word long, last_word long, ordinal long, digest long"


def repeated_passages(docs: DataFrame, settings: ChunkSettings = ChunkSettings()) -> DataFrame:
    """One row per repeated span: ``doc_id``, ``start``, ``end``, ``n_words``, ``first_doc_id``, ``is_copy``.

    ``start`` and ``end`` are UTF-8 byte offsets in the text. Of all places where a
    passage stands, the one in the smallest ``doc_id`` (there, the earliest) is the
    original, and the others are copies; ``first_doc_id`` names a document with the
    original. Null, empty and short texts have no spans. Rows without a ``doc_id``
    are left out. A row repeated in full counts as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    chunks = docs.mapInArrow(lambda batches: _chunks(batches, settings), CHUNK)
    place = F.struct("doc_id", "start")
    firsts = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = firsts.where("first <> last").select("digest", "first")
    repeated = chunks.join(firsts, "digest").withColumns(
        {"first_doc_id": F.col("first.doc_id"), "is_copy": F.col("first") != place}
    )
    # Neighbouring chunks of one text, all copies or all originals, form one span.
    order = Window.partitionBy("doc_id", "is_copy").orderBy("ordinal", "start", "end")
    gap = F.coalesce(F.col("ordinal") - F.lag("ordinal").over(order) > 1, F.lit(True))
    spans = repeated.withColumn("span", F.sum(gap.cast("int")).over(order)).groupBy("doc_id", "is_copy", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("last_word") - F.min("first_word")).alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"),
    )
    return spans.where(F.col("n_words") >= settings.least_words).select(
        "doc_id", "start", "end", "n_words", "first_doc_id", "is_copy"
    )


def cut_copies(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` without the bytes of the copied ``spans``; every row and every original stays."""
    copies = spans.where("is_copy").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    joined = docs.join(copies, "doc_id", "left").select(*docs.columns, "_cuts")
    return joined.mapInArrow(_cut, docs.schema)


def _cut(batches):
    for batch in batches:
        texts = batch["text"].to_pylist()
        for row, cuts in enumerate(batch["_cuts"].to_pylist()):
            if cuts and texts[row] is not None:
                raw, pieces, done = texts[row].encode(), [], 0
                for cut in cuts:
                    pieces.append(raw[done : max(done, cut["start"])])
                    done = max(done, cut["end"])
                texts[row] = b"".join([*pieces, raw[done:]]).decode()
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, batch["text"].type)).drop_columns(["_cuts"])


def gear_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """At every word, the gear hash of the ``window`` words up to it: each step shifts the hash so far
    and adds the random value of the next word, so older words fall out at the top."""
    shift = 64 // window
    rolled = hashes.copy()
    for back in range(1, window):
        rolled[back:] += hashes[:-back] << np.uint64(shift * back)
    return rolled


def _chunks(batches, settings: ChunkSettings):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 2 << 20):
            raw, offsets = words.text_bytes(part["text"])
            found = words.find_words(raw, offsets, words.SPACED)
            if not len(found.starts):
                continue
            text = np.repeat(np.arange(part.num_rows), np.diff(found.offsets))
            before = gear_hashes(found.hashes, settings.window)
            begins = np.ones(len(before), dtype=bool)
            for step in range(1, settings.reach + 1):
                begins[step:] &= before[step:] < before[:-step]
                begins[:-step] &= before[:-step] <= before[step:]
            begins[found.offsets[:-1][np.diff(found.offsets) > 0]] = True
            # Where all words are alike no hash is smallest; such stretches are cut at a fixed length.
            first = np.flatnonzero(begins)
            since = np.arange(len(begins)) - np.repeat(first, np.diff(np.append(first, len(begins))))
            first = np.flatnonzero(since % settings.longest_chunk == 0)
            stop = np.append(first[1:], len(begins))
            # Digests of two chunks in a row; the last chunk of a text has no partner.
            pairs = np.flatnonzero(text[first[:-1]] == text[first[1:]])
            one = np.add.reduceat(words.mix(found.hashes + _place_in_chunk(first, len(begins))), first)
            digest = words.mix(one[pairs] * np.uint64(0x9E3779B97F4A7C15) + one[pairs + 1])
            row = text[first[pairs]]
            last = stop[pairs + 1]
            columns = {
                "start": found.starts[first[pairs]] - offsets[row],
                "end": found.ends[last - 1] - offsets[row],
                "first_word": first[pairs] - found.offsets[row],
                "last_word": last - found.offsets[row],
                "ordinal": pairs - np.searchsorted(first, found.offsets[row]),
                "digest": digest.astype(np.int64),
            }
            ids = part["doc_id"].take(pa.array(row))
            yield pa.record_batch({"doc_id": ids, **{name: pa.array(values) for name, values in columns.items()}})


def _place_in_chunk(first: np.ndarray, size: int) -> np.ndarray:
    return (np.arange(size) - np.repeat(first, np.diff(np.append(first, size)))).astype(np.uint64)
