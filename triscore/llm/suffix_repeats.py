"""Cuts out text that already stands in an earlier document, exact to the byte.

A suffix array over every byte would be many times larger than the texts, so only
sampled suffixes are sorted: of each stretch of ``length`` bytes, the one whose
leading bytes have the smallest hash. Equal stretches choose equal suffixes, so none
is missed. A suffix stands for all stretches that chose it, its ``reach``.

1. Splitters from a sample divide the suffixes, by their leading bytes, into ranges
   of about equal size. Each range is sorted in one task by multikey quicksort: first
   by the leading bytes, and only where these are equal by the whole reach. Equal
   suffixes then lie side by side, and those of later documents are repeats. A range
   never ends between suffixes with equal leading bytes, so none has its partner
   beyond a boundary.
2. Where only the leading bytes are equal, a repeat begins or ends nearby. The text
   around these suffixes is fetched and compared stretch by stretch in the same ranges.

Leading bytes that are too frequent for one range are replaced by those of whole
stretches, and of suffixes that are equal within one part of the input only the
first document's is compared with others.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.llm import words
from triscore.llm.shared import saved


@dataclass(frozen=True)
class SuffixSettings:
    """Repeats have at least ``length`` bytes. ``range_suffixes`` is about the number sorted in one task;
    ``sampled`` suffixes per range choose the splitters, which are sent to every task, so a corpus of many
    terabytes wants larger ranges."""

    length: int = 50
    lead: int = 20
    range_suffixes: int = 1 << 18
    sampled: int = 16
    part_bytes: int = 4 << 20


class Suffixes(NamedTuple):
    """Sampled suffixes of a part: ``row`` and byte ``start`` of the first stretch of each, how many
    stretches follow it (``width``), and hashes of the leading bytes and of the whole reach."""

    row: np.ndarray
    start: np.ndarray
    width: np.ndarray
    lead: np.ndarray
    reach: np.ndarray


RANGES = "range int, lead array<long>, reach array<int>, doc_id array<long>, text_key array<long>, start array<int>, width array<tinyint>"
# A mark is one number: where the first of some neighbouring stretches begins, times 65536, plus twice the number of
# stretches, plus 1 if they are known to be repeats.
MARKS = "doc_id long, text_key long, marks array<long>"
EDGES = "range int, doc_id long, text_key long, start int, text binary"
CODES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
SAMPLED_ONE_IN = 32


def cut_repeats(docs: DataFrame, settings: SuffixSettings = SuffixSettings()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``docs`` needs a whole-numbered ``doc_id`` and ``text``; other columns are ignored.
    A byte is removed if it lies in a stretch of ``length`` bytes that also stands in a
    document with a smaller ``doc_id``, however the two texts go on; ``kept`` has the
    other bytes, and ``n_spans`` counts the gaps. Null and empty texts have no bytes.
    Repeats within one ``doc_id`` stay, in one row or in several. Rows without a
    ``doc_id`` stay whole and make no other text a repeat.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    size = texts.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = 1 + 2 * size // ((settings.length - settings.lead + 2) * settings.range_suffixes)
    found = saved(_sorted_repeats(texts.where("doc_id is not null"), size, ranges, settings), "repeated-suffixes")
    # Both joins move the texts alike, so that Spark writes them to the shuffle once.
    edges = texts.join(_by_text(found), ["doc_id", "text_key"], "left").mapInArrow(
        lambda batches: _edges(batches, ranges, settings), EDGES
    )
    near = edges.groupBy("range").applyInArrow(lambda rows: _compare_edges(rows, settings), MARKS)
    known = found.withColumn("marks", F.filter("marks", lambda mark: mark % 2 == 1)).unionByName(near)
    return texts.join(_by_text(known), ["doc_id", "text_key"], "left").mapInArrow(
        lambda batches: _cut(batches, settings), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _by_text(marks: DataFrame) -> DataFrame:
    return marks.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("marks")).alias("marks"))


def _sorted_repeats(texts: DataFrame, size: int, ranges: int, settings: SuffixSettings) -> DataFrame:
    expected = max(1, 2 * size // (settings.length - settings.lead + 2))
    share = min(1.0, ranges * settings.sampled * SAMPLED_ONE_IN / expected)
    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20))
    leads = sample.mapInArrow(lambda batches: _sampled_leads(batches, settings), "lead long").toArrow()["lead"]
    leads = np.sort(leads.to_numpy().view(np.uint64))
    splitters = leads[len(leads) * np.arange(1, ranges) // ranges] if len(leads) else leads
    # Leading bytes that would fill a quarter of a range by themselves.
    values, counts = np.unique(leads, return_counts=True)
    frequent = values[counts * ranges * 4 > max(len(leads), settings.sampled * 4)]
    placed = texts.mapInArrow(lambda batches: _ranges(batches, splitters, frequent, settings), RANGES)
    return placed.groupBy("range").applyInArrow(_compare_suffixes, MARKS)


def run_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, put together from runs of 1, 2, 4 and more bytes."""
    if len(raw) < size:
        return np.zeros(0, np.uint64)
    power, have = CODES[raw], 1
    out, done = None, 0
    while True:
        factor = np.uint64(pow(BASE, have, 1 << 64))
        if size & have:
            count = len(raw) - done - have + 1
            out = power if out is None else out[:count] * factor + power[done : done + count]
            done += have
        if done == size:
            return words.mix(out)
        power = power[:-have] * factor + power[have:]
        have *= 2


def sample_suffixes(raw: np.ndarray, offsets: np.ndarray, settings: SuffixSettings) -> Suffixes:
    """The suffixes chosen by the stretches of ``length`` bytes within each text."""
    grams, stretches = run_hashes(raw, settings.lead), run_hashes(raw, settings.length)
    # Upper half: the hash to be smallest; lower half: the place, so that ties go to the first.
    low = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    choices, have = settings.length - settings.lead + 1, 1
    while have < choices and len(low):
        step = min(have, choices - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    chosen = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    start = np.flatnonzero(np.arange(len(chosen)) + settings.length <= offsets[row + 1])
    chosen, row = chosen[start], row[start]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(first)
    width = np.diff(np.append(first, len(start)))
    chosen, row, start = chosen[first], row[first], start[first]
    # The first and the last stretch overlap, so together with the place of the choice they tell all bytes.
    ends = stretches[start] * np.uint64(3) + stretches[start + width - 1]
    reach = words.mix(ends + (chosen - start).astype(np.uint64))
    return Suffixes(row, start - offsets[row], width, grams[chosen], reach)


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """The order of rows by several keys. Each key is looked at only where all keys before it are equal."""
    order = np.argsort(keys[0])
    run = np.concatenate([[0], np.cumsum(np.diff(keys[0][order].view(np.int64)) != 0)])[: len(order)]
    for key in keys[1:]:
        tied = np.zeros(len(order), dtype=bool)
        tied[1:] = run[1:] == run[:-1]
        tied[:-1] |= tied[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        inner = np.lexsort([key[order[tied]], run[tied]])
        order[tied] = order[tied][inner]
        changed = np.ones(len(order), dtype=bool)
        changed[1:] = run[1:] != run[:-1]
        values = key[order]
        changed[1:] |= values[1:] != values[:-1]
        run = np.cumsum(changed)
    return order


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    begins = np.ones(len(keys[0]), dtype=bool)
    begins[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def _spread(values: np.ndarray, begins: np.ndarray, count: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(begins, count)))


def _sampled_leads(batches, settings: SuffixSettings):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", settings.part_bytes):
            found = sample_suffixes(*words.text_bytes(part["text"]), settings)
            yield pa.record_batch({"lead": pa.array(found.lead[found.reach % np.uint64(SAMPLED_ONE_IN) == 0].view(np.int64))})


def _ranges(batches, splitters: np.ndarray, frequent: np.ndarray, settings: SuffixSettings):
    """The suffixes of each part of the input as one row of lists for each range."""
    for batch in batches:
        for part in words.batches_by_size(batch, "text", settings.part_bytes):
            raw, offsets = words.text_bytes(part["text"])
            row, start, width, lead, reach = sample_suffixes(raw, offsets, settings)
            if len(frequent):
                # Each stretch on its own: its hash stands for the leading bytes.
                crowded = np.isin(lead, frequent)
                rows, begins, widths = row[crowded], start[crowded], width[crowded]
                inside = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
                begins, rows = np.repeat(begins, widths) + inside, np.repeat(rows, widths)
                single = run_hashes(raw, settings.length)[offsets[rows] + begins]
                joined = lambda some, more: np.concatenate([some[~crowded], more])
                row, start, width = joined(row, rows), joined(start, begins), joined(width, np.ones_like(begins))
                lead, reach = joined(lead, single), joined(reach, single)
            doc, key = part["doc_id"].to_numpy()[row], part["text_key"].to_numpy()[row]
            order = multikey_order(lead, reach, doc)
            begins = _runs(lead[order], reach[order])
            known = np.zeros(len(order), dtype=bool)
            known[order] = doc[order] > _spread(doc[order][begins], begins, len(order))
            target = np.searchsorted(splitters, lead, "left")
            # Repeats that are known already need no comparison and are dealt evenly.
            target[known] = reach[known] % np.uint64(len(splitters) + 1)
            order = np.lexsort([start, row, target])
            begins = _runs(target[order])
            lists = {
                "lead": lead.view(np.int64),
                "reach": reach.astype(np.uint32).view(np.int32),
                "doc_id": doc,
                "text_key": key,
                "start": start.astype(np.int32),
                "width": np.where(known, -width, width).astype(np.int8),
            }
            bounds = pa.array(np.append(begins, len(order)), pa.int32())
            yield pa.record_batch(
                {
                    "range": pa.array(target[order][begins], pa.int32()),
                    **{name: pa.ListArray.from_arrays(bounds, pa.array(values[order])) for name, values in lists.items()},
                }
            )


def _compare_suffixes(rows: pa.Table) -> pa.Table:
    """Marks the suffixes that repeat an earlier document, and those to be looked at closely."""
    column = lambda name: rows[name].combine_chunks().flatten().to_numpy()
    lead, reach, doc, key, start, width = map(column, ("lead", "reach", "doc_id", "text_key", "start", "width"))
    known = width < 0
    order = np.flatnonzero(~known)
    order = order[multikey_order(lead[order], reach[order], doc[order])]
    count = len(order)
    if count:
        begins, equal = _runs(lead[order]), _runs(lead[order], reach[order])
        known[order] = doc[order] > _spread(doc[order][equal], equal, count)
        several = (np.minimum.reduceat(doc[order], begins) < np.maximum.reduceat(doc[order], begins)) & (
            np.diff(np.append(np.searchsorted(equal, begins), len(equal))) > 1
        )
        order = order[_spread(several, begins, count)]
    chosen = np.union1d(np.flatnonzero(known), order)
    return _marks(doc[chosen], key[chosen], start[chosen], np.abs(width[chosen]), known[chosen])


def _marks(doc: np.ndarray, key: np.ndarray, start: np.ndarray, stretches: np.ndarray, known: np.ndarray) -> pa.Table:
    """One row per document with its marks."""
    marks = start.astype(np.int64) << 16 | stretches.astype(np.int64) << 1 | known
    order = np.lexsort([marks, key, doc])
    begins = _runs(doc[order], key[order])
    bounds = pa.array(np.append(begins, len(order)), pa.int32())
    return pa.table(
        {
            "doc_id": pa.array(doc[order][begins]),
            "text_key": pa.array(key[order][begins]),
            "marks": pa.ListArray.from_arrays(bounds, pa.array(marks[order])),
        }
    )


def _marked_text(part: pa.RecordBatch, settings: SuffixSettings):
    """The bytes and offsets of the texts, and the row, start, stop and ``known`` of every mark."""
    raw, offsets = words.text_bytes(part["text"])
    counts = pc.list_value_length(part["marks"]).fill_null(0).to_numpy(zero_copy_only=False)
    marks = part["marks"].flatten().to_numpy()
    start, stretches = marks >> 16, (marks & 0xFFFF) >> 1
    row = np.repeat(np.arange(part.num_rows), counts)
    return raw, offsets, row, start, start + stretches - 1 + settings.length, marks % 2 == 1


def _edges(batches, ranges: int, settings: SuffixSettings):
    """The text around each suffix that is to be looked at closely."""
    for batch in batches:
        for part in words.batches_by_size(batch, "text", settings.part_bytes):
            raw, offsets, row, start, stop, known = _marked_text(part, settings)
            row, start, stop = row[~known], start[~known], stop[~known]
            bounds = np.concatenate([[0], np.cumsum(stop - start)])
            place = np.arange(bounds[-1]) + np.repeat(offsets[row] + start - bounds[:-1], stop - start)
            held = raw[place]
            # All stretches of such a text chose one suffix, so there is one lead for each.
            lead = sample_suffixes(held, bounds, settings).lead
            text = pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(held.tobytes())]
            )
            yield pa.record_batch(
                {
                    "range": pa.array(lead % np.uint64(ranges), pa.int32()),
                    "doc_id": part["doc_id"].take(pa.array(row)),
                    "text_key": part["text_key"].take(pa.array(row)),
                    "start": pa.array(start, pa.int32()),
                    "text": text,
                }
            )


def _compare_edges(rows: pa.Table, settings: SuffixSettings) -> pa.Table:
    """Marks the stretches that an earlier document has too."""
    doc, key, start = (rows[name].to_numpy() for name in ("doc_id", "text_key", "start"))
    raw, offsets = words.text_bytes(rows["text"].combine_chunks())
    hashes = run_hashes(raw, settings.length)
    row = np.repeat(np.arange(len(doc)), np.diff(offsets))[: len(hashes)]
    place = np.flatnonzero(np.arange(len(hashes)) + settings.length <= offsets[row + 1])
    row, hashes = row[place], hashes[place]
    order = multikey_order(hashes, doc[row])
    begins = _runs(hashes[order])
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = doc[row[order]] > _spread(doc[row[order]][begins], begins, len(order))
    place, row = place[repeated], row[repeated]
    first = np.ones(len(place), dtype=bool)
    first[1:] = (np.diff(place) > 1) | (np.diff(row) > 0)
    first = np.flatnonzero(first)
    last = place[np.append(first[1:], len(place)) - 1] if len(place) else place
    place, row = place[first], row[first]
    begin = start[row] + place - offsets[row]
    return _marks(doc[row], key[row], begin, last - place + 1, np.ones(len(row), dtype=bool))


def _cut(batches, settings: SuffixSettings):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", settings.part_bytes):
            raw, offsets, row, start, stop, _ = _marked_text(part, settings)
            change = np.bincount(offsets[row] + start, minlength=len(raw) + 1)
            change -= np.bincount(offsets[row] + stop, minlength=len(raw) + 1)
            removed = np.cumsum(change)[:-1] > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = offsets[:-1][np.diff(offsets) > 0]
            begins[inner] = removed[inner]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            kept = np.concatenate([[0], np.cumsum(~removed)])[offsets]
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_bytes": pa.array(np.diff(offsets)),
                    "n_removed": pa.array(count(removed)),
                    "n_spans": pa.array(count(begins)),
                    "kept": pa.Array.from_buffers(
                        pa.binary(),
                        part.num_rows,
                        [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(raw[~removed].tobytes())],
                    ),
                }
            )
