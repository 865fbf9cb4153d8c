"""Benchmark passages in training documents, found by latent semantic retrieval.

The benchmark's passages, weighted by TF-IDF with document frequencies of the
whole corpus, span a latent space found by a randomised singular value
decomposition. Every window of every document is projected into that space and
compared with every passage by cosine. Of the likely pairs, those whose window
lacks too many of the passage's words are left out, and the others are read word
by word: a document holds a passage if the longest common subsequence covers
enough of the passage and enough of its closing part, where the answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.llm import words


@dataclass(frozen=True)
class LeakSettings:
    """A window is two ``half_window`` stretches of words. ``subsequence`` and ``answer`` are the
    least shares of the passage and of its closing ``answer_part`` that a document must hold.
    ``table_bytes`` bounds the table of the words of the windows compared at once."""

    half_window: int = 32
    dimensions: int = 128
    power_rounds: int = 2
    cosine: float = 0.2
    subsequence: float = 0.7
    answer: float = 0.5
    answer_part: float = 0.25
    passages_at_once: int = 5000
    table_bytes: int = 32 << 20


@dataclass(frozen=True)
class LatentIndex:
    """``terms`` are sorted word hashes; ``term_vectors`` their weighted latent directions."""

    ids: list
    passages: list[np.ndarray]
    terms: np.ndarray
    term_vectors: np.ndarray
    passage_vectors: np.ndarray
    settings: LeakSettings


LEAK = "doc_id long, item_id long, cosine double, subsequence double, answer double, first_word long"


def find_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """One row per document and benchmark passage that it holds.

    Columns: ``doc_id``, ``item_id``, the best window's ``cosine``, the shares
    ``subsequence`` and ``answer``, and ``first_word``, where that window begins.
    Null and empty texts and passages match nothing. A benchmark of any size is
    handled in groups of about ``passages_at_once``.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], LEAK)
    for index in latent_indexes(docs, benchmark, settings):
        found = found.unionByName(docs.mapInArrow(lambda batches, index=index: _leaks(batches, index), LEAK))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, unchanged."""
    for index in latent_indexes(docs, benchmark, settings):
        docs = docs.mapInArrow(lambda batches, index=index: _clean_rows(batches, index), docs.schema)
    return docs


def latent_indexes(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings) -> Iterator[LatentIndex]:
    """One index for each group of passages, small enough to be sent to every task."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    groups = -(-items.count() // settings.passages_at_once)
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow().combine_chunks()
        batches = part.to_batches()
        if not batches:
            continue
        found = _words(batches[0])
        filled = [row for row in range(part.num_rows) if found.offsets[row] < found.offsets[row + 1]]
        if filled:
            passages = [found.hashes[found.offsets[row] : found.offsets[row + 1]] for row in filled]
            yield _build([part["item_id"][row].as_py() for row in filled], passages, docs, settings)


def _words(batch: pa.RecordBatch) -> words.Words:
    return words.find_words(*words.text_bytes(batch["text"]), words.ALPHANUMERIC)


def _places(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in ``terms``, or -1. A table over 20 bits of the hash rules most others out."""
    short = lambda values: (values >> np.uint64(44)).astype(np.int64)
    possible = np.zeros(1 << 20, dtype=bool)
    possible[short(terms)] = True
    places = np.full(len(hashes), -1)
    likely = np.flatnonzero(possible[short(hashes)])
    at = np.minimum(np.searchsorted(terms, hashes[likely]), len(terms) - 1)
    places[likely] = np.where(terms[at] == hashes[likely], at, -1)
    return places


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents, over all of ``docs``."""

    def count(batches):
        counts, documents = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for part in words.batches_by_size(batch, "text"):
                found = _words(part)
                places = _places(terms, found.hashes)
                row = np.repeat(np.arange(part.num_rows), np.diff(found.offsets))
                seen = np.unique((row * len(terms) + places)[places >= 0])
                counts += np.bincount(seen % len(terms), minlength=len(terms))
        used = np.append(np.flatnonzero(counts), -1)
        yield pa.record_batch({"term": pa.array(used), "n": pa.array(np.append(counts[used[:-1]], documents))})

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist()))
    return np.array([held.get(place, 0) for place in range(len(terms))]), held.get(-1, 0)


def _build(ids: list, passages: list[np.ndarray], docs: DataFrame, settings: LeakSettings) -> LatentIndex:
    terms = np.unique(np.concatenate(passages))
    frequencies, documents = _document_frequencies(docs, terms)
    weights = np.log((documents + 1) / (frequencies + 1)) + 0.01
    rows = [np.unique(np.searchsorted(terms, passage), return_counts=True) for passage in passages]
    rows = [(places, counts * weights[places]) for places, counts in rows]
    rows = [(places, values / np.linalg.norm(values)) for places, values in rows]
    basis = latent_basis(docs, rows, len(terms), settings)
    vectors = np.stack([values @ basis[places] for places, values in rows])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    weighted = (basis * weights[:, None]).astype(np.float32)
    return LatentIndex(ids, passages, terms, weighted, vectors.astype(np.float32), settings)


def latent_basis(docs: DataFrame, rows: list, n_terms: int, settings: LeakSettings) -> np.ndarray:
    """Leading right singular vectors of the passage-by-term matrix, by randomised subspace rounds.

    The passages are spread over the cluster; each round sums ``A.T @ (A @ Q)``
    over its parts. Only the terms-by-dimensions matrix reaches the driver.
    """
    spark = docs.sparkSession
    size = min(settings.dimensions, len(rows), n_terms)
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((n_terms, size)))[0]
    table = pa.table({"places": [places for places, _ in rows], "vals": [values for _, values in rows]})
    spread = spark.createDataFrame(table).repartition(max(1, len(rows) // 500))

    def multiply(batches, basis):
        total = np.zeros_like(basis)
        for batch in batches:
            for places, values in zip(batch["places"], batch["vals"]):
                places, values = places.values.to_numpy(), values.values.to_numpy()
                total[places] += np.outer(values, values @ basis[places])
        yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})

    for _ in range(settings.power_rounds + 1):
        parts = spread.mapInArrow(lambda batches, basis=basis: multiply(batches, basis), "part binary")
        total = sum(np.frombuffer(row.part).reshape(basis.shape) for row in parts.toLocalIterator())
        basis = np.linalg.qr(total)[0]
    return basis


def _leaks(batches, index: LatentIndex):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 1 << 20):
            best = {}
            for row, item, *found in _matches(part, index):
                if found > best.get((row, item), [-1.0]):
                    best[row, item] = found
            columns = list(zip(*((row, index.ids[item], *found) for (row, item), found in best.items()))) or [()] * 6
            ids = part["doc_id"].take(pa.array(columns[0], pa.int64()))
            numbers = [pa.array(columns[1], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[2:5])]
            yield pa.record_batch(
                [ids, *numbers, pa.array(columns[5], pa.int64())],
                ["doc_id", "item_id", "cosine", "subsequence", "answer", "first_word"],
            )


def _clean_rows(batches, index: LatentIndex):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 1 << 20):
            clean = np.ones(part.num_rows, dtype=bool)
            clean[[row for row, *_ in _matches(part, index)]] = False
            yield part.filter(pa.array(clean))


def _matches(part: pa.RecordBatch, index: LatentIndex):
    """Yields row, passage, cosine, subsequence share, answer share and first word of each true match."""
    settings = index.settings
    found = _words(part)
    places = _places(index.terms, found.hashes)
    counts = np.diff(found.offsets)
    halves = -(-counts // settings.half_window)
    if not halves.sum():
        return
    firsts = np.cumsum(halves) - halves
    row = np.repeat(np.arange(part.num_rows), halves)
    begins = found.offsets[row] + (np.arange(len(row)) - firsts[row]) * settings.half_window
    known = np.flatnonzero(places >= 0)
    if not len(known):
        return
    bounds = np.searchsorted(known, np.append(begins, len(places)))
    # The n-th known word of every stretch is added at once; stretches with fewer words drop out.
    sums = np.zeros((len(row), index.term_vectors.shape[1]), np.float32)
    held = np.diff(bounds)
    fullest_first = np.argsort(-held, kind="stable")
    ordered = np.zeros_like(sums)
    for nth in range(int(held.max())):
        going = fullest_first[: np.count_nonzero(held > nth)]
        ordered[: len(going)] += index.term_vectors[places[known[bounds[going] + nth]]]
    sums[fullest_first] = ordered
    # A window is a half and the next half of the same text.
    paired = np.append(row[1:] == row[:-1], False)
    sums[paired] += sums[1:][paired[:-1]]
    lengths = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    sums /= lengths
    # The stretch of each known word, and its term.
    stretch, term = np.repeat(np.arange(len(row)), np.diff(bounds)), places[known]
    for window, item, cosine in _likely_pairs(sums, stretch, term, index):
        passage = index.passages[item]
        first = max(found.offsets[row[window]], begins[window] - len(passage))
        stop = min(found.offsets[row[window] + 1], begins[window] + 2 * settings.half_window + len(passage))
        answer = max(1, round(len(passage) * settings.answer_part))
        held, closing = common_subsequence(passage, found.hashes[first:stop], answer)
        if held >= settings.subsequence * len(passage) and closing >= settings.answer * answer:
            share = held / len(passage)
            yield row[window], item, cosine, share, closing / answer, int(
                begins[window] - found.offsets[row[window]]
            )


def _likely_pairs(vectors: np.ndarray, stretch: np.ndarray, term: np.ndarray, index: LatentIndex):
    """Yields window, passage and cosine of the pairs that may match.

    No common subsequence is longer than the number of the passage's words that
    stand anywhere near the window, so pairs with too few of them cannot match.
    """
    settings = index.settings
    lengths = np.array([len(passage) for passage in index.passages])
    starts = np.cumsum(lengths) - lengths
    terms = np.searchsorted(index.terms, np.concatenate(index.passages))
    # A passage is looked for up to its own length before and after the window.
    reaches = -(-lengths // settings.half_window)
    at_once = max(1, settings.table_bytes // len(index.terms))
    for low in range(0, len(vectors), at_once):
        cosines = vectors[low : low + at_once] @ index.passage_vectors.T
        windows, items = np.nonzero(cosines >= settings.cosine)
        count = min(at_once, len(vectors) - low)
        for reach in np.unique(reaches[items]):
            chosen = reaches[items] == reach
            near, passages = windows[chosen], items[chosen]
            # Which terms stand in each stretch from ``reach`` before the first window to ``reach`` after the last.
            first = low - reach
            inside = slice(*np.searchsorted(stretch, [first, low + count + reach + 1]))
            held = np.zeros((count + 2 * reach + 1, len(index.terms)), dtype=bool)
            held[stretch[inside] - first, term[inside]] = True
            around = held[:count].copy()
            for step in range(1, 2 * reach + 2):
                around |= held[step : step + count]
            for part in range(0, len(near), 10_000):
                window, item = near[part : part + 10_000], passages[part : part + 10_000]
                ends = np.cumsum(lengths[item])
                begins = ends - lengths[item]
                wanted = terms[np.arange(ends[-1]) + np.repeat(starts[item] - begins, lengths[item])]
                found = around[np.repeat(window, lengths[item]), wanted]
                enough = np.add.reduceat(found.astype(np.int64), begins) >= settings.subsequence * lengths[item]
                for i in np.flatnonzero(enough):
                    yield window[i] + low, item[i], float(cosines[window[i], item[i]])


def common_subsequence(passage: np.ndarray, text: np.ndarray, closing: int) -> tuple[int, int]:
    """Length of the longest common subsequence, and how much of it lies in the last ``closing`` words
    of the passage. Works on one bit per word of the passage."""
    masks: dict[int, int] = {}
    for place, word in enumerate(passage.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    full = (1 << len(passage)) - 1
    unmatched = full
    for word in text.tolist():
        if word in masks:
            met = unmatched & masks[word]
            unmatched = (unmatched + met | unmatched - met) & full
    matched = full & ~unmatched
    return matched.bit_count(), (matched >> len(passage) - closing).bit_count()
