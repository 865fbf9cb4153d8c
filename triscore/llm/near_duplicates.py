"""Groups of near-duplicate documents, found with HyperMinHash sketches.

A document is the set of its distinct word shingles. Its sketch keeps, for each
of many hash functions, the leading-zero count and a few mantissa bits of the
smallest hash. Documents that agree on a band of registers become candidates;
the collision-corrected estimate of their similarity rules out most of them, and
the full shingle sets decide the rest.

The work is spread so that no group, however large, meets in one task:

1. Documents with equal shingle sets form a class, and only the smallest
   document of each class goes on.
2. Representatives are linked to the smallest one of every band bucket. The
   connected components of these links are neighbourhoods: two similar documents
   are always in one, save for the chance that no band of theirs agrees (about
   5 in a million at a similarity of 0.8, less above it).
3. Each neighbourhood is dealt into blocks of bounded size, and each block links
   its own members exactly.
4. A neighbourhood of several blocks is dealt a second time in another way,
   which joins the large groups across blocks. Members still outside the
   neighbourhood's largest group then visit every block, so that every pair that
   is not yet connected has been compared.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.llm import words
from triscore.llm.shared import broadcast_if_small, components, saved


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``similarity`` is in hundredths, so that comparing sets needs whole numbers only."""

    shingle_words: int = 5
    similarity: int = 80
    bands: int = 40
    registers_per_band: int = 6
    mantissa_bits: int = 10
    block_documents: int = 256
    block_shingles: int = 1 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.registers_per_band


SKETCH = "doc_id long, n_shingles long, set_key binary, registers binary"
SHINGLE_SET = "doc_id long, hood long, registers binary, shingles binary"
LINKS = "a long, b long"


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """One row per ``doc_id``: ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` that links reach, the document
    itself included, and ``kept`` marks that document. Texts that are null or
    have no words have no shingles and are linked with nothing. Rows without a
    ``doc_id`` are left out; of several rows with one ``doc_id`` one stands for all.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = docs.mapInArrow(lambda batches: _sketches(batches, settings), SKETCH)
    sketches = saved(sketches, "sketches")
    one_each = sketches.groupBy("doc_id").agg(
        F.min(F.struct("set_key", "n_shingles")).alias("s"), F.count("*").alias("copies")
    )
    documents = one_each.select("doc_id", "s.set_key", "s.n_shingles")
    classes = saved(
        documents.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    representatives = sketches.join(
        classes.select("set_key", F.col("class_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi"
    )
    hoods = components(saved(_bucket_links(representatives, settings), "bucket-links")).join(classes, F.col("node") == F.col("class_id"))
    hoods = saved(
        hoods.select(F.col("node").alias("doc_id"), F.col("component").alias("hood"), F.col("set_key").alias("expected")),
        "neighbourhoods",
    )
    members = docs.join(broadcast_if_small(hoods), "doc_id")
    linked = _linked_classes(members, settings)
    named = classes.join(linked, classes.class_id == linked.node, "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id")
    )
    return documents.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def _bucket_links(representatives: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links each document to the smallest one that shares a band of registers with it."""
    width = 2 * settings.registers_per_band
    band = F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    keyed = representatives.select("doc_id", "registers", band.alias("band")).select(
        "doc_id", F.xxhash64("band", F.expr(f"substring(registers, band * {width} + 1, {width})")).alias("bucket")
    )
    firsts = keyed.groupBy("bucket").agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("a"), (F.count("*") > 2).alias("more")
    )
    shared = saved(firsts.where("b < a"), "shared-buckets")
    # The first and the last document are the whole of most buckets; only the others are looked up.
    larger = broadcast_if_small(shared.where("more").select("bucket", "b"))
    others = keyed.join(larger, "bucket").select(F.col("doc_id").alias("a"), "b").where("a <> b")
    return shared.select("a", "b").unionByName(others).distinct()


def _linked_classes(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Components of the true links between class representatives, as ``node``, ``component``."""
    sets = saved(members.mapInArrow(lambda batches: _shingle_sets(batches, settings), SHINGLE_SET), "shingle-sets")
    sizes = sets.groupBy("hood").agg(
        F.greatest(
            F.ceil(F.count("*") / settings.block_documents),
            F.ceil(F.sum(F.length("shingles") / 8) / settings.block_shingles),
        ).alias("blocks")
    )
    # Few neighbourhoods have several blocks, and a large one would fill a task if the sets were joined by it.
    sizes = broadcast_if_small(saved(sizes.where("blocks > 1"), "crowded-sizes"))
    placed = sets.join(sizes, "hood", "left").withColumns(
        {
            "blocks": F.coalesce("blocks", F.lit(1)),
            "group": F.lit(0).cast("long"),
            "visitor": F.lit(True),
            "component": F.col("doc_id"),
        }
    )

    def dealt(seed: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))

    first = _links_in_blocks(placed.withColumn("block", dealt(1)), settings)
    crowded = placed.where("blocks > 1")
    second = _links_in_blocks(crowded.withColumn("block", dealt(2)), settings)
    links = saved(first.unionByName(second), "links-in-blocks")
    if crowded.isEmpty():
        return components(links)
    known = components(links)
    known = broadcast_if_small(saved(known, "linked-in-blocks"))
    crowded = crowded.drop("component").join(known, F.col("doc_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    largest = (
        crowded.groupBy("hood", "component").count()
        .groupBy("hood").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    )
    largest = broadcast_if_small(saved(largest, "largest-groups"))
    crowded = saved(
        crowded.drop("node").join(largest, "hood").withColumn("visitor", F.lit(False)), "crowded-neighbourhoods"
    )
    # Members outside the largest group travel, in groups of one block's size, to every block.
    outside = crowded.where("component <> largest")
    travel = outside.withColumn("group", dealt(3)).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    ).withColumn("visitor", F.lit(True))
    groups = broadcast_if_small(saved(outside.select("hood", dealt(3).alias("group")).distinct(), "travelling-groups"))
    at_home = crowded.drop("group").withColumn("block", dealt(1)).join(groups, "hood")
    columns = ["doc_id", "registers", "shingles", "hood", "block", "group", "visitor", "component"]
    visits = travel.select(columns).unionByName(at_home.select(columns))
    return components(saved(links.unionByName(_links_in_blocks(visits, settings)), "all-links"))


def _links_in_blocks(placed: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links that connect the members of each block, as ``a``, ``b``.

    Pairs without a visitor and pairs of one known component are not compared.
    """
    columns = ["doc_id", "registers", "shingles", "visitor", "component"]
    grouped = placed.select("hood", "block", "group", *columns).groupBy("hood", "block", "group")
    return grouped.applyInArrow(lambda block: _link_block(block, settings), LINKS)


def _link_block(block: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    ids = block["doc_id"].to_numpy()
    labels = block["component"].to_numpy().copy()
    visitors = block["visitor"].to_numpy()
    registers = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
    sets = [np.frombuffer(held, np.uint64) for held in block["shingles"].to_pylist()]
    sizes = np.array([len(held) for held in sets])
    share = settings.similarity / 100
    likely = share - 5 * np.sqrt(share * (1 - share) / settings.registers)
    later = np.arange(len(ids))
    links = []
    for i in np.flatnonzero(visitors):
        others = np.flatnonzero((labels != labels[i]) & (~visitors | (later > i)))
        smaller, larger = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * smaller >= settings.similarity * larger]
        if not len(others):
            continue
        agreeing = (registers[others] == registers[i]).mean(axis=1)
        by_chance = chance_agreement(sizes[others], sizes[i], settings.mantissa_bits)
        others = others[(agreeing - by_chance) / (1 - by_chance) >= likely]
        if not len(others):
            continue
        held = np.concatenate([sets[j] for j in others])
        found = sets[i][np.minimum(np.searchsorted(sets[i], held), sizes[i] - 1)] == held
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        linked = others[100 * common >= settings.similarity * (sizes[others] + sizes[i] - common)]
        _, one_each = np.unique(labels[linked], return_index=True)
        links += [(ids[i], ids[j]) for j in linked[one_each]]
        labels[np.isin(labels, labels[linked])] = labels[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def chance_agreement(size_a: np.ndarray, size_b: int, mantissa_bits: int) -> np.ndarray:
    """Chance that registers of two disjoint sets agree all the same.

    A minimum of ``n`` hashes has ``z`` leading zeros with probability
    ``(1 - 2**-(z+1))**n - (1 - 2**-z)**n``; the mantissas then agree by chance.
    """
    zeros = np.arange(32)[:, None]
    chance = lambda n: (1 - 0.5 ** (zeros + 1)) ** n - (1 - 0.5**zeros) ** n
    return (chance(np.asarray(size_a)[None, :]) * chance(size_b)).sum(axis=0) * 0.5**mantissa_bits


def _sketches(batches, settings: NearDuplicateSettings):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 2 << 20):
            values, offsets = _part_shingles(part, settings)
            sets = _distinct(values, offsets)
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array([len(held) for held in sets], pa.int64()),
                    "set_key": pa.array([_key(held) for held in sets], pa.binary()),
                    "registers": pa.array(_registers(values, offsets, settings), pa.binary()),
                }
            )


def _shingle_sets(batches, settings: NearDuplicateSettings):
    """Sketch and full set of the documents whose set is the one their class is known by."""
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 2 << 20):
            values, offsets = _part_shingles(part, settings)
            sets = _distinct(values, offsets)
            wanted = pa.array([_key(held) == key for held, key in zip(sets, part["expected"].to_pylist())], pa.bool_())
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "hood": part["hood"],
                    "registers": pa.array(_registers(values, offsets, settings), pa.binary()),
                    "shingles": pa.array([held.tobytes() for held in sets], pa.binary()),
                }
            ).filter(wanted)


def _part_shingles(part: pa.RecordBatch, settings: NearDuplicateSettings):
    found = words.find_words(*words.text_bytes(part["text"]), words.SPACED)
    return words.shingles(found.hashes, found.offsets, settings.shingle_words)


def _distinct(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [np.unique(values[lo:hi]) for lo, hi in zip(offsets[:-1], offsets[1:])]


def _key(held: np.ndarray) -> bytes:
    return hashlib.blake2b(held.tobytes(), digest_size=16).digest()


def _registers(values: np.ndarray, offsets: np.ndarray, settings: NearDuplicateSettings) -> list[bytes]:
    """Per text, one 16-bit register for each hash function; none for a text without shingles."""
    filled = np.flatnonzero(np.diff(offsets))
    out = [b""] * (len(offsets) - 1)
    if not len(filled):
        return out
    generator = np.random.default_rng(20)
    factors = generator.integers(0, 1 << 31, settings.registers, np.uint32) * np.uint32(2) + np.uint32(1)
    masks = generator.integers(0, 1 << 32, settings.registers, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((len(filled), settings.registers), np.uint32)
    for i, (factor, mask) in enumerate(zip(factors, masks)):
        lowest[:, i] = np.minimum.reduceat((short ^ mask) * factor, offsets[filled])
    bits = np.frexp(lowest.astype(np.float64))[1]
    # The bits after the leading one, which is dropped.
    mantissa = (lowest.astype(np.uint64) << (33 - bits).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    mantissa >>= np.uint64(32 - settings.mantissa_bits)
    compressed = ((32 - bits).astype(np.uint64) << np.uint64(settings.mantissa_bits) | mantissa).astype(np.uint16)
    for row, place in enumerate(filled):
        out[place] = compressed[row].tobytes()
    return out
