"""A saved count table that new text shards are merged into.

The store is a stack of count layers, each laid out like the ``counts`` step
of a model build (``table`` as ``ngram TAB cnt`` lines per order, ``total``
with its C0, and ``quarantine``). Merging a batch counts only the batch's new
files and writes them as one more layer, so a merge costs the size of the
batch, not of the saved table. The current table is the sum of the layers per
n-gram. When the layers pile up past a limit, or when a model is built from
the store, they are compacted into one layer by a union and a sum.

Every merge writes a new numbered file in ``states`` that lists the layers and
the shards merged so far, after its layer has been written completely. The
newest file that is whole counts, so a stopped merge leaves the previous state
current. A file already listed as merged is
skipped, so submitting a batch twice adds nothing. Nothing is deleted: layers
that a compaction replaced stay where they are.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.operators import counting, ingest
from triscore.sources import fs
from triscore.sources.stages import read_counts, write_counts, write_total
from triscore.sources.text import read_lines

STATES = "states"

# Layers kept before a merge compacts them into one.
MAX_LAYERS = 8


class CountStore:
    """A layered count table with a ledger of merged shards."""

    def __init__(self, spark: SparkSession, path: str, max_layers: int = MAX_LAYERS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_layers = max_layers

    def _state(self) -> dict:
        folder = f"{self.path}/{STATES}"
        names = fs.list_data_files(self.spark, folder) if fs.exists(self.spark, folder) else []
        for name in reversed(names):
            try:
                return json.loads(fs.read_small_text(self.spark, f"{folder}/{name}"))
            except ValueError:
                continue  # The write of this file was cut off.
        return {"layers": [], "shards": [], "seq": 0, "version": 0}

    def _save(self, state: dict) -> None:
        state["version"] += 1
        fs.write_small_text(self.spark, f"{self.path}/{STATES}/{state['version']:012d}.json", json.dumps(state))

    @property
    def layers(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self._state()["layers"]]

    @property
    def merged_shards(self) -> list[str]:
        return list(self._state()["shards"])

    def counts(self) -> DataFrame:
        """``n, ngram, cnt``: the sum of all layers."""
        layers = [read_counts(self.spark, f"{layer}/table") for layer in self.layers]
        if not layers:
            return self.spark.createDataFrame([], "n int, ngram string, cnt bigint")
        if len(layers) == 1:
            return layers[0]
        return (
            reduce(DataFrame.unionByName, layers)
            .groupBy("n", "ngram")
            .agg(F.sum("cnt").alias("cnt"))
        )

    def quarantine(self) -> DataFrame | None:
        """The malformed lines of every merged shard, None when nothing was merged."""
        kept = [self.spark.read.parquet(f"{layer}/quarantine") for layer in self.layers]
        return reduce(DataFrame.unionByName, kept) if kept else None

    def total(self) -> DataFrame:
        """One row ``c0``, null when nothing valid was merged."""
        return counting.corpus_total(self.counts())

    def _write_layer(self, counts: DataFrame, state: dict, quarantine: DataFrame | None = None) -> str:
        state["seq"] += 1
        name = fs.unique_name(f"layer-{state['seq']:06d}")
        target = f"{self.path}/{name}"
        write_counts(counts, f"{target}/table")
        saved = read_counts(self.spark, f"{target}/table")
        write_total(counting.corpus_total(saved), f"{target}/total")
        if quarantine is not None:
            quarantine.write.parquet(f"{target}/quarantine")
        return name

    def upsert(self, files: list[str], alphabet: Alphabet, count_field: int = 1) -> list[str]:
        """Merge the counts of ``files`` not merged before; returns the merged paths.

        A shard is known by its full path. Malformed lines of the new files are
        written beside the new layer in ``quarantine``.
        """
        state = self._state()
        done = set(state["shards"])
        new = sorted({f.rstrip("/") for f in files} - done)
        if not new:
            return []
        lines = read_lines(self.spark, new)
        delta = counting.ngram_counts(ingest.records(ingest.parse_lines(lines, "line", count_field)), alphabet)
        quarantine = ingest.text_file_quarantine(self.spark, new, count_field)
        layer = self._write_layer(delta, state, quarantine)
        state["layers"] = state["layers"] + [layer]
        state["shards"] = sorted(done | set(new))
        self._save(state)
        if len(state["layers"]) > self.max_layers:
            self.compact()
        return new

    def compact(self) -> str | None:
        """Fold all layers into one and return its path (``table`` and ``total``).

        With one layer already, that layer is returned as it is; with none,
        None.
        """
        state = self._state()
        if not state["layers"]:
            return None
        if len(state["layers"]) > 1:
            layer = self._write_layer(self.counts(), state, self.quarantine())
            state["layers"] = [layer]
            self._save(state)
        return f"{self.path}/{state['layers'][0]}"
