"""The whole job: weighted records to a ranked model and its ordered file.

Steps, each writing its output under the run directory and committing it:

1. ``counts``: sum the weight of every valid prefix (the count table, one
   folder per order) and the corpus total C0; malformed input lines go to
   ``quarantine``.
2. ``evidence``: the five counts of every trigram, read back from the saved
   count table only.
3. ``scores``: the interpolated probability of every trigram and its rank
   within its context, saved typed; on request also as ``w1 w2 w3 TAB p``
   lines. Ranking shares the step because it is one window over the scores.
4. ``model``: the ordered model as one text file, or as several ordered files.

Every step reads only the committed output of the step before, so the lineage
of each Spark job is one step long: a lost executor costs at most that step's
recomputation, and a stopped run resumes at the first step without a commit
marker. A half-written attempt is never read and is left where it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from triscore.functions.alphabet import Alphabet
from triscore.operators import counting, evidence, ingest, ordering, scoring
from triscore.plans import export
from triscore.session import new_run_dir
from triscore.sources import fs
from triscore.sources.stages import (
    RunDir,
    read_counts,
    read_input_figures,
    read_malformed,
    read_score_lines,
    read_total,
    write_counts,
    write_score_lines,
    write_total,
)

# A lookup side (the word table, the pair table) is broadcast when its saved
# lines, which are compressed to about half, take at most this many bytes; beyond
# it the lookups are shuffle joins and adaptive execution splits the partitions
# of hot keys.
WORD_BROADCAST_MAX_BYTES = 64 * 1024 * 1024
PAIR_BROADCAST_MAX_BYTES = 32 * 1024 * 1024

STEPS = ("counts", "evidence", "scores", "model")

MODEL_COLUMNS = ["w1", "w2", "w3", "rank", "c0", "c1", "n1", "c2", "n2", "n3", "p"]


@dataclass
class ModelRun:
    """Handles to the committed outputs of a run directory."""

    spark: SparkSession
    run: RunDir

    @property
    def path(self) -> str:
        return self.run.path

    def counts(self) -> DataFrame:
        return read_counts(self.spark, f"{self.run.require('counts')}/table")

    def total(self) -> DataFrame:
        return read_total(self.spark, f"{self.run.require('counts')}/total")

    def quarantine(self) -> DataFrame | None:
        """Malformed input lines, or None when the input had no line format."""
        path = f"{self.run.require('counts')}/quarantine"
        return self.spark.read.parquet(path) if fs.exists(self.spark, path) else None

    def input_figures(self) -> DataFrame:
        """``valid, records`` of an input that was counted from lines."""
        return read_input_figures(self.spark, f"{self.run.require('counts')}/table")

    def evidence(self) -> DataFrame:
        return self.spark.read.parquet(self.run.require("evidence"))

    def scores(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.run.require('scores')}/table")

    def score_lines(self) -> DataFrame:
        return read_score_lines(self.spark, f"{self.run.require('scores')}/lines")

    def ranked(self) -> DataFrame:
        """The model: every trigram with its rank, counts and score."""
        return self.scores()

    def model_path(self) -> str:
        return self.run.require("model")

    def finished(self) -> list[str]:
        return [s for s in STEPS if self.run.committed(s) is not None]


def count_step(
    run: RunDir,
    records: DataFrame | None,
    alphabet: Alphabet | None,
    quarantine: DataFrame | None = None,
    prefixes: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> str:
    """Write the count table, the corpus total and the quarantined lines.

    The counts come from ``records`` (``tokens, cnt``) under ``alphabet``, from
    ready valid ``prefixes`` (``n, ngram, cnt``), or from ``lines`` as
    ``ingest.parse_lines`` gives them. Only the last are read and parsed once for
    counts and quarantine together.
    """
    spark = run.spark
    attempt = run.new_attempt("counts")
    if prefixes is not None:
        counts = counting.sum_prefixes(prefixes)
    elif lines is not None and alphabet is not None:
        counts = counting.line_counts(lines, alphabet)
    elif records is not None and alphabet is not None:
        counts = counting.ngram_counts(records, alphabet)
    else:
        raise ValueError("records or lines with an alphabet, or prefixes, are needed to count")
    write_counts(counts, f"{attempt}/table")
    if lines is not None:
        kept = lines.select(*[name for name in lines.columns if name != ingest.PARSED], ingest.parsed_field("reason"))
        quarantine = read_malformed(spark, f"{attempt}/table", kept.schema)
    # The total is the sum of the saved unigram counts: a read of one small folder.
    saved = read_counts(spark, f"{attempt}/table")
    write_total(counting.corpus_total(saved), f"{attempt}/total")
    if quarantine is not None:
        quarantine.write.parquet(f"{attempt}/quarantine")
    return run.commit("counts", attempt)


def broadcast_words(run: RunDir, counts_path: str, max_bytes: int = WORD_BROADCAST_MAX_BYTES) -> bool:
    """Whether the saved word table is small enough to broadcast."""
    return fs.total_size(run.spark, f"{counts_path}/table/n=1") <= max_bytes


def broadcast_pairs(run: RunDir, counts_path: str, max_bytes: int = PAIR_BROADCAST_MAX_BYTES) -> bool:
    """Whether the saved pair table is small enough to broadcast."""
    return fs.total_size(run.spark, f"{counts_path}/table/n=2") <= max_bytes


def evidence_step(
    run: RunDir,
    word_broadcast_max_bytes: int = WORD_BROADCAST_MAX_BYTES,
    pair_broadcast_max_bytes: int = PAIR_BROADCAST_MAX_BYTES,
) -> str:
    """Attach the sub-gram counts and C0 to every saved trigram."""
    spark = run.spark
    counts_path = run.require("counts")
    counts = read_counts(spark, f"{counts_path}/table")
    total = read_total(spark, f"{counts_path}/total")
    attempt = run.new_attempt("evidence")
    evidence.trigram_evidence(
        counts,
        total,
        broadcast_words=broadcast_words(run, counts_path, word_broadcast_max_bytes),
        broadcast_pairs=broadcast_pairs(run, counts_path, pair_broadcast_max_bytes),
    ).write.parquet(attempt)
    return run.commit("evidence", attempt)


def score_step(run: RunDir, score_lines: bool = False) -> str:
    """Score and rank every trigram of the saved evidence."""
    spark = run.spark
    ev = spark.read.parquet(run.require("evidence"))
    attempt = run.new_attempt("scores")
    ordering.ranked(scoring.with_probability(ev)).select(*MODEL_COLUMNS).write.parquet(f"{attempt}/table")
    if score_lines:
        write_score_lines(spark.read.parquet(f"{attempt}/table"), f"{attempt}/lines")
    return run.commit("scores", attempt)


def model_step(run: RunDir, layout: str = "single", num_files: int | None = None) -> str:
    """Write the ordered model file(s)."""
    ranked = run.spark.read.parquet(f"{run.require('scores')}/table")
    attempt = run.new_attempt("model")
    if layout == "single":
        export.export_single_file(ranked, attempt)
    elif layout == "partitioned":
        export.export_partitioned(ranked, attempt, num_files)
    else:
        raise ValueError("layout is 'single' or 'partitioned'")
    return run.commit("model", attempt)


def build_model(
    spark: SparkSession,
    records: DataFrame | None,
    alphabet: Alphabet | None,
    run_dir: str | None = None,
    quarantine: DataFrame | None = None,
    layout: str | None = None,
    num_files: int | None = None,
    word_broadcast_max_bytes: int = WORD_BROADCAST_MAX_BYTES,
    pair_broadcast_max_bytes: int = PAIR_BROADCAST_MAX_BYTES,
    score_lines: bool = False,
    prefixes: DataFrame | None = None,
    source: dict | None = None,
    on_malformed: str = "quarantine",
    lines: DataFrame | None = None,
) -> ModelRun:
    """Run every step that has no committed output yet and return the run.

    ``records`` is a DataFrame of ``tokens, cnt``. With an existing
    ``run_dir`` the committed steps are reused, so a stopped build resumes;
    records and alphabet may then be None when the counts are committed.
    Instead of records, ready valid ``prefixes`` (``n, ngram, cnt``) may be
    given, or ``lines`` from ``ingest.parse_lines``, whose malformed ones are set
    aside in the same pass. The ordered model is written as files only when a ``layout``,
    ``single`` or ``partitioned``, is asked for.

    ``source`` names the input, in plain values. A run directory that holds the
    output of another source, alphabet or layout raises ``ValueError``. With
    ``on_malformed="fail"`` so does a malformed line, before anything is counted.
    """
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError("on_malformed is 'quarantine' or 'fail'")
    run = RunDir(spark, run_dir or new_run_dir(spark, "model"))
    if any(given is not None for given in (records, prefixes, lines)):
        run.settle("counts", {"source": source, "alphabet": alphabet and alphabet.char_class})
    if layout is not None:
        run.settle("model", {"layout": layout, "num_files": num_files})
    if run.committed("counts") is None:
        if on_malformed == "fail" and quarantine is not None:
            ingest.refuse_malformed(quarantine)
        count_step(run, records, alphabet, quarantine, prefixes, lines)
    if run.committed("evidence") is None:
        evidence_step(run, word_broadcast_max_bytes, pair_broadcast_max_bytes)
    if run.committed("scores") is None:
        score_step(run, score_lines)
    if layout is not None and run.committed("model") is None:
        model_step(run, layout, num_files)
    return ModelRun(spark, run)
