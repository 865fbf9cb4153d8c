"""Ready-made jobs over a folder of tables.

Each job takes a Spark session and the folder holding the input tables
(``gram_rows``, ``gram_lines``, ``context_requests``, ``model_lines``,
``documents``) and returns a DataFrame. Jobs that save stage outputs write
them under a fresh run directory in the shared folder (``spark.checkpoint.dir``)
and return DataFrames read back from the committed files.

Defaults follow the inputs: book n-gram rows are Hebrew with the weight in
field 1, pre-counted text lines use lower-case a to z, and document text uses
any Unicode letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triscore.functions.alphabet import HEBREW, LATIN_LOWER, LETTERS, Alphabet
from triscore.operators import (
    backoff,
    comparison,
    counting,
    documents,
    evidence,
    fitting,
    ingest,
    likeness,
    ordering,
    periods,
    phrases,
    prefixes,
    profile,
    pruning,
    quality,
    ranking,
    requests,
    saved,
    scoring,
    usage,
)
from triscore.plans import export
from triscore.plans.deliveries import DeliveredCounts
from triscore.plans.model_build import ModelRun, build_model, count_step, evidence_step, score_step
from triscore.session import new_run_dir
from triscore.sources import fs, tables
from triscore.sources.stages import RunDir, parse_score_lines, read_counts, saved as saved_table

MODEL_COLUMNS = ["w1", "w2", "w3", "rank", "c0", "c1", "n1", "c2", "n2", "n3", "p"]


# --- inputs -------------------------------------------------------------------

def gram_row_records(spark: SparkSession, tables_dir: str, count_field: int = 1) -> DataFrame:
    """``row_key, tokens, cnt`` from the n-gram rows table."""
    return ingest.seq_records(tables.gram_rows(spark, tables_dir), count_field)


def gram_line_records(spark: SparkSession, tables_dir: str, count_field: int = 1) -> DataFrame:
    """``shard, offset, tokens, cnt`` from the text lines table."""
    return ingest.text_records(tables.gram_lines(spark, tables_dir), count_field)


def row_tokens(spark: SparkSession, tables_dir: str, count_field: int = 1) -> DataFrame:
    """``tokens, cnt`` of the n-gram rows, for counting."""
    return ingest.weighted_tokens(tables.gram_rows(spark, tables_dir), "value", count_field)


def line_tokens(spark: SparkSession, tables_dir: str, count_field: int = 1) -> DataFrame:
    """``tokens, cnt`` of the text lines, for counting."""
    return ingest.weighted_tokens(tables.gram_lines(spark, tables_dir), "line", count_field)


def _row_model(
    spark: SparkSession, tables_dir: str, count_field: int = 1, layout: str | None = None
) -> ModelRun:
    rows = tables.gram_rows(spark, tables_dir)
    return build_model(spark, None, HEBREW, lines=ingest.parse_lines(rows, "value", count_field), layout=layout)


def _row_counts(spark: SparkSession, tables_dir: str) -> ModelRun:
    """A run with only the count step done over the n-gram rows."""
    run = RunDir(spark, new_run_dir(spark, "counts"))
    rows = tables.gram_rows(spark, tables_dir)
    count_step(run, None, HEBREW, lines=ingest.parse_lines(rows))
    return ModelRun(spark, run)


def _row_evidence(spark: SparkSession, tables_dir: str) -> ModelRun:
    model_run = _row_counts(spark, tables_dir)
    evidence_step(model_run.run)
    return model_run


# --- ingest -----------------------------------------------------------------------

def malformed_seq_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-gram rows that do not parse, with the reason, written to the shared folder and read back."""
    return saved_table(ingest.seq_quarantine(tables.gram_rows(spark, tables_dir)), "malformed-rows")


def sequence_file_ingest(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of SequenceFiles, and their malformed rows as written to the shared folder."""
    rows = saved_table(sequence_file_rows(spark, path), "decoded-rows")
    return ingest.seq_records(rows), saved_table(ingest.seq_quarantine(rows), "malformed-rows")


def malformed_file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of text files that do not parse, written to the shared folder and read back."""
    return saved_table(ingest.text_file_quarantine(spark, path), "malformed-lines")


def text_file_ingest(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """The records of text files with their positions, and their malformed lines as written to the shared folder."""
    from triscore.sources.text import read_lines_with_positions

    return ingest.text_records(read_lines_with_positions(spark, path)), malformed_file_lines(spark, path)


def malformed_text_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of text lines that do not parse, from the lines table."""
    return ingest.text_quarantine(tables.gram_lines(spark, tables_dir))


def strict_seq_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the n-gram rows, failing the job on any malformed row.

    The records are written under a fresh run directory; a malformed row
    aborts the write, which leaves no output behind.
    """
    parsed = ingest.parse_lines(tables.gram_rows(spark, tables_dir), "value", 1)
    target = f"{new_run_dir(spark, 'strict')}/records"
    ingest.strict_records(parsed, keep=["row_key"]).write.parquet(target)
    return spark.read.parquet(target)


def prefix_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prefix of every record with its weight and validity."""
    return prefixes.expand_prefixes(gram_row_records(spark, tables_dir), HEBREW, keep=["row_key"])


def valid_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record prefixes that pass the alphabet."""
    return prefixes.valid_prefixes(gram_row_records(spark, tables_dir), HEBREW, keep=["row_key"])


def invalid_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token the alphabet rejects, with its occurrences and weight."""
    return quality.invalid_token_report(row_tokens(spark, tables_dir), HEBREW)


# --- counts -----------------------------------------------------------------------

def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every valid prefix of the pre-counted text lines, a to z."""
    return counting.ngram_counts(line_tokens(spark, tables_dir), LATIN_LOWER)


def ngram_counts_once_per_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the n-gram rows where a row delivered twice counts once."""
    rows = tables.gram_rows(spark, tables_dir).dropDuplicates(["row_key"])
    return counting.ngram_counts(ingest.weighted_tokens(rows, "value"), HEBREW)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of the records starting with each valid word."""
    return counting.word_counts(counting.ngram_counts(row_tokens(spark, tables_dir), HEBREW))


def context_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of the records starting with each valid word pair."""
    return counting.context_counts(counting.ngram_counts(row_tokens(spark, tables_dir), HEBREW))


def trigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of the records starting with each valid trigram."""
    return counting.trigram_counts(counting.ngram_counts(row_tokens(spark, tables_dir), HEBREW))


def corpus_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C0, the weight of the records whose first word is valid."""
    return counting.corpus_total_from_records(row_tokens(spark, tables_dir), HEBREW)


def count_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the count step alone and return the saved count table."""
    return _row_counts(spark, tables_dir).counts()


def stage_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the count table as stage lines and read it back as a later run does."""
    path = _row_counts(spark, tables_dir).run.require("counts")
    if not fs.has_subfolders(spark, f"{path}/table"):
        return read_counts(spark, f"{path}/table")
    back = spark.read.schema("value string").text(f"{path}/table/n=[1-9]*")
    cut = F.split("value", "\t", -1)
    return back.select(
        F.size(F.split(cut[0], " ", -1)).cast("int").alias("n"),
        cut[0].alias("ngram"),
        cut[1].cast("bigint").alias("cnt"),
    )


# --- lookups and evidence -----------------------------------------------------

def _trigrams_and_counts(spark: SparkSession, tables_dir: str):
    model_run = _row_counts(spark, tables_dir)
    counts = model_run.counts()
    return evidence.trigram_frame(counts), counts, model_run


def subgram_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct sub-grams each trigram to score looks up."""
    tri, _, _ = _trigrams_and_counts(spark, tables_dir)
    return evidence.subgram_keys(tri)


def middle_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    tri, counts, _ = _trigrams_and_counts(spark, tables_dir)
    return evidence.attach_middle_word(tri, counts).select("w1", "w2", "w3", "c1")


def last_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    tri, counts, _ = _trigrams_and_counts(spark, tables_dir)
    return evidence.attach_last_word(tri, counts).select("w1", "w2", "w3", "n1")


def context_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    tri, counts, _ = _trigrams_and_counts(spark, tables_dir)
    return evidence.attach_context(tri, counts).select("w1", "w2", "w3", "c2")


def suffix_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    tri, counts, _ = _trigrams_and_counts(spark, tables_dir)
    return evidence.attach_suffix(tri, counts).select("w1", "w2", "w3", "n2")


def corpus_total_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    tri, _, model_run = _trigrams_and_counts(spark, tables_dir)
    return evidence.attach_total(tri, model_run.total()).select("w1", "w2", "w3", "n3", "c0")


def trigram_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five counts and C0 of every trigram, missing counts as 0."""
    return _row_evidence(spark, tables_dir).evidence()


def join_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup step run alone from a count table saved by an earlier run."""
    saved_counts = _row_counts(spark, tables_dir)
    later = RunDir(spark, new_run_dir(spark, "join"))
    later.adopt("counts", saved_counts.run.require("counts"))
    evidence_step(later)
    return ModelRun(spark, later).evidence().select("w1", "w2", "w3", "c1", "n1", "c2", "n2", "n3")


def score_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring step run alone from saved evidence and a saved total."""
    earlier = _row_evidence(spark, tables_dir)
    later = RunDir(spark, new_run_dir(spark, "score"))
    later.adopt("counts", earlier.run.require("counts"))
    later.adopt("evidence", earlier.run.require("evidence"))
    score_step(later, score_lines=True)
    return ModelRun(spark, later).score_lines()


def interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.interpolation_weights(_row_evidence(spark, tables_dir).evidence())


def trigram_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model: the interpolated probability of every seen trigram."""
    return scoring.trigram_probability(_row_evidence(spark, tables_dir).evidence())


def undefined_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.undefined_probability(_row_evidence(spark, tables_dir).evidence())


def model_invariant_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.invariant_violations(_row_evidence(spark, tables_dir).evidence())


# --- the built model ------------------------------------------------------------

def model_build_rows(spark: SparkSession, tables_dir: str, count_field: int = 1) -> DataFrame:
    """The whole job over the n-gram rows table; the ranked model with its counts."""
    return _row_model(spark, tables_dir, count_field).ranked().select(*MODEL_COLUMNS)


def model_build_rows_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the n-gram rows with the weight from field 2, the match count."""
    return model_build_rows(spark, tables_dir, 2)


def exported_model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single ordered model file of the n-gram rows, read back line by line."""
    return export.read_export(spark, _row_model(spark, tables_dir, layout="single").model_path())


def ranked_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_model(spark, tables_dir).ranked().select("w1", "w2", "w3", "rank", "p")


def collapsed_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = _row_model(spark, tables_dir).ranked()
    return ordering.collapse_ties(ranked.select("w1", "w2", "w3", "p")).select("w1", "w2", "w3", "p")


def model_lookup_miss_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = _row_model(spark, tables_dir).ranked()
    collapsed = ordering.collapse_ties(ranked.select("w1", "w2", "w3", "p"))
    return quality.lookup_miss_profile(ranked, collapsed)


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    counted = _row_counts(spark, tables_dir)
    inputs = profile.input_stats(counted.input_figures(), counted.quarantine(), counted.total())
    return profile.volume_profile(inputs, profile.count_stats(counted.counts()))


def approx_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_volume_profile(row_tokens(spark, tables_dir), HEBREW)


def top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_next_words(_row_model(spark, tables_dir).ranked(), 5)


def rows_by_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rows_by_first_word(_row_model(spark, tables_dir).ranked(), 5)


def context_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.context_continuations(_row_model(spark, tables_dir).ranked())


def context_probability_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.context_probability_mass(_row_model(spark, tables_dir).ranked())


def context_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.context_fanout(_row_model(spark, tables_dir).ranked(), 20)


def first_word_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_run = _row_model(spark, tables_dir)
    return ranking.first_word_volume(model_run.ranked(), counting.word_counts(model_run.counts()))


def model_export_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered model file with tied scores collapsed, read back."""
    return collapsed_export(spark, _row_model(spark, tables_dir).ranked())


# --- requests -------------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _asked(tables.context_requests(spark, tables_dir))


def _asked(logged: DataFrame) -> DataFrame:
    """The logged requests; those that get no rows are also written to the shared folder."""
    asked = saved_table(requests.normalise(logged), "requests")
    saved_table(requests.set_aside(asked), "requests-set-aside")
    return asked


def request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _row_model(spark, tables_dir).ranked()
    return requests.answer_pairs(_requests(spark, tables_dir), model)


def request_rows_by_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _row_model(spark, tables_dir).ranked()
    return requests.answer_first_words(_requests(spark, tables_dir), model)


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _row_model(spark, tables_dir).ranked()
    return requests.coverage(_requests(spark, tables_dir), model)


def context_lookup_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to requests whose second word is still being typed."""
    model = _row_model(spark, tables_dir).ranked()
    asked = _asked(tables.typed_requests(spark, tables_dir).withColumnRenamed("typed", "w2"))
    return requests.answer_half_typed(asked, model)


def unseen_context_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the requests whose word pair the corpus never continues."""
    counted = _row_counts(spark, tables_dir)
    return requests.answer_unseen(_requests(spark, tables_dir), counted.counts(), counted.total())


def respelled_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to requests with a misspelled word, from the most frequent context one letter away."""
    run = _row_model(spark, tables_dir)
    asked = _asked(tables.mistyped_requests(spark, tables_dir))
    return requests.answer_respelled(asked, run.ranked(), counting.word_counts(run.counts()))


def phrase_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest phrase of up to eight words after every context."""
    return phrases.complete_phrases(ranking.top_next_words(_row_model(spark, tables_dir).ranked(), 1))


# --- models over time -------------------------------------------------------------

def _dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, tokens, cnt`` of the n-gram rows; malformed rows are written to the shared folder."""
    parsed = periods.parse_dated_rows(tables.gram_rows(spark, tables_dir))
    saved_table(ingest.quarantine(parsed, ["row_key"], "value"), "malformed-rows")
    return periods.dated_records(parsed)


def next_word_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the likeliest next word of every context changed over the decades."""
    recs = _dated_records(spark, tables_dir).withColumn("period", periods.decade(F.col("year")))
    counts = saved_table(periods.period_counts(recs, HEBREW), "decade-counts")
    return periods.likeliest_by_period(periods.period_scores(counts)).withColumnRenamed("period", "decade")


def model_accuracy_by_year(spark: SparkSession, tables_dir: str, first_test_year: int = 1980) -> DataFrame:
    """How often the model of the earlier years foresees the next word in each later year."""
    recs = _dated_records(spark, tables_dir)
    earlier = recs.where(F.col("year") < first_test_year).select("tokens", "cnt")
    top = ranking.top_next_words(build_model(spark, earlier, HEBREW).ranked(), 5)
    return periods.accuracy_by_year(recs.where(F.col("year") >= first_test_year), top, HEBREW)


def usage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every word and phrase in each year's text, also smoothed over the years around it."""
    recs = _dated_records(spark, tables_dir).where("cnt >= 1")
    return usage.usage_curves(recs, HEBREW)


def set_phrases_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred word pairs of each decade that belong together most clearly."""
    recs = _dated_records(spark, tables_dir).where("cnt >= 1").withColumn("period", periods.decade(F.col("year")))
    return usage.set_phrases(recs, HEBREW).withColumnRenamed("period", "decade")


def fitted_interpolation_weights(spark: SparkSession, tables_dir: str, first_test_year: int = 1980) -> DataFrame:
    """How much trigram, pair and word counts should weigh, learned from the later books."""
    recs = saved_table(_dated_records(spark, tables_dir).where("cnt >= 1"), "dated-records")
    run = RunDir(spark, new_run_dir(spark, "counts"))
    count_step(run, recs.where(F.col("year") < first_test_year).select("tokens", "cnt"), HEBREW)
    later = counting.trigram_counts(
        counting.ngram_counts(recs.where(F.col("year") >= first_test_year).select("tokens", "cnt"), HEBREW)
    )
    counted = ModelRun(spark, run)
    rows = fitting.shares(later.withColumnRenamed("cnt", "weight"), counted.counts(), counted.total())
    return fitting.fit_weights(saved_table(rows, "shares"))


# --- other models -----------------------------------------------------------------

def _backoff_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The back-off model of the n-gram rows, weighed by match count, and its trigrams; both saved."""
    saved_table(ingest.seq_quarantine(tables.gram_rows(spark, tables_dir), 2), "malformed-rows")
    recs = row_tokens(spark, tables_dir, 2).where("cnt >= 1")
    counts = counting.ngram_counts(recs, HEBREW).where("n = 3")
    trigrams = saved_table(evidence.trigram_frame(counts), "trigrams")
    return saved_table(backoff.backoff_model(trigrams), "backoff-model"), trigrams


def _write_arpa(model: DataFrame) -> None:
    lines = saved_table(backoff.arpa_lines(model), "arpa-lines")
    export.export_single_file(lines, new_run_dir(model.sparkSession, "arpa"), F.col("value"), ["section", "ngram"])


def normalised_model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model whose chances add up to 1, also written as one ARPA file for other language tools."""
    model, _ = _backoff_model(spark, tables_dir)
    _write_arpa(model)
    return model


def pruned_model_build(spark: SparkSession, tables_dir: str, least_loss: float = 1e-9) -> DataFrame:
    """The same model without the trigrams that hardly change its chances, for devices with little memory.

    A trigram stays if leaving it out would raise the perplexity by at least ``least_loss`` of it.
    """
    model, trigrams = _backoff_model(spark, tables_dir)
    losses = saved_table(pruning.trigram_losses(model, trigrams), "trigram-losses")
    small = saved_table(pruning.pruned_model(model, losses, least_loss), "pruned-model")
    _write_arpa(small)
    return small


def words_used_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words used most like each word, such as other spellings of it or stand-ins for a rare word."""
    saved_table(ingest.seq_quarantine(tables.gram_rows(spark, tables_dir), 2), "malformed-rows")
    recs = row_tokens(spark, tables_dir, 2).where("cnt >= 1")
    pairs = counting.sum_prefixes(prefixes.valid_prefixes(recs, HEBREW, max_n=2).where("n = 2"))
    pairs = saved_table(counting.context_counts(pairs), "pairs")
    return likeness.words_used_alike(saved_table(likeness.follower_ties(pairs), "scaled-ties"))


def model_after_corrections(spark: SparkSession, tables_dir: str, merges: int = 4) -> DataFrame:
    """The model of files that were corrected or withdrawn after delivery, merged in the order of delivery."""
    lines = saved_table(tables.delivered_lines(spark, tables_dir), "delivered-lines")
    store = DeliveredCounts(spark, new_run_dir(spark, "deliveries"), LATIN_LOWER)
    first, last = lines.agg(F.min("delivery"), F.max("delivery")).first()
    bounds = [] if first is None else [first + (last + 1 - first) * i // merges for i in range(merges + 1)]
    for low, high in zip(bounds, bounds[1:]):
        store.merge(lines.where((F.col("delivery") >= low) & (F.col("delivery") < high)))
    run = build_model(spark, None, None, prefixes=store.counts(), layout="single")
    return run.ranked().select(*MODEL_COLUMNS)


# --- saved model lines ------------------------------------------------------------

def saved_model_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved.parse_model_lines(tables.model_lines(spark, tables_dir))


def saved_model_top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_next_words(saved_model_parse(spark, tables_dir), 5)


def saved_model_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_all(_requests(spark, tables_dir), saved_model_parse(spark, tables_dir))


def model_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trigrams whose rank or score differs between the saved model and its rebuild."""
    rebuilt = saved.parse_model_lines(tables.rebuilt_model_lines(spark, tables_dir))
    return comparison.model_diff(saved_model_parse(spark, tables_dir), rebuilt)


def saved_model_context_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.context_probability_mass(saved_model_parse(spark, tables_dir))


def sort_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order saved score lines into one file, each line unchanged; the ranked rows."""
    parsed = parse_score_lines(tables.model_lines(spark, tables_dir).select("line"))
    run = new_run_dir(spark, "sort")
    ordering.ranked(parsed).select("line", "w1", "w2", "w3", "rank", "p").write.parquet(f"{run}/ranked")
    ranked = spark.read.parquet(f"{run}/ranked")
    export.export_single_file(ranked, f"{run}/model", F.col("line"))
    return ranked.select("w1", "w2", "w3", "rank", "p")


# --- documents --------------------------------------------------------------------

def document_trigram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.document_trigram_records(tables.documents(spark, tables_dir), documents.PUNCTUATED)


def _document_model(spark: SparkSession, tables_dir: str, pattern: str) -> ModelRun:
    docs = tables.documents(spark, tables_dir)
    return build_model(spark, None, None, prefixes=documents.window_prefixes(docs, LETTERS, pattern))


def document_model_punctuated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _document_model(spark, tables_dir, documents.PUNCTUATED).ranked().select(*MODEL_COLUMNS)


def document_model_words_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _document_model(spark, tables_dir, documents.WORDS_ONLY).ranked().select(*MODEL_COLUMNS)


def entry_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five likeliest words after ``of the`` in the model of the documents.

    Only this context is scored, from the saved count table.
    """
    run = RunDir(spark, new_run_dir(spark, "counts"))
    docs = tables.documents(spark, tables_dir)
    count_step(run, None, None, prefixes=documents.window_prefixes(docs, LETTERS, documents.PUNCTUATED))
    counted = ModelRun(spark, run)
    asked = spark.createDataFrame([("of", "the")], "w1 string, w2 string")
    found = evidence.trigram_evidence(evidence.counts_for_contexts(counted.counts(), asked), counted.total())
    return ranking.top_next_words(scoring.with_probability(found), 5).select("rank", "w3", "p")


# --- text lines -------------------------------------------------------------------

def text_model(spark: SparkSession, tables_dir: str) -> ModelRun:
    lines = tables.gram_lines(spark, tables_dir)
    return build_model(spark, None, LATIN_LOWER, lines=ingest.parse_lines(lines, "line"))


def model_build_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the text lines table; the ranked model with its counts."""
    return text_model(spark, tables_dir).ranked().select(*MODEL_COLUMNS)


def text_model_top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_next_words(text_model(spark, tables_dir).ranked(), 5)


# --- file inputs ----------------------------------------------------------------

def sequence_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """``row_key, value`` read from SequenceFiles."""
    from triscore.sources.sequence import read_sequence_file

    return read_sequence_file(spark, path)


def model_from_sequence_files(
    spark: SparkSession,
    path: str,
    count_field: int = 1,
    alphabet: Alphabet = HEBREW,
    run_dir: str | None = None,
    layout: str = "single",
    num_files: int | None = None,
    on_malformed: str = "quarantine",
) -> ModelRun:
    """The whole job from SequenceFiles of n-gram rows to the ordered model file.

    The files are decoded once, into the step ``input`` of the run directory.
    """
    run = RunDir(spark, run_dir or new_run_dir(spark, "model"))
    files = fs.fingerprint(spark, path)
    run.settle("input", {"files": files})
    if run.committed("counts") is None and run.committed("input") is None:
        attempt = run.new_attempt("input")
        sequence_file_rows(spark, path).write.parquet(attempt)
        run.commit("input", attempt)
    decoded = run.committed("input")
    rows = spark.read.parquet(decoded) if decoded else sequence_file_rows(spark, path)
    return build_model(
        spark,
        None,
        alphabet,
        run_dir=run.path,
        lines=ingest.parse_lines(rows, "value", count_field),
        quarantine=ingest.seq_quarantine(rows, count_field) if on_malformed == "fail" else None,
        layout=layout,
        num_files=num_files,
        source={"files": files, "count_field": count_field},
        on_malformed=on_malformed,
    )


def model_from_text_files(
    spark: SparkSession,
    path: str | list[str],
    count_field: int = 1,
    alphabet: Alphabet = LATIN_LOWER,
    run_dir: str | None = None,
    layout: str = "single",
    num_files: int | None = None,
    on_malformed: str = "quarantine",
) -> ModelRun:
    """The whole job from pre-counted text files to the ordered model file.

    Counting reads the lines without positions; only the quarantine numbers
    the lines to report where each malformed one sits.
    """
    from triscore.sources.text import read_lines

    recs = ingest.records(ingest.parse_lines(read_lines(spark, path), "line", count_field))
    return build_model(
        spark,
        recs,
        alphabet,
        run_dir=run_dir,
        quarantine=ingest.text_file_quarantine(spark, path, count_field),
        layout=layout,
        num_files=num_files,
        source={"files": fs.fingerprint(spark, path), "count_field": count_field},
        on_malformed=on_malformed,
    )


def model_from_files(spark: SparkSession, path: str, format: str, **settings) -> ModelRun:
    """The whole job from files whose ``format`` is ``seq`` (SequenceFiles) or ``text``."""
    if format not in ("seq", "text"):
        raise ValueError(f"unknown input format {format!r}; use 'seq' or 'text'")
    build = model_from_sequence_files if format == "seq" else model_from_text_files
    return build(spark, path, **settings)


def model_from_counts(spark: SparkSession, committed_counts: str, run_dir: str | None = None) -> ModelRun:
    """Evidence, scores, ranks and the model file from an already saved count table."""
    run = RunDir(spark, run_dir or new_run_dir(spark, "refresh"))
    if run.committed("counts") is None:
        run.adopt("counts", committed_counts)
    return build_model(spark, None, None, run_dir=run.path)


def collapsed_export(spark: SparkSession, ranked: DataFrame) -> DataFrame:
    """Write the tie-collapsed ordered model as one file and read it back ranked.

    The file keeps the order of each context, so the ranks are the line numbers counted from its first line.
    """
    collapsed = ordering.collapse_ties(ranked.select("w1", "w2", "w3", "p"))
    target = f"{new_run_dir(spark, 'collapsed')}/model"
    export.export_single_file(saved_table(collapsed, "collapsed-model"), target)
    place = F.row_number().over(Window.partitionBy("w1", "w2").orderBy("line_no"))
    return export.read_export(spark, target).select("w1", "w2", "w3", place.alias("rank"), "p")
