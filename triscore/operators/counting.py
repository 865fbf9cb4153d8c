"""Counts of valid n-gram prefixes, the split by order and the corpus total.

The count table ``n, ngram, cnt`` holds every valid prefix of any length with
its summed weight. It is the only aggregate over raw records; Spark combines it
map-side before the shuffle, so hot words cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.operators import ingest
from triscore.operators.prefixes import valid_prefixes


def ngram_counts(recs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """``n, ngram, cnt``: summed weight of every distinct valid prefix."""
    return sum_prefixes(valid_prefixes(recs, alphabet))


def sum_prefixes(prefixes: DataFrame) -> DataFrame:
    """``n, ngram, cnt`` summed per n-gram from valid prefix rows."""
    return prefixes.groupBy("n", "ngram").agg(F.sum("cnt").alias("cnt"))


def line_counts(parsed: DataFrame, alphabet: Alphabet) -> DataFrame:
    """``n, ngram, cnt`` from ``ingest.parse_lines``, with two more kinds of row, so that lines are parsed once.

    Rows with ``n`` 0 say how many records (``cnt``) have so many valid words in front
    (``ngram``). Rows with ``n`` -1 hold a malformed line as JSON, with its other columns
    and the reason, and the number of its copies.
    """
    reason = ingest.parsed_field("reason")
    malformed = F.to_json(F.struct(*[name for name in parsed.columns if name != ingest.PARSED], reason))
    valid = F.when(reason.isNull(), alphabet.leading_valid(ingest.parsed_field("tokens"))).otherwise(-1)
    words = F.slice(ingest.parsed_field("tokens"), 1, F.greatest(valid, F.lit(0)))
    longest = parsed.select(
        valid.alias("valid"),
        ingest.parsed_field("cnt"),
        F.when(valid < 0, malformed).otherwise(F.array_join(words, " ")).alias("longest"),
    )
    lengths = F.sequence(F.least("valid", F.lit(0)), F.greatest("valid", F.lit(-1)))
    entries = longest.select("valid", "cnt", "longest", F.explode(lengths).alias("n"))
    ngram = (
        F.when(F.col("n") > 0, F.expr("substring_index(longest, ' ', n)"))
        .when(F.col("n") == 0, F.col("valid").cast("string"))
        .otherwise(F.col("longest"))
    )
    cnt = F.when(F.col("n") > 0, F.col("cnt")).otherwise(1)
    return sum_prefixes(entries.select(F.col("n").cast("int").alias("n"), ngram.alias("ngram"), cnt.alias("cnt")))


def corpus_total_from_records(recs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """One row ``c0``: weight of the records whose first token is valid; null if none."""
    first_ok = recs.where(F.size("tokens") >= 1).where(alphabet.is_valid(F.get(F.col("tokens"), 0)))
    return first_ok.agg(F.sum("cnt").alias("c0"))


def corpus_total(counts: DataFrame) -> DataFrame:
    """One row ``c0`` from a count table: the sum of its unigram counts."""
    return counts.where(F.col("n") == 1).agg(F.sum("cnt").alias("c0"))


def _words(counts: DataFrame, n: int) -> DataFrame:
    return counts.where(F.col("n") == n).select(F.split("ngram", " ", -1).alias("_w"), "cnt")


def word_counts(counts: DataFrame) -> DataFrame:
    """``w, cnt``: the unigram rows."""
    return counts.where(F.col("n") == 1).select(F.col("ngram").alias("w"), "cnt")


def context_counts(counts: DataFrame) -> DataFrame:
    """``w1, w2, cnt``: the bigram rows split into words."""
    return _words(counts, 2).select(
        F.col("_w")[0].alias("w1"), F.col("_w")[1].alias("w2"), "cnt"
    )


def trigram_counts(counts: DataFrame) -> DataFrame:
    """``w1, w2, w3, cnt``: the trigram rows, the trigrams to score."""
    return _words(counts, 3).select(
        F.col("_w")[0].alias("w1"), F.col("_w")[1].alias("w2"), F.col("_w")[2].alias("w3"), "cnt"
    )
