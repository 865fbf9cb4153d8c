"""Corpus statistics per step, exact and estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.operators.evidence import lookup_count
from triscore.operators.prefixes import valid_prefixes

_COUNT_METRICS = ["unigrams", "bigrams", "trigrams", "longer", "lookups", "model_rows"]


def input_stats(figures: DataFrame, malformed: DataFrame, total: DataFrame) -> DataFrame:
    """One row: ``records, malformed, valid_prefixes, c0``, from what the count step saved.

    ``figures`` has ``valid, records``: how many records have so many valid words in front.
    """
    rec = figures.agg(
        F.sum("records").alias("records"), F.sum(F.col("valid") * F.col("records")).alias("valid_prefixes")
    )
    bad = malformed.agg(F.count(F.lit(1)).alias("malformed"))
    return rec.crossJoin(bad).crossJoin(total.agg(F.max("c0").alias("c0")))


def count_stats(counts: DataFrame) -> DataFrame:
    """One row of distinct n-gram figures from a saved count table.

    Lookups are the distinct sub-gram keys of each trigram: four, less one
    when ``w2 = w3`` and one more when all three words are equal. Every
    trigram is a model row.
    """
    words = F.split("ngram", " ", -1)
    tri = F.col("n") == 3
    return counts.select(
        "n", F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"), F.get(words, 2).alias("w3")
    ).agg(
        F.count_if(F.col("n") == 1).alias("unigrams"),
        F.count_if(F.col("n") == 2).alias("bigrams"),
        F.count_if(tri).alias("trigrams"),
        F.count_if(F.col("n") > 3).alias("longer"),
        F.sum(F.when(tri, lookup_count())).alias("lookups"),
        F.count_if(tri).alias("model_rows"),
    )


def volume_profile(inputs: DataFrame, counts_row: DataFrame) -> DataFrame:
    """``metric, value`` rows from the two one-row statistics."""
    metrics = ["records", "malformed", "valid_prefixes", "c0", *_COUNT_METRICS]
    both = inputs.crossJoin(counts_row)
    stacked = F.stack(
        F.lit(len(metrics)),
        *[x for m in metrics for x in (F.lit(m), F.coalesce(F.col(m), F.lit(0)).cast("bigint"))],
    )
    return both.select(stacked.alias("metric", "value"))


def approx_volume_profile(recs: DataFrame, alphabet: Alphabet, relative_error: float = 0.01) -> DataFrame:
    """``metric, value``: estimated distinct uni-, bi- and trigrams in one pass.

    HyperLogLog++ sketches merge map-side, so nothing but sketches is shuffled.
    """
    pre = valid_prefixes(recs.select("tokens", F.lit(1).alias("cnt")), alphabet, max_n=3)
    est = pre.agg(
        *[
            F.approx_count_distinct(F.when(F.col("n") == n, F.col("ngram")), relative_error).alias(name)
            for n, name in ((1, "unigrams"), (2, "bigrams"), (3, "trigrams"))
        ]
    )
    stacked = F.stack(
        F.lit(3), *[x for m in ("unigrams", "bigrams", "trigrams") for x in (F.lit(m), F.col(m).cast("double"))]
    )
    return est.select(stacked.alias("metric", "value"))
