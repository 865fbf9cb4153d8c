"""Data-quality views of the input and the evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet


def invalid_token_report(recs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """``token, occurrences, weight`` for every distinct token the alphabet rejects.

    Every position of every record is looked at; the aggregation combines
    map-side, so a frequent bad token such as the empty one costs one partial
    row per task.
    """
    tokens = recs.select(F.explode("tokens").alias("token"), "cnt")
    return (
        tokens.where(~alphabet.is_valid(F.col("token")))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("cnt").alias("weight"))
    )


def lookup_miss_profile(evidence_with_p: DataFrame, collapsed: DataFrame) -> DataFrame:
    """One row: ``trigrams, n1_zero, n2_zero, undefined, after_collapse``."""
    stats = evidence_with_p.agg(
        F.count(F.lit(1)).alias("trigrams"),
        F.count_if(F.col("n1") == 0).alias("n1_zero"),
        F.count_if(F.col("n2") == 0).alias("n2_zero"),
        F.count_if(F.col("p").isNull()).alias("undefined"),
    )
    after = collapsed.agg(F.count(F.lit(1)).alias("after_collapse"))
    return stats.crossJoin(after).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("trigrams", "n1_zero", "n2_zero", "undefined", "after_collapse")]
    )
