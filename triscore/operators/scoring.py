"""Scores of the trigram model from its evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.functions.scoring import interpolation_weight, probability


def interpolation_weights(evidence: DataFrame) -> DataFrame:
    """``w1, w2, w3, k2, k3``."""
    return evidence.select(
        "w1", "w2", "w3",
        interpolation_weight(F.col("n2")).alias("k2"),
        interpolation_weight(F.col("n3")).alias("k3"),
    )


def with_probability(evidence: DataFrame) -> DataFrame:
    """The evidence with ``p`` added."""
    return evidence.withColumn(
        "p",
        probability(F.col("c0"), F.col("c1"), F.col("n1"), F.col("c2"), F.col("n2"), F.col("n3")),
    )


def trigram_probability(evidence: DataFrame) -> DataFrame:
    """``w1, w2, w3, p``: the model."""
    return with_probability(evidence).select("w1", "w2", "w3", "p")


def undefined_probability(evidence: DataFrame) -> DataFrame:
    """Trigrams with a null score: ``w1, w2, w3, c1, n2, n3``."""
    return with_probability(evidence).where(F.col("p").isNull()).select("w1", "w2", "w3", "c1", "n2", "n3")
