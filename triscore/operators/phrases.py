"""Whole phrases from a model: the likeliest next word, followed again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.sources.stages import saved

DOUBLINGS = 3


def complete_phrases(top: DataFrame, doublings: int = DOUBLINGS) -> DataFrame:
    """``w1, w2, phrase, words, p``: up to ``2 ** doublings`` words after every context.

    ``top`` has one row per context: its likeliest next word ``w3`` and the score
    ``p``. A phrase ends early at a context without one. Every round appends to
    each phrase the phrase of the context where it ends, which doubles its length,
    so eight words take three joins. ``p`` is the product of the scores.
    """
    phrases = saved(
        top.select("w1", "w2", F.array("w3").alias("found"), F.array("p").alias("scores")), "phrases"
    )
    for _ in range(doublings):
        spoken = F.concat(F.array("w1", "w2"), "found")
        ends = phrases.withColumn("end1", F.get(spoken, F.size(spoken) - 2)).withColumn("end2", F.get(spoken, F.size(spoken) - 1))
        following = phrases.select(
            F.col("w1").alias("end1"), F.col("w2").alias("end2"), F.col("found").alias("more"), F.col("scores").alias("more_scores")
        )
        longer = ends.join(following, ["end1", "end2"], "left").select(
            "w1",
            "w2",
            F.when(F.col("more").isNull(), F.col("found")).otherwise(F.concat("found", "more")).alias("found"),
            F.when(F.col("more").isNull(), F.col("scores")).otherwise(F.concat("scores", "more_scores")).alias("scores"),
        )
        phrases = saved(longer, "phrases")
    return phrases.select(
        "w1",
        "w2",
        F.array_join("found", " ").alias("phrase"),
        F.size("found").alias("words"),
        F.aggregate("scores", F.lit(1.0), lambda product, p: product * p).alias("p"),
    )
