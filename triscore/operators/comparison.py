"""What changed between two models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.functions.scoring import score_key
from triscore.operators.ordering import ranked


def _ranked_once(model: DataFrame, side: str) -> DataFrame:
    """Each trigram once, with its highest score, and its rank."""
    once = model.groupBy("w1", "w2", "w3").agg(F.max("p").alias("p"))
    return ranked(once).select("w1", "w2", "w3", F.col("rank").alias(f"{side}_rank"), F.col("p").alias(f"{side}_p"))


def model_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """``w1, w2, w3, old_rank, new_rank, old_p, new_p`` of the trigrams that differ.

    A trigram differs if only one model has it, or if its rank or its score,
    rounded as for ranking, changed. Where a model lacks it, rank and score are
    null; a null score beside a rank is an undefined one.
    """
    both = _ranked_once(old, "old").join(_ranked_once(new, "new"), ["w1", "w2", "w3"], "full")
    same_rank = F.col("old_rank").eqNullSafe(F.col("new_rank"))
    same_score = score_key(F.col("old_p")).eqNullSafe(score_key(F.col("new_p")))
    return both.where(~(same_rank & same_score)).select("w1", "w2", "w3", "old_rank", "new_rank", "old_p", "new_p")
