"""The model's order: by context, likeliest next word first.

Within a context ``(w1, w2)`` rows are ordered by score descending with
undefined scores first, then by ``w3`` in code point order. Scores equal after
rounding to nine decimals tie. Contexts are ordered by ``w1`` then ``w2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triscore.functions.scoring import score_key


def model_order_in_context() -> list[Column]:
    """Sort keys within a context."""
    return [score_key(F.col("p")).desc_nulls_first(), F.col("w3").asc()]


def model_order() -> list[Column]:
    """Sort keys of the whole ordered model."""
    return [F.col("w1").asc(), F.col("w2").asc(), *model_order_in_context()]


def context_window() -> Window:
    return Window.partitionBy("w1", "w2").orderBy(*model_order_in_context())


def ranked(model: DataFrame) -> DataFrame:
    """Adds ``rank``, the 1-based position in the context; every row kept."""
    return model.withColumn("rank", F.row_number().over(context_window()))


def collapse_ties(model: DataFrame) -> DataFrame:
    """One row per context and rounded score, keeping the smallest ``w3``.

    Tied rows are adjacent in context order, so a row survives when its
    predecessor has a different score; undefined scores tie with each other.
    The survivors are re-ranked within the context in the same partitioning.
    """
    w = context_window()
    key = score_key(F.col("p"))
    prev = F.lag(key, 1).over(w)
    first = F.row_number().over(w) == 1
    kept = model.withColumn("_keep", first | ~prev.eqNullSafe(key)).where("_keep").drop("_keep")
    return kept.withColumn("rank", F.row_number().over(w))
