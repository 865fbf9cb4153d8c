"""Views of the model as it is presented and served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triscore.functions.scoring import score_key


def top_next_words(model: DataFrame, k: int = 5) -> DataFrame:
    """``w1, w2, rank, w3, p``: the k best scored words of every context.

    Undefined scores are skipped. ``row_number() <= k`` plans as a group limit
    that also runs before the shuffle, so a hot context sends at most k rows
    per task.
    """
    w = Window.partitionBy("w1", "w2").orderBy(score_key(F.col("p")).desc(), F.col("w3").asc())
    return (
        model.where(F.col("p").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("w1", "w2", "rank", "w3", "p")
    )


def first_word_order() -> list:
    return [F.col("w2").asc(), score_key(F.col("p")).desc_nulls_first(), F.col("w3").asc()]


def rows_by_first_word(model: DataFrame, k: int = 5) -> DataFrame:
    """``w1, pos, w2, w3, p``: the first k ordered model rows of every first word."""
    w = Window.partitionBy("w1").orderBy(*first_word_order())
    return (
        model.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("w1", "pos", "w2", "w3", "p")
    )


def context_continuations(ranked_model: DataFrame) -> DataFrame:
    """``w1, w2, c2, words, probs``: each context's words and scores in rank order."""
    grouped = ranked_model.groupBy("w1", "w2").agg(
        F.max("c2").alias("c2"), F.sort_array(F.collect_list(F.struct("rank", "w3", "p"))).alias("_r")
    )
    return grouped.select(
        "w1", "w2", "c2",
        F.col("_r.w3").alias("words"),
        F.col("_r.p").alias("probs"),
    )


def context_probability_mass(model: DataFrame) -> DataFrame:
    """``w1, w2, trigrams, undefined, mass``: the score carried by each context."""
    return model.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("trigrams"),
        F.count_if(F.col("p").isNull()).alias("undefined"),
        F.sum("p").alias("mass"),
    )


def context_fanout(model: DataFrame, k: int = 20) -> DataFrame:
    """``rank, w1, w2, continuations, c2``: the k contexts with most continuations."""
    per_context = model.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("continuations"), F.max("c2").alias("c2"))
    top = per_context.orderBy(F.desc("continuations"), "w1", "w2").limit(k)
    w = Window.orderBy(F.desc("continuations"), "w1", "w2")
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "w1", "w2", "continuations", "c2")


def first_word_volume(model: DataFrame, word_counts: DataFrame) -> DataFrame:
    """``w1, contexts, trigrams, weight, share``: model size per first word.

    Contexts are counted by two plain aggregations, per context and then per
    word, which both combine map-side; a hot first word never gathers its
    distinct contexts in one task.
    """
    per_context = model.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("_rows"))
    per_word = per_context.groupBy("w1").agg(
        F.count(F.lit(1)).alias("contexts"),
        F.sum("_rows").alias("trigrams"),
    )
    total = model.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_word.join(word_counts.select(F.col("w").alias("w1"), F.col("cnt").alias("weight")), "w1", "left")
        .crossJoin(F.broadcast(total))
        .select("w1", "contexts", "trigrams", "weight", (F.col("trigrams") / F.col("_total")).alias("share"))
    )
