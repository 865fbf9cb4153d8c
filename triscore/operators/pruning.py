"""A smaller back-off model that predicts almost as well.

A trigram is left out if its context's back-off gives nearly the same chance without it.
What that costs is the relative entropy between the model with and without the trigram,
weighed by how often its context occurs (Stolcke, 1998).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.sources.stages import saved


def trigram_losses(model: DataFrame, trigrams: DataFrame) -> DataFrame:
    """``w1, w2, w3, p, shorter, backoff, unseen, loss`` for every trigram of ``backoff.backoff_model``.

    ``trigrams`` (``w1, w2, w3, n3``) are those that the model was built from. ``shorter``
    is the chance of ``w3`` after ``w2`` alone, ``unseen`` the sum of these chances over the
    words that the context has no trigram for, and ``loss`` the growth of the model's
    perplexity, as a share of it, if only this trigram were left out.
    """
    words = F.split("ngram", " ", -1)
    pairs = model.where("n = 2").select(words[0].alias("w1"), words[1].alias("w2"), "p", "backoff")
    listed = model.where("n = 3").select(words[0].alias("w1"), words[1].alias("w2"), words[2].alias("w3"), "p")
    known = saved(listed.join(pairs.toDF("w2", "w3", "shorter", "_").drop("_"), ["w2", "w3"]), "known-trigrams")
    total = trigrams.agg(F.sum("n3").cast("double").alias("total"))
    shares = trigrams.groupBy("w1", "w2").agg(F.sum("n3").alias("weight")).crossJoin(F.broadcast(total))
    unseen = F.greatest(1 - F.sum("shorter"), F.lit(0.0)).alias("unseen")
    contexts = (
        known.groupBy("w1", "w2").agg(unseen)
        .join(shares.select("w1", "w2", (F.col("weight") / F.col("total")).alias("share")), ["w1", "w2"])
        .join(pairs.drop("p"), ["w1", "w2"])
    )
    p, shorter, backoff, left = (F.col(name) for name in ("p", "shorter", "backoff", "unseen"))
    without = (backoff * left + p) / (left + shorter)
    distance = p * F.log(p / (without * shorter)) - backoff * left * F.log(without / backoff)
    return known.join(contexts, ["w1", "w2"]).select(
        "w1", "w2", "w3", "p", "shorter", "backoff", "unseen", F.expm1(F.col("share") * distance).alias("loss")
    )


def pruned_model(model: DataFrame, losses: DataFrame, least_loss: float) -> DataFrame:
    """``n, ngram, p, backoff``: ``model`` without the trigrams whose ``loss`` is below ``least_loss``.

    The back-off of their contexts grows by what they leave free, so all chances still
    add up to 1. Pairs and words all stay, as unseen trigrams are scored by them.
    """
    out = F.col("loss") < least_loss
    freed = losses.where(out).groupBy("w1", "w2").agg(
        F.sum("p").alias("freed"), F.sum("shorter").alias("spread"), F.first("unseen").alias("unseen")
    )
    freed = freed.select(F.lit(2).alias("n"), F.concat_ws(" ", "w1", "w2").alias("ngram"), "freed", "spread", "unseen")
    grown = (F.col("backoff") * F.col("unseen") + F.col("freed")) / (F.col("unseen") + F.col("spread"))
    shorter = model.where("n < 3").join(freed, ["n", "ngram"], "left").select(
        "n", "ngram", "p", F.coalesce(grown, F.col("backoff")).alias("backoff")
    )
    kept = losses.where(~out).select(
        F.lit(3).alias("n"), F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"), "p", F.lit(None).cast("double").alias("backoff")
    )
    return shorter.unionByName(kept)
