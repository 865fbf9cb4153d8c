"""A back-off model: probabilities that add up to 1 in every context, unseen words included.

Interpolated Kneser-Ney smoothing (Chen and Goodman, 1999) with one discount. Pairs and
words are not weighed by how often they occur but by how many different words stand
before them, so a word known from one phrase alone is not expected elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triscore.sources.stages import saved

DISCOUNT = 0.75
# What an ARPA file gives as the logarithm of 0.
LOG_OF_ZERO = -99.0


def _ratio(number: Column, divisor: Column, otherwise: float) -> Column:
    return F.coalesce(F.try_divide(number.cast("double"), divisor.cast("double")), F.lit(otherwise))


def backoff_model(trigrams: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """``n, ngram, p, backoff`` from ``w1, w2, w3, n3``, one row per trigram and weight.

    There is a row for every trigram, every pair that starts or ends one, and every word
    in one. The chance of an n-gram without a row is the ``backoff`` of its context, 1
    where that has no row either, times the chance of the n-gram without its first word.
    """
    contexts = trigrams.groupBy("w1", "w2").agg(F.sum("n3").alias("weight"), F.count("*").alias("kinds"))
    endings = saved(trigrams.groupBy("w2", "w3").agg(F.count("*").alias("before")), "pair-endings")
    after = endings.groupBy("w2").agg(F.sum("before").alias("weight"), F.count("*").alias("kinds"))
    single = endings.groupBy("w3").agg(F.count("*").alias("pairs"))
    total = endings.agg(F.count("*").alias("total"))
    words = (
        after.withColumnRenamed("w2", "word")
        .join(single.withColumnRenamed("w3", "word"), "word", "full")
        .join(trigrams.select(F.col("w1").alias("word")).distinct(), "word", "full")
        .crossJoin(F.broadcast(total))
    )
    words = words.select(
        "word",
        "weight",
        F.coalesce(F.col("pairs") / F.col("total"), F.lit(0.0)).alias("p"),
        _ratio(discount * F.col("kinds"), F.col("weight"), 1.0).alias("backoff"),
    )
    words = saved(words, "word-chances")
    first = words.select(F.col("word").alias("w1"), F.col("weight").alias("follow"), F.col("backoff").alias("rest"))
    second = words.select(F.col("word").alias("w2"), F.col("p").alias("alone"))
    pairs = contexts.join(endings.toDF("w1", "w2", "before"), ["w1", "w2"], "full").join(first, "w1").join(second, "w2")
    known = F.greatest(F.coalesce("before", F.lit(0)) - discount, F.lit(0.0))
    pairs = pairs.select(
        "w1",
        "w2",
        "weight",
        (_ratio(known, F.col("follow"), 0.0) + F.col("rest") * F.col("alone")).alias("p"),
        _ratio(discount * F.col("kinds"), F.col("weight"), 1.0).alias("backoff"),
    )
    pairs = saved(pairs, "pair-chances")
    shorter = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("p").alias("shorter"))
    chance = (F.col("n3") - discount) / F.col("weight") + F.col("backoff") * F.col("shorter")
    longest = trigrams.join(pairs.drop("p"), ["w1", "w2"]).join(shorter, ["w2", "w3"]).select(
        F.lit(3).alias("n"), F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"), chance.alias("p"), F.lit(None).cast("double").alias("backoff")
    )
    return (
        words.select(F.lit(1).alias("n"), F.col("word").alias("ngram"), "p", "backoff")
        .unionByName(pairs.select(F.lit(2).alias("n"), F.concat_ws(" ", "w1", "w2").alias("ngram"), "p", "backoff"))
        .unionByName(longest)
    )


def arpa_lines(model: DataFrame) -> DataFrame:
    """``section, ngram, value``: the lines of an ARPA file, in the order of the first two columns."""
    sizes = {row.n: row.rows for row in model.groupBy("n").agg(F.count("*").alias("rows")).collect()}
    head = "\n".join(["\\data\\", *(f"ngram {n}={sizes.get(n, 0)}" for n in (1, 2, 3))])
    marks = [(0, "", head), *((2 * n - 1, "", f"\n\\{n}-grams:") for n in (1, 2, 3)), (7, "", "\n\\end\\")]
    log = lambda chance: F.format_string("%.7f", F.when(chance > 0, F.log10(chance)).otherwise(LOG_OF_ZERO))
    entry = F.concat_ws("\t", log(F.col("p")), "ngram", F.when(F.col("n") < 3, log(F.col("backoff"))))
    entries = model.select((2 * F.col("n")).alias("section"), "ngram", entry.alias("value"))
    return entries.unionByName(model.sparkSession.createDataFrame(marks, "section int, ngram string, value string"))
