"""How the use of words and phrases changed over the years.

Each year, or decade, of dated records is a corpus of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.operators.prefixes import valid_prefixes


def usage_curves(recs: DataFrame, alphabet: Alphabet, reach: int = 3) -> DataFrame:
    """``year, n, ngram, cnt, share, smoothed`` from ``year, tokens, cnt``.

    ``share`` is the n-gram's part of the year's total, and ``smoothed`` its mean over
    the years up to ``reach`` away. A year without any valid n-gram is left out of the
    mean; in the others a missing n-gram has a share of 0. Years are few, so their
    totals are broadcast; an n-gram has at most one row per year.
    """
    counts = valid_prefixes(recs, alphabet, keep=["year"]).groupBy("year", "n", "ngram").agg(F.sum("cnt").alias("cnt"))
    words = valid_prefixes(recs, alphabet, keep=["year"], max_n=1)
    near = Window.orderBy("year").rangeBetween(-reach, reach)
    years = words.groupBy("year").agg(F.sum("cnt").alias("total")).withColumn("years", F.count("*").over(near))
    shared = counts.join(F.broadcast(years), "year").withColumn("share", F.col("cnt") / F.col("total"))
    around = Window.partitionBy("n", "ngram").orderBy("year").rangeBetween(-reach, reach)
    return shared.select(
        "year", "n", "ngram", "cnt", "share", (F.sum("share").over(around) / F.col("years")).alias("smoothed")
    )


def set_phrases(recs: DataFrame, alphabet: Alphabet, most: int = 100) -> DataFrame:
    """``period, rank, w1, w2, cnt, score`` from ``period, tokens, cnt``: the pairs of each period that
    occur together most clearly more often than their words alone would have it.

    ``score`` is the log-likelihood ratio of the table `starts with w1 or not` by `ends in
    w2 or not`. Scores that agree to two decimals are ordered by the words.
    """
    longest = valid_prefixes(recs, alphabet, keep=["period"], max_n=2).where("n = 2")
    words = F.split("ngram", " ", -1)
    pairs = longest.groupBy("period", "ngram").agg(F.sum("cnt").alias("cnt")).select(
        "period", words[0].alias("w1"), words[1].alias("w2"), "cnt"
    )
    whole = lambda keys, name: pairs.groupBy("period", *keys).agg(F.sum("cnt").cast("double").alias(name))
    found = (
        pairs.join(whole(["w1"], "first"), ["period", "w1"])
        .join(whole(["w2"], "second"), ["period", "w2"])
        .join(F.broadcast(whole([], "total")), "period")
    )
    first, second, total, cnt = (F.col(name) for name in ("first", "second", "total", "cnt"))

    def cell(held: Column, row: Column, column: Column) -> Column:
        return F.when(held > 0, held * F.log(held * total / (row * column))).otherwise(0.0)

    score = 2 * (
        cell(cnt, first, second)
        + cell(first - cnt, first, total - second)
        + cell(second - cnt, total - first, second)
        + cell(total - first - second + cnt, total - first, total - second)
    )
    clear = found.where(cnt > first * second / total).withColumn("score", score)
    order = Window.partitionBy("period").orderBy(F.round("score", 2).desc(), "w1", "w2")
    ranked = clear.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("period", "rank", "w1", "w2", "cnt", "score")
