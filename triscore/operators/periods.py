"""Models of parts of a corpus, split by year, and tests of a model on later years.

A book n-gram row holds its year in field 1 and its match count, the weight, in
field 2. A row is malformed unless both are integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet
from triscore.functions.scoring import probability, score_key
from triscore.operators import ingest
from triscore.operators.prefixes import valid_prefixes


def parse_dated_rows(rows: DataFrame) -> DataFrame:
    """Adds the parsed line of each row, with its ``year``; see ``ingest.parse_lines``."""
    year, weight = ingest.parsed_line(F.col("value"), 1), ingest.parsed_line(F.col("value"), 2)
    return ingest.with_parsed(
        rows,
        weight["tokens"].alias("tokens"),
        weight["cnt"].alias("cnt"),
        year["cnt"].alias("year"),
        F.coalesce(weight["reason"], year["reason"]).alias("reason"),
    )


def dated_records(parsed: DataFrame) -> DataFrame:
    """``year, tokens, cnt`` of the well-formed rows."""
    return ingest.records(parsed, keep=[ingest.parsed_field("year")])


def decade(year: Column) -> Column:
    """The year rounded down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def period_counts(recs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """``period, n, ngram, cnt``: the count tables of all periods, each a corpus of its own."""
    prefixes = valid_prefixes(recs, alphabet, keep=["period"], max_n=3)
    return prefixes.groupBy("period", "n", "ngram").agg(F.sum("cnt").alias("cnt"))


def period_scores(counts: DataFrame) -> DataFrame:
    """``period, w1, w2, w3, p``: every period's model, from its own counts and total.

    The count of the middle word comes with the context, so the trigrams are
    shuffled for the context, the suffix and the last word only. Periods are few,
    and their totals are broadcast.
    """
    split = F.split("ngram", " ", -1)
    word = lambda name, count: counts.where("n = 1").select("period", F.col("ngram").alias(name), F.col("cnt").alias(count))
    pair = lambda first, second, count: counts.where("n = 2").select(
        "period", split[0].alias(first), split[1].alias(second), F.col("cnt").alias(count)
    )
    trigrams = counts.where("n = 3").select(
        "period", split[0].alias("w1"), split[1].alias("w2"), split[2].alias("w3"), F.col("cnt").alias("n3")
    )
    contexts = pair("w1", "w2", "c2").join(word("w2", "c1"), ["period", "w2"], "left")
    totals = counts.where("n = 1").groupBy("period").agg(F.sum("cnt").alias("c0"))
    found = (
        trigrams.join(contexts, ["period", "w1", "w2"], "left")
        .join(pair("w2", "w3", "n2"), ["period", "w2", "w3"], "left")
        .join(word("w3", "n1"), ["period", "w3"], "left")
        .join(F.broadcast(totals), "period")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    p = probability(*[count(name) for name in ("c0", "c1", "n1", "c2", "n2", "n3")])
    return found.select("period", "w1", "w2", "w3", p.alias("p"))


def likeliest_by_period(scores: DataFrame) -> DataFrame:
    """``period, w1, w2, w3, p, prev_w3``: each context's likeliest word, and the one it had in the
    latest earlier period in which it has any."""
    order = F.struct((-score_key(F.col("p"))).alias("key"), "w3", "p")
    best = scores.where("p is not null").groupBy("period", "w1", "w2").agg(F.min(order).alias("best"))
    earlier = Window.partitionBy("w1", "w2").orderBy("period")
    return best.select("period", "w1", "w2", "best.w3", "best.p").withColumn("prev_w3", F.lag("w3").over(earlier))


def accuracy_by_year(recs: DataFrame, top: DataFrame, alphabet: Alphabet) -> DataFrame:
    """``year, total, known, top1, top5``: how much weight of ``recs`` the model foresees.

    ``top`` holds the five likeliest words of every context. The weight is summed
    per year and trigram before it meets the model.
    """
    words = F.slice("tokens", 1, 3)
    asked = (
        recs.where((F.size(words) == 3) & F.forall(words, alphabet.is_valid))
        .groupBy("year", words[0].alias("w1"), words[1].alias("w2"), words[2].alias("w3"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    guesses = top.groupBy("w1", "w2").agg(F.sort_array(F.collect_list(F.struct("rank", "w3"))).alias("guesses"))
    place = F.array_position(F.col("guesses.w3"), F.col("w3"))
    weight = lambda condition: F.sum(F.when(condition, F.col("cnt")).otherwise(0))
    return asked.join(guesses, ["w1", "w2"], "left").groupBy("year").agg(
        F.sum("cnt").alias("total"),
        weight(F.col("guesses").isNotNull()).alias("known"),
        weight(place == 1).alias("top1"),
        weight(place >= 1).alias("top5"),
    )
