"""The lookups that give every trigram its five counts.

From a count table ``n, ngram, cnt`` the trigrams to score are the ``n = 3``
rows. Each needs the counts of four sub-grams: its middle word ``w2`` (c1), its
last word ``w3`` (n1), its context ``w1 w2`` (c2) and its suffix ``w2 w3``
(n2), plus the corpus total c0. All lookups are left joins, so no trigram is
lost to a missing count; a count never found becomes 0.

Both bigram lookups join against the same bigram side keyed by ``ngram``, so
Spark shuffles the bigrams once and reuses that exchange for the second join.
When the words are too many to broadcast, the count of the middle word travels
on the context instead, which saves a shuffle of all trigrams by that word.
Each lookup broadcasts its side only when the caller has checked that side's
size; otherwise it is a shuffle join whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.sources.stages import saved

COUNT_COLUMNS = ["c0", "c1", "n1", "c2", "n2", "n3"]


def trigram_frame(counts: DataFrame) -> DataFrame:
    """``w1, w2, w3, n3`` from the ``n = 3`` rows of a count table."""
    words = F.split("ngram", " ", -1)
    return counts.where(F.col("n") == 3).select(
        words[0].alias("w1"), words[1].alias("w2"), words[2].alias("w3"), F.col("cnt").alias("n3")
    )


def subgram_keys(trigrams: DataFrame) -> DataFrame:
    """``w1, w2, w3, key``: the distinct sub-grams each trigram looks up."""
    keys = F.array_distinct(
        F.array(
            F.col("w2"),
            F.col("w3"),
            F.concat_ws(" ", "w1", "w2"),
            F.concat_ws(" ", "w2", "w3"),
        )
    )
    return trigrams.select("w1", "w2", "w3", F.explode(keys).alias("key"))


def lookup_count() -> F.Column:
    """Number of distinct sub-gram keys of a trigram, without exploding them."""
    return (
        F.lit(4)
        - F.when(F.col("w2") == F.col("w3"), 1).otherwise(0)
        - F.when((F.col("w1") == F.col("w2")) & (F.col("w2") == F.col("w3")), 1).otherwise(0)
    )


def _order_side(counts: DataFrame, n: int, alias: str) -> DataFrame:
    return counts.where(F.col("n") == n).select("ngram", "cnt").alias(alias)


def attach_context(trigrams: DataFrame, counts: DataFrame, broadcast: bool = False) -> DataFrame:
    """Adds ``c2``, the count of ``w1 w2``, null when absent."""
    bi = _order_side(counts, 2, "ctx_side")
    bi = F.broadcast(bi) if broadcast else bi
    t = trigrams.alias("t")
    return t.join(bi, F.concat_ws(" ", t.w1, t.w2) == F.col("ctx_side.ngram"), "left").select(
        "t.*", F.col("ctx_side.cnt").alias("c2")
    )


def attach_suffix(trigrams: DataFrame, counts: DataFrame, broadcast: bool = False) -> DataFrame:
    """Adds ``n2``, the count of ``w2 w3``, null when absent."""
    bi = _order_side(counts, 2, "sfx_side")
    bi = F.broadcast(bi) if broadcast else bi
    t = trigrams.alias("t")
    return t.join(bi, F.concat_ws(" ", t.w2, t.w3) == F.col("sfx_side.ngram"), "left").select(
        "t.*", F.col("sfx_side.cnt").alias("n2")
    )


def _word_side(counts: DataFrame, alias: str, broadcast: bool) -> DataFrame:
    side = _order_side(counts, 1, alias)
    return F.broadcast(side) if broadcast else side


def attach_middle_word(trigrams: DataFrame, counts: DataFrame, broadcast: bool = False) -> DataFrame:
    """Adds ``c1``, the count of ``w2``, null when absent."""
    uni = _word_side(counts, "mid_side", broadcast)
    t = trigrams.alias("t")
    return t.join(uni, t.w2 == F.col("mid_side.ngram"), "left").select(
        "t.*", F.col("mid_side.cnt").alias("c1")
    )


def attach_last_word(trigrams: DataFrame, counts: DataFrame, broadcast: bool = False) -> DataFrame:
    """Adds ``n1``, the count of ``w3``, null when absent."""
    uni = _word_side(counts, "last_side", broadcast)
    t = trigrams.alias("t")
    return t.join(uni, t.w3 == F.col("last_side.ngram"), "left").select(
        "t.*", F.col("last_side.cnt").alias("n1")
    )


def attach_total(trigrams: DataFrame, total: DataFrame) -> DataFrame:
    """Adds ``c0`` from a one-row total; an empty total gives no rows."""
    return trigrams.crossJoin(F.broadcast(total.select("c0").where(F.col("c0").isNotNull())))


def attach_context_and_middle_word(trigrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``c2`` and ``c1``. The middle word is looked up once for every context, not for every trigram.

    Every trigram's context is counted wherever the trigram is, so no count is missed.
    """
    contexts = counts.where("n = 2").select("ngram", "cnt", F.substring_index("ngram", " ", -1).alias("w2"))
    words = counts.where("n = 1").select(F.col("ngram").alias("w2"), F.col("cnt").alias("c1"))
    contexts = contexts.join(words, "w2", "left").select("ngram", F.col("cnt").alias("c2"), "c1").alias("known")
    t = trigrams.alias("t")
    return t.join(contexts, F.concat_ws(" ", t.w1, t.w2) == F.col("known.ngram"), "left").select(
        "t.*", "known.c2", "known.c1"
    )


def trigram_evidence(
    counts: DataFrame, total: DataFrame, broadcast_words: bool = False, broadcast_pairs: bool = False
) -> DataFrame:
    """``w1, w2, w3, c0, c1, n1, c2, n2, n3`` with missing counts as 0."""
    tri = trigram_frame(counts)
    if broadcast_words:
        joined = attach_middle_word(attach_context(tri, counts, broadcast_pairs), counts, broadcast_words)
    else:
        joined = attach_context_and_middle_word(tri, counts)
    joined = attach_suffix(joined, counts, broadcast_pairs)
    joined = attach_last_word(joined, counts, broadcast_words)
    joined = attach_total(joined, total)
    return joined.select(
        "w1", "w2", "w3", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


def counts_for_contexts(counts: DataFrame, contexts: DataFrame) -> DataFrame:
    """The part of a count table that scoring the trigrams of some ``contexts`` (``w1, w2``) needs.

    For a few contexts this is a few rows, so the lookups after it shuffle next to nothing.
    What is looked for is saved first: Spark then knows its size and, if it is small, brings
    it to the counts instead of shuffling all of them.
    """
    asked = saved(contexts.select(F.concat_ws(" ", "w1", "w2").alias("context")).distinct(), "asked-contexts")
    context = F.substring_index("ngram", " ", 2)
    trigrams = saved(counts.where("n = 3").join(asked, context == F.col("context"), "left_semi"), "asked-trigrams")
    keys = subgram_keys(trigram_frame(trigrams)).select(F.col("key").alias("ngram")).distinct()
    keys = saved(keys, "asked-keys")
    return trigrams.unionByName(counts.where("n < 3").join(keys, "ngram", "left_semi").select(counts.columns))


def invariant_violations(evidence: DataFrame) -> DataFrame:
    """``w1, w2, w3, rule`` for every broken law of prefix counts."""
    rules = F.array(
        F.when(F.col("n3") > F.col("c2"), F.lit("n3_over_c2")),
        F.when(F.col("n2") > F.col("c1"), F.lit("n2_over_c1")),
        F.when(F.col("n1") > F.col("c0"), F.lit("n1_over_c0")),
        F.when(F.col("n3") <= 0, F.lit("n3_not_positive")),
    )
    return evidence.select("w1", "w2", "w3", F.explode(F.array_compact(rules)).alias("rule"))
