"""Prefix expansion and the alphabet filter.

Every record contributes its weight to each of its leading prefixes
``t1``, ``t1 t2``, ... ``t1..tm``. A prefix is valid when all its tokens are;
an invalid token removes that prefix and all longer ones, while the shorter
clean prefixes survive. Words are therefore counted only where they start a
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triscore.functions.alphabet import Alphabet


def _prefix_text(tokens, n):
    return F.array_join(F.slice(tokens, 1, n), " ")


def expand_prefixes(recs: DataFrame, alphabet: Alphabet, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every prefix of every record: ``keep..., n, ngram, cnt, valid``."""
    with_len = recs.select(
        *keep, "tokens", "cnt", alphabet.leading_valid(F.col("tokens")).alias("_valid_len")
    ).where(F.size("tokens") >= 1)
    exploded = with_len.select(
        *keep, "tokens", "cnt", "_valid_len", F.explode(F.sequence(F.lit(1), F.size("tokens"))).alias("n")
    )
    return exploded.select(
        *keep,
        F.col("n").cast("int").alias("n"),
        _prefix_text(F.col("tokens"), F.col("n")).alias("ngram"),
        "cnt",
        (F.col("n") <= F.col("_valid_len")).alias("valid"),
    )


def valid_prefixes(
    recs: DataFrame, alphabet: Alphabet, keep: list[str] | tuple[str, ...] = (), max_n: int | None = None
) -> DataFrame:
    """The valid prefixes only: ``keep..., n, ngram, cnt``.

    Only prefixes up to the record's longest valid prefix are generated, so
    invalid ones never reach the shuffle; ``max_n`` bounds the length. The
    longest valid prefix is joined once and each shorter one is cut from it
    at its n-th space; tokens hold no spaces, so the cut is exact.
    """
    valid_len = alphabet.leading_valid(F.col("tokens"))
    if max_n is not None:
        valid_len = F.least(valid_len, F.lit(max_n))
    longest = recs.select(*keep, "tokens", "cnt", valid_len.alias("_valid_len")).select(
        *keep, "cnt", "_valid_len", _prefix_text(F.col("tokens"), F.col("_valid_len")).alias("_longest")
    )
    # Lengths 1.._valid_len, none when it is 0; a generator rather than a
    # filter, so the alphabet check is not pushed back before a spread.
    lengths = F.slice(F.sequence(F.lit(1), F.greatest(F.col("_valid_len"), F.lit(1))), 1, F.col("_valid_len"))
    exploded = longest.select(*keep, "cnt", "_longest", F.explode(lengths).alias("n"))
    return exploded.select(
        *keep,
        F.col("n").cast("int").alias("n"),
        F.expr("substring_index(_longest, ' ', n)").alias("ngram"),
        "cnt",
    )
