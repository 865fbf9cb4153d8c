"""Alphabets that decide which tokens are words.

A token is valid when it is non-empty and every character belongs to the
alphabet. Nothing is normalised: case, vowel points and presentation forms are
kept as written, so they make a token invalid unless the alphabet holds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Alphabet:
    """A set of characters written as the body of a Java regex character class."""

    char_class: str
    name: str = "custom"

    @property
    def token_pattern(self) -> str:
        # \A and \z anchor the whole token; $ would also match before a final newline.
        return rf"\A[{self.char_class}]+\z"

    def is_valid(self, token: Column) -> Column:
        """True when ``token`` is a non-empty run of alphabet characters."""
        return token.rlike(self.token_pattern)

    def leading_valid(self, tokens: Column) -> Column:
        """Number of leading valid tokens of an array: the longest valid prefix."""
        first_bad = F.array_position(
            F.transform(tokens, lambda t: ~t.rlike(self.token_pattern)), True
        )
        return F.when(first_bad == 0, F.size(tokens)).otherwise(first_bad - 1).cast("int")


# Hebrew letters U+05D0 (alef) to U+05EA (tav), the alphabet of the book n-grams.
HEBREW = Alphabet("א-ת", "hebrew")
# Lower-case ASCII letters a to z.
LATIN_LOWER = Alphabet("a-z", "latin-lower")
# Any Unicode letter, general category L.
LETTERS = Alphabet(r"\p{L}", "letters")
