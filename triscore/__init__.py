"""triscore: a Spark-native builder of next-word models from weighted n-gram corpora.

The model scores every trigram ``w1 w2 w3`` with an interpolated probability of
``w3`` given ``w1 w2`` (Thede and Harper's second-order smoothing) from prefix
counts of weighted n-gram records. Every step is an ordinary DataFrame
transformation built from Spark's own operators.
"""

from triscore.functions.alphabet import HEBREW, LATIN_LOWER, LETTERS, Alphabet

__all__ = ["Alphabet", "HEBREW", "LATIN_LOWER", "LETTERS"]
