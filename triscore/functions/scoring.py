"""The interpolated trigram probability as column arithmetic.

For a trigram ``w1 w2 w3`` with counts

* ``n3``: weight of records starting with ``w1 w2 w3``
* ``c2``: weight of records starting with ``w1 w2``
* ``n2``: weight of records starting with ``w2 w3``
* ``c1``: weight of records starting with ``w2``
* ``n1``: weight of records starting with ``w3``
* ``c0``: weight of records starting with any valid word

the score is ``k3*n3/c2 + (1-k3)*k2*n2/c1 + (1-k3)*(1-k2)*n1/c0`` with
``k = (ln(n + 1) + 1) / (ln(n + 1) + 2)`` for ``n2`` and ``n3``.
A zero divisor makes the score null, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals when ranking.
SCORE_DECIMALS = 9


def interpolation_weight(n: Column) -> Column:
    """``(ln(n + 1) + 1) / (ln(n + 1) + 2)``; 0.5 at n = 0, below 1 for all n."""
    log_n = F.log(n.cast("double") + F.lit(1.0))
    return (log_n + F.lit(1.0)) / (log_n + F.lit(2.0))


def _ratio(num: Column, den: Column) -> Column:
    # try_divide yields null on a zero divisor instead of raising or NaN.
    return F.try_divide(num.cast("double"), den.cast("double"))


def probability(c0: Column, c1: Column, n1: Column, c2: Column, n2: Column, n3: Column) -> Column:
    """The interpolated probability of ``w3`` given ``w1 w2``."""
    k2 = interpolation_weight(n2)
    k3 = interpolation_weight(n3)
    one = F.lit(1.0)
    return (
        k3 * _ratio(n3, c2)
        + (one - k3) * k2 * _ratio(n2, c1)
        + (one - k3) * (one - k2) * _ratio(n1, c0)
    )


def score_key(p: Column) -> Column:
    """The score as compared when ranking: rounded to nine decimals."""
    return F.round(p, SCORE_DECIMALS)
