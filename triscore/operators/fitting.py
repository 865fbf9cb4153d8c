"""Weights of the trigram, pair and word shares in a score, learned from text the counts have not seen.

The score's formula sets the weights by the counts alone. Here they are chosen so that
later text becomes as likely as possible, separately for contexts of each size: a
frequent context can be trusted with more weight than a rare one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triscore.functions.scoring import interpolation_weight
from triscore.operators import evidence

SHARES = ("by_trigram", "by_pair", "by_word")
# Allowed distance from the smallest possible loss, as a part of it.
TOLERANCE = 1e-6
STEPS = [1.0, 0.99, 0.9, *(0.5**i for i in range(1, 12))]
MOST_ROUNDS = 60


def shares(asked: DataFrame, counts: DataFrame, total: DataFrame) -> DataFrame:
    """``digits, weight, by_trigram, by_pair, by_word, formula`` for ``asked`` trigrams (``w1, w2, w3, weight``).

    The three shares are what the counts say of the last word after the pair, after the
    word before it, and anywhere; ``formula`` is the chance by the usual weights. Trigrams
    whose last word starts no record are left out.
    """
    known = evidence.trigram_frame(counts)
    found = evidence.attach_context(asked.join(known, ["w1", "w2", "w3"], "left"), counts)
    found = evidence.attach_middle_word(found, counts)
    found = evidence.attach_total(evidence.attach_last_word(evidence.attach_suffix(found, counts), counts), total)
    found = found.fillna(0, ["n3", "c2", "c1", "n2", "n1"]).where("n1 > 0")
    ratio = lambda number, divisor: F.coalesce(F.try_divide(F.col(number).cast("double"), F.col(divisor)), F.lit(0.0))
    parts = [ratio("n3", "c2"), ratio("n2", "c1"), ratio("n1", "c0")]
    k2, k3 = interpolation_weight(F.col("n2")), interpolation_weight(F.col("n3"))
    digits = F.when(F.col("c2") > 0, F.length(F.col("c2").cast("string"))).otherwise(0)
    return found.select(
        digits.alias("digits"),
        "weight",
        *(part.alias(name) for part, name in zip(parts, SHARES)),
        (k3 * parts[0] + (1 - k3) * k2 * parts[1] + (1 - k3) * (1 - k2) * parts[2]).alias("formula"),
    )


def fit_weights(rows: DataFrame) -> DataFrame:
    """``digits, total, t, b, u, loss, formula_loss`` from saved ``shares``, one row for each number of digits.

    ``t``, ``b`` and ``u`` are at least 0, add up to 1 and make ``loss``, the mean of the
    negative logarithm of the chance, as small as it can be. Each round sums slopes and
    curvatures over all rows, and only these few figures reach the driver.
    """
    mean = lambda value: F.sum(F.col("weight") * value) / F.sum("weight")
    groups = rows.groupBy("digits").agg(F.sum("weight").alias("total"), mean(_surprise(F.col("formula"))).alias("formula_loss")).collect()
    fitted = {row.digits: np.full(3, 1 / 3) for row in groups}
    losses, open_groups = {}, set(fitted)
    slopes = [mean(F.col(name) / F.col("chance")) for name in SHARES]
    curves = [mean(F.col(a) * F.col(b) / (F.col("chance") * F.col("chance"))) for a in SHARES for b in SHARES]
    loss = mean(_surprise(F.col("chance")))
    for _ in range(MOST_ROUNDS):
        if not open_groups:
            break
        aims = {}
        found = _with_chance(rows, [(digits, 0, fitted[digits]) for digits in open_groups]).groupBy("digits")
        for digits, losses[digits], *figures in found.agg(loss, *slopes, *curves).collect():
            slope = np.array(figures[:3])
            # No other weights can lower the loss by more than this.
            if slope.max() - 1 <= TOLERANCE * abs(losses[digits]):
                open_groups.discard(digits)
            else:
                aims[digits] = _best_by_curve(fitted[digits], slope, np.array(figures[3:]).reshape(3, 3))
        if aims:
            tried = {(d, i): fitted[d] + step * (aim - fitted[d]) for d, aim in aims.items() for i, step in enumerate(STEPS)}
            found = _with_chance(rows, [(*key, weights) for key, weights in tried.items()]).groupBy("digits", "step")
            outcomes = {(digits, step): value for digits, step, value in found.agg(loss).collect()}
            for digits in aims:
                best = min(range(len(STEPS)), key=lambda step: outcomes[digits, step])
                if outcomes[digits, best] >= losses[digits]:
                    open_groups.discard(digits)  # As near as the precision of the sums allows.
                else:
                    fitted[digits], losses[digits] = tried[digits, best], outcomes[digits, best]
    out = [(r.digits, r.total, *map(float, fitted[r.digits]), losses[r.digits], r.formula_loss) for r in groups]
    schema = "digits int, total bigint, t double, b double, u double, loss double, formula_loss double"
    return rows.sparkSession.createDataFrame(out, schema)


def _with_chance(rows: DataFrame, weights: list[tuple[int, int, np.ndarray]]) -> DataFrame:
    """The rows with their ``chance`` under each of the ``weights``, given as digits, step and the three weights."""
    table = [(digits, step, *map(float, held)) for digits, step, held in weights]
    table = rows.sparkSession.createDataFrame(table, "digits int, step int, t double, b double, u double")
    chance = F.expr("t * by_trigram + b * by_pair + u * by_word")
    return rows.join(F.broadcast(table), "digits").withColumn("chance", chance)


def _surprise(chance: Column) -> Column:
    return F.when(chance > 0, -F.log(chance)).otherwise(float("inf"))


def _best_by_curve(at: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Where the loss would be smallest if its curvature stayed the same, among weights that add up to 1."""
    curve = curve + 1e-12 * np.trace(curve) * np.eye(3)
    best, lowest = at, 0.0
    for size in (1, 2, 3):
        for kept in map(list, combinations(range(3), size)):
            # Stationary point with the other weights at 0 and a multiplier for the sum.
            system = np.zeros((size + 1, size + 1))
            system[:size, :size] = curve[np.ix_(kept, kept)]
            system[size, :size] = system[:size, size] = 1
            wanted = np.append((slope + curve @ at)[kept], 1.0)
            aim = np.zeros(3)
            aim[kept] = np.linalg.lstsq(system, wanted, rcond=None)[0][:size]
            move = aim - at
            value = -slope @ move + move @ curve @ move / 2
            if (aim >= 0).all() and value < lowest:
                best, lowest = aim, value
    return best / best.sum()
