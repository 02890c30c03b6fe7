"""Per-row losses and hits of two-slot outputs against 0/1 targets, as columns.

Each function returns the row's mean over both slots (or the row's single term), so a
run's value is ``avg`` of the column: one partial aggregate per run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clip(p: Column, eps: float) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def squared_error(y: str | Column, p: str | Column) -> Column:
    """Mean of ``(y_j - p_j)^2`` over the two slots."""
    y, p = _col(y), _col(p)
    return (F.pow(F.get(y, 0) - F.get(p, 0), 2) + F.pow(F.get(y, 1) - F.get(p, 1), 2)) / 2


def binary_cross_entropy(y: str | Column, p: str | Column, eps: float = EPS) -> Column:
    """Mean over slots of ``-(y ln p + (1 - y) ln(1 - p))`` with ``p`` limited to [eps, 1 - eps]."""
    y, p = _col(y), _col(p)

    def term(j: int) -> Column:
        pj = _clip(F.get(p, j), eps)
        yj = F.get(y, j)
        return -(yj * F.log(pj) + (1 - yj) * F.log(1 - pj))

    return (term(0) + term(1)) / 2


def categorical_cross_entropy(y: str | Column, p: str | Column, eps: float = EPS) -> Column:
    """``-sum_j y_j ln p_j`` with ``p`` limited to [eps, 1 - eps]."""
    y, p = _col(y), _col(p)
    return -(F.get(y, 0) * F.log(_clip(F.get(p, 0), eps)) + F.get(y, 1) * F.log(_clip(F.get(p, 1), eps)))


def focal(y: str | Column, p: str | Column, gamma: float = 2.0, alpha: float = 0.25) -> Column:
    """Mean over slots of the focal term: ``-alpha (1-p)^gamma ln p`` where ``y = 1``,
    ``-(1-alpha) p^gamma ln(1-p)`` where ``y = 0``."""
    y, p = _col(y), _col(p)

    def term(j: int) -> Column:
        pj, yj = F.get(p, j), F.get(y, j)
        pos = -alpha * F.pow(1 - pj, gamma) * F.log(pj)
        neg = -(1 - alpha) * F.pow(pj, gamma) * F.log(1 - pj)
        return F.when(yj == 1, pos).otherwise(neg)

    return (term(0) + term(1)) / 2


def binary_hits(y: str | Column, p: str | Column, threshold: float = 0.5) -> Column:
    """Share of the two slots where ``p > threshold`` agrees with ``y = 1``."""
    y, p = _col(y), _col(p)

    def hit(j: int) -> Column:
        return ((F.get(p, j) > threshold) == (F.get(y, j) == 1)).cast("double")

    return (hit(0) + hit(1)) / 2


def argmax_hit(label: str | Column, p: str | Column) -> Column:
    """1.0 when the highest slot is the label's (a tie picks slot 0), else 0.0."""
    label, p = _col(label), _col(p)
    predicted = F.when(F.get(p, 1) > F.get(p, 0), F.lit(1)).otherwise(F.lit(0))
    return (predicted == label).cast("double")


def matthews(tp: str, fp: str, fn: str, tn: str) -> Column:
    """Matthews correlation of the error counts in four columns; 0 when a margin is empty."""
    a, b, c, d = (F.col(x).cast("double") for x in (tp, fp, fn, tn))
    root = F.sqrt((a + b) * (a + c) * (d + b) * (d + c))
    return F.when(root == 0, F.lit(0.0)).otherwise((a * d - b * c) / root)
