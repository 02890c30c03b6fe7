"""Targets and decisions for two-class outputs (slot 0 flowing, slot 1 stalled)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_hot(label: str | Column, n: int = 2, off: float = 0.0) -> Column:
    """``n`` slots: 1 at the label's index and ``off`` elsewhere; NULL label gives NULL."""
    lab = _col(label)
    slots = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.when(i == lab, F.lit(1.0)).otherwise(F.lit(float(off))),
    )
    return F.when(lab.isNull() | (lab < 0) | (lab >= n), F.lit(None)).otherwise(slots)


def decide(probs: str | Column, threshold: float = 0.5) -> Column:
    """0 when the flowing score ``probs[0]`` is at least ``threshold``, else 1.

    NULL when ``probs`` is NULL or empty, or its first value is NULL or NaN.
    """
    p = _col(probs)
    first = F.when(F.size(p) >= 1, F.get(p, 0))
    return (
        F.when(p.isNull() | first.isNull() | F.isnan(first), F.lit(None))
        .when(first >= F.lit(threshold), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )
