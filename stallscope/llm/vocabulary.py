"""Splitting a count table into frequent entries, small enough for every worker, and the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequency_floor(counts: DataFrame, column: str, limit: int) -> int:
    """The least count such that at most ``limit`` rows of ``counts`` reach it.

    Works on a histogram with sixteen bars for each doubling of the count, which has a few
    hundred rows however large the table is.
    """
    bar = F.floor(F.log2(F.col(column)) * 16).alias("bar")
    bars = counts.groupBy(bar).agg(F.count("*").alias("n"), F.min(column).alias("least")).collect()
    total, floor = 0, None
    for row in sorted(bars, key=lambda r: -r["bar"]):
        total += row["n"]
        if total > limit:
            break
        floor = row["least"]
    return floor if floor is not None else 2**62
