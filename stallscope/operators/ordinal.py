"""Dense positions over a global order without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.  Here the
order is cut into key ranges first: range boundaries come from an approximate
quantile sketch of the leading order column and become literals, so each row's range
is a pure function of its key.  Rows are numbered inside their range (one window
task per range) and shifted by the row count of all earlier ranges, which comes from
a tiny aggregate joined back.  The result is exact whatever the partitioning and
survives task retries, because nothing depends on partition ids or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_partitions

_RANGE = "__range"


def _as_columns(cols: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _range_expr(key: Column, bounds: list[float]) -> Column:
    """Index of the range holding ``key``, as a balanced tree of comparisons."""

    def build(lo: int, hi: int) -> Column:
        # ranges lo..hi; bounds[i] separates range i and i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    if not bounds:
        return F.lit(0)
    expr = build(0, len(bounds))
    return F.when(key.isNull(), F.lit(len(bounds))).otherwise(expr)


def range_bounds(df: DataFrame, column: str, n_ranges: int, relative_error: float = 0.001) -> list[float]:
    """Sorted distinct cut points splitting ``column`` into about ``n_ranges`` ranges."""
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    numeric = df.select(F.col(column).cast("double").alias(column))
    cuts = numeric.approxQuantile(column, probs, relative_error)
    return sorted(set(c for c in cuts if c is not None))


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column] | str | Column,
    name: str = "pos",
    partition_by: Sequence[str] = (),
    range_column: str | None = None,
    n_ranges: int | None = None,
    bounds: Sequence[float] | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based dense position of each row in ``order_by`` order.

    ``order_by`` must give every row (within ``partition_by``) a distinct position.
    Ranges are cut on ``range_column`` (default: the first order column, which must be
    numeric and ordered ascending); rows with equal values there share a range.
    Any cut points give exact positions; they only decide how work is spread.  Give
    ``bounds`` when they are known (for example category ranks), or ``bounds_from``: a
    cheap DataFrame with the same column (for example the base table scan) to sketch
    instead of re-running ``df``'s whole plan.
    """
    order = _as_columns(order_by)
    if range_column is None:
        first = order_by if isinstance(order_by, (str, Column)) else order_by[0]
        if not isinstance(first, str):
            raise ValueError("give range_column when the first order key is an expression")
        range_column = first
    parts = list(partition_by)
    if n_ranges is None:
        n_ranges = default_partitions(df.sparkSession)
    if bounds is None:
        bounds = range_bounds(bounds_from if bounds_from is not None else df, range_column, n_ranges)
    bounds = sorted(set(float(b) for b in bounds))
    keyed = df.withColumn(_RANGE, _range_expr(F.col(range_column).cast("double"), bounds))

    counts = keyed.groupBy(*parts, _RANGE).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, _RANGE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    if not parts:
        # one row per range: bounded by n_ranges, so always safe to broadcast
        offsets = F.broadcast(offsets)

    inner = Window.partitionBy(*parts, _RANGE).orderBy(*order)
    numbered = keyed.withColumn("__rn", F.row_number().over(inner))
    out = numbered.join(offsets, [*parts, _RANGE], "inner")
    return out.withColumn(name, (F.col("__offset") + F.col("__rn") - 1).cast("long")).drop(
        _RANGE, "__rn", "__offset"
    )


def running_totals(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], part: Column, by: Sequence[str] = ()
) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum so far in ``order``, this row included.

    ``part`` is a number of few distinct values that never falls along the order.  Totals of whole
    parts are added up in a small table, so no task sorts more than one part of one group.
    """
    rows = df.withColumn("__part", part)
    sums = rows.groupBy(*by, "__part").agg(*[F.sum(v).alias(f"__{v}") for v in values])
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(*by, "__part", *[F.coalesce(F.sum(f"__{v}").over(before), F.lit(0)).alias(f"__{v}") for v in values])
    inside = Window.partitionBy(*by, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({v: F.sum(v).over(inside) for v in values})
    joined = within.join(earlier, [*by, "__part"])
    return joined.select(*[(F.col(c) + F.col(f"__{c}")).alias(c) if c in values else F.col(c) for c in df.columns])
