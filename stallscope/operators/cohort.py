"""Cohort selection over the labelled catalogue.

A cohort spec is a set of allowed-value lists and inclusive ranges.  Value filters drop
missing values; range filters drop only values outside the range, so NULL and NaN
scores stay.  All filters fuse into one ``where`` that Catalyst pushes into the scan
where it can.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Projects listed in every cohort config: A and C to M (B is never selected).
COHORT_PROJECTS = ("A", "C", "D", "E", "F", "G", "H", "I", "J", "K", "L", "M")

# Order in which per-project caps are concatenated: A, C to K, then M before L.
CAP_PROJECT_ORDER = ("A", "C", "D", "E", "F", "G", "H", "I", "J", "K", "M", "L")

# Filter order of a cohort spec, as the funnel reports it.
FILTER_ORDER = ("tier1", "project_id", "stalled", "num_frames", "crowd_score")


@dataclass(frozen=True)
class CohortSpec:
    """Allowed values and inclusive ranges; an absent key does not filter."""

    name: str
    values: dict[str, tuple] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)

    def condition(self) -> Column:
        """One boolean column that is true for selected rows (never NULL)."""
        cond = F.lit(True)
        for key in FILTER_ORDER + tuple(k for k in {**self.values, **self.ranges} if k not in FILTER_ORDER):
            step = self.step_condition(key)
            if step is not None:
                cond = cond & step
        return cond

    def step_condition(self, key: str) -> Column | None:
        if key in self.values:
            return value_condition(key, self.values[key])
        if key in self.ranges:
            lo, hi = self.ranges[key]
            return range_condition(key, lo, hi)
        return None

    def describe(self) -> dict:
        """Plain description, stable across runs, used to name snapshots."""
        return {
            "name": self.name,
            "values": {k: list(v) for k, v in sorted(self.values.items())},
            "ranges": {k: list(v) for k, v in sorted(self.ranges.items())},
        }


def value_condition(column: str, allowed: Iterable) -> Column:
    """True when the value is listed; NULL never passes."""
    allowed = list(dict.fromkeys(allowed))
    return F.coalesce(F.col(column).isin(allowed), F.lit(False))


def range_condition(column: str, lo: float, hi: float) -> Column:
    """False only for values below ``lo`` or above ``hi``; NULL and NaN pass."""
    c = F.col(column)
    return c.isNull() | F.isnan(c) | c.between(lo, hi)


def filter_values(df: DataFrame, column: str, allowed: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``allowed``."""
    return df.where(value_condition(column, allowed))


def filter_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep rows whose ``column`` is not outside ``[lo, hi]``; missing values stay."""
    return df.where(range_condition(column, lo, hi))


def select_cohort(df: DataFrame, spec: CohortSpec) -> DataFrame:
    """Rows that pass every filter of ``spec``."""
    return df.where(spec.condition())


FLOWING = CohortSpec(
    name="flowing",
    values={"tier1": (True,), "project_id": COHORT_PROJECTS, "stalled": (0,)},
    ranges={"crowd_score": (0.0, 0.0)},
)

STALLED = CohortSpec(
    name="stall",
    values={"tier1": (True,), "project_id": COHORT_PROJECTS, "stalled": (1,)},
    ranges={"crowd_score": (0.6, 1.0)},
)


def tag_cohorts(df: DataFrame, specs: Sequence[CohortSpec], column: str = "cohort") -> DataFrame:
    """Rows selected by any spec, tagged with the first matching spec's name."""
    tag = F.lit(None).cast("string")
    for spec in reversed(specs):
        tag = F.when(spec.condition(), F.lit(spec.name)).otherwise(tag)
    return df.withColumn(column, tag).where(F.col(column).isNotNull())


def cohort_funnel(df: DataFrame, spec: CohortSpec) -> DataFrame:
    """Rows left at the start and after each filter, in ``FILTER_ORDER``.

    One scan with cumulative conditional counts, then an unpivot to one row per step.
    """
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("s0")]
    for i, key in enumerate(FILTER_ORDER, start=1):
        step = spec.step_condition(key)
        if step is not None:
            cond = cond & step
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    wide = df.agg(*aggs)
    steps = ("start",) + FILTER_ORDER
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(steps))
    return wide.selectExpr(f"stack({len(steps)}, {stack}) as (step_no, step, rows_left)").select(
        F.col("step_no").cast("int"), "step", F.col("rows_left").cast("long")
    )


def exclude_keys(df: DataFrame, keys: DataFrame, on: str = "filename") -> DataFrame:
    """Drop every row whose ``on`` value is in ``keys`` (exact match)."""
    return df.join(keys.select(on).distinct(), on, "left_anti")
