"""Column expressions and small operators on hand-built rows, including awkward values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stallscope.functions import losses
from stallscope.functions.schedule import sample_time, stepped_rate
from stallscope.functions.targets import decide, one_hot
from stallscope.operators.cohort import filter_range, filter_values


def test_decision_polarity_and_missing_outputs(spark):
    rows = [([0.5, 0.5],), ([0.4, 0.6],), ([0.9, 0.1],), ([float("nan"), 0.2],), (None,), ([],)]
    df = spark.createDataFrame(rows, "probs array<double>")
    got = [r.d for r in df.select(decide("probs").alias("d")).collect()]
    assert got == [0, 1, 0, None, None, None]


def test_one_hot_forms_and_unlabelled_rows(spark):
    df = spark.createDataFrame([(0,), (1,), (None,), (-1,)], "label int")
    keras = [r.t for r in df.select(one_hot("label").alias("t")).collect()]
    torch = [r.t for r in df.select(one_hot("label", 2, -1.0).alias("t")).collect()]
    assert keras == [[1.0, 0.0], [0.0, 1.0], None, None]
    assert torch == [[1.0, -1.0], [-1.0, 1.0], None, None]


def test_range_filter_keeps_missing_values_and_value_filter_drops_them(spark):
    df = spark.createDataFrame([(0.0, "A"), (0.7, "a"), (None, None), (float("nan"), "C"), (0.61, "C")],
                               "s double, p string")
    kept = filter_range(df, "s", 0.6, 1.0).collect()
    assert sorted((r.p or "-") for r in kept) == ["-", "C", "C", "a"]
    assert sorted(r.p for r in filter_values(df, "p", ["A", "C"]).collect()) == ["A", "C", "C"]


def test_sample_times_grid(spark):
    df = spark.createDataFrame([(i, 4, 4, 2.0) for i in range(4)] + [(0, 1, 1, 5.0), (0, 3, 3, 0.0)],
                               "i int, k int, n int, fps double")
    got = [r.t for r in df.select(sample_time("i", "k", "n", "fps").alias("t")).collect()]
    assert got[:4] == pytest.approx([0.0, 2 / 3, 4 / 3, 2.0])
    assert got[4] == 0.0 and got[5] is None


def test_stepped_learning_rate(spark):
    df = spark.createDataFrame([(e,) for e in (0, 9, 10, 25)], "epoch int")
    got = [r.lr for r in df.select(stepped_rate(F.lit(0.0005), F.lit(0.8), F.lit(10), "epoch").alias("lr")).collect()]
    assert got == pytest.approx([0.0005, 0.0005, 0.0004, 0.0005 * 0.64])


def test_losses_on_known_outputs(spark):
    df = spark.createDataFrame([([0.0, 1.0], [0.2, 0.8]), ([1.0, 0.0], [1.0, 0.0])], "y array<double>, p array<double>")
    row = df.select(
        F.avg(losses.squared_error("y", "p")).alias("mse"),
        F.avg(losses.binary_cross_entropy("y", "p")).alias("bce"),
        F.avg(losses.categorical_cross_entropy("y", "p")).alias("cce"),
        F.avg(losses.binary_hits("y", "p")).alias("acc"),
    ).first()
    assert row.mse == pytest.approx((0.04 + 0.04 + 0 + 0) / 4)
    clipped = -math.log(1 - 1e-7)
    assert row.bce == pytest.approx((-math.log(0.8) * 2 + 2 * clipped) / 4)
    assert row.cce == pytest.approx((-math.log(0.8) + clipped) / 2)
    assert row.acc == 1.0
