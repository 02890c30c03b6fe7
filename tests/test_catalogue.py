"""Catalogue and training-table jobs: CSV round trips, folds, splits, orders and snapshots."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_root, rows_of
from stallscope.operators.sampling import share_out
from stallscope.plans import catalogue, training
from stallscope.sources.sinks import write_label_csv
from stallscope.sources.tables import VIDEO_META, read_manifest_csv, read_table


def test_manifest_csv_round_trip_binds_columns_by_name(spark, odd, tmp_path):
    meta = read_table(spark, odd, "video_meta").where(~F.isnan("crowd_score") | F.col("crowd_score").isNull())
    shuffled = meta.select("tier1", "filename", F.lit("x").alias("extra"), *[c for c in meta.columns if c not in
                                                                            ("tier1", "filename")])
    shuffled.coalesce(1).write.option("header", True).csv(str(tmp_path / "meta_csv"))
    back = read_manifest_csv(spark, str(tmp_path / "meta_csv"), VIDEO_META)
    assert "extra" in back.columns
    assert rows_of(back.select(*meta.columns)) == rows_of(meta)


def test_label_csv_is_one_ordered_file_with_header(spark, tmp_path):
    rows = [("30.mp4", 1), ("4.mp4", 0), ("100.mp4", None), ("7.mp4", 1)]
    labels = spark.createDataFrame(rows, "filename string, stalled int").repartition(3)
    write_label_csv(labels, str(tmp_path / "labels"), order=F.regexp_extract("filename", r"^(\d+)", 1).cast("long"))
    parts = sorted(Path(tmp_path / "labels").glob("part-*.csv"))
    assert len(parts) == 1
    assert parts[0].read_text().splitlines() == ["filename,stalled", "4.mp4,0", "7.mp4,1", "30.mp4,1", "100.mp4,"]


def test_training_folds_do_not_depend_on_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(training.compute_training_folds(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = rows_of(training.compute_training_folds(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_folds_are_contiguous_disjoint_and_complete(spark, odd):
    folds = training.build_training_folds(spark, odd).collect()
    n = len(folds)
    assert sorted(r.pos for r in folds) == list(range(n))
    sizes = [sum(r.fold == f for r in folds) for f in range(10)]
    assert sizes == [n // 10 + (1 if f < n % 10 else 0) for f in range(10)]
    by_pos = sorted(folds, key=lambda r: r.pos)
    assert [r.fold for r in by_pos] == sorted(r.fold for r in by_pos)
    balanced = sorted(training.balanced_before_exclusion(spark, odd).collect(), key=lambda r: r.pos_in)
    assert [r.pos_in for r in balanced] == list(range(len(balanced)))
    assert [r.cohort for r in balanced] == ["flowing", "stall"] * (len(balanced) // 2)


def test_grouped_folds_keep_copies_together(spark, odd):
    rows = training.grouped_training_folds(spark, odd).collect()
    folds_of = {}
    for r in rows:
        folds_of.setdefault(r.filename, set()).add(r.fold)
    assert all(len(f) == 1 for f in folds_of.values())
    if len(folds_of) >= 10:
        assert {next(iter(f)) for f in folds_of.values()} == set(range(10))


def test_grouped_folds_are_as_even_as_groups_allow(spark, tiny):
    rows = training.grouped_training_folds(spark, tiny).collect()
    sizes = [sum(r.fold == f for r in rows) for f in range(10)]
    assert max(sizes) - min(sizes) <= 1


def test_groups_are_shared_out_evenly():
    for sizes, k, loads in (({1: 1003}, 10, (100, 101)), ({40: 1, 1: 60}, 3, (30, 40)), ({5: 7, 2: 10, 1: 3}, 4, (14, 15)), ({3: 2}, 4, (0, 3)), ({}, 3, (0, 0))):
        shares = share_out(sizes, k)
        assert all(sum(shares[size]) == n for size, n in sizes.items())
        filled = [sum(size * share[i] for size, share in shares.items()) for i in range(k)]
        assert (min(filled), max(filled)) == loads


def test_holdout_split_is_exact_and_independent_of_partitioning(spark, odd):
    first = training.holdout_split_catalogue(spark, odd).collect()
    n = len(first)
    assert sum(r.split == "val" for r in first) == math.ceil(0.3 * n)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        again = training.holdout_split_catalogue(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_epoch_orders_are_dense_permutations(spark, odd):
    rows = training.shuffle_epoch_order(spark, odd).collect()
    by_epoch = {}
    for r in rows:
        by_epoch.setdefault(r.epoch, []).append(r)
    assert sorted(by_epoch) == [0, 1, 2]
    positions = sorted(r.pos for r in by_epoch[0])
    orders = []
    for e, rs in by_epoch.items():
        assert sorted(r.pos for r in rs) == positions
        assert sorted(r.order for r in rs) == list(range(len(rs)))
        orders.append(tuple(r.order for r in sorted(rs, key=lambda r: r.pos)))
    if len(positions) > 3:
        assert len(set(orders)) > 1


def test_snapshot_is_reused_only_for_the_same_spec(spark, odd, tmp_path):
    store = str(tmp_path / "snapshots")
    rows1, path1, reused1 = training.training_folds_snapshot(spark, odd, store=store)
    rows2, path2, reused2 = training.training_folds_snapshot(spark, odd, store=store)
    assert (reused1, reused2) == (False, True) and path1 == path2
    assert rows_of(rows1) == rows_of(rows2)
    changed = training.FoldSpec(cap_per_project=5)
    rows3, path3, reused3 = training.training_folds_snapshot(spark, odd, spec=changed, store=store)
    assert not reused3 and path3 != path1
    assert rows_of(rows3.select(*training.BALANCED_COLUMNS)) == rows_of(
        training.compute_training_folds(spark, odd, changed).select(*training.BALANCED_COLUMNS)
    )


def test_partitioned_catalogue_reads_back_unchanged(spark, tiny):
    back = catalogue.write_partitioned_catalogue(spark, tiny)
    meta = read_table(spark, tiny, "video_meta")
    assert rows_of(back.select(*meta.columns)) == rows_of(meta)


def test_snapshot_changes_with_input_contents(spark, tmp_path):
    root = str(data_root() / "sf0.001")
    store = str(tmp_path / "snapshots")
    _, path_a, _ = training.training_folds_snapshot(spark, root, store=store)
    _, path_b, _ = training.training_folds_snapshot(spark, str(data_root() / "odd"), store=store)
    assert path_a != path_b


def test_manifest_csv_fills_missing_declared_columns(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("stalled,filename\n1,1.mp4\n,2.mp4\n")
    from stallscope.sources.tables import STALL_LABELS, TEST_META

    labels = read_manifest_csv(spark, str(tmp_path / "labels.csv"), STALL_LABELS)
    assert sorted(map(tuple, labels.select("filename", "stalled").collect())) == [("1.mp4", 1), ("2.mp4", None)]
    meta = read_manifest_csv(spark, str(tmp_path / "labels.csv"), TEST_META)
    assert dict(meta.dtypes)["num_frames"] == "int" and meta.where(F.col("url").isNotNull()).count() == 0


def test_latest_upload_wins_whatever_the_arrival_order(spark):
    import datetime as dt

    from stallscope.sources.container import latest_uploads
    from stallscope.sources.tables import RAW_VIDEOS

    t = dt.datetime(2026, 5, 1)
    # Made-up uploads: a re-upload, a late arrival with an older time, and a single upload.
    rows = [
        ("landing/train/1.mp4", t, 3, b"old"),
        ("landing/train/1.mp4", t + dt.timedelta(hours=2), 3, b"new"),
        ("landing/train/2.mp4", t + dt.timedelta(hours=5), 3, b"two"),
        ("landing/train/3.mp4", t + dt.timedelta(hours=1), 5, b"three"),
        ("landing/train/2.mp4", t - dt.timedelta(hours=30), 3, b"owt"),
    ]
    latest = latest_uploads(spark.createDataFrame(rows, RAW_VIDEOS).repartition(3))
    got = sorted((r.path, bytes(r.content)) for r in latest.collect())
    assert got == [("landing/train/1.mp4", b"new"), ("landing/train/2.mp4", b"two"), ("landing/train/3.mp4", b"three")]
