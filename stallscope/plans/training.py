"""Training tables: cohorts, caps, the balanced table, folds and splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import CAP_PROJECT_ORDER, FLOWING, STALLED, exclude_keys
from ..operators.ordinal import with_ordinal
from ..operators.sampling import (
    assign_folds,
    balance_cyclic,
    cap_per_group,
    epoch_orders,
    grouped_folds,
    holdout_split,
    project_rank,
    renumber,
    slice_rows,
)
from ..session import materialise, shared_dir
from ..sources.snapshot import reuse_or_compute
from ..sources.tables import read_table
from .common import PROJECT_RANK_BOUNDS, capped_cohort, labelled_catalogue, training_cohorts, vid_bounds

BALANCED_COLUMNS = ["pos", "fold", "filename", "vid_id", "project_id", "cohort", "stalled"]

# Version of the saved table's layout; part of the snapshot name so old layouts are never reused.
TABLE_LAYOUT = 2


@dataclass(frozen=True)
class FoldSpec:
    """Parameters of the balanced, folded training table."""

    cap_per_project: int = 3500
    max_flowing: int | None = 2000
    k_folds: int = 10

    def describe(self) -> dict:
        return {
            "job": "training_folds",
            "layout": TABLE_LAYOUT,
            "cohorts": [FLOWING.describe(), STALLED.describe()],
            "cap_order": list(CAP_PROJECT_ORDER),
            "cap_per_project": self.cap_per_project,
            "max_flowing": self.max_flowing,
            "k_folds": self.k_folds,
        }


def balanced_before_exclusion(spark: SparkSession, root: str, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """Capped flowing and stalled cohorts balanced one to one, before bad clips go.

    Each cohort is ordered by project (cap order) then ``vid_id``; column ``pos_in``.
    """
    cohorts = training_cohorts(spark, root).select("vid_id", "filename", "project_id", "stalled", "cohort")
    flowing = capped_cohort(cohorts, "flowing", spec.cap_per_project).drop("rank_in_project")
    stalled = capped_cohort(cohorts, "stall", spec.cap_per_project).drop("rank_in_project")
    balanced = balance_cyclic(
        flowing,
        stalled,
        ["__proj_rank", "vid_id"],
        range_column="__proj_rank",
        max_major=spec.max_flowing,
        name="pos_in",
        bounds=PROJECT_RANK_BOUNDS,
    )
    return balanced.drop("__proj_rank")


def position_bounds(spec: FoldSpec, n_ranges: int = 8) -> list[float]:
    """Cut points over balanced positions: the table has at most ``2 * max_flowing`` rows,
    or ``2 * cap * projects`` without a flowing limit."""
    top = 2 * (spec.max_flowing if spec.max_flowing is not None else spec.cap_per_project * len(CAP_PROJECT_ORDER))
    return [top * i / n_ranges for i in range(1, n_ranges)]


def compute_training_folds(spark: SparkSession, root: str, spec: FoldSpec = FoldSpec()) -> DataFrame:
    """The balanced table without bad clips, renumbered and cut into contiguous folds."""
    kept = exclude_keys(balanced_before_exclusion(spark, root, spec), read_table(spark, root, "bad_clips"))
    numbered = materialise(renumber(kept, "pos_in", "pos", bounds=position_bounds(spec)))
    n_rows = numbered.count()
    folded = assign_folds(numbered, spec.k_folds, "pos", n_rows=n_rows)
    return folded.select(*BALANCED_COLUMNS, "pos_in")


def training_folds_snapshot(
    spark: SparkSession, root: str, spec: FoldSpec = FoldSpec(), store: str | None = None
) -> tuple[DataFrame, str, bool]:
    """The folded table, reused from ``store`` when spec and inputs are unchanged."""
    store = store or shared_dir(spark, "training_folds")
    inputs = {name: read_table(spark, root, name) for name in ("video_meta", "stall_labels", "bad_clips")}
    return reuse_or_compute(spark, store, spec.describe(), inputs, lambda: compute_training_folds(spark, root, spec))


def build_training_folds(spark: SparkSession, root: str) -> DataFrame:
    """Select both cohorts, cap, balance 1:1, drop bad clips and cut ten folds.

    The table is saved under a name derived from its spec and inputs, and a rerun on
    unchanged inputs reads it back instead of recomputing it.
    """
    rows, _, _ = training_folds_snapshot(spark, root)
    return rows.select(*BALANCED_COLUMNS)


def reuse_balanced_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The folded training table through its snapshot: computed once, then reused."""
    rows, _, _ = training_folds_snapshot(spark, root)
    return rows.select(*BALANCED_COLUMNS)


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: rows, stalled rows, distinct clips and clips also found in another fold."""
    folds = build_training_folds(spark, root)
    per_clip = folds.groupBy("filename").agg(F.countDistinct("fold").alias("__nf"))
    joined = folds.join(per_clip, "filename")
    return joined.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("stalled") == 1).alias("n_stalled"),
        F.countDistinct("filename").alias("n_clips"),
        F.countDistinct(F.when(F.col("__nf") > 1, F.col("filename"))).alias("n_shared"),
    ).select(F.col("fold").cast("int"), "n_rows", "n_stalled", "n_clips", "n_shared")


def assign_folds_report(spark: SparkSession, root: str) -> DataFrame:
    """Per contiguous fold of the folded table: first and last position and row count."""
    folds = build_training_folds(spark, root)
    return folds.groupBy("fold").agg(
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), F.count(F.lit(1)).alias("n_rows")
    )


def grouped_training_folds(spark: SparkSession, root: str) -> DataFrame:
    """Folds of the balanced table in which every copy of a clip shares one fold."""
    rows, _, _ = training_folds_snapshot(spark, root)
    balanced = rows.select("pos", "filename")
    return grouped_folds(balanced, 10).select("pos", "filename", "fold")


def exclude_bad_clips(spark: SparkSession, root: str) -> DataFrame:
    """The balanced table with every copy of a hand-noted bad clip removed.

    Rows keep their position before the exclusion (``pos_in``) and their order.
    """
    rows, _, _ = training_folds_snapshot(spark, root)
    return rows.select("pos_in", "filename", "cohort")


def shuffle_epoch_order(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable permutation of the training positions (outside fold 0) per epoch."""
    train = build_training_folds(spark, root).where(F.col("fold") != 0)
    return epoch_orders(train, 42, [0, 1, 2]).select("epoch", "pos", "order")


def select_training_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Flowing and stalled clips of the labelled catalogue, tagged with their cohort."""
    return training_cohorts(spark, root).select("vid_id", "filename", "project_id", "crowd_score", "stalled", "cohort")


def balance_cohorts_cyclic(spark: SparkSession, root: str) -> DataFrame:
    """Uncapped flowing (majority) against stalled (minority), cycling the minority."""
    cohorts = training_cohorts(spark, root).select("filename", "vid_id", "cohort")
    flowing = cohorts.where(F.col("cohort") == "flowing")
    stalled = cohorts.where(F.col("cohort") == "stall")
    bounds = vid_bounds(spark, root)
    return balance_cyclic(flowing, stalled, "vid_id", bounds=bounds).select("pos", "filename", "vid_id", "cohort")


def cap_per_project(spark: SparkSession, root: str) -> DataFrame:
    """First 3500 catalogue rows of each listed project, concatenated in cap order."""
    meta = read_table(spark, root, "video_meta").select("vid_id", "filename", "project_id")
    capped = cap_per_group(meta, "project_id", 3500, "vid_id", groups=CAP_PROJECT_ORDER, rank_name="rank_in_project")
    ranked = capped.withColumn("__proj_rank", project_rank("project_id", CAP_PROJECT_ORDER))
    out = with_ordinal(
        ranked, ["__proj_rank", "vid_id"], "out_pos", range_column="__proj_rank", bounds=PROJECT_RANK_BOUNDS
    )
    return out.select("out_pos", "vid_id", "filename", "project_id", "rank_in_project")


def slice_catalogue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Positions [0, 100) of the flowing cohort in ``vid_id`` order: the trial limit."""
    flowing = training_cohorts(spark, root).where(F.col("cohort") == "flowing").select("vid_id", "filename")
    return slice_rows(flowing, 0, 100, "vid_id").select("pos", "vid_id", "filename")


def holdout_split_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 split of the labelled catalogue with exactly ceil(0.3 N) held out."""
    rows = labelled_catalogue(spark, root).where(F.col("stalled").isNotNull()).select("vid_id", "filename", "stalled")
    return holdout_split(rows, 0.3, 42, "vid_id").select("vid_id", "filename", "stalled", "split")
