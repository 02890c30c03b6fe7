"""Inputs shared by several jobs: the labelled catalogue and the cohort tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import CAP_PROJECT_ORDER, FLOWING, STALLED, tag_cohorts
from ..operators.labels import attach_labels
from ..operators.sampling import cap_per_group, project_rank
from ..sources.tables import read_table

MANIFEST_COLUMNS = ["vid_id", "filename", "url", "project_id", "num_frames", "crowd_score", "tier1", "stalled"]


# Cut points between consecutive project ranks of the cap order.
PROJECT_RANK_BOUNDS = [r + 0.5 for r in range(len(CAP_PROJECT_ORDER) - 1)]


def vid_bounds(spark: SparkSession, root: str, n_ranges: int | None = None) -> list[float]:
    """Range cut points of ``vid_id`` sketched from the catalogue's key column alone."""
    from ..operators.ordinal import range_bounds
    from ..session import default_partitions

    meta = read_table(spark, root, "video_meta").select("vid_id")
    return range_bounds(meta, "vid_id", n_ranges or default_partitions(spark))


def labelled_catalogue(spark: SparkSession, root: str, with_conflict: bool = False) -> DataFrame:
    """The training catalogue with each clip's expert label attached by name."""
    meta = read_table(spark, root, "video_meta")
    labels = read_table(spark, root, "stall_labels")
    return attach_labels(meta, labels, with_conflict=with_conflict)


def training_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Flowing and stalled clips of the labelled catalogue, tagged ``cohort``."""
    return tag_cohorts(labelled_catalogue(spark, root), [FLOWING, STALLED])


def capped_cohort(cohorts: DataFrame, cohort: str, n: int = 3500) -> DataFrame:
    """One cohort capped at its first ``n`` clips per project, with ``__proj_rank``."""
    rows = cohorts.where(F.col("cohort") == cohort)
    capped = cap_per_group(rows, "project_id", n, "vid_id", groups=CAP_PROJECT_ORDER, rank_name="rank_in_project")
    return capped.withColumn("__proj_rank", project_rank("project_id", CAP_PROJECT_ORDER))
