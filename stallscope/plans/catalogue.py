"""Catalogue jobs: labelled manifest, label validation, filters, profiles and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import catalogue_number, landing_path, object_key, stem, tensor_name
from ..functions.targets import one_hot
from ..operators.cohort import COHORT_PROJECTS, STALLED, cohort_funnel as funnel, filter_range, filter_values
from ..operators.labels import NAME_KEY, attach_labels as attach, label_status
from ..operators.ordinal import with_ordinal
from ..operators.profile import first_per_group, histogram
from ..operators.sampling import assign_batches as batches
from ..session import job_dir
from ..sources.tables import VIDEO_META, read_table
from .common import MANIFEST_COLUMNS, labelled_catalogue, training_cohorts


def load_training_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read catalogue and labels with declared schemas, attach labels, save and reload."""
    manifest = labelled_catalogue(spark, root).select(*MANIFEST_COLUMNS)
    path = f"{job_dir(spark, 'training_manifest')}/manifest"
    manifest.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(manifest.schema).parquet(path)


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue row with its resolved expert label and a conflict flag."""
    meta = read_table(spark, root, "video_meta").select("vid_id", "filename")
    labels = read_table(spark, root, "stall_labels")
    return attach(meta, labels, with_conflict=True).select("vid_id", "filename", "stalled", "has_conflict")


def quarantine_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """One status per normalised label name; clean labels and untrusted lines are saved.

    Writes ``clean_labels`` (filename, stalled) and ``quarantine`` (every line of a
    non-clean name, with its status) next to the status table.
    """
    labels = read_table(spark, root, "stall_labels")
    meta = read_table(spark, root, "video_meta").select("filename")
    out = job_dir(spark, "label_validation")
    label_status(labels, meta).write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    status.where(F.col("status") == "clean").select("filename", "stalled").write.mode("overwrite").parquet(
        f"{out}/clean_labels"
    )
    from ..functions.keys import normalised_name

    lines = labels.withColumn(NAME_KEY, normalised_name("filename"))
    bad = status.where(F.col("status") != "clean").select(NAME_KEY, "status")
    lines.join(bad, NAME_KEY).drop(NAME_KEY).write.mode("overwrite").parquet(f"{out}/quarantine")
    return status.select("filename", "status", "stalled", "n_lines")


def filter_by_values(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue clips with tier1 true and a listed project (exact, NULL fails)."""
    meta = read_table(spark, root, "video_meta")
    return filter_values(filter_values(meta, "tier1", [True]), "project_id", COHORT_PROJECTS).select(*VIDEO_META.names)


def filter_crowd_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue clips with crowd score not outside [0.6, 1.0]; missing scores stay."""
    meta = read_table(spark, root, "video_meta").select("vid_id", "filename", "crowd_score")
    return filter_range(meta, "crowd_score", 0.6, 1.0)


def confident_stalls(spark: SparkSession, root: str) -> DataFrame:
    """Clips with crowd score above 0.7 that the expert also labels stalled."""
    rows = labelled_catalogue(spark, root)
    c = F.col("crowd_score")
    keep = (c > 0.7) & ~F.isnan(c) & (F.col("stalled") == 1)
    return rows.where(keep).select("vid_id", "filename", "project_id", "crowd_score")


def short_clips(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Clips whose claimed frame count is below ``n`` or missing."""
    meta = read_table(spark, root, "video_meta")
    nf = F.col("num_frames")
    return meta.where(nf.isNull() | (nf < n)).select("vid_id", "filename", "num_frames", nf.isNull().alias("is_missing"))


def clip_metadata_records(spark: SparkSession, root: str) -> DataFrame:
    """The metadata stored with each clip tensor: training cohorts, then unlabelled test clips."""
    train = training_cohorts(spark, root).select(
        "filename", "cohort", "vid_id", "project_id", "num_frames", "crowd_score", "tier1", "stalled"
    )
    test = read_table(spark, root, "test_meta").select(
        "filename",
        F.lit("test").alias("cohort"),
        F.lit(None).cast("long").alias("vid_id"),
        "project_id",
        "num_frames",
        F.lit(None).cast("double").alias("crowd_score"),
        F.lit(None).cast("boolean").alias("tier1"),
        F.lit(None).cast("int").alias("stalled"),
    )
    return train.unionByName(test)


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each filter of the stalled cohort spec, in filter order."""
    return funnel(labelled_catalogue(spark, root), STALLED)


def first_values_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Per project, the first usable value of each catalogue column in catalogue order."""
    meta = read_table(spark, root, "video_meta")
    out = first_per_group(meta, "project_id", "vid_id")
    return out.select("project_id", "vid_id", "filename", "url", "num_frames", "crowd_score", "tier1")


def num_frames_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the claimed frame counts."""
    meta = read_table(spark, root, "video_meta").select("num_frames")
    return histogram(meta, "num_frames", 10)


def crowd_score_histogram_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width crowd-score bins, counted per expert label."""
    rows = labelled_catalogue(spark, root).select("crowd_score", "stalled")
    return histogram(rows, "crowd_score", 10, by="stalled", by_values=[0, 1]).select("stalled", "bin", "lo", "hi", "n")


def stall_rate_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Per stored project value: clips, labelled clips, stall share and tier1 share."""
    rows = labelled_catalogue(spark, root)
    agg = rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_clips"),
        F.count("stalled").alias("n_labelled"),
        F.count_if(F.col("stalled") == 1).alias("__stalled"),
        F.count_if(F.col("tier1")).alias("__tier1"),
    )
    return agg.select(
        "project_id",
        "n_clips",
        "n_labelled",
        F.when(F.col("n_labelled") > 0, F.col("__stalled") / F.col("n_labelled")).alias("stall_rate"),
        (F.col("__tier1") / F.col("n_clips")).alias("tier1_rate"),
    )


def crowd_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per project, how often the crowd majority (score >= 0.5) matches the expert label."""
    rows = labelled_catalogue(spark, root)
    c = F.col("crowd_score")
    kept = rows.where(F.col("stalled").isNotNull() & c.isNotNull() & ~F.isnan(c) & F.col("project_id").isNotNull())
    counts = kept.groupBy("project_id", (c >= 0.5).cast("int").alias("crowd_says"), "stalled").agg(
        F.count(F.lit(1)).alias("n")
    )
    from pyspark.sql import Window

    total = F.sum("n").over(Window.partitionBy("project_id"))
    return counts.select("project_id", "crowd_says", "stalled", "n", (F.col("n") / total).alias("share"))


def test_ids(spark: SparkSession, root: str) -> DataFrame:
    """Test catalogue rows with ``vid_id``: dense 0-based position in catalogue order."""
    test = read_table(spark, root, "test_meta").withColumn("__num", catalogue_number("filename"))
    return with_ordinal(test, ["__num", "filename"], "vid_id", range_column="__num").drop("__num")


def assign_test_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each test clip's dense 0-based position in test catalogue order."""
    return test_ids(spark, root).select("vid_id", "filename")


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Test clips packed into consecutive batches of eight in catalogue order."""
    return batches(test_ids(spark, root), 8, pos="vid_id", items="filename")


def asset_keys(spark: SparkSession, root: str) -> DataFrame:
    """Store key, tensor file name, object key and landing path of every catalogue clip."""
    meta = read_table(spark, root, "video_meta").select("vid_id", "filename")
    return meta.select(
        "vid_id",
        stem("filename").alias("stem"),
        tensor_name("filename").alias("tensor_name"),
        object_key("train", "filename").alias("object_key"),
        landing_path("train", "filename").alias("landing_path"),
    )


def one_hot_targets(spark: SparkSession, root: str) -> DataFrame:
    """Two-slot targets per clip: 0/1 form and -1/1 form; unlabelled clips get NULL."""
    rows = labelled_catalogue(spark, root).select("vid_id", "stalled")
    return rows.select(
        "vid_id", "stalled", one_hot("stalled").alias("target01"), one_hot("stalled", off=-1.0).alias("target_pm")
    )


def combine_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Flowing, stalled and test tables unioned by column name with a source tag."""
    cohorts = training_cohorts(spark, root)
    cols = [*VIDEO_META.names, "stalled"]
    flowing = cohorts.where(F.col("cohort") == "flowing").select(F.lit("flowing").alias("source"), *cols)
    stalled = cohorts.where(F.col("cohort") == "stall").select(F.lit("stall").alias("source"), *cols)
    test = read_table(spark, root, "test_meta").select(F.lit("test").alias("source"), "*")
    out = flowing.unionByName(stalled).unionByName(test, allowMissingColumns=True)
    return out.select("source", "filename", "vid_id", "project_id", "num_frames", "crowd_score", "tier1", "stalled", "url")


def write_partitioned_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue partitioned by project and read all of it back."""
    meta = read_table(spark, root, "video_meta")
    path = f"{job_dir(spark, 'partitioned_catalogue')}/video_meta"
    meta.write.mode("overwrite").partitionBy("project_id").option("compression", "zstd").parquet(path)
    return read_partitioned_catalogue(spark, path)


def read_partitioned_catalogue(spark: SparkSession, path: str, project: str | None = None) -> DataFrame:
    """Read a catalogue written by project; with ``project`` only its partition is read."""
    df = spark.read.schema(VIDEO_META).parquet(path)
    if project is not None:
        df = df.where(F.col("project_id") == project)
    return df.select(*VIDEO_META.names)
