"""Streaming jobs: the landing folder decoded as files arrive, and the live epoch summary.

Each job runs its stream with an available-now trigger over the table's files, then
returns the state the stream maintains.  Checkpoints and state tables live in a folder
of the shared job area keyed by the input folder, so running a job again resumes the
stream instead of reprocessing it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import read_table, table_path
from ..streaming.landing import landing_state, run_landing_stream
from ..streaming.logs import run_log_stream, summary_state
from .common import labelled_catalogue

SUMMARY_COLUMNS = [
    "run", "epoch", "train_loss", "train_weighted_loss", "train_seconds", "train_batches",
    "val_loss", "val_weighted_loss", "val_seconds", "val_batches",
]


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """The checkpoint and state folder of stream ``name`` over ``source``."""
    return f"{shared_dir(spark, name)}/{hashlib.md5(source.rstrip('/').encode()).hexdigest()[:16]}"


def table_files(root: str, name: str) -> str:
    """Pattern for table ``name``, be it one file or a folder of them; a stream's plain path must be a folder."""
    return f"{table_path(root, name)[:-1]}[t]"


def landing_videos(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Stream the landing table (or the folder ``source``) and return one row per path seen."""
    source = source or table_files(root, "raw_videos")
    out = stream_dir(spark, "stream_landing_videos", source)
    run_landing_stream(spark, source, out)
    state = landing_state(spark, out)
    train = read_table(spark, root, "video_meta").select("filename", F.lit("train").alias("split"))
    test = read_table(spark, root, "test_meta").select("filename", F.lit("test").alias("split"))
    names = train.unionByName(test).distinct().withColumn("in_catalogue", F.lit(True))
    joined = state.join(names, ["split", "filename"], "left")
    return joined.select(
        "path", "filename", "split", "first_seen", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        "status", "reason", "n_frames", "width", "height",
    )


def stream_landing_videos(spark: SparkSession, root: str) -> DataFrame:
    """Every landing path decoded once as it arrives, with first upload time and outcome."""
    return landing_videos(spark, root)


def stall_labels_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """The training index of newly landed, decoded catalogue videos with their expert labels."""
    landed = landing_videos(spark, root).where(
        (F.col("split") == "train") & (F.col("status") == "decoded") & F.col("in_catalogue")
    )
    manifest = labelled_catalogue(spark, root).select("filename", "vid_id", "project_id", "stalled")
    return landed.select("filename", "n_frames").join(manifest, "filename").select(
        "filename", "vid_id", "project_id", "stalled", "n_frames"
    )


def stream_epoch_summary(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """The per-epoch loss summary kept by streaming the training log."""
    source = source or table_files(root, "train_steps")
    out = stream_dir(spark, "stream_epoch_summary", source)
    run_log_stream(spark, source, out)
    return summary_state(spark, out).select(*SUMMARY_COLUMNS)
