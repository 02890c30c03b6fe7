"""Resumable ingest of cohorts into the clip store, and jobs over the stored clips.

An ingest run: select the cohort, drop clips already finished in the store listing,
cap per project (or take the trial slice), skip clips whose latest upload this store has
already handled, fetch the others' files, build their mask clips, and append the
outcomes (clip tensors and rejects) to the store in one write.  The result lists every
kept clip with the outcome that counts, so a rerun after a stop decodes only what is missing.

Pixels never shuffle: files are opened, or content is kept, where the clip is made, and each video is
decoded and segmented inside its own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import landing_path
from ..operators import clips as C
from ..operators import frames as V
from ..operators.assets import pending
from ..operators.cohort import CAP_PROJECT_ORDER, select_cohort
from ..operators.decoders import Decoded, build_decoded_clips, sample_decoded
from ..operators.labels import attach_labels
from ..operators.sampling import balance_cyclic, cap_per_group, checked_broadcast, slice_rows
from ..session import job_dir, materialise
from ..sources import store as S
from ..sources.container import latest_uploads
from ..sources.landing import LandedFiles, LandedTable
from ..sources.settings import read_settings
from ..sources.tables import STALL_LABELS, VIDEO_META, read_manifest_csv, read_table
from .common import training_cohorts, vid_bounds

Landing = LandedFiles | LandedTable

PER_PROJECT_CAP = 3500
TRIAL_ROWS = 100
META_COLUMNS = ["filename", "vid_id", "project_id", "num_frames", "crowd_score", "tier1", "stalled"]


def fetch_videos(landing: Landing, work: DataFrame, split: str) -> DataFrame:
    """The latest upload in ``landing`` of every clip in ``work`` (filename), read from the listed files alone.

    Columns: filename, found, path, modification_time, length, content; all but the first three are null without a file.
    """
    wanted = materialise(with_uploads(landing, work.select("filename", landing_path(split, "filename").alias("path"))))
    files = landing.read(wanted.where(F.col("uploaded").isNotNull()))
    gone = wanted.where(F.col("uploaded").isNull()).withColumn("content", F.lit(None).cast("binary"))
    found = F.col("content").isNotNull()
    return files.unionByName(gone).select(
        "filename", found.alias("found"), "path", F.when(found, F.col("uploaded")).alias("modification_time"),
        F.octet_length("content").cast("long").alias("length"), "content",
    )


def with_uploads(landing: Landing, clips: DataFrame) -> DataFrame:
    """``clips`` (with ``path``) and the latest upload of each; null where nothing has landed."""
    return clips.join(landing.uploads(), "path", "left")


def mask_clips(files: DataFrame) -> DataFrame:
    """Vessel-mask clips of ``files`` (path, modification_time, content, clip): clip, reason, n_frames, mean_pixel, shape, data."""
    return C.build_clips(V.probe(files, already_latest=True, keep=["clip"]), "mask", keep=["clip"])


def frame_clips(files: DataFrame) -> DataFrame:
    """Clips of all frames as they are, in the same columns as ``mask_clips``."""
    rows = V.decode_outcome(V.probe(files, already_latest=True, keep=["clip"]))
    data, shape = C.frame_tensor(F.col("frames"))
    good = F.col("decode_reason").isNull()
    return rows.select(
        "clip", F.col("decode_reason").alias("reason"), F.when(good, F.col("frames")).alias("n_frames"), F.lit(None).cast("double").alias("mean_pixel"),
        F.when(good, shape).alias("shape"), F.when(good, data).alias("data"),
    )


def process(landing: Landing, todo: DataFrame, build: Callable[[DataFrame], DataFrame] = mask_clips) -> DataFrame:
    """The outcome of every clip of ``todo`` (path, uploaded and metadata): stored with its tensor, or rejected.

    Metadata travels beside the file, so nothing is joined once files are read.
    """
    files = landing.read(todo.where(F.col("uploaded").isNotNull()))
    gone = F.col("content").isNull()
    built = build(files.select(
        "path", F.col("uploaded").alias("modification_time"), F.coalesce("content", F.lit(b"")).alias("content"),
        F.struct(*todo.columns, gone.alias("gone")).alias("clip"),
    ))
    reason = F.when(F.col("clip.gone"), "missing").otherwise(F.col("reason"))
    made = built.select("clip.*", reason.alias("reason"), "n_frames", "mean_pixel", "shape", "data").drop("gone")
    missing = todo.where(F.col("uploaded").isNull()).withColumn("reason", F.lit("missing"))
    rows = made.unionByName(missing, allowMissingColumns=True)
    stage = F.when(F.col("reason") == "missing", "fetch").when(F.col("reason") == "no_outline", "outline").when(F.col("reason").isNotNull(), "decode")
    return rows.withColumns({"status": F.when(F.col("reason").isNull(), "stored").otherwise("rejected"), "stage": stage})


def update(
    landing: Landing, clips: DataFrame, cohort: str, store: str, delivery: int = 0, build: Callable[[DataFrame], DataFrame] = mask_clips
) -> DataFrame:
    """Bring ``cohort`` of the store up to date for ``clips`` (filename, path and metadata); return their outcomes.

    A clip is made if the store has no outcome of it or one of an older upload; of equal uploads in
    two deliveries the later delivery's counts.
    """
    spark = clips.sparkSession
    types = {f.name: f.dataType for f in S.STORED.fields}
    work = clips.select("path", *[F.col(c) if c in clips.columns else F.lit(None).cast(types[c]).alias(c) for c in META_COLUMNS])
    work = with_uploads(landing, work).withColumns({"cohort": F.lit(cohort), "delivery": F.lit(delivery)})
    done = S.outcomes(spark, store, cohort).select("filename", "status", F.struct("uploaded", "delivery").alias("tried"))
    newer = F.col("uploaded").isNotNull() & (F.struct("uploaded", "delivery") > F.col("tried"))
    todo = materialise(work.join(done, "filename", "left").where(F.col("status").isNull() | newer).drop("status", "tried"))
    n = todo.count()
    if n:
        S.append(process(landing, todo, build), store, n)
        S.record_run(S.outcomes(spark, store, cohort).join(todo.select("filename"), "filename", "left_semi"), store)
    return S.outcomes(spark, store, cohort)


def ingest(landing: Landing, kept: DataFrame, split: str, cohort: str, store: str) -> DataFrame:
    """Store the latest upload of every kept clip of ``cohort`` once; return each kept clip's outcome."""
    outcomes = update(landing, kept.withColumn("path", landing_path(split, "filename")), cohort, store)
    return kept.join(outcomes, "filename")


def update_store(landing: Landing, store: str, delivery: int) -> DataFrame:
    """Bring the store up to date with everything in ``landing``, whether a catalogue knows it or not.

    Clips are named by their landing path.  The result has one row for each path of this or earlier deliveries.
    """
    clips = landing.uploads().select("path", F.col("path").alias("filename"))
    return update(landing, clips, "all", store, delivery)


def update_clip_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the first delivery of videos, then bring the store up to date with the second one."""
    store = f"{job_dir(spark, 'update_clip_store')}/clips"
    for number, table in enumerate(("raw_videos", "bulk_videos"), 1):
        outcomes = update_store(LandedTable(read_table(spark, root, table)), store, number)
    return outcomes.select(F.col("filename").alias("path"), "delivery", "uploaded", "status", "reason", "n_frames", "mean_pixel")


def cohort_work(spark: SparkSession, root: str, cohort: str, trial: bool = False) -> DataFrame:
    """Selected clips of ``cohort`` minus finished ones, then the per-project cap or the trial slice."""
    rows = training_cohorts(spark, root).where(F.col("cohort") == cohort).drop("cohort", "url")
    listing = read_table(spark, root, "finished_clips").select("path")
    remaining = pending(rows, listing, cohort)
    if trial:
        return slice_rows(remaining, 0, TRIAL_ROWS, "vid_id").drop("pos")
    return cap_per_group(remaining, "project_id", PER_PROJECT_CAP, "vid_id", groups=CAP_PROJECT_ORDER).drop(
        "rank_in_group"
    )


def _report(result: DataFrame) -> DataFrame:
    return result.select("filename", "vid_id", "project_id", "status", "reason", "n_frames")


def ingest_flowing_clips(spark: SparkSession, root: str) -> DataFrame:
    """Resumable ingest of the flowing cohort, capped at 3500 clips per project."""
    work = cohort_work(spark, root, "flowing")
    return _report(ingest(LandedTable(read_table(spark, root, "raw_videos")), work, "train", "flowing", S.store_for(spark, root)))


def ingest_stalled_clips(spark: SparkSession, root: str) -> DataFrame:
    """Resumable ingest of the stalled cohort, capped at 3500 clips per project."""
    work = cohort_work(spark, root, "stall")
    return _report(ingest(LandedTable(read_table(spark, root, "raw_videos")), work, "train", "stall", S.store_for(spark, root)))


def ingest_trial_clips(spark: SparkSession, root: str) -> DataFrame:
    """Trial ingest: the first 100 remaining flowing clips by catalogue position, any project.

    Stored in a store of its own, so a trial never marks clips done for the full run.
    """
    work = cohort_work(spark, root, "flowing", trial=True)
    store = S.store_for(spark, root) + "-trial"
    return _report(ingest(LandedTable(read_table(spark, root, "raw_videos")), work, "train", "flowing", store))


def ingest_test_clips(spark: SparkSession, root: str) -> DataFrame:
    """Resumable ingest of every unlabelled test clip not yet finished, no filter or cap."""
    test = read_table(spark, root, "test_meta").select("filename", "project_id", "num_frames")
    listing = read_table(spark, root, "finished_clips").select("path")
    work = pending(test, listing, "test")
    result = ingest(LandedTable(read_table(spark, root, "raw_videos")), work, "test", "test", S.store_for(spark, root))
    return result.select("filename", "project_id", "status", "reason", "n_frames")


def ingest_from_settings(
    settings: str, catalogue: str, labels: str, listing: DataFrame, videos: DataFrame, store: str, cohort: str = "flowing"
) -> DataFrame:
    """Resumable ingest of the cohort that a settings file defines, from CSV files of clips and labels.

    ``listing`` names tensors that other stores hold already and ``videos`` is the landing
    table.  The per-project cap applies unless the settings give a row limit.
    """
    spark = videos.sparkSession
    spec, limit = read_settings(spark, settings, cohort)
    clips = attach_labels(read_manifest_csv(spark, catalogue, VIDEO_META), read_manifest_csv(spark, labels, STALL_LABELS))
    remaining = materialise(pending(select_cohort(clips, spec), listing, cohort))
    if limit:
        kept = slice_rows(remaining, *limit, "vid_id").drop("pos")
    else:
        kept = cap_per_group(remaining, "project_id", PER_PROJECT_CAP, "vid_id")
    done = ingest(LandedTable(videos), kept, "train", cohort, store)
    return done.select("vid_id", "filename", "project_id", "status", "reason", "n_frames")


def ingest_user_videos(videos: DataFrame, decode: Callable[[bytes], Decoded], store: str) -> DataFrame:
    """Clips of the latest uploads in ``videos``, whose files only ``decode`` can read.

    Stored clips and rejects go to the new table ``store``, partitioned by status, in one write.
    """
    rows = build_decoded_clips(latest_uploads(videos), decode)
    rows.write.option("compression", "zstd").partitionBy("status").parquet(store)
    back = videos.sparkSession.read.schema(rows.schema).parquet(store)
    return back.select("path", "status", "reason", "width", "height", "n_frames", "mean_pixel")


def sample_user_videos(videos: DataFrame, decode: Callable[[bytes], Decoded], step: int, out: str) -> DataFrame:
    """Evenly spaced frames of the latest uploads in ``videos``, one for every ``step`` frames, with their mean byte.

    Samples and rejects go to the new table ``out`` in one write; the samples are returned.
    """
    mean = [T.StructField("mean_pixel", T.DoubleType())]
    rows = sample_decoded(latest_uploads(videos), decode, step, lambda frame: {"mean_pixel": float(frame.mean())}, mean)
    rows.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(out)
    back = videos.sparkSession.read.parquet(out).where(~F.col("rejected"))
    return back.select("path", "sample", "frame_idx", "t_sec", "mean_pixel")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clips per ingest cohort and outcome (stored or the reject reason)."""
    parts = [
        ingest_flowing_clips(spark, root).withColumn("cohort", F.lit("flowing")),
        ingest_stalled_clips(spark, root).withColumn("cohort", F.lit("stall")),
        ingest_test_clips(spark, root).withColumn("cohort", F.lit("test")).withColumn("vid_id", F.lit(None)),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2], allowMissingColumns=True)
    outcome = F.when(F.col("status") == "stored", F.lit("stored")).otherwise(F.col("reason"))
    return rows.groupBy("cohort", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def fetch_cohort_videos(spark: SparkSession, root: str) -> DataFrame:
    """Video bytes of every tier1 clip of the hot project A; clips without a file are rejects."""
    meta = read_table(spark, root, "video_meta").select("filename", "vid_id", "project_id", "tier1")
    work = meta.where(F.col("tier1") & (F.col("project_id") == "A")).select("filename", "vid_id")
    fetched = fetch_videos(LandedTable(read_table(spark, root, "raw_videos")), work.select("filename"), "train")
    out = job_dir(spark, "fetch_cohort_videos")
    keys = checked_broadcast(work, work.count())
    result = fetched.join(keys, "filename").select("filename", "vid_id", "found", "length", "content")
    result.write.mode("overwrite").parquet(f"{out}/fetched")
    fetched_back = spark.read.parquet(f"{out}/fetched")
    fetched_back.where(~F.col("found")).select(
        "filename", F.lit("fetch").alias("stage"), F.lit("missing").alias("reason")
    ).write.mode("overwrite").parquet(f"{out}/rejects")
    return fetched_back


def _stall_or_flowing() -> F.Column:
    return F.when(F.col("crowd_score") >= 0.6, F.lit("stall")).otherwise(F.lit("flowing"))


def store_training_frames(spark: SparkSession, root: str) -> str:
    """Bring the store of whole training videos up to date, one cohort after the other; return where it is."""
    store, landing = S.store_for(spark, root) + "-frames", LandedTable(read_table(spark, root, "raw_videos"))
    meta = read_table(spark, root, "video_meta").withColumns({"path": landing_path("train", "filename"), "cohort": _stall_or_flowing()})
    landed = materialise(meta.join(landing.uploads(), "path", "left_semi"))
    for cohort in ("flowing", "stall"):
        update(landing, landed.where(F.col("cohort") == cohort), cohort, store, build=frame_clips)
    return store


STORE_COLUMNS = ["filename", "vid_id", "project_id", "num_frames", "crowd_score", "tier1", "cohort", "shape", "data"]


def clip_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store whole training videos by cohort and read the ``stall`` partition back."""
    return S.read_clips(spark, store_training_frames(spark, root), ["stall"]).select(*STORE_COLUMNS)


def load_balanced_samples(spark: SparkSession, root: str) -> DataFrame:
    """The stored tensor of every balanced-index position, repeats included; only the index is shuffled."""
    store = store_training_frames(spark, root)
    cohorts = training_cohorts(spark, root).select("filename", "vid_id", "cohort")
    flowing = cohorts.where(F.col("cohort") == "flowing")
    stalled = cohorts.where(F.col("cohort") == "stall")
    index = balance_cyclic(flowing, stalled, "vid_id", bounds=vid_bounds(spark, root)).select("pos", "filename", "cohort")
    return S.with_clips(index, S.read_clips(spark, store)).select("pos", "filename", "cohort", "shape", "data")
