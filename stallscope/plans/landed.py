"""From landed videos to a saved model and its scores, and what stored clips and labels say of each other.

Videos are decoded once, into the clip store; features, model inputs and scores are made from
stored clips alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import landing_path
from ..functions.targets import one_hot
from ..operators import classifier as M
from ..operators import clips as C
from ..operators import frames as V
from ..operators import pixels as P
from ..operators.batches import make_samples, shuffle_into_batches, write_batches
from ..operators.cohort import exclude_keys
from ..operators.motion import mask_changes, motion_features
from ..operators.sampling import balance_cyclic, checked_broadcast
from ..session import job_dir, materialise, path_exists, shared_dir, touch
from ..sources import store as S
from ..sources.landing import LandedTable
from ..sources.snapshot import snapshot_key
from ..sources.tables import read_table
from .common import labelled_catalogue
from .ingest import ingest

COLOUR_FRAMES = 80
SAMPLE_FRAMES, SAMPLE_SIZE, BATCH_SIZE = 60, 56, 16

COLOUR_INPUTS = T.StructType(
    [T.StructField("filename", T.StringType()), T.StructField("shape", T.ArrayType(T.IntegerType())), T.StructField("n_real", T.IntegerType())]
    + [T.StructField(f"mean_{colour}", T.DoubleType()) for colour in ("red", "green", "blue")]
)


def labelled_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Labelled catalogue clips with a training file in the landing table ``table``."""
    clips = labelled_catalogue(spark, root).where(F.col("stalled").isNotNull())
    paths = read_table(spark, root, table).select("path")
    return clips.withColumn("path", landing_path("train", "filename")).join(paths, "path", "left_semi").drop("path")


def _landed_store(spark: SparkSession, root: str) -> str:
    return S.store_for(spark, root) + "-landed"


def _store_labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled landed clips, after those not stored yet went to the store."""
    clips = materialise(labelled_landed(spark, root, "bulk_videos"))
    ingest(LandedTable(read_table(spark, root, "bulk_videos")), clips, "train", "train", _landed_store(spark, root))
    return clips


def _model_path(spark: SparkSession, root: str, clips: DataFrame) -> str:
    """Where the model of these labels and uploads is saved."""
    uploads = read_table(spark, root, "bulk_videos").where(F.col("path").startswith("landing/train/"))
    inputs = {"labels": clips.select("filename", "vid_id", "stalled"), "uploads": uploads.select("path", "modification_time", "length")}
    return f"{shared_dir(spark, 'landed_model')}/{snapshot_key({'features': 'motion'}, inputs)}"


def _stored_features(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    clips = S.read_clips(spark, _landed_store(spark, root), [cohort])
    return M.with_features(motion_features(clips)).select("filename", M.FEATURES)


def train_from_videos(spark: SparkSession, root: str) -> DataFrame:
    """Store the labelled landed clips, fit a stall model on their motion and score the held-out ones.

    Clips with vid_id mod 10 = 0 are held out, those with 1 choose the epoch, all others train.
    The model is saved for these labels and uploads; a rerun loads it and decodes nothing again.
    """
    clips = _store_labelled(spark, root)
    rows = _stored_features(spark, root, "train").join(clips.select("filename", "vid_id", "stalled"), "filename")
    rows = materialise(rows)
    path, part = _model_path(spark, root, clips), F.pmod("vid_id", F.lit(10))
    if not path_exists(spark, f"{path}/_DONE"):
        fit = M.fit_epochs(spark, rows.where(part > 1), rows.where(part == 1), f"{path}/epochs")
        fit.model.write().overwrite().save(f"{path}/model")
        touch(spark, f"{path}/_DONE")
    held = M.score(PipelineModel.load(f"{path}/model"), rows.where(part == 0))
    return held.select("vid_id", "filename", "stalled", "p_stalled")


def score_landed_test_videos(spark: SparkSession, root: str) -> DataFrame:
    """Score every landed test video with the saved model; only without one is a model trained first."""
    path = _model_path(spark, root, labelled_landed(spark, root, "bulk_videos"))
    if not path_exists(spark, f"{path}/_DONE"):
        train_from_videos(spark, root)
    videos = read_table(spark, root, "bulk_videos")
    test = read_table(spark, root, "test_meta").select("filename", "project_id", "num_frames")
    landed = test.withColumn("path", landing_path("test", "filename")).join(videos.select("path"), "path", "left_semi").drop("path")
    outcomes = ingest(LandedTable(videos), materialise(landed), "test", "test", _landed_store(spark, root))
    scored = M.score(PipelineModel.load(f"{path}/model"), _stored_features(spark, root, "test")).select("filename", "p_stalled")
    status = F.when(F.col("status") == "stored", "scored").otherwise(F.col("status")).alias("status")
    called = F.when(F.col("p_stalled").isNotNull(), (F.col("p_stalled") > 0.5).cast("int")).alias("stalled")
    out = f"{job_dir(spark, 'score_landed_test_videos')}/scores"
    outcomes.join(scored, "filename", "left").select("filename", status, "reason", "p_stalled", called).write.parquet(out)
    return spark.read.parquet(out)


def mask_sample(clip: np.ndarray) -> np.ndarray:
    """Stored mask frames as a network reads them: small squares of floats in [0, 1]."""
    return P.resize_clip(clip, SAMPLE_SIZE, antialias=True) / np.float32(255)


def export_training_batches(
    spark: SparkSession, root: str, prepare: Callable[[np.ndarray], np.ndarray] = mask_sample, epoch: int = 0, seed: int = 42
) -> DataFrame:
    """Write one epoch's balanced, shuffled batches of samples and targets, and return what each sample is.

    Flowing clips take the even positions and stalled ones, repeated in turn, the odd ones; noted bad
    clips then leave.  Every tenth vid_id is for validation.  ``prepare`` makes the sample from the
    frames of a stored clip; each epoch has an order of its own.
    """
    store = _landed_store(spark, root)
    clips = _store_labelled(spark, root).select("filename", "vid_id", "stalled")
    stored = S.outcomes(spark, store, "train").where(F.col("status") == "stored")
    clips = materialise(clips.join(stored, "filename", "left_semi"))
    flowing, stalled = (clips.where(F.col("stalled") == label) for label in (0, 1))
    rows = exclude_keys(balance_cyclic(flowing, stalled, ["vid_id", "filename"]), read_table(spark, root, "bad_clips"))
    split = F.when(F.pmod("vid_id", F.lit(10)) == 0, "val").otherwise("train")
    rows = rows.select("pos", "vid_id", "filename", split.alias("split"), one_hot("stalled", 2, 0.0).alias("target"), F.lit("train").alias("cohort"))
    places = shuffle_into_batches(materialise(rows), BATCH_SIZE, seed, epoch)
    out = f"{job_dir(spark, 'export_training_batches')}/epoch={epoch}"
    write_batches(make_samples(places, S.read_clips(spark, store, ["train"]), prepare, SAMPLE_FRAMES), out)
    samples = spark.read.parquet(out)
    return samples.select("pos", "vid_id", "filename", "split", "batch", "slot", "target", "n_real", F.col("mean").alias("vessel_share"))


def label_motion_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Clips to label again: called stalled though their vessels move, or flowing though they stay still."""
    labels = materialise(labelled_landed(spark, root, "bulk_videos").select("vid_id", "filename", "project_id", "stalled"))
    side = checked_broadcast(labels, labels.count())
    probed = V.probe(read_table(spark, root, "bulk_videos")).where((F.col("split") == "train") & (F.col("frames") > 1))
    changes = mask_changes(probed.join(side, "filename", "left_semi")).where("all_masked").drop("split")
    moving = F.col("changed_pixels") > 0
    kind = F.when((F.col("stalled") == 1) & moving, "stalled_but_moving").when((F.col("stalled") == 0) & ~moving, "flowing_but_still")
    rows = changes.join(side, "filename").withColumn("kind", kind).where(F.col("kind").isNotNull())
    out = f"{job_dir(spark, 'label_motion_disagreement')}/relabel"
    rows.select("vid_id", "filename", "project_id", "stalled", "kind", "n_frames", "changed_pixels").write.parquet(out)
    return spark.read.parquet(out)


def colour_input(clip, frames: int = COLOUR_FRAMES):
    """A stored colour clip as model input: floats in [0, 1], channels first, exactly ``frames`` long."""
    import numpy as np

    values = np.zeros((clip.shape[3], frames, *clip.shape[1:3]), np.float32)
    real = clip[:frames]
    values[:, : len(real)] = np.moveaxis(real, 3, 0) / np.float32(255)
    return values


def colour_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Store colour clips, then describe the colour model's input of each, made from the store alone."""
    labels = materialise(labelled_landed(spark, root, "raw_videos").select("vid_id", "filename", "stalled"))
    side = checked_broadcast(labels, labels.count())
    probed = V.probe(read_table(spark, root, "raw_videos")).where(F.col("split") == "train")
    built = C.build_clips(probed.join(side, "filename", "left_semi"), "colour", closed=True)
    store = f"{job_dir(spark, 'colour_model_inputs')}/clips"
    built.write.option("compression", "zstd").partitionBy("status").parquet(store)

    def describe(clip, row: dict) -> dict:
        values = colour_input(clip)
        means = values.mean(axis=(1, 2, 3), dtype="float64").tolist()
        return {"shape": list(values.shape), "n_real": min(len(clip), COLOUR_FRAMES), **dict(zip(("mean_red", "mean_green", "mean_blue"), means))}

    clips = spark.read.schema(built.schema).parquet(store).where(F.col("status") == "built")
    inputs = C.map_clips(clips, describe, COLOUR_INPUTS, ["filename"])
    return inputs.join(side, "filename").select(
        "vid_id", "filename", "shape", one_hot("stalled", 2, -1.0).alias("target"), "n_real", "mean_red", "mean_green", "mean_blue"
    )
