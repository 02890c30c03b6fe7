"""Landing-folder video jobs: validation, probing, decoding, outlines, vessels and clips.

Every job reads ``raw_videos`` (path, upload time, bytes) and works on the latest
upload of each path.  Header checks and decoding are JVM expressions; pixel rules run
in Arrow batches, one video or frame per row, without shuffling pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.targets import one_hot
from ..operators import clips as C
from ..operators import frames as V
from ..operators.sampling import checked_broadcast
from ..session import job_dir
from ..sources.container import header_columns
from ..sources.tables import read_table
from .common import labelled_catalogue

# Square sizes of the model-input presets.
MASK60_SIZE = 56


def probed_videos(spark: SparkSession, root: str) -> DataFrame:
    """Latest upload of every landing path with its header fields."""
    return V.probe(read_table(spark, root, "raw_videos"))


def validate_raw_videos(spark: SparkSession, root: str) -> DataFrame:
    """Header and length check of every landing file; invalid files go to a quarantine table."""
    videos = read_table(spark, root, "raw_videos")
    checked = videos.select("path", "modification_time", *header_columns("content"))
    result = checked.select(
        "path",
        "modification_time",
        "reason",
        "width",
        "height",
        "frames",
        (F.col("fps100") / 100.0).alias("fps"),
        F.coalesce(F.col("fps100") == 0, F.lit(False)).alias("zero_rate"),
    )
    out = job_dir(spark, "validate_raw_videos")
    result.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


def probe_videos(spark: SparkSession, root: str) -> DataFrame:
    """Frame count, size, frame rate and duration of every landing path's latest upload."""
    return probed_videos(spark, root).select("path", "readable", "width", "height", "frames", "fps", "duration_sec")


def sample_times(spark: SparkSession, root: str) -> DataFrame:
    """The evenly spaced read times of every readable clip, both ends included."""
    return V.sample_grid(probed_videos(spark, root))


def decoded_frames(spark: SparkSession, root: str, most: int = V.ALL_FRAMES) -> DataFrame:
    """The first ``most`` frames of every decodable landing video, by default all of them."""
    return V.decode_frames(probed_videos(spark, root), most)


def extract_frames(spark: SparkSession, root: str) -> DataFrame:
    """One row per decoded frame; unreadable and frameless files are written as rejects."""
    probed = probed_videos(spark, root)
    out = job_dir(spark, "extract_frames")
    V.decode_rejects(probed).write.mode("overwrite").parquet(f"{out}/rejects")
    frames = V.decode_frames(probed)
    return frames.select("filename", "split", "frame_idx", "t_sec", "height", "width", "channels", "pixels")


def detect_outline(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: orange pixels, the two-pixel widened mask and its bounding box."""
    outlines = V.detect_outlines(decoded_frames(spark, root, V.MAX_FRAMES))
    return outlines.select("filename", "frame_idx", "has_outline", "n_orange", "n_widened", "xmin", "ymin", "xmax", "ymax")


def crop_roi(spark: SparkSession, root: str) -> DataFrame:
    """Per frame with an outline: blanked outside the outlined interior and cropped to the box."""
    return V.crop_frames(decoded_frames(spark, root))


def segment_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Per cropped frame: the 0/255 mask of filled bright regions above area 50."""
    return V.segment_frames(V.crop_frames(decoded_frames(spark, root)))


def vessel_regions(spark: SparkSession, root: str) -> DataFrame:
    """Box and area of every kept bright region inside each frame's outline, largest first."""
    regions = V.vessel_regions(decoded_frames(spark, root, V.MAX_FRAMES))
    return regions.select("filename", "frame_idx", "region_idx", "xmin", "ymin", "xmax", "ymax", "area")


def resize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Vessel masks resized bilinearly to 224, and with anti-aliasing to 56, tagged ``variant``."""
    sizes = {f"bilinear{C.MASK_SIZE}": (C.MASK_SIZE, False), f"antialias{MASK60_SIZE}": (MASK60_SIZE, True)}
    masks = V.resized_masks(decoded_frames(spark, root), sizes)
    return masks.select("split", "filename", "frame_idx", "variant", "height", "width", "channels", "pixels")


def stack_clips(spark: SparkSession, root: str) -> DataFrame:
    """One tensor per clip, stacked from its decoded frame rows in frame order."""
    return C.stack_frames(decoded_frames(spark, root, V.MAX_FRAMES))


def decoded_clips(spark: SparkSession, root: str) -> DataFrame:
    """The clips of ``stack_clips``, read straight from each video's own row."""
    return C.clips_from_videos(probed_videos(spark, root), V.MAX_FRAMES)


def clip_pixel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shape, largest and mean byte, and byte count of every decoded clip."""
    return C.pixel_stats(decoded_clips(spark, root))


def scale_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded clip as floats in [0, 1]."""
    return C.scale_pixels(decoded_clips(spark, root))


def fit_clip_length(spark: SparkSession, root: str, n: int = 80) -> DataFrame:
    """Every decoded clip cut or zero-padded to exactly ``n`` frames."""
    return C.fit_length(decoded_clips(spark, root), n).select("split", "filename", "shape", "data")


def relayout_clips(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded clip reordered from time-height-width-channel to channel-first."""
    return C.relayout(decoded_clips(spark, root))


def build_colour_clips(spark: SparkSession, root: str) -> DataFrame:
    """Colour clip per video: crop with frame 0's outline, resize to 150, stack."""
    return C.build_clips(probed_videos(spark, root), "colour").drop("mean_pixel")


def build_mask_clips(spark: SparkSession, root: str) -> DataFrame:
    """Mask clip per video: per-frame crop, vessel mask, resize to 224, one-channel stack."""
    return C.build_clips(probed_videos(spark, root), "mask").drop("mean_pixel")


def model_inputs(clips: DataFrame, labels: DataFrame, preset: str) -> DataFrame:
    """Model inputs of stored clips by preset, with the one-hot target of the clip's label.

    ``colour80``: colour clips fitted to 80 frames, channels first, scaled, -1/1 target.
    ``mask60``: mask clips reduced with anti-aliasing to 56 x 56, fitted to 60 frames,
    scaled, 0/1 target.  ``labels`` has ``filename`` and ``stalled`` (NULL unlabelled)
    for the clips at hand; it is broadcast when its counted size allows, so tensors
    stay in place.
    """
    if preset == "colour80":
        shaped = C.relayout(C.fit_length(clips, 80))
        off = -1.0
    elif preset == "mask60":
        shaped = C.fit_length(C.resize_clips(clips, MASK60_SIZE, antialias=True), 60)
        off = 0.0
    else:
        raise ValueError(f"unknown preset {preset!r}")
    scaled = C.scale_pixels(shaped)
    wanted = labels.select("filename", "stalled")
    with_label = scaled.join(checked_broadcast(wanted, wanted.count()), "filename", "left")
    return with_label.select(
        "split", "filename", F.lit(preset).alias("preset"), "shape", "values",
        one_hot("stalled", 2, off).alias("target"),
    )


def prepare_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Keras-route inputs (``mask60``) of every built mask clip, with 0/1 targets."""
    probed = probed_videos(spark, root)
    built = C.build_clips(probed, "mask").where(F.col("status") == "built")
    landed = probed.where(F.col("split") == "train").select("filename")
    labels = labelled_catalogue(spark, root).select("filename", "stalled").join(landed, "filename", "left_semi")
    return model_inputs(built.select("split", "filename", "shape", "data"), labels, "mask60")


def frame_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Claimed catalogue frame counts against the frames in each readable landed training video."""
    probed = probed_videos(spark, root).where(F.col("readable") & (F.col("split") == "train"))
    meta = read_table(spark, root, "video_meta").select("filename", "vid_id", "num_frames")
    joined = probed.select("filename", "frames").join(meta, "filename")
    return joined.select(
        "filename",
        "vid_id",
        F.col("num_frames").alias("claimed"),
        F.col("frames").alias("actual"),
        (F.col("frames") - F.col("num_frames")).alias("diff"),
    )


def clip_motion_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vessel-mask motion of every landed catalogue training video, next to its expert label.

    Flowing vessels move between frames and stalled ones do not, so ``motion`` is a
    label-free stall signal; ``still`` flags clips whose mask does not change at all.
    """
    probed = probed_videos(spark, root).where(F.col("split") == "train")
    motion = C.motion_profile(probed)
    landed = probed.select("filename")
    labels = labelled_catalogue(spark, root).select("filename", "vid_id", "stalled").join(landed, "filename", "left_semi")
    joined = motion.join(checked_broadcast(labels, labels.count()), "filename")
    return joined.select(
        "filename", "vid_id", "stalled", "n_frames", "mask_pixels", "motion",
        (F.col("motion") == 0).alias("still"),
    )
