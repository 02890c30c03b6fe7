"""Video and frame jobs: probing, decoding, outlines, regions of interest and vessels.

Header checks, decoding and sample times are column expressions over the container
bytes, so they run in the JVM and never move pixels through Python.  The per-frame
pixel rules (orange outline, interior, bright regions, resizing) are NumPy helpers
applied in Arrow batches with ``mapInArrow``: parallel by row, no shuffle, and each
frame crosses to Python once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.schedule import sample_time
from ..sources.container import CHANNELS, frame_array, landing_columns, latest_uploads, with_header
from .rows import map_rows

# Frames decoded per video at most, in file order.
MAX_FRAMES = 200
# The container counts frames in 16 bits, so this bound keeps every frame.
ALL_FRAMES = 2**16 - 1

OUTLINES = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("frame_idx", T.IntegerType()),
    T.StructField("has_outline", T.BooleanType()),
    T.StructField("n_orange", T.IntegerType()),
    T.StructField("n_widened", T.IntegerType()),
    T.StructField("xmin", T.IntegerType()),
    T.StructField("ymin", T.IntegerType()),
    T.StructField("xmax", T.IntegerType()),
    T.StructField("ymax", T.IntegerType()),
])

REGIONS = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("frame_idx", T.IntegerType()),
    T.StructField("region_idx", T.IntegerType()),
    T.StructField("xmin", T.IntegerType()),
    T.StructField("ymin", T.IntegerType()),
    T.StructField("xmax", T.IntegerType()),
    T.StructField("ymax", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
])

IMAGES = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("frame_idx", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])

def probe(videos: DataFrame, already_latest: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per landing path (latest upload) with its header fields.

    Columns: path, split, filename, modification_time, readable, reason, width,
    height, frames, fps, duration_sec, content.  Fields are NULL for unreadable files;
    ``duration_sec`` is NULL when the frame rate is 0.  ``already_latest`` skips the
    latest-upload step for rows that hold one upload per path.  Columns named in ``keep`` pass through.
    """
    latest = videos if already_latest else latest_uploads(videos)
    h = with_header(latest)
    ok = F.col("readable")
    fps = F.when(ok, F.col("fps"))
    return h.select(
        "path",
        *landing_columns("path"),
        "modification_time",
        "readable",
        "reason",
        F.when(ok, F.col("width")).alias("width"),
        F.when(ok, F.col("height")).alias("height"),
        F.when(ok, F.col("frames")).alias("frames"),
        fps.alias("fps"),
        F.when(ok & (fps > 0), F.col("frames") / fps).alias("duration_sec"),
        "content",
        *keep,
    )


def decode_outcome(probed: DataFrame) -> DataFrame:
    """``probed`` plus ``decode_reason``: corrupt, no_frames, or NULL when frames decode."""
    reason = F.when(~F.col("readable"), F.lit("corrupt")).when(F.col("frames") == 0, F.lit("no_frames"))
    return probed.withColumn("decode_reason", reason)


def decode_rejects(probed: DataFrame, stage: str = "decode") -> DataFrame:
    """Reject rows for files that cannot be decoded: corrupt or without frames."""
    rows = decode_outcome(probed).where(F.col("decode_reason").isNotNull())
    return rows.select("split", "filename", "path", F.lit(stage).alias("stage"), F.col("decode_reason").alias("reason"))


def decode_frames(probed: DataFrame, max_frames: int = MAX_FRAMES) -> DataFrame:
    """One row per decoded frame of every readable file with frames, in file order.

    Frames are cut from the container bytes with ``substring`` inside ``posexplode``,
    so decoding is a narrow JVM step.  ``t_sec`` is the frame's sample time on the
    evenly spaced grid from 0 to the clip's end.
    """
    rows = decode_outcome(probed).where(F.col("decode_reason").isNull())
    frame_bytes = F.col("height") * F.col("width") * F.lit(CHANNELS)
    n = F.least(F.col("frames"), F.lit(max_frames))
    exploded = rows.select(
        "split", "filename", "frames", "fps", "height", "width",
        F.posexplode(frame_array(F.col("content"), n, frame_bytes)).alias("frame_idx", "pixels"),
    )
    return exploded.select(
        "split",
        "filename",
        F.col("frame_idx").cast("int").alias("frame_idx"),
        sample_time(F.col("frame_idx"), F.col("frames"), F.col("frames"), F.col("fps")).alias("t_sec"),
        "height",
        "width",
        F.lit(CHANNELS).alias("channels"),
        "pixels",
    )


def sample_grid(probed: DataFrame, step: int = 1) -> DataFrame:
    """The evenly spaced sample times of each readable clip with frames and a frame rate."""
    rows = probed.where(F.col("readable") & (F.col("frames") > 0) & (F.col("fps") > 0))
    k = F.floor(F.col("frames") / F.lit(step)).cast("int")
    rows = rows.select("path", "frames", "fps", k.alias("__k")).where(F.col("__k") > 0)
    exploded = rows.select("path", "frames", "fps", "__k", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)).alias("sample"))
    return exploded.select(
        "path", F.col("sample").cast("int").alias("sample"), sample_time("sample", "__k", "frames", "fps").alias("t_sec")
    )


def frame_image(pixels: bytes, height: int, width: int, channels: int = CHANNELS) -> np.ndarray:
    """A frame's bytes as an ``H x W x C`` uint8 array (no copy)."""
    return np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, channels)


def map_frames(
    frames: DataFrame, per_frame: Callable[[dict, np.ndarray], list[dict]], schema: T.StructType
) -> DataFrame:
    """Apply ``per_frame(row, image)`` to every frame, one at a time.

    ``per_frame`` returns zero or more output rows (dicts keyed by ``schema``'s field
    names).  Only the frame columns cross to Python; the plan stays narrow.
    """

    def run(row: dict) -> list[dict]:
        return per_frame(row, frame_image(row["pixels"], row["height"], row["width"], row["channels"]))

    cols = ["split", "filename", "frame_idx", "height", "width", "channels", "pixels"]
    return map_rows(frames.select(*cols), run, schema)


def _outline_row(row: dict, image: np.ndarray) -> list[dict]:
    from .pixels import find_outline

    o = find_outline(image, with_interior=False)
    out = {"split": row["split"], "filename": row["filename"], "frame_idx": row["frame_idx"],
           "has_outline": o.box is not None, "n_orange": o.n_orange, "n_widened": int(o.widened.sum())}
    if o.box is not None:
        out.update(zip(("xmin", "ymin", "xmax", "ymax"), o.box))
    return [out]


def detect_outlines(frames: DataFrame) -> DataFrame:
    """Per frame: orange pixel count, widened-mask size and its bounding box."""
    return map_frames(frames, _outline_row, OUTLINES)


def _regions_rows(row: dict, image: np.ndarray) -> list[dict]:
    from .pixels import bright_regions, crop_roi, find_outline

    o = find_outline(image)
    if o.box is None or o.interior is None:
        return []
    cropped = crop_roi(image, o)
    out = []
    for i, r in enumerate(bright_regions(cropped)):
        out.append({"split": row["split"], "filename": row["filename"], "frame_idx": row["frame_idx"],
                    "region_idx": i, "xmin": r.xmin, "ymin": r.ymin, "xmax": r.xmax, "ymax": r.ymax,
                    "area": r.area})
    return out


def vessel_regions(frames: DataFrame) -> DataFrame:
    """Box and area of each kept bright region inside the outlined area, largest first."""
    return map_frames(frames, _regions_rows, REGIONS)


def _image_row(row: dict, image: np.ndarray) -> dict:
    h, w = image.shape[:2]
    c = image.shape[2] if image.ndim == 3 else 1
    return {"split": row["split"], "filename": row["filename"], "frame_idx": row["frame_idx"],
            "height": h, "width": w, "channels": c, "pixels": np.ascontiguousarray(image).tobytes()}


def _crop_row(row: dict, image: np.ndarray) -> list[dict]:
    from .pixels import crop_roi, find_outline

    o = find_outline(image)
    if o.box is None:
        return []
    return [_image_row(row, crop_roi(image, o))]


def crop_frames(frames: DataFrame) -> DataFrame:
    """Each frame with an outline, blanked outside the outlined interior and cropped to its box.

    The crop is half-open, so the box's last row and column are dropped.  Frames whose
    outline encloses nothing (open or broken outlines) crop to all-black pixels.
    """
    return map_frames(frames, _crop_row, IMAGES)


def _segment_row(row: dict, image: np.ndarray) -> list[dict]:
    from .pixels import vessel_mask

    mask = vessel_mask(image)
    return [_image_row(row, mask[..., None])]


def segment_frames(cropped: DataFrame) -> DataFrame:
    """Per cropped frame, a one-channel 0/255 mask of the filled large bright regions."""
    return map_frames(cropped, _segment_row, IMAGES)


def resize_images(images: DataFrame, size: int, antialias: bool = False) -> DataFrame:
    """Every image resized to ``size x size``: bilinear, or Gaussian-filtered for reductions."""

    def per_frame(row: dict, image: np.ndarray) -> list[dict]:
        from .pixels import resize_antialiased, resize_bilinear

        fn = resize_antialiased if antialias else resize_bilinear
        return [_image_row(row, fn(image, size, size))]

    return map_frames(images, per_frame, IMAGES)


def resized_masks(frames: DataFrame, sizes: dict[str, tuple[int, bool]]) -> DataFrame:
    """Vessel masks of cropped frames in several sizes, each named ``variant`` (size, anti-aliased).

    Equal to ``resize_images(segment_frames(crop_frames(frames)), ...)`` for each size, but every frame is
    decoded, cropped and segmented once and crosses to Python once.
    """

    def per_frame(row: dict, image: np.ndarray) -> list[dict]:
        from .pixels import crop_roi, find_outline, resize_antialiased, resize_bilinear, vessel_mask

        outline = find_outline(image)
        if outline.box is None:
            return []
        mask = vessel_mask(crop_roi(image, outline))[..., None]
        return [
            {**_image_row(row, (resize_antialiased if smooth else resize_bilinear)(mask, size, size)), "variant": name}
            for name, (size, smooth) in sizes.items()
        ]

    return map_frames(frames, per_frame, T.StructType([*IMAGES.fields, T.StructField("variant", T.StringType())]))
