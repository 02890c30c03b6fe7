"""Clip tensors: stacking frames, fused per-video clip builders and tensor reshaping.

A clip is one row ``(split, filename, shape, data)`` where ``data`` holds the uint8
tensor in row-major order and ``shape`` its dimensions, ``[T, H, W, C]`` unless noted.
Stacking from a frame table needs one shuffle on the clip key; building clips straight
from the video rows (``clips_from_videos`` and the fused builders) needs none, because a
video's frames all live in its own row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.container import CHANNELS, HEADER_BYTES
from . import pixels as P
from .frames import ALL_FRAMES, decode_outcome
from .rows import map_rows

CLIPS = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("data", T.BinaryType()),
])

BUILT = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("mean_pixel", T.DoubleType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("data", T.BinaryType()),
])

# Square sizes of the two stored clip kinds: one-channel vessel masks and colour crops.
MASK_SIZE = 224
COLOUR_SIZE = 150


def stack_frames(frames: DataFrame, leading_blank: bool = False) -> DataFrame:
    """One tensor per clip from its frame rows, in ``frame_idx`` order.

    Frames are gathered per clip with a sorted ``collect_list`` (a clip holds at most
    the decoder's frame limit) and joined through their hex text, which is linear in
    the clip size.  With ``leading_blank`` an all-zero frame comes first.
    """
    frame = F.struct(F.col("frame_idx"), F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"))
    grouped = frames.groupBy("split", "filename").agg(F.sort_array(F.collect_list(frame)).alias("__f"))
    first = F.get(F.col("__f"), 0)
    hexed = F.array_join(F.transform(F.col("__f"), lambda f: F.hex(f["pixels"])), "")
    data = F.unhex(hexed)
    t = F.size("__f")
    if leading_blank:
        blank = F.repeat(F.lit("00"), first["height"] * first["width"] * first["channels"])
        data = F.unhex(F.concat(blank, hexed))
        t = t + 1
    shape = F.array(t.cast("int"), first["height"], first["width"], first["channels"])
    return grouped.select("split", "filename", shape.alias("shape"), data.alias("data"))


def clips_from_videos(probed: DataFrame, max_frames: int = ALL_FRAMES) -> DataFrame:
    """The stacked tensor of every decodable video, read straight from its container row.

    Equal to ``stack_frames(decode_frames(probed))`` without the shuffle: the frame
    bytes are already contiguous after the 12-byte header.
    """
    rows = decode_outcome(probed).where(F.col("decode_reason").isNull())
    data, shape = frame_tensor(F.least(F.col("frames"), F.lit(max_frames)))
    return rows.select("split", "filename", shape.alias("shape"), data.alias("data"))


def frame_tensor(n: Column) -> tuple[Column, Column]:
    """Data and shape of the first ``n`` frames of a container row."""
    frame_bytes = F.col("height") * F.col("width") * F.lit(CHANNELS)
    data = F.substring(F.col("content"), F.lit(HEADER_BYTES + 1), n * frame_bytes)
    return data, F.array(n.cast("int"), F.col("height"), F.col("width"), F.lit(CHANNELS))


def fit_length(clips: DataFrame, n: int) -> DataFrame:
    """Every clip with exactly ``n`` frames: the first ``n`` kept, zero frames padded at the end.

    ``rpad`` with zero bytes both truncates and pads binary values, so this is one
    JVM expression per row.
    """
    frame_bytes = F.col("shape")[1] * F.col("shape")[2] * F.col("shape")[3]
    data = F.rpad(F.col("data"), frame_bytes * F.lit(n), F.lit(b"\x00"))
    shape = F.array(F.lit(n), F.col("shape")[1], F.col("shape")[2], F.col("shape")[3])
    return clips.withColumn("data", data).withColumn("shape", shape)


def map_clips(
    clips: DataFrame, per_clip: Callable[[np.ndarray, dict], dict], schema: T.StructType, keep: list[str]
) -> DataFrame:
    """Apply ``per_clip(tensor, row)`` to every clip, one at a time.

    ``tensor`` is the clip's uint8 array in its ``shape``; the result dict fills the
    ``schema`` fields beyond the ``keep`` columns, which pass through.
    """

    def run(row: dict) -> list[dict]:
        return [per_clip(np.frombuffer(row["data"], dtype=np.uint8).reshape(row["shape"]), row)]

    return map_rows(clips.select(*dict.fromkeys(keep + ["shape", "data"])), run, schema, keep)


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


def pixel_stats(clips: DataFrame) -> DataFrame:
    """Shape, largest byte, mean byte and byte count of every clip."""
    schema = T.StructType([
        _field("split", T.StringType()), _field("filename", T.StringType()),
        _field("shape", T.ArrayType(T.IntegerType())), _field("max_pixel", T.IntegerType()),
        _field("mean_pixel", T.DoubleType()), _field("n_bytes", T.LongType()),
    ])

    def stats(t: np.ndarray, row: dict) -> dict:
        empty = t.size == 0
        return {"max_pixel": None if empty else int(t.max()), "mean_pixel": None if empty else float(t.mean()),
                "n_bytes": int(t.size)}

    return map_clips(clips, stats, schema, ["split", "filename", "shape"])


def scale_pixels(clips: DataFrame) -> DataFrame:
    """Clip bytes as 32-bit floats in [0, 1] (byte / 255), same order and shape."""
    schema = T.StructType([
        _field("split", T.StringType()), _field("filename", T.StringType()),
        _field("shape", T.ArrayType(T.IntegerType())), _field("values", T.ArrayType(T.FloatType())),
    ])

    def scale(t: np.ndarray, row: dict) -> dict:
        return {"values": (t.reshape(-1).astype(np.float32) / np.float32(255.0))}

    return map_clips(clips, scale, schema, ["split", "filename", "shape"])


def relayout(clips: DataFrame, order: tuple[int, ...] = (3, 0, 1, 2)) -> DataFrame:
    """Clips with their axes reordered; the default turns ``[T, H, W, C]`` into ``[C, T, H, W]``."""

    def move(t: np.ndarray, row: dict) -> dict:
        moved = np.ascontiguousarray(np.transpose(t, order))
        return {"shape": list(moved.shape), "data": moved.tobytes()}

    return map_clips(clips, move, CLIPS, ["split", "filename"])


def resize_clips(clips: DataFrame, size: int, antialias: bool = False) -> DataFrame:
    """Every frame of every clip resized to ``size x size`` (anti-aliased for reductions)."""

    def resize(t: np.ndarray, row: dict) -> dict:
        out = P.resize_clip(t, size, antialias)
        return {"shape": list(out.shape), "data": out.tobytes()}

    return map_clips(clips, resize, CLIPS, ["split", "filename"])


def inverse_order(order: tuple[int, ...]) -> tuple[int, ...]:
    """The axis order that undoes ``order``."""
    return tuple(int(i) for i in np.argsort(order))


def build_clips(probed: DataFrame, kind: str = "mask", size: int | None = None,
                leading_blank: bool = False, max_frames: int = ALL_FRAMES, closed: bool = False,
                keep: Sequence[str] = ()) -> DataFrame:
    """Fused per-video clip builder: decode, find the outline, crop, segment, resize, stack.

    ``kind='mask'``: every frame is cropped with its own outline, segmented into a
    0/255 vessel mask and resized to ``size`` (224), giving ``[T, size, size, 1]``.
    ``kind='colour'``: frame 0's outline (interior and box) crops every frame, which
    is resized to ``size`` (150), giving ``[T, size, size, 3]``.
    One row per probed video: ``status`` built or rejected, with ``reason`` corrupt,
    no_frames or no_outline (a frame, or frame 0 for colour, has no orange pixel), and
    the source ``n_frames``, ``width``, ``height`` and mean byte of built clips.  With
    ``closed`` an outline that encloses nothing counts as none.  Columns named in ``keep`` pass through.
    Each video is handled inside its own row, so pixels are never shuffled.
    """
    if size is None:
        size = MASK_SIZE if kind == "mask" else COLOUR_SIZE
    rows = decode_outcome(probed)
    cols = ["decode_reason", "frames", "height", "width", "content"]
    kept = ["split", "filename", *keep]
    schema = T.StructType([*BUILT.fields, *[rows.schema[c] for c in keep]])

    def build(row: dict) -> list[dict]:
        if row["decode_reason"] is not None:
            return [{"status": "rejected", "reason": row["decode_reason"]}]
        h, w = row["height"], row["width"]
        n = min(row["frames"], max_frames)
        video = np.frombuffer(row["content"], dtype=np.uint8, count=n * h * w * CHANNELS, offset=HEADER_BYTES).reshape(n, h, w, CHANNELS)
        tensor = clip_tensor(video, kind, size, leading_blank, closed)
        if tensor is None:
            return [{"status": "rejected", "reason": "no_outline"}]
        return [{"status": "built", "n_frames": row["frames"], "width": w, "height": h, "mean_pixel": float(video.mean()),
                 "shape": list(tensor.shape), "data": tensor.tobytes()}]

    return map_rows(rows.select(*kept, *cols), build, schema, kept)


def clip_tensor(
    video: Sequence[np.ndarray], kind: str, size: int, leading_blank: bool = False, closed: bool = False
) -> np.ndarray | None:
    """The clip tensor of one decoded video, or None when an outline is missing."""
    frames = []
    outlines = P.outlines(video) if kind == "mask" else repeat(P.find_outline(video[0]))
    for frame, own in zip(video, outlines):
        if own.box is None or closed and own.interior is None:
            return None
        image = P.crop_roi(frame, own)
        frames.append(P.resize_bilinear(P.vessel_mask(image) if kind == "mask" else image, size, size))
    if leading_blank:
        frames.insert(0, np.zeros_like(frames[0]))
    return np.stack(frames).reshape(len(frames), size, size, 1 if kind == "mask" else CHANNELS)


MOTION = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("mask_pixels", T.DoubleType()),
    T.StructField("motion", T.DoubleType()),
])


def motion_profile(probed: DataFrame, max_frames: int = ALL_FRAMES) -> DataFrame:
    """Per decodable video with an outline in frame 0: how much its vessel mask moves.

    Every frame is cropped with frame 0's outline and segmented into the bright-region
    mask; ``motion`` is the mean, over consecutive frame pairs, of the share of mask
    pixels that change (symmetric difference over union), 0 for a still clip and NULL
    for a single frame or an empty mask.  ``mask_pixels`` is the mean mask size.  One row per video,
    computed inside the video's own row.
    """
    from ..session import prepare_python_stages

    prepare_python_stages(probed.sparkSession)
    rows = decode_outcome(probed).where(F.col("decode_reason").isNull())
    cols = ["split", "filename", "frames", "height", "width", "content"]
    names = [f.name for f in MOTION.fields]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        from .pixels import crop_roi, find_outline, vessel_mask

        arrow = to_arrow_schema(MOTION)
        for batch in batches:
            d = batch.to_pydict()
            out = {k: [] for k in names}
            for i in range(batch.num_rows):
                h, w = d["height"][i], d["width"][i]
                n = min(d["frames"][i], max_frames)
                video = np.frombuffer(d["content"][i], dtype=np.uint8, count=n * h * w * CHANNELS,
                                      offset=HEADER_BYTES).reshape(n, h, w, CHANNELS)
                o = find_outline(video[0])
                if o.box is None:
                    continue
                masks = [vessel_mask(crop_roi(f, o)) > 0 for f in video]
                changes = []
                for a, b in zip(masks, masks[1:]):
                    union = np.logical_or(a, b).sum()
                    changes.append(float(np.logical_xor(a, b).sum() / union) if union else 0.0)
                row = {"split": d["split"][i], "filename": d["filename"][i], "n_frames": int(n),
                       "mask_pixels": float(np.mean([m.sum() for m in masks])),
                       "motion": float(np.mean(changes)) if changes and any(m.any() for m in masks) else None}
                for k in names:
                    out[k].append(row[k])
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return rows.select(*cols).mapInArrow(run, MOTION)
