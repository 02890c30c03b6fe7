"""Clips, headers and sampled frames from files in formats that only the caller can decode."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .clips import MASK_SIZE, clip_tensor
from .rows import map_rows


class Decoded(NamedTuple):
    """What a decode function returns: size, frame rate and the frames in order (``H x W x 3``, uint8, RGB).

    ``frames`` may be a generator, which keeps long videos out of memory; sampling needs their number too.
    """

    width: int
    height: int
    fps: float
    frames: Iterable[np.ndarray]
    n_frames: int | None = None


DECODED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("fps", T.DoubleType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("mean_pixel", T.DoubleType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("data", T.BinaryType()),
])


def _outcome(content: bytes, decode: Callable[[bytes], Decoded], size: int) -> dict:
    """The mask clip of one file, or why there is none."""
    # Whatever the caller's function raises means that the file is broken.
    try:
        video = decode(content)
        frames = [np.asarray(frame, np.uint8).reshape(video.height, video.width, 3) for frame in video.frames]
    except Exception:
        return {"status": "rejected", "reason": "corrupt"}
    if not frames:
        return {"status": "rejected", "reason": "no_frames"}
    tensor = clip_tensor(frames, "mask", size)
    if tensor is None:
        return {"status": "rejected", "reason": "no_outline"}
    return {
        "status": "stored", "width": int(video.width), "height": int(video.height), "fps": float(video.fps),
        "n_frames": len(frames), "mean_pixel": float(np.mean([frame.mean() for frame in frames])),
        "shape": list(tensor.shape), "data": tensor.tobytes(),
    }


def _map_files(videos: DataFrame, rows_of: Callable[[bytes], Iterable[dict]], schema: T.StructType) -> DataFrame:
    """``path`` and the rows that ``rows_of`` makes of each file's content, one file at a time."""
    return map_rows(videos.select("path", "content"), lambda row: rows_of(row["content"]), schema, ["path"])


HEADERS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("readable", T.BooleanType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("frames", T.IntegerType()), T.StructField("fps", T.DoubleType()),
])


def probe_decoded(videos: DataFrame, decode: Callable[[bytes], Decoded]) -> DataFrame:
    """Size, frame count and frame rate of every file of ``videos`` (path, content), without decoding a frame."""

    def header(content: bytes) -> list[dict]:
        try:
            video = decode(content)
            return [{"readable": True, "width": int(video.width), "height": int(video.height), "frames": video.n_frames, "fps": float(video.fps)}]
        except Exception:
            return [{"readable": False}]

    return _map_files(videos, header, HEADERS)


SAMPLED = [T.StructField("path", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("sample", T.IntegerType()),
           T.StructField("frame_idx", T.IntegerType()), T.StructField("t_sec", T.DoubleType())]


def frame_samples(video: Decoded, step: int, describe: Callable[[np.ndarray], dict]) -> list[dict]:
    """Rows of the samples of one video; only one frame at a time is held."""
    n, shown = video.n_frames, {}
    k = n // step
    for i in range(k):
        shown.setdefault(min(i * n // max(k - 1, 1), n - 1), []).append(i)
    rows, seen = [], 0
    for seen, frame in enumerate(video.frames, 1):
        if seen - 1 in shown:
            values = describe(np.asarray(frame, np.uint8).reshape(video.height, video.width, 3))
            for i in shown[seen - 1]:
                time = i * n / max(k - 1, 1) / video.fps if video.fps else None
                rows.append({"sample": i, "frame_idx": seen - 1, "t_sec": time, **values})
    if seen != n:
        raise ValueError(f"{seen} frames instead of {n}")
    return rows


def sample_decoded(
    videos: DataFrame, decode: Callable[[bytes], Decoded], step: int, describe: Callable[[np.ndarray], dict], fields: list[T.StructField]
) -> DataFrame:
    """Evenly spaced frames over the whole length of each file of ``videos`` (path, content), one for every ``step`` frames.

    ``describe`` turns a sampled frame into the columns ``fields``.  Samples are spaced from the start
    to the end of the video, the last shows its last frame.  Files that ``decode`` cannot read to the
    end, or that have no frames, give one row with a ``reason`` (corrupt, no_frames) and nothing else.
    """

    def samples(content: bytes) -> list[dict]:
        # Whatever the caller's function raises means that the file is broken.
        try:
            video = decode(content)
            return frame_samples(video, step, describe) if video.n_frames else [{"reason": "no_frames"}]
        except Exception:
            return [{"reason": "corrupt"}]

    return _map_files(videos, samples, T.StructType([*SAMPLED, *fields]))


def build_decoded_clips(videos: DataFrame, decode: Callable[[bytes], Decoded], size: int = MASK_SIZE) -> DataFrame:
    """One row per file of ``videos`` (path, content): its vessel-mask clip, or a reject with its reason.

    ``decode`` runs in the Python workers, so it must be picklable and may use only what they can
    import.  Reasons are corrupt, no_frames and no_outline; a failing file never stops the job.
    """
    return _map_files(videos, lambda content: [_outcome(content, decode, size)], DECODED)
