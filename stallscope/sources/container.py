"""The raw video container of the landing folder, read with Spark expressions.

Layout: ASCII ``RVF1``, then four little-endian uint16 values (width, height, frame
count, frame rate in hundredths of a frame per second), then the frames, each
``height x width x 3`` bytes of RGB, row-major.  Header checks are column
expressions, so validation runs in the JVM without moving pixels to Python.
"""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import last_segment, path_segment

MAGIC = b"RVF1"
HEADER_BYTES = 12
CHANNELS = 3

# Largest count of superseded uploads that is broadcast to filter the landing table.
BROADCAST_ROWS = 2_000_000


def _u16(content: Column, offset: int) -> Column:
    """Little-endian unsigned 16-bit value at 0-based byte ``offset``."""
    h = F.hex(F.substring(content, offset + 1, 2))
    return F.conv(F.concat(F.substring(h, 3, 2), F.substring(h, 1, 2)), 16, 10).cast("int")


def header_columns(content: str | Column = "content") -> list[Column]:
    """Header fields and the validity ``reason`` of a container, as columns.

    ``reason`` is NULL for a complete file, else ``bad_magic``, ``short_header`` or
    ``bad_length``.  Fields are NULL unless the magic and full header are present.
    """
    c = F.col(content) if isinstance(content, str) else content
    size = F.octet_length(c).cast("long")
    magic_ok = (size >= 4) & (F.substring(c, 1, 4) == F.lit(MAGIC))
    header_ok = magic_ok & (size >= HEADER_BYTES)
    width, height, frames, fps100 = (F.when(header_ok, _u16(c, o)) for o in (4, 6, 8, 10))
    expected = F.lit(HEADER_BYTES) + frames.cast("long") * height * width * CHANNELS
    reason = (
        F.when(~magic_ok, F.lit("bad_magic"))
        .when(size < HEADER_BYTES, F.lit("short_header"))
        .when(size != expected, F.lit("bad_length"))
    )
    return [
        reason.alias("reason"),
        width.alias("width"),
        height.alias("height"),
        frames.alias("frames"),
        fps100.alias("fps100"),
        size.alias("n_bytes"),
    ]


def with_header(videos: DataFrame, content: str = "content") -> DataFrame:
    """``videos`` plus header fields, ``reason``, ``fps`` and ``readable``."""
    out = videos.select("*", *header_columns(content))
    return out.withColumn("fps", F.col("fps100") / 100.0).withColumn("readable", F.col("reason").isNull())


def latest_uploads(videos: DataFrame) -> DataFrame:
    """The latest upload of every landing path.

    Only the narrow (path, time) columns are aggregated.  Superseded uploads (a later
    one exists for the path) are few; after counting them, they are broadcast to an
    anti-join so file content is never shuffled, with a shuffle join beyond the bound.
    """
    keys = videos.select("path", "modification_time")
    latest = keys.groupBy("path").agg(F.max("modification_time").alias("__latest"))
    superseded = keys.join(latest, "path").where(F.col("modification_time") < F.col("__latest"))
    superseded = superseded.select("path", "modification_time")
    n = superseded.count()
    side = F.broadcast(superseded) if n <= BROADCAST_ROWS else superseded
    return videos.join(side, ["path", "modification_time"], "left_anti")


def landing_columns(path: str | Column = "path") -> list[Column]:
    """``split`` (train or test) and ``filename`` of a landing path."""
    p = F.col(path) if isinstance(path, str) else path
    return [
        F.when(p.startswith("landing/"), path_segment(p, 1)).alias("split"),
        last_segment(p).alias("filename"),
    ]


def frame_array(content: Column, n_frames: Column, frame_bytes: Column) -> Column:
    """The container's first ``n_frames`` frames as an array of binary values."""
    frames = F.transform(
        F.sequence(F.lit(0), n_frames - 1),
        lambda i: F.substring(content, F.lit(HEADER_BYTES + 1) + i * frame_bytes, frame_bytes),
    )
    return F.when(n_frames > 0, frames).otherwise(F.array().cast("array<binary>"))


def encode(frames, fps100: int) -> bytes:
    """Container bytes for a list of equal-sized ``H x W x 3`` uint8 arrays."""
    if frames:
        h, w = frames[0].shape[:2]
    else:
        h, w = 0, 0
    head = MAGIC + struct.pack("<4H", w, h, len(frames), fps100)
    return head + b"".join(np.ascontiguousarray(f, dtype=np.uint8).tobytes() for f in frames)
