"""How vessels move: what changes between the masks of neighbouring frames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.container import CHANNELS, HEADER_BYTES
from . import pixels as P
from .clips import map_clips
from .frames import decode_outcome

CHANGES = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("changed_pixels", T.LongType()),
    T.StructField("all_masked", T.BooleanType()),
])

MOTION_FEATURES = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])


def count_changes(video: np.ndarray) -> tuple[int, bool]:
    """Mask pixels that differ between neighbouring frames, summed, and whether every frame has a mask pixel."""
    changed, last = 0, None
    for frame, outline in zip(video, P.outlines(video)):
        if outline.interior is None:
            return changed, False
        mask = P.vessel_mask(np.where(outline.interior[..., None], frame, 0))
        if not mask.any():
            return changed, False
        changed += 0 if last is None else int(np.count_nonzero(mask != last))
        last = mask
    return changed, True


def mask_changes(probed: DataFrame) -> DataFrame:
    """Per decodable video: frames, changed mask pixels, and ``all_masked`` (else the count is partial)."""
    from ..session import prepare_python_stages

    prepare_python_stages(probed.sparkSession)
    rows = decode_outcome(probed).where(F.col("decode_reason").isNull())

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(CHANGES)
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                split, name, n, h, w, content = (column[i].as_py() for column in batch.columns)
                video = np.frombuffer(content, np.uint8, n * h * w * CHANNELS, HEADER_BYTES).reshape(n, h, w, CHANNELS)
                changed, masked = count_changes(video)
                out.append({"split": split, "filename": name, "n_frames": n, "changed_pixels": changed, "all_masked": masked})
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return rows.select("split", "filename", "frames", "height", "width", "content").mapInArrow(run, CHANGES)


def motion_vector(clip: np.ndarray) -> list[float]:
    """Six numbers that describe the motion in a stored mask clip ``[T, H, W, 1]``."""
    area = np.count_nonzero(clip, axis=(1, 2, 3))
    changed = np.array([np.count_nonzero(a != b) for a, b in zip(clip, clip[1:])] or [0])
    share = changed / np.maximum(area.max(initial=0), 1)
    return [
        float(changed.any()), float(share.mean()), float(share.max()), float((changed > 0).mean()),
        float(area.mean() / clip[0].size), float(len(clip) == 1),
    ]


def motion_features(clips: DataFrame) -> DataFrame:
    """``filename`` and motion vector ``vec`` of every stored mask clip."""
    return map_clips(clips, lambda clip, row: {"vec": motion_vector(clip)}, MOTION_FEATURES, ["filename"])
