"""Samples and shuffled batches for training elsewhere."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallscope.operators import clips as C
from stallscope.operators import pixels as P
from stallscope.operators.batches import shuffle_into_batches
from stallscope.plans import landed
from stallscope.sources.tables import BAD_CLIPS, RAW_VIDEOS, STALL_LABELS, VIDEO_META
from test_frames import made_up_frame
from test_landed import MOVING, STILL, _landing


@pytest.mark.parametrize("shape", [(70, 31, 47, 1), (3, 224, 224, 1), (2, 5, 90, 3), (0, 8, 8, 1)])
@pytest.mark.parametrize("smooth", [False, True])
def test_clips_resize_like_single_frames(shape, smooth):
    clip = np.random.default_rng(1).integers(0, 256, shape, np.uint8)
    one = P.resize_antialiased if smooth else P.resize_bilinear
    got = P.resize_clip(clip, 56, smooth)
    assert got.shape == (shape[0], 56, 56, shape[3])
    for frame, resized in zip(clip, got):
        assert np.abs(one(frame, 56, 56).astype(int) - resized).max() <= 1
        assert (one(frame, 56, 56) != resized).mean() < 0.001


def test_batches_are_full_and_follow_seed_and_epoch(spark):
    rows = spark.range(103).selectExpr("3 * id AS pos", "if(id % 5 = 0, 'val', 'train') AS split")

    def order(rows, seed=42, epoch=0):
        return [r.pos for r in shuffle_into_batches(rows, 16, seed, epoch).orderBy("split", "batch", "slot").collect()]

    places = shuffle_into_batches(rows, 16, 42, 0).groupBy("split", "batch").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    sizes = {(r.split, r.batch): r.slots for r in places.collect()}
    assert sizes == {("train", b): list(range(16 if b < 5 else 2)) for b in range(6)} | {("val", 0): list(range(16)), ("val", 1): list(range(5))}
    assert order(rows) == order(rows.repartition(5)) and sorted(order(rows)) == [3 * i for i in range(103)]
    assert len({tuple(order(rows, *x)) for x in ((42, 0), (42, 1), (43, 0))}) == 3


def test_exported_samples_are_the_stored_clips(spark, tmp_path):
    """Made-up catalogue: clips 1 to 200 flow, but for 7 and 10, which stall; 4 has no outline and 3 is noted as bad."""
    root = str(tmp_path)
    ids = [*range(1, 13), *range(20, 201, 10)]
    videos = {i: STILL if i in (7, 10) else MOVING * 16 if i == 5 else MOVING for i in ids} | {4: [made_up_frame([], outline=False)]}
    tables = {
        "video_meta": ([(i, f"{i}.mp4", "u", "A", 4, 0.0, True) for i in ids], VIDEO_META),
        "stall_labels": ([(f"{i}.mp4", int(i in (7, 10))) for i in ids], STALL_LABELS),
        "bad_clips": ([tuple("3.mp4" if f.name == "filename" else None for f in BAD_CLIPS.fields)], BAD_CLIPS),
        "bulk_videos": (_landing({f"landing/train/{i}.mp4": v for i, v in videos.items()}), RAW_VIDEOS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    flowing = [i for i in ids if i not in (4, 7, 10)]
    expected = {2 * i: v for i, v in enumerate(flowing) if v != 3} | {2 * i + 1: (7, 10)[i % 2] for i in range(len(flowing))}
    rows = {r.pos: r for r in landed.export_training_batches(spark, root).collect()}
    assert {p: r.vid_id for p, r in rows.items()} == expected
    for r in rows.values():
        clip = C.clip_tensor(videos[r.vid_id], "mask", 224)[:60]
        share = sum(float(P.resize_antialiased(f, 56, 56).mean()) for f in clip) / 60 / 255
        assert (r.split, r.target, r.n_real) == ("val" if r.vid_id % 10 == 0 else "train", [0, 1] if r.vid_id in (7, 10) else [1, 0], len(clip))
        assert r.vessel_share == pytest.approx(share, rel=1e-3)
    # A preprocessing function of the caller's own.
    halves = landed.export_training_batches(spark, root, prepare=lambda clip: clip[:, :2, :2] * 0 + 0.5)
    assert {r.pos: r.vessel_share for r in halves.collect()} == pytest.approx({p: r.n_real / 120 for p, r in rows.items()})
