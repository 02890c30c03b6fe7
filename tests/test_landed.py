"""Motion, training from landed videos, user formats, settings files, threshold curves and grouped hold-outs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from stallscope.functions.losses import matthews
from stallscope.operators import clips as C
from stallscope.operators import motion, pixels
from stallscope.operators.decoders import Decoded, frame_samples
from stallscope.operators.ordinal import running_totals
from stallscope.operators.sampling import grouped_holdout
from stallscope.plans import ingest, landed
from stallscope.sources.container import encode
from stallscope.sources.settings import parse_settings
from stallscope.sources.tables import RAW_VIDEOS, STALL_LABELS, read_manifest_csv
from test_frames import made_up_frame

STILL = [made_up_frame([(10, 10, 9, 200)]) for _ in range(4)]
MOVING = [made_up_frame([(10 + i, 10, 9, 200)]) for i in range(4)]


def test_changes_count_the_pixels_that_leave_and_enter():
    assert motion.count_changes(np.stack(STILL)) == (0, True)
    # A 9 x 9 square that moves by one column leaves 9 pixels and enters 9, three times.
    assert motion.count_changes(np.stack(MOVING)) == (3 * 18, True)
    assert motion.count_changes(np.stack([STILL[0], made_up_frame([])]))[1] is False
    assert motion.count_changes(np.stack([STILL[0], made_up_frame([], outline=False)]))[1] is False


def test_stored_masks_tell_still_from_moving_clips():
    still, moving = (motion.motion_vector(C.clip_tensor(v, "mask", 224)) for v in (STILL, MOVING))
    assert still[:4] == [0, 0, 0, 0] and moving[0] == 1 and moving[1] > 0
    assert motion.motion_vector(C.clip_tensor(STILL[:1], "mask", 224))[5] == 1


def test_shared_outlines_equal_those_of_single_frames():
    frames = [*STILL, made_up_frame([], outline=False), *MOVING]
    for frame, shared in zip(frames, pixels.outlines(frames)):
        own = pixels.find_outline(frame)
        assert shared.box == own.box and np.array_equal(shared.widened, own.widened)
        assert (shared.interior is None) == (own.interior is None)


def test_colour_input_is_padded_scaled_and_channels_first():
    clip = np.full((3, 2, 2, 3), 255, np.uint8)
    clip[..., 1] = 51
    values = landed.colour_input(clip, frames=5)
    assert values.shape == (3, 5, 2, 2) and values[0, :3].min() == 1 and values[1, 0, 0, 0] == pytest.approx(0.2)
    assert values[:, 3:].max() == 0 and landed.colour_input(clip, frames=2).shape == (3, 2, 2, 2)


def test_videos_in_a_users_format(spark, tmp_path):
    """A made-up format (the container's bytes, reversed) gives the clips that the container gives."""

    def decode(data: bytes) -> Decoded:
        import numpy as np

        data = data[::-1]
        if data[:4] != b"RVF1":
            raise ValueError("unknown")
        w, h, n, rate = np.frombuffer(data[4:12], "<u2").tolist()
        return Decoded(w, h, rate / 100, np.frombuffer(data[12:], np.uint8).reshape(n, h, w, 3))

    late, early = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1)
    files = [
        ("landing/train/1.mp4", early, b"broken"), ("landing/train/1.mp4", late, encode(MOVING, 2000)[::-1]),
        ("landing/test/1.mp4", early, encode([*STILL, made_up_frame([], outline=False)], 2000)[::-1]),
        ("landing/train/2.mp4", early, encode([], 2000)[::-1]), ("landing/train/3.mp4", early, encode(STILL, 2000)[::-1][:-5]),
    ]
    videos = spark.createDataFrame([(path, time, len(data), data) for path, time, data in files], RAW_VIDEOS)
    store = str(tmp_path / "clips")
    rows = {r.path: r for r in ingest.ingest_user_videos(videos, decode, store).collect()}
    assert {p: (r.status, r.reason) for p, r in rows.items()} == {
        "landing/train/1.mp4": ("stored", None), "landing/test/1.mp4": ("rejected", "no_outline"),
        "landing/train/2.mp4": ("rejected", "no_frames"), "landing/train/3.mp4": ("rejected", "corrupt"),
    }
    one = rows["landing/train/1.mp4"]
    assert one.n_frames == 4 and one.mean_pixel == pytest.approx(np.stack(MOVING).mean())
    stored = spark.read.parquet(store).where("status = 'stored'").first()
    assert bytes(stored.data) == C.clip_tensor(MOVING, "mask", 224).tobytes()


def test_samples_span_a_long_video_and_frames_pass_one_by_one():
    alive = []

    def frames(n):
        for i in range(n):
            alive.append(i)
            yield np.full((2, 2, 3), i % 256, np.uint8)

    rows = frame_samples(Decoded(2, 2, 10.0, frames(1000), 1000), 100, lambda f: {"mean": float(f.mean()), "alive": len(alive)})
    assert [(r["frame_idx"], r["t_sec"]) for r in rows] == [(min(i * 1000 // 9, 999), pytest.approx(i * 100 / 9)) for i in range(10)]
    assert all(r["mean"] == r["frame_idx"] % 256 and r["alive"] == r["frame_idx"] + 1 for r in rows)
    assert [r["frame_idx"] for r in frame_samples(Decoded(2, 2, 0, frames(15), 15), 10, lambda f: {})] == [0]
    with pytest.raises(ValueError):
        frame_samples(Decoded(2, 2, 10.0, frames(9), 20), 10, lambda f: {})


def test_settings_select_the_cohort():
    text = "dataset:\n  filter:\n    limit: {flag: %s, min: 5, max: 9}\n    tier1: [True]\n    stalled:\n    crowd_score: [0.5, 1.0]\n"
    spec, limit = parse_settings(text % "False", "mine")
    assert spec.values == {"tier1": (True,)} and spec.ranges == {"crowd_score": (0.5, 1.0)} and limit is None
    assert parse_settings(text % "True", "mine")[1] == (5, 9)
    assert parse_settings("dataset: {}", "mine")[0].values == {}


def test_csv_text_survives(spark, tmp_path):
    # Made-up names with everything that CSV files quote.
    names = ["a,b.mp4", 'say "x".mp4', "two\nlines.mp4", "  outer  ", "back\\slash\\", "\\\"", "plain"]
    table = spark.createDataFrame([(n, i) for i, n in enumerate(names)], STALL_LABELS)
    writer = table.write.option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "labels"))
    assert rows_of(read_manifest_csv(spark, str(tmp_path / "labels"), STALL_LABELS)) == rows_of(table)


def test_matthews_correlation_by_hand(spark):
    # Labels 1, 0, 1 with outputs 0.9, 0.6, 0.4, one threshold after the other.
    counts = spark.createDataFrame([(1, 0, 1, 1), (1, 1, 1, 0), (2, 1, 0, 0)], "tp long, fp long, fn long, tn long")
    assert [r[0] for r in counts.select(matthews("tp", "fp", "fn", "tn")).collect()] == pytest.approx([0.5, -0.5, 0.0])


def test_running_totals_over_parts(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS g", "id AS k", "id % 7 AS v").repartition(5)
    got = {(r.g, r.k): r.v for r in running_totals(rows, [F.col("k")], ["v"], F.floor(F.col("k") / 100), by=["g"]).collect()}
    so_far = Counter()
    for k in range(1000):
        so_far[k % 3] += k % 7
        assert got[k % 3, k] == so_far[k % 3]


def test_grouped_holdout_keeps_copies_together(spark):
    rows = spark.range(1000).selectExpr("id AS pos", "if(id < 300, 'often', concat('c', id % 211)) AS name")
    split = grouped_holdout(rows, (3, 10), 42, "name", 1000)
    assert split.groupBy("name").agg(F.countDistinct("split").alias("n")).where("n > 1").isEmpty()
    assert 300 <= split.where("split = 'val'").count() < 600 and split.count() == 1000
    assert rows_of(split) == rows_of(grouped_holdout(rows.repartition(7), (3, 10), 42, "name", 1000))


def _landing(videos: dict[str, list]) -> list[tuple]:
    when = dt.datetime(2026, 1, 1)
    return [(path, when, len(data), data) for path, data in ((p, encode(v, 2000)) for p, v in videos.items())]


def test_training_from_videos_learns_motion_and_follows_labels(spark, tmp_path):
    """Made-up catalogue: clips with an odd number are stalled, and stay still."""
    from stallscope.sources.tables import TEST_META, VIDEO_META

    root = str(tmp_path)
    ids = list(range(1, 41))
    tables = {
        "video_meta": ([(i, f"{i}.mp4", "u", "A", 4, 0.0, True) for i in ids], VIDEO_META),
        "stall_labels": ([(f"{i}.mp4", i % 2) for i in ids], STALL_LABELS),
        "test_meta": ([("901.mp4", "u", "A", 4), ("902.mp4", "u", "A", 4), ("903.mp4", "u", "A", 4)], TEST_META),
        "bulk_videos": (_landing({f"landing/train/{i}.mp4": STILL if i % 2 else MOVING for i in ids}
                                 | {"landing/test/901.mp4": STILL, "landing/test/902.mp4": MOVING}), RAW_VIDEOS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    held = {r.vid_id: r.p_stalled for r in landed.train_from_videos(spark, root).collect()}
    assert sorted(held) == [10, 20, 30, 40] and max(held.values()) < 0.5
    scores = {r.filename: r.stalled for r in landed.score_landed_test_videos(spark, root).collect()}
    assert scores == {"901.mp4": 1, "902.mp4": 0}
    assert landed.label_motion_disagreement(spark, root).isEmpty()
    # With all labels turned round, the stored clips stay and the model is another.
    flipped = spark.createDataFrame([(f"{i}.mp4", 1 - i % 2) for i in ids], STALL_LABELS)
    flipped.write.mode("overwrite").parquet(f"{root}/stall_labels.parquet")
    assert min(r.p_stalled for r in landed.train_from_videos(spark, root).collect()) > 0.5
    assert landed.label_motion_disagreement(spark, root).count() == len(ids)
