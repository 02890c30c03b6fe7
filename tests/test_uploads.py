"""Uploads that arrive late, again or repeatedly, and clips longer than usual; all videos are made up for the tests."""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stallscope.operators import clips as C
from stallscope.operators import frames as V
from stallscope.operators import pixels as P
from stallscope.operators.labels import label_status
from stallscope.plans import ingest as I
from stallscope.plans import videos
from stallscope.sources import store as S
from stallscope.sources.tables import RAW_VIDEOS
from stallscope.streaming.landing import landing_state, process_batch


def video(frames: int, bad_last: bool = False) -> bytes:
    """A small clip with an outline in every frame, or in all but the last."""
    frame = np.zeros((40, 48, 3), np.uint8)
    frame[4, 4:44] = frame[35, 4:44] = frame[4:36, 4] = frame[4:36, 43] = (255, 128, 0)
    body = np.repeat(frame[None], frames, 0)
    if bad_last:
        body[-1] = 0
    return b"RVF1" + np.array([48, 40, frames, 1000], "<u2").tobytes() + body.tobytes()


def uploads(spark, *rows):
    day = lambda n: datetime.datetime(2026, 3, 2 + n)
    return spark.createDataFrame([(path, day(n), len(data), data) for path, n, data in rows], RAW_VIDEOS)


def test_every_frame_of_a_long_clip_counts(spark):
    files = uploads(spark, ("landing/train/1.mp4", 0, video(250)), ("landing/train/2.mp4", 0, video(250, True)))
    rows = {r.filename: r for r in C.build_clips(V.probe(files), "mask").collect()}
    assert rows["1.mp4"].status == "built" and rows["1.mp4"].shape[0] == 250
    assert rows["2.mp4"].reason == "no_outline"


def test_an_outline_near_the_border_keeps_its_interior():
    frame = np.zeros((224, 224, 3), np.uint8)
    frame[4, 4:220] = frame[219, 4:220] = frame[4:220, 4] = frame[4:220, 219] = (255, 128, 0)
    assert P.find_outline(frame).interior.sum() == 210 * 210


def test_the_earliest_upload_decides_in_any_order(spark, tmp_path):
    good, broken = ("landing/train/1.mp4", 0, video(3)), ("landing/train/1.mp4", 1, b"no video")
    states = []
    for i, batches in enumerate(([[good, broken]], [[broken, good]], [[good], [broken]], [[broken], [good]])):
        out = str(tmp_path / str(i))
        for n, rows in enumerate(batches):
            process_batch(uploads(spark, *rows), n, out)
        states.append(landing_state(spark, out).collect())
    assert all(s == states[0] for s in states) and states[0][0].status == "decoded"


def test_a_missing_label_line_next_to_a_value_is_a_conflict(spark):
    labels = spark.createDataFrame([("1.mp4", 1), ("1.mp4", None), ("2.mp4", 0), ("2.mp4", 0)], "filename string, stalled int")
    names = spark.createDataFrame([("1.mp4",), ("2.mp4",)], "filename string")
    assert {r.filename: r.status for r in label_status(labels, names).collect()} == {"1.mp4": "conflict", "2.mp4": "clean"}


def test_clips_reach_their_files_while_others_are_still_made(spark, tmp_path):
    """A task that gathers its clips before it writes the first one would hold all of them in memory."""
    store = f"{tmp_path}/store"

    def make(batches):
        import glob

        import pyarrow as pa

        for batch in batches:
            for name in batch.column(0):
                files = len(glob.glob(f"{store}/**/*.parquet", recursive=True))
                yield pa.RecordBatch.from_pydict({"filename": [str(name)], "n_frames": pa.array([files], pa.int32()), "data": [bytes(1024 * 1024)]})

    made = spark.range(0, 60, 1, 1).mapInArrow(make, "filename string, n_frames int, data binary")
    fixed = {"cohort": "train", "status": "stored"}
    columns = [F.col(f.name) if f.name in made.columns else F.lit(fixed.get(f.name)).cast(f.dataType).alias(f.name) for f in S.OUTCOMES.fields]
    S.append(made.select(*columns), store, 60)
    stored = S.read_clips(spark, store, ["train"])
    assert stored.count() == 60 and stored.agg(F.max("n_frames")).first()[0] > 1
