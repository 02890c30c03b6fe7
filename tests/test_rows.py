"""Python stages hand on wide results in small batches, however many rows come in together."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallscope.operators import clips as C
from stallscope.operators import frames as V
from stallscope.operators import pixels as P
from stallscope.operators.classifier import right_sized
from stallscope.operators.decoders import Decoded, build_decoded_clips
from stallscope.operators.rows import RESULT_BYTES
from stallscope.plans.ingest import mask_clips, update
from stallscope.session import prepare_python_stages
from stallscope.sources.container import encode
from stallscope.sources.tables import RAW_VIDEOS, read_table

N = 48


@pytest.fixture(scope="module")
def videos(spark):
    """Landed files made up for the test: an orange square around a bright one."""
    frame = np.zeros((120, 120, 3), np.uint8)
    frame[4:116, 4:116] = (255, 128, 0)
    frame[8:112, 8:112] = 0
    frame[30:60, 30:60] = 200
    content = encode([frame] * 8, 1000)
    return spark.createDataFrame([(f"landing/train/{i}.mp4", datetime(2020, 1, 1), len(content), content) for i in range(N)], RAW_VIDEOS)


def _frames(videos: DataFrame) -> DataFrame:
    return V.decode_frames(V.probe(videos))


def _clips(videos: DataFrame) -> DataFrame:
    return C.clips_from_videos(V.probe(videos))


def _user_clips(videos: DataFrame) -> DataFrame:
    def decode(data: bytes) -> Decoded:
        frames = np.frombuffer(data, np.uint8, offset=12).reshape(-1, 120, 120, 3)
        return Decoded(120, 120, 10.0, frames)

    return build_decoded_clips(videos, decode)


# What each job does to landed files, and the rows that come out.
STAGES = {
    "prepare_model_inputs": (lambda v: C.scale_pixels(C.fit_length(C.resize_clips(_clips(v), 56, antialias=True), 60)), N),
    "train_from_videos": (lambda v: C.build_clips(V.probe(v), "mask"), N),
    "update_clip_store": (lambda v: mask_clips(v.withColumn("clip", F.struct("path", "modification_time"))), N),
    "segment_vessels": (lambda v: V.segment_frames(V.crop_frames(_frames(v))), N * 8),
    "resize_frames": (lambda v: V.resized_masks(_frames(v), {"large": (224, False), "small": (56, True)}), N * 16),
    "scale_pixels": (lambda v: C.scale_pixels(_clips(v)), N),
    "colour_model_inputs": (lambda v: C.build_clips(V.probe(v), "colour", closed=True), N),
    "relayout_clips": (lambda v: C.relayout(_clips(v)), N),
    "ingest_user_format": (_user_clips, N),
}


@pytest.mark.parametrize("job", STAGES)
def test_results_leave_in_small_batches(videos, monkeypatch, job):
    stages, kind = [], type(videos)
    real = kind.mapInArrow

    def noted(self, function, schema, *args, **kwargs):
        stages.append((self, function))
        return real(self, function, schema, *args, **kwargs)

    monkeypatch.setattr(kind, "mapInArrow", noted)
    make, n = STAGES[job]
    make(videos)
    rows, function = stages[-1]
    (batch,) = rows.toArrow().combine_chunks().to_batches()
    out = list(function(iter([batch])))
    assert sum(b.num_rows for b in out) == n
    # The last result of a batch may go over the bound.
    assert max(b.nbytes for b in out) < RESULT_BYTES + 2**21
    assert len(out) > 1


def test_python_stages_get_small_batches(spark):
    """A chain of several Python stages holds a batch in each of them."""
    session = spark.newSession()
    prepare_python_stages(session)
    assert int(session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= 8 * 2**20


def test_fitting_rows_are_made_by_as_many_tasks_as_before(spark):
    """Few partitions for fitting must not mean that few tasks do all the work behind them."""

    def task(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * batch.num_rows, pa.int64())], ["task"])

    rows = right_sized(spark.range(0, 80, 1, 8).mapInArrow(task, "task long"))
    assert rows.rdd.getNumPartitions() == 1
    assert rows.distinct().count() == 8
    rows.unpersist()


def test_faster_outline_and_resize_rules_keep_their_values():
    rng = np.random.default_rng(5)
    mask = rng.random((31, 23)) < 0.2
    near = [[mask[max(y - 2, 0):y + 3, max(x - 2, 0):x + 3].any() for x in range(23)] for y in range(31)]
    assert np.array_equal(P.widen(mask), near)
    image = rng.integers(0, 256, (31, 23, 3), np.uint8)
    down, across = P.resize_weights(31, 50, False), P.resize_weights(23, 9, False)
    exact = np.einsum("yi,ijc,xj->yxc", down, image, across)
    assert np.abs(P.resize_bilinear(image, 9, 50) - exact).max() <= 0.5 + 1e-9


def test_landed_files_are_read_a_few_at_a_time(videos, tmp_path):
    videos.coalesce(1).write.parquet(str(tmp_path / "raw_videos.parquet"))
    files = read_table(videos.sparkSession, str(tmp_path), "raw_videos").select("content")
    assert len(files.collect()) == N
    node = files._jdf.queryExecution().executedPlan()
    while node.nodeName() != "ColumnarToRow":
        node = node.children().head()
    assert node.metrics().apply("numInputBatches").value() >= N / 8
