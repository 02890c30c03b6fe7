"""Resumable ingest, the two streams and the stall classifiers."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from conftest import rows_of
from stallscope.operators import history
from stallscope.plans import ingest, streams
from stallscope.sources import store as S
from stallscope.sources.tables import read_table
from stallscope.streaming.landing import landing_state, run_landing_stream
from stallscope.streaming.logs import run_log_stream, summary_state


def test_ingest_rerun_adds_nothing(spark, odd):
    first = rows_of(ingest.ingest_test_clips(spark, odd))
    second = rows_of(ingest.ingest_test_clips(spark, odd))
    assert first == second
    stored = S.read_clips(spark, S.store_for(spark, odd), ["test"])
    assert stored.count() == stored.select("filename").distinct().count()
    outcomes = ingest.ingest_test_clips(spark, odd)
    assert outcomes.count() == outcomes.select("filename").distinct().count()
    statuses = {r.status for r in outcomes.select("status").distinct().collect()}
    assert statuses <= {"stored", "rejected"}


def test_ingest_keeps_cohort_cap_and_reasons(spark, odd):
    rows = ingest.ingest_flowing_clips(spark, odd)
    per_project = rows.groupBy("project_id").count().collect()
    assert all(r["count"] <= ingest.PER_PROJECT_CAP for r in per_project)
    reasons = {r.reason for r in rows.where(F.col("status") == "rejected").select("reason").distinct().collect()}
    assert reasons <= {"missing", "corrupt", "no_frames", "no_outline"}
    stored = rows.where(F.col("status") == "stored")
    assert stored.where(F.col("n_frames").isNull()).count() == 0


def _split_table(spark, root: str, name: str, folder: Path, parts: int) -> list[Path]:
    """Write ``name`` as ``parts`` single-file folders, in the table's own row order."""
    schema = read_table(spark, root, name).schema
    rows = read_table(spark, root, name).withColumn("__i", F.monotonically_increasing_id()).orderBy("__i")
    table = rows.drop("__i").toPandas()
    n = len(table)
    paths = []
    for p in range(parts):
        sub = folder / f"part{p}"
        sub.mkdir(parents=True)
        chunk = table.iloc[p * n // parts:(p + 1) * n // parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(str(sub / "data"))
        paths.append(sub)
    return paths


def _arrive(src: Path, landing: Path) -> None:
    """Move one part's file into the stream's folder, as a new arrival."""
    for f in (src / "data").glob("part-*.parquet"):
        (landing / f"{src.name}-{f.name}").write_bytes(f.read_bytes())


def test_landing_stream_survives_restarts(spark, odd, tmp_path):
    parts = _split_table(spark, odd, "raw_videos", tmp_path / "parts", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "state")
    _arrive(parts[0], landing)
    run_landing_stream(spark, str(landing), out)
    _arrive(parts[1], landing)
    _arrive(parts[2], landing)
    run_landing_stream(spark, str(landing), out, max_files_per_trigger=1)
    run_landing_stream(spark, str(landing), out)  # a restart with nothing new
    restarted = landing_state(spark, out)
    once = str(tmp_path / "once")
    run_landing_stream(spark, str(landing), once)
    assert rows_of(restarted) == rows_of(landing_state(spark, once))
    raw = read_table(spark, odd, "raw_videos").groupBy("path").agg(F.min("modification_time").alias("first_seen"))
    assert rows_of(restarted.select("path", "first_seen")) == rows_of(raw)
    # Every upload was decoded by at most one batch.
    outcomes = spark.read.parquet(f"{out}/outcomes")
    assert outcomes.count() == outcomes.select("path", "modification_time").distinct().count()


def test_log_stream_equals_batch_summary(spark, odd, tmp_path):
    parts = _split_table(spark, odd, "train_steps", tmp_path / "parts", 4)
    logs = tmp_path / "logs"
    logs.mkdir()
    out = str(tmp_path / "state")
    _arrive(parts[0], logs)
    _arrive(parts[1], logs)
    run_log_stream(spark, str(logs), out, max_files_per_trigger=1)
    _arrive(parts[2], logs)
    _arrive(parts[3], logs)
    run_log_stream(spark, str(logs), out)
    got = summary_state(spark, out).select(*streams.SUMMARY_COLUMNS)
    expected = history.epoch_summary(history.resolve_log(read_table(spark, odd, "train_steps")))
    assert rows_of(got) == rows_of(expected.select(*streams.SUMMARY_COLUMNS))
