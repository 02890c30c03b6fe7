"""The shipped training log as a stream, with the per-epoch summary kept up to date.

The stream aggregates like the batch job: per (run, phase, epoch, batch) Spark's state store
holds the line with the latest ``logged_at``, so exact repeats, lines shipped late and epochs
logged again after a resume are all absorbed.  Each micro-batch writes only the lines that it
changed, under its own id, so a retried one is idempotent.  A line only ever gives way to a later
one, so the same aggregate over all written lines gives the current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import epoch_summary, resolve_log
from ..sources.tables import TRAIN_STEPS


def process_batch(lines: DataFrame, batch_id: int, out: str) -> None:
    """Write the lines changed in this batch under the batch id (idempotent on retry)."""
    lines.write.mode("overwrite").parquet(f"{out}/lines/micro_batch={batch_id}")


def run_log_stream(
    spark: SparkSession, source: str, out: str, files: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Read every log file now in ``source`` as a stream (available-now trigger) and wait for it.

    ``source`` is a folder; ``files`` optionally narrows it to matching file names.
    """
    reader = spark.readStream.schema(TRAIN_STEPS)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        resolve_log(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, i: process_batch(df, i, out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def summary_state(spark: SparkSession, out: str) -> DataFrame:
    """The current summary of every (run, epoch)."""
    return epoch_summary(resolve_log(spark.read.parquet(f"{out}/lines")))
