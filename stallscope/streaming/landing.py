"""The landing folder as a stream: the earliest upload of every path decides its outcome.

Repeats are settled on (path, upload time) alone: each batch compares its uploads with what
earlier batches recorded, and only the rows that are new or earlier are decoded, where they lie.
File content is never shuffled.  A batch writes under its id with ``overwrite``, so a retried
batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clips as C
from ..operators import frames as V
from ..operators.sampling import checked_broadcast
from ..session import materialise, path_exists, prepare_python_stages
from ..sources.container import landing_columns
from ..sources.tables import RAW_VIDEOS

OUTCOME_COLUMNS = ["path", "status", "reason", "n_frames", "width", "height"]
_OUTCOMES = (
    "path string, modification_time timestamp, reason string, n_frames int, width int, height int, micro_batch long, status string"
)


def recorded(spark: SparkSession, out: str) -> DataFrame:
    """Outcome rows of all batches so far, without the clip tensors."""
    path = f"{out}/outcomes"
    return spark.read.schema(_OUTCOMES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _OUTCOMES)


def process_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Decode the uploads that are the earliest of their path so far, and write the outcomes.

    Outcomes are written once, partitioned by status: the decoded partition holds the
    clip tensors, the rejected one the reasons.
    """
    first = batch.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
    known = recorded(batch.sparkSession, out).where(F.col("micro_batch") < batch_id)
    known = known.groupBy("path").agg(F.min("modification_time").alias("known"))
    fresh = materialise(
        first.join(known, "path", "left").where("known IS NULL OR modification_time < known").drop("known")
    )
    keys = checked_broadcast(fresh, fresh.count())
    chosen = batch.select("path", "modification_time", "length", "content").join(keys, ["path", "modification_time"], "left_semi")
    built = C.build_clips(V.probe(chosen, already_latest=True), "mask")
    path = F.concat(F.lit("landing/"), F.col("split"), F.lit("/"), F.col("filename"))
    decoded = F.col("status") == "built"
    built.select(
        path.alias("path"), F.when(decoded, "decoded").otherwise("rejected").alias("status"), "reason",
        F.when(decoded, F.col("n_frames")).alias("n_frames"),
        F.when(decoded, F.col("width")).alias("width"),
        F.when(decoded, F.col("height")).alias("height"),
        "shape", "data",
    ).join(keys, "path").write.mode("overwrite").partitionBy("status").parquet(f"{out}/outcomes/micro_batch={batch_id}")


def run_landing_stream(
    spark: SparkSession, source: str, out: str, files: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Read every file now in ``source`` as a stream (available-now trigger) and wait for it.

    ``source`` is a folder; ``files`` optionally narrows it to matching file names.
    """
    reader = spark.readStream.schema(RAW_VIDEOS)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_landing_uploads(reader.parquet(source), out)


def run_landing_uploads(stream: DataFrame, out: str) -> None:
    """Process a stream of uploads (path, modification_time, length, content) until it is drained.

    The stream can be the landing table's files or a folder of video files
    (``sources.landing.stream_landing_folder``).
    """
    # The query plans its reads with the settings of its start.
    prepare_python_stages(stream.sparkSession)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landing_state(spark: SparkSession, out: str) -> DataFrame:
    """One row per path seen so far: first_seen, split, filename and its decode outcome."""
    earliest = F.min(F.struct("modification_time", *OUTCOME_COLUMNS[1:])).alias("o")
    seen = recorded(spark, out).groupBy("path").agg(earliest)
    return seen.select(
        "path", *landing_columns("path"), F.col("o.modification_time").alias("first_seen"), *[f"o.{c}" for c in OUTCOME_COLUMNS[1:]]
    )
