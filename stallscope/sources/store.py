"""The clip store: one table of ingest outcomes, partitioned by cohort and status, bucketed by clip.

A row is a stored clip with its tensor and metadata, or a reject with its stage and reason, made from
one upload.  A clip may have several rows, of several uploads; the latest upload counts, at equal
times that of the later delivery, and ``read_clips`` and ``outcomes`` show it alone.  So a newer
upload replaces a stored clip, also by a reject, and nothing that was written is changed or removed.

Buckets are cut by clip name.  Spark joins and groups the table by name without moving a tensor,
however many clips there are: only the other side of a join is shuffled.

A run keeps a file open for each bucket it meets instead of sorting clips by bucket first, because a sort holds
all clips of a task.  The more buckets there are, the sooner each file writes out what it holds.

Each ingest run writes its outcomes once.  Spark's file committer publishes them when the job
finishes, so a stopped ingest leaves nothing half-visible and a rerun redoes exactly what is missing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bound_wide_rows, path_exists, shared_dir, write_text

STORED = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("vid_id", T.LongType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("num_frames", T.IntegerType()),
    T.StructField("crowd_score", T.DoubleType()),
    T.StructField("tier1", T.BooleanType()),
    T.StructField("stalled", T.IntegerType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("data", T.BinaryType()),
    T.StructField("cohort", T.StringType()),
])

REJECTED = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("cohort", T.StringType()),
])

COUNTED = ("stored", "missing", "corrupt", "no_frames", "no_outline")
RUNS = T.StructType([T.StructField("finished_at", T.TimestampType()), *[T.StructField(outcome, T.LongType()) for outcome in COUNTED]])

#: Clips of one bucket, about, and the most and fewest buckets of a store; its first run sets their number.
CLIPS_PER_BUCKET, BUCKETS = 1_000, (8, 10_000)

# Files that one task keeps open; it sorts only the clips for any further ones.  Together they hold about
# HELD_BYTES of clips, and no more than a clip each beyond that.
OPEN_FILES, HELD_BYTES = 1_000, 64 * 1024 * 1024
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# One row per clip and run: the stored columns, the reject columns and the status.
OUTCOMES = T.StructType(
    [f for f in STORED.fields if f.name != "cohort"]
    + [T.StructField("stage", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField("mean_pixel", T.DoubleType()), T.StructField("uploaded", T.TimestampType()), T.StructField("delivery", T.IntegerType())]
    + [T.StructField("cohort", T.StringType()), T.StructField("status", T.StringType())]
)


def store_for(spark: SparkSession, tables_root: str) -> str:
    """The store folder of the catalogue tables at ``tables_root``, under the shared job folder."""
    tag = hashlib.md5(tables_root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark, 'clip_store')}/{tag}"


def _table(spark: SparkSession, store: str, clips: int | None = None) -> str | None:
    """The name under which the session's catalogue knows the store; None for a store that does not exist.

    With ``clips``, the number of clips that the first run brings, a missing store is created.
    """
    note, name = f"{store}/buckets", "clips_" + hashlib.md5(store.encode()).hexdigest()
    if not path_exists(spark, note):
        if clips is None:
            return None
        write_text(spark, note, str(min(max(clips // CLIPS_PER_BUCKET, BUCKETS[0]), BUCKETS[1])))
    if not spark.catalog.tableExists(name):
        buckets = int(spark.read.text(note).first()[0])
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OUTCOMES.fields)
        options = ", ".join(f"'{key}' '{value}'" for key, value in _file_options(buckets).items())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS ({options}) PARTITIONED BY (cohort, status) "
            f"CLUSTERED BY (filename) INTO {buckets} BUCKETS LOCATION '{store}/outcomes'"
        )
    # Other sessions may have written meanwhile.
    if path_exists(spark, f"{store}/outcomes"):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return name


def _file_options(buckets: int) -> dict[str, object]:
    """Parquet options of a store: pages and row groups so small that a task can fill files of all buckets at once."""
    held = HELD_BYTES // min(2 * buckets, OPEN_FILES)  # stored clips and rejects lie in files of their own
    return {
        "compression": "zstd", "parquet.block.size": held, "parquet.block.size.row.check.min": 1,
        "parquet.page.size": min(held, 1024 * 1024), "parquet.page.size.row.check.min": 1, "parquet.page.size.check.estimate": "false",
        # The least and greatest value of every row group stay in memory until a file is closed; for tensors those are whole clips.
        "parquet.column.statistics.enabled#data": "false",
    }


def _rows(spark: SparkSession, store: str, cohorts: list[str] | None) -> DataFrame | None:
    table = _table(spark, store)
    if table is None:
        return None
    bound_wide_rows(spark)
    rows = spark.table(table)
    return rows if cohorts is None else rows.where(F.col("cohort").isin(cohorts))


_VERSION = ("uploaded", "delivery")


def outcomes(spark: SparkSession, store: str, cohort: str) -> DataFrame:
    """The outcome that counts for every clip of ``cohort``: filename, status, reason, n_frames, mean_pixel, uploaded, delivery.

    ``uploaded`` is the time of the upload that was tried, null for a missing one.  Reads no tensors
    and shuffles nothing.
    """
    rows = _rows(spark, store, [cohort])
    fields = ("status", "reason", "n_frames", "mean_pixel")
    if rows is None:
        types = {f.name: f for f in OUTCOMES.fields}
        return spark.createDataFrame([], T.StructType([types[c] for c in ("filename", *fields, *_VERSION)]))
    newest = F.max(F.struct(*_VERSION, *fields)).alias("o")
    return rows.groupBy("filename").agg(newest).select("filename", *[f"o.{c}" for c in (*fields, *_VERSION)])


def read_clips(spark: SparkSession, store: str, cohorts: list[str] | None = None) -> DataFrame:
    """Stored clips, one version of each, pruned to ``cohorts`` by partition; empty when nothing is stored."""
    rows = _rows(spark, store, cohorts)
    if rows is None:
        return spark.createDataFrame([], STORED)
    version = F.struct(*_VERSION)
    newest = rows.groupBy(F.col("filename").alias("__name"), F.col("cohort").alias("__cohort")).agg(F.max(version).alias("__newest"))
    # Only the name is an equality key, so both sides are joined bucket by bucket as they lie.
    same = (F.col("filename") == F.col("__name")) & ~(F.col("cohort") < F.col("__cohort")) & ~(F.col("cohort") > F.col("__cohort"))
    clips = rows.where(F.col("status") == "stored").join(newest.hint("shuffle_hash"), same & ~(version < F.col("__newest")))
    return clips.select(*[f.name for f in STORED.fields])


def read_rejects(spark: SparkSession, store: str, cohorts: list[str] | None = None) -> DataFrame:
    """Recorded rejects, one row for each attempt, pruned to ``cohorts``; empty when none exist."""
    rows = _rows(spark, store, cohorts)
    if rows is None:
        return spark.createDataFrame([], REJECTED)
    return rows.where(F.col("status") == "rejected").select(*[f.name for f in REJECTED.fields])


def with_clips(index: DataFrame, clips: DataFrame) -> DataFrame:
    """``clips`` of a store joined to the rows of ``index`` by cohort and filename; only the index is shuffled."""
    keys = index.withColumnsRenamed({"filename": "__name", "cohort": "__cohort"})
    same = (F.col("filename") == F.col("__name")) & ~(F.col("cohort") < F.col("__cohort")) & ~(F.col("cohort") > F.col("__cohort"))
    return clips.join(keys.hint("shuffle_hash"), same).drop("__name", "__cohort")


def append(rows: DataFrame, store: str, clips: int) -> None:
    """Append one run's outcomes of ``clips`` clips (stored clips and rejects) in a single write."""
    spark = rows.sparkSession
    table = _table(spark, store, clips)
    bound_wide_rows(spark)
    before = spark.conf.get(OPEN_FILES_KEY)
    spark.conf.set(OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        rows.select(*[f.name for f in OUTCOMES.fields]).write.mode("append").insertInto(table)
    finally:
        spark.conf.set(OPEN_FILES_KEY, before)


def record_run(handled: DataFrame, store: str) -> None:
    """Note how many clips a run handled (status, reason) by outcome.

    They are counted from narrow columns of what was written, not with a Spark observation: after one,
    the session can no longer apply MLlib models that it has fitted (Spark 4.1).
    """
    counts = [F.count_if(F.coalesce("reason", "status") == outcome).alias(outcome) for outcome in COUNTED]
    row = handled.agg(*counts).select(F.current_timestamp().alias("finished_at"), *COUNTED)
    row.write.mode("append").parquet(f"{store}/runs")


def runs(spark: SparkSession, store: str) -> DataFrame:
    """Clips by outcome for each run that added any."""
    return spark.read.schema(RUNS).parquet(f"{store}/runs")
