"""Declared schemas of the catalogue tables and readers that apply them.

Schemas are declared, never inferred, so a file with a changed column type fails at
the scan instead of deep inside a job.  Parquet readers prune columns and push
filters down, so callers should ``select`` and ``where`` right after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIDEO_META = T.StructType([
    T.StructField("vid_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("num_frames", T.IntegerType()),
    T.StructField("crowd_score", T.DoubleType()),
    T.StructField("tier1", T.BooleanType()),
])

STALL_LABELS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("stalled", T.IntegerType()),
])

TEST_META = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("num_frames", T.IntegerType()),
])

RAW_VIDEOS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

FINISHED_CLIPS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

FRAME_FEATURES = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("frame_idx", T.IntegerType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
])

TRAIN_STEPS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

RUN_CONFIGS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("lr_init", T.DoubleType()),
    T.StructField("lr_decay", T.DoubleType()),
    T.StructField("decay_every", T.IntegerType()),
    T.StructField("start_epoch", T.IntegerType()),
    T.StructField("end_epoch", T.IntegerType()),
    T.StructField("train_batch", T.IntegerType()),
    T.StructField("val_batch", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("k_folds", T.IntegerType()),
    T.StructField("loss_name", T.StringType()),
])

NET_OUTPUTS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

BAD_CLIPS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "video_meta": VIDEO_META,
    "stall_labels": STALL_LABELS,
    "test_meta": TEST_META,
    "raw_videos": RAW_VIDEOS,
    "bulk_videos": RAW_VIDEOS,
    "finished_clips": FINISHED_CLIPS,
    "frame_features": FRAME_FEATURES,
    "train_steps": TRAIN_STEPS,
    "run_configs": RUN_CONFIGS,
    "net_outputs": NET_OUTPUTS,
    "bad_clips": BAD_CLIPS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows hold whole files.
WIDE_TABLES = ("raw_videos", "bulk_videos")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read catalogue table ``name`` from ``root`` with its declared schema."""
    if name in WIDE_TABLES:
        from ..session import bound_wide_rows

        bound_wide_rows(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_manifest_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a metadata, label or template CSV with a header.

    Columns are bound by name, not position: the header is read as text, then every
    declared column is cast; unknown columns pass through as strings.  Quoted text keeps its
    commas, doubled quotes, line breaks and outer white space.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    from pyspark.sql import functions as F

    cols = []
    declared = {f.name: f.dataType for f in schema.fields}
    for name in raw.columns:
        if name in declared:
            cols.append(F.col(f"`{name}`").cast(declared[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    for name, dtype in declared.items():
        if name not in raw.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)
