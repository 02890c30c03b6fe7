"""Reading the corpus tables, and saving narrow intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir, ship_package


#: Most bytes of text that a Python worker receives at once.
BATCH_BYTES = 8 << 20
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the ``documents`` table in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the ``labels`` table in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, its lineage cut.

    A lost executor then costs a reread of one file, not the steps that made it.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package shipped to the Python workers and batches of bounded size."""
    spark = df.sparkSession
    ship_package(spark)
    if int(spark.conf.get(_BATCH_KEY).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(_BATCH_KEY, BATCH_BYTES)
    return df.mapInArrow(function, schema)


def id_bucket(column: str, buckets: int):
    """``crc32`` of an id written as text, modulo ``buckets``: a split that outlives reruns; null ids give null."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets
