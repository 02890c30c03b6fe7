"""Saved tables named by what produced them.

A snapshot's name is a hash of the job's spec and a content digest of its inputs, so a
rerun with the same spec and inputs reuses the saved rows, and any change to either
lands under a new name instead of returning stale rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists


def content_digest(df: DataFrame) -> str:
    """Order-independent digest of a table's rows: row count and sum of row hashes."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    ).first()
    schema = df.schema.simpleString()
    return f"{row['n']}:{row['h']}:{row['h2']}:{schema}"


def snapshot_key(spec: Mapping, inputs: Mapping[str, DataFrame]) -> str:
    """Hex name for the snapshot of ``spec`` computed over ``inputs``."""
    parts = {"spec": spec, "inputs": {name: content_digest(df) for name, df in sorted(inputs.items())}}
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def reuse_or_compute(
    spark: SparkSession,
    root: str,
    spec: Mapping,
    inputs: Mapping[str, DataFrame],
    compute: Callable[[], DataFrame],
) -> tuple[DataFrame, str, bool]:
    """Return (rows, path, reused): the saved snapshot when one matches, else a new one."""
    path = f"{root.rstrip('/')}/{snapshot_key(spec, inputs)}"
    reused = path_exists(spark, f"{path}/_SUCCESS")
    if not reused:
        compute().write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), path, reused
