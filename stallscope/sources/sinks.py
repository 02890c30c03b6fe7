"""File sinks: the label CSV and typed Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_label_csv(labels: DataFrame, path: str, order: Column | str) -> None:
    """Write ``labels`` as one CSV file with a header and no index, sorted by ``order``.

    One label file needs one writer, so the two-column rows are sorted inside it; the
    sort spills to disk when they outgrow memory.
    """
    ordered = labels.repartition(1).sortWithinPartitions(order)
    ordered.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Typed Parquet table, plain or partitioned by columns, zstd compressed."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
