"""Expert labels: resolve the exported label lines and attach them to the catalogue.

Label lines match a clip by normalised file name (trimmed, case ignored).  Lines are
first reduced per name with a partial aggregate (min, max and line count), so the
join that follows carries one narrow row per name whatever the number of repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import normalised_name

NAME_KEY = "__name_key"


def label_summary(labels: DataFrame) -> DataFrame:
    """One row per normalised label name.

    Columns: ``__name_key``, ``stalled`` (the single agreed non-NULL value, else NULL),
    ``has_conflict`` (both 0 and 1 present), ``n_lines`` (lines, repeats included) and
    ``n_valued`` (lines with a non-NULL value).
    """
    agg = labels.groupBy(normalised_name("filename").alias(NAME_KEY)).agg(
        F.min("stalled").alias("__lo"),
        F.max("stalled").alias("__hi"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("stalled").alias("n_valued"),
    )
    return agg.select(
        NAME_KEY,
        F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).cast("int").alias("stalled"),
        F.coalesce(F.col("__lo") != F.col("__hi"), F.lit(False)).alias("has_conflict"),
        "n_lines",
        "n_valued",
    )


def attach_labels(catalogue: DataFrame, labels: DataFrame, with_conflict: bool = False) -> DataFrame:
    """Add ``stalled`` (and optionally ``has_conflict``) to every catalogue row.

    A clip without matching lines, or whose lines disagree, gets NULL.  Label lines
    that match no clip are dropped.  The catalogue keeps its row count.
    """
    summary = label_summary(labels).select(NAME_KEY, "stalled", "has_conflict")
    out = catalogue.withColumn(NAME_KEY, normalised_name("filename")).join(summary, NAME_KEY, "left")
    if with_conflict:
        out = out.withColumn("has_conflict", F.coalesce(F.col("has_conflict"), F.lit(False)))
    else:
        out = out.drop("has_conflict")
    return out.drop(NAME_KEY)


def label_status(labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Classify every normalised label name: clean, conflict, null_label or unknown.

    Columns: ``filename`` (catalogue name, or the normalised name when unknown),
    ``status``, ``stalled`` (agreed value when clean) and ``n_lines``.
    """
    summary = label_summary(labels)
    names = catalogue.select(normalised_name("filename").alias(NAME_KEY), F.col("filename").alias("__cat"))
    names = names.groupBy(NAME_KEY).agg(F.min("__cat").alias("__cat"))
    joined = summary.join(names, NAME_KEY, "left")
    status = (
        F.when(F.col("has_conflict") | F.col("n_valued").between(1, F.col("n_lines") - 1), F.lit("conflict"))
        .when(F.col("n_valued") == 0, F.lit("null_label"))
        .when(F.col("__cat").isNull(), F.lit("unknown"))
        .otherwise(F.lit("clean"))
    )
    return joined.select(
        F.coalesce(F.col("__cat"), F.col(NAME_KEY)).alias("filename"),
        status.alias("status"),
        F.when(status == "clean", F.col("stalled")).cast("int").alias("stalled"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col(NAME_KEY),
    )
