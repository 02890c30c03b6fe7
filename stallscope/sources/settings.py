"""Cohort settings from a YAML file.

The section ``filter`` of ``dataset`` has a list of allowed values for each of ``tier1``,
``project_id`` and ``stalled``, and lowest and highest value of ``num_frames`` and
``crowd_score``.  A key that is absent or empty filters nothing.  ``limit`` (``flag``, ``min``,
``max``) takes a range of catalogue positions when its flag is on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.cohort import CohortSpec

RANGE_KEYS = ("num_frames", "crowd_score")


def parse_settings(text: str, name: str) -> tuple[CohortSpec, tuple[int, int] | None]:
    """The cohort ``name`` that the settings describe, and its range of positions if limited."""
    import yaml

    filters = dict((yaml.safe_load(text) or {}).get("dataset", {}).get("filter") or {})
    limit = filters.pop("limit", None) or {}
    given = {key: tuple(values) for key, values in filters.items() if values is not None}
    spec = CohortSpec(
        name,
        values={key: values for key, values in given.items() if key not in RANGE_KEYS},
        ranges={key: (float(low), float(high)) for key, (low, high) in ((k, given[k]) for k in RANGE_KEYS if k in given)},
    )
    return spec, (int(limit["min"]), int(limit["max"])) if limit.get("flag") else None


def read_settings(spark: SparkSession, path: str, name: str) -> tuple[CohortSpec, tuple[int, int] | None]:
    """Read a settings file from any file system that Spark can read."""
    return parse_settings(spark.read.text(path, wholetext=True).first()[0], name)
