"""Names and paths derived from a clip's video file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised_name(c: str | Column) -> Column:
    """File name with surrounding white space removed and case ignored."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def stem(c: str | Column) -> Column:
    """Text before the first dot (the whole name when there is none)."""
    return F.substring_index(_col(c), ".", 1)


def extension_after_first_dot(c: str | Column) -> Column:
    """Everything after the first dot; NULL when the name has no dot."""
    col = _col(c)
    return F.when(F.instr(col, ".") > 0, F.regexp_extract(col, r"^[^.]*\.(.*)$", 1))


def last_segment(c: str | Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(c), "/", -1)


def path_segment(c: str | Column, index: int) -> Column:
    """The 0-based ``index``-th segment of a slash-separated path."""
    return F.get(F.split(_col(c), "/"), index)


def tensor_name(c: str | Column) -> Column:
    """Store file name of a clip's tensor: stem plus ``.lzma``."""
    return F.concat(stem(c), F.lit(".lzma"))


def video_name_of_asset(c: str | Column) -> Column:
    """Video file name an asset stands for: its stem plus ``.mp4``."""
    return F.concat(stem(c), F.lit(".mp4"))


def object_key(split: str, c: str | Column) -> Column:
    """Object-store key of a video: ``<split>/<filename>``."""
    return F.concat(F.lit(f"{split}/"), _col(c))


def landing_path(split: str, c: str | Column) -> Column:
    """Landing-folder path of a video: ``landing/<split>/<filename>``."""
    return F.concat(F.lit(f"landing/{split}/"), _col(c))


def catalogue_number(c: str | Column) -> Column:
    """The integer before ``.mp4`` in a catalogue file name; test catalogue order."""
    return F.regexp_extract(_col(c), r"^(\d+)", 1).try_cast("long")
