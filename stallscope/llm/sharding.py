"""Shards of near-equal bytes by histogram sort: agree on splitters first, move the rows once.

Rows are ordered by a 63-bit key whose high bits hash the text and whose low bits hash the id, so
equal texts lie side by side.  To cut that order into shards, the exact bytes below a few dozen
candidate keys are counted for every border at once; the candidates then close in on each border
until it meets the tolerance.  Only counts of candidates reach the driver.  A border goes between
two groups of equal texts when one such place is near enough, and through a group otherwise, so a
text with a third of all rows still spreads over several shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordinal import range_bounds, with_ordinal
from ..session import default_partitions
from .corpus import read_documents, saved

#: Low bits of the key, which tell equal texts apart.
ID_BITS = 23
KEY_BITS = 63


def sort_key(id_column: str, text_column: str) -> Column:
    """The 63-bit sort key of a row."""
    text = F.shiftrightunsigned(F.xxhash64(text_column), 64 - (KEY_BITS - ID_BITS))
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit(1), id_column), 64 - ID_BITS))


def place_between(key: Column, borders: list[int]) -> Column:
    """How many of the sorted ``borders`` are at most ``key``, by halving."""

    def halve(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < borders[middle], halve(low, middle)).otherwise(halve(middle + 1, high))

    return halve(0, len(borders))


def find_splitters(rows: DataFrame, shards: int, probes: int = 32, fine: float = 0.001, coarse: float = 0.03) -> list[int]:
    """Keys that cut ``rows`` (``key``, ``size``) into ``shards`` parts of near-equal size.

    Every border ends within ``fine`` of a shard's mean size of its ideal place, or at the
    nearest edge of a group of equal texts if that is within ``coarse``, or as near as single
    rows allow.  Each round counts exactly and narrows every border's range ``probes``-fold.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    mean = total / shards
    ideal = [mean * i for i in range(1, shards)]
    # For each border: unit of its candidates, range of keys, and size below both ends of it.
    state = [[1 << ID_BITS, 0, 1 << KEY_BITS, 0, total] for _ in ideal]
    found: dict[int, int] = {}
    while len(found) < len(ideal):
        tried: dict[int, list[int]] = {}
        for i, (unit, low, high, _, _) in enumerate(state):
            if i not in found:
                steps = (high - low) // unit
                tried[i] = sorted({low + unit * (steps * j // (probes + 1)) for j in range(1, probes + 1)} - {low, high})
        borders = sorted({key for keys in tried.values() for key in keys})
        below, total_below = {}, 0
        if borders:
            sums = dict(rows.groupBy(place_between(F.col("key"), borders)).agg(F.sum("size")).collect())
            for j, key in enumerate(borders):
                total_below += sums.get(j, 0)
                below[key] = total_below
        for i, keys in tried.items():
            unit, low, high, under_low, under_high = state[i]
            points = [(low, under_low), *((key, below[key]) for key in keys), (high, under_high)]
            key, size = min(points, key=lambda p: abs(p[1] - ideal[i]))
            at = max(j for j, p in enumerate(points[:-1]) if p[1] <= ideal[i] or j == 0)
            (low, under_low), (high, under_high) = points[at], points[at + 1]
            state[i] = [unit, low, high, under_low, under_high]
            if abs(size - ideal[i]) <= fine * mean:
                found[i] = key
            elif high - low <= unit:
                if unit == 1 or abs(size - ideal[i]) <= coarse * mean:
                    found[i] = key
                else:
                    state[i][0] = 1
    return sorted(min(key, (1 << KEY_BITS) - 1) for key in found.values())


def shard(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text and one more), ``shard`` and ``slot`` to every row of ``docs``.

    Slots number the rows of a shard from 0 without gaps, in key order, so equal texts follow each
    other.  Null texts have size 1, null ids and repeated rows are placed like any others, very long
    texts count by their size, and an empty table stays empty.  ``docs`` must not have columns of
    the three new names.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    rows = saved(docs.select(sort_key(id_column, text_column).alias("key"), size.alias("size")), "shard-keys")
    splitters = find_splitters(rows, shards)
    keyed = docs.withColumn("__key", sort_key(id_column, text_column)).withColumn("size", size)
    placed = keyed.withColumn("shard", place_between(F.col("__key"), splitters))
    # Ranges of the key, which a text with very many rows spans by the ids' bits, are numbered apart.
    ranges = range_bounds(rows, "key", default_partitions(docs.sparkSession))
    numbered = with_ordinal(placed, ["__key", id_column], "slot", partition_by=["shard"], bounds=ranges)
    return numbered.select(*docs.columns, "size", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
