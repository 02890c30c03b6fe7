"""Document fingerprints from prefix polynomial hashes.

A text of n characters gets n + 1 hashes, one for each prefix, modulo two primes.  Two spans of any
texts are equal when a subtraction and a multiplication say so, whatever their length, and
halving on that test finds how far two texts agree from a given place.  The fingerprint of a
text is its length and its last prefix hash; the likeness of two texts is the share of the longer
one that their common start, their common end and all other common spans cover.

Each document is compared with its successor in descending id order and with an edited text
that ends in the successor's beginning.  The successor comes from a range partitioning: ranges of
ids are sorted apart, and each range also receives the one document that follows its last.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordinal import range_bounds
from ..session import default_partitions
from .corpus import map_batches, read_documents, saved
from .sharding import place_between

PRIMES = np.array([[2**31 - 1], [2**31 - 19]])
BASES = np.array([[1_000_003_919], [1_700_000_351]])
#: Least length of a common span that is neither start nor end of both texts.
SPAN = 16
_powers = np.ones((2, 1), np.int64)


def powers(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of both bases."""
    global _powers
    while _powers.shape[1] <= n:
        step = _powers[:, -1:] * BASES % PRIMES
        _powers = np.concatenate([_powers, _powers * step % PRIMES], 1)
    return _powers


class Prefixes(NamedTuple):
    """Hashes of all prefixes of a text, one row for each prime."""

    hashes: np.ndarray

    @property
    def length(self) -> int:
        return self.hashes.shape[1] - 1

    def fingerprint(self) -> str:
        """Length and hash as text; equal for equal texts."""
        return f"{self.length:x}-{self.hashes[0, -1]:08x}{self.hashes[1, -1]:08x}"


def prefixes(text: str) -> Prefixes:
    """Hash every prefix of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    hashes = np.zeros((2, len(points) + 1), np.int64)
    np.cumsum(points * powers(len(points))[:, : len(points)] % PRIMES, axis=1, out=hashes[:, 1:])
    hashes %= PRIMES
    return Prefixes(hashes)


def joined(a: Prefixes, length: int, b: Prefixes, more: int) -> Prefixes:
    """Prefixes of the first ``length`` characters of one text followed by the first ``more`` of another."""
    tail = (a.hashes[:, length : length + 1] + b.hashes[:, 1 : more + 1] * powers(length)[:, length : length + 1]) % PRIMES
    return Prefixes(np.concatenate([a.hashes[:, : length + 1], tail], 1))


def equal_spans(a: Prefixes, i: int, b: Prefixes, j: int, length: int) -> bool:
    """Whether ``length`` characters from place ``i`` of one text equal those from ``j`` of the other."""
    for k in (0, 1):
        p = int(PRIMES[k, 0])
        one, two = int(a.hashes[k, i + length]) - int(a.hashes[k, i]), int(b.hashes[k, j + length]) - int(b.hashes[k, j])
        if (one * int(_powers[k, j]) - two * int(_powers[k, i])) % p:
            return False
    return True


def common_extension(a: Prefixes, b: Prefixes, from_end: bool = False, most: int | None = None) -> int:
    """Length of the longest common start (or end) of two texts, at most ``most``."""
    low, high = 0, min(a.length, b.length) if most is None else most
    powers(max(a.length, b.length))
    while low < high:
        middle = (low + high + 1) // 2
        i, j = (a.length - middle, b.length - middle) if from_end else (0, 0)
        if equal_spans(a, i, b, j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def span_keys(a: Prefixes, places: np.ndarray, end: int, k: int) -> np.ndarray:
    """Hashes by prime ``k`` of the ``SPAN`` characters from each place; comparable between texts of at most ``end`` characters."""
    p = int(PRIMES[k, 0])
    return (a.hashes[k, places + SPAN] - a.hashes[k, places]) % p * powers(end)[k, end - places] % p


def covered(a: Prefixes, keys: np.ndarray, b: Prefixes, others: np.ndarray, start: int, end: int) -> int:
    """Characters of ``a`` in its first ``start``, its last ``end``, or a span of ``SPAN`` characters that ``b`` has.

    ``keys`` and ``others`` are the hashes of all spans by the first prime; their low bits tell which need the second.
    """
    longest = max(a.length, b.length)
    places = np.arange(max(0, start - SPAN + 1), max(0, start - SPAN + 1, min(len(keys), a.length - end)))
    near = np.zeros(1 << 16, bool)
    near[keys[places] & 0xFFFF] = True
    there = np.flatnonzero(near[others & 0xFFFF])
    near = np.zeros(1 << 16, bool)
    near[others[there] & 0xFFFF] = True
    places = places[near[keys[places] & 0xFFFF]]
    hits = places[np.isin(keys[places] << 31 | span_keys(a, places, longest, 1), others[there] << 31 | span_keys(b, there, longest, 1))]
    edges = np.bincount(hits, minlength=a.length + 1) - np.bincount(hits + SPAN, minlength=a.length + 1)
    inside = np.cumsum(edges)[: a.length] > 0
    inside[:start] = inside[a.length - end :] = True
    return int(np.count_nonzero(inside))


def likeness(a: Prefixes, b: Prefixes) -> float:
    """Share of the longer text that spans common to both cover; 1 for two empty texts.

    Where a span repeats in one text only, the text with fewer covered characters counts.
    """
    longest, shortest = max(a.length, b.length), min(a.length, b.length)
    start = common_extension(a, b)
    end = common_extension(a, b, True, shortest - start)
    if start + end == shortest:
        return shortest / longest if longest else 1.0
    one, two = (span_keys(x, np.arange(max(0, x.length - SPAN + 1)), longest, 0) for x in (a, b))
    return min(covered(a, one, b, two, start, end), covered(b, two, a, one, start, end)) / longest


def with_successors(docs: DataFrame, id_column: str, text_column: str, piece_bytes: int = 1 << 26) -> DataFrame:
    """``piece``, ``guest``, ``id``, ``text``, sorted so that each row's successor in descending id order follows it.

    A guest row only serves as successor of the row before it.  The last document of all is
    followed by the first; null ids come last, in order of their texts' checksums.  Pieces hold about
    ``piece_bytes`` of text, however many documents there are.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = rows.withColumn("at", F.coalesce(F.col("id").cast("long"), F.lit(2**32 - 1) - checksum))
    narrow = saved(rows.select("id", "at", F.octet_length("text").alias("size")), "fingerprint-places")
    total = narrow.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    pieces = max(2 * default_partitions(docs.sparkSession), -(-total // piece_bytes))
    borders = [int(x) for x in range_bounds(narrow, "id", pieces, 0.1 / pieces)]
    # Null ids have pieces of their own, below 0, cut by the leading bits of the checksum.
    bits = min(pieces.bit_length(), 30)
    among_null = F.shiftright("at", 32 - bits) - (1 << bits)
    piece = F.when(F.col("id").isNull(), among_null).otherwise(place_between(F.col("at"), borders)).cast("int").alias("piece")
    tops = sorted(narrow.groupBy(piece).agg(F.max("at")).collect(), reverse=True)
    follower = [(*top, tops[i - 1][0]) for i, top in enumerate(tops)]
    guests = F.broadcast(docs.sparkSession.createDataFrame(follower, "__piece int, __at long, __for int"))
    sent = rows.select("*", piece).join(guests, (F.col("piece") == F.col("__piece")) & (F.col("at") == F.col("__at")), "left")
    own, guest = F.struct(F.col("piece"), F.lit(False).alias("guest")), F.struct(F.col("__for").alias("piece"), F.lit(True).alias("guest"))
    to = F.explode(F.when(F.col("__for").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    spread = sent.select("id", "text", "at", to.alias("to")).select("to.piece", "to.guest", "id", "text", "at")
    ordered = spread.repartition(pieces, "piece").sortWithinPartitions("piece", "guest", F.desc("at"), checksum)
    return ordered.select("piece", "guest", "id", "text")


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and its edited form, and their likeness; one row for each row of ``docs``.

    The edited text has its last third replaced by as many first characters of the next document, or
    all if that is shorter.  Ids are numbers; documents of one id follow each other.  Null texts count as
    empty; a single document follows itself; an empty table gives no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches):
        before = None
        for batch in batches:
            out = []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for piece, guest, id_, text in zip(*columns):
                text = text or ""
                now = (piece, guest, id_, text, prefixes(text))
                if before and before[0] == piece and not before[1]:
                    _, _, last_id, own, own_hashes = before
                    cut = len(own) // 3
                    kept, more = len(own) - cut, min(cut, len(text))
                    edited = joined(own_hashes, kept, now[4], more)
                    digest = hashlib.sha256((own[:kept] + text[:more]).encode()).hexdigest()
                    out.append((last_id, len(own), digest, own_hashes.fingerprint(), edited.fingerprint(), likeness(own_hashes, edited), likeness(own_hashes, now[4])))
                before = now
            if out:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), [batch.column(2).type, *types])], names)

    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_batches(with_successors(docs, id_column, text_column), compare, schema).withColumnRenamed("id", id_column)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents."""
    return fingerprint(read_documents(spark, folder))
