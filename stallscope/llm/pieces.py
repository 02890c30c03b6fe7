"""Encode texts with the pieces of a SentencePiece model, and decode them again.

A text is cut into units: a run of letters, digits or other characters with the space before it.
Encoding a unit means finding the best path through the lattice of pieces that match inside it.
For the most frequent units of the corpus that is relational work: every substring of bounded length
is exploded, joined to the piece table, gathered into the unit's edges, and a fold over the end
positions (Viterbi) keeps the best path to each.  The finished dictionary is small and goes
to all workers, which replace whole blocks of units at once; a unit that is not frequent enough to
be in it is folded the same way where it occurs, so no text has to move.

The model file gives pieces, ids and scores.  A file of merge ranks has no probabilities; its
pieces are scored by Zipf's law on their rank, so ids may differ from those of repeated merging while
decoding is exact either way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import HEAD, Block, span_keys, take_ranges, text_blocks
from .corpus import map_batches, read_documents, saved
from .vocabulary import frequency_floor

#: Longest unit in bytes; longer runs are cut there.
UNIT_BYTES = 48
#: Distinct units that a worker gathers before it hands their counts on.
FLUSH = 1 << 19
_NONE = np.zeros(256, bool)
_CLASS = np.array([0 if b == 32 else 1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 3 for b in range(256)], np.int8)


class PieceTable(NamedTuple):
    """Pieces of a model: their text (with spaces), id and score, and what stands for characters without a piece."""

    rows: list[tuple[str, int, float]]
    longest: int
    first_byte: int | None
    unknown: int
    surfaces: list[bytes]

    def spelled(self, character: str) -> list[int]:
        """Ids for a character that has no piece: its bytes, or the unknown piece if the model has no bytes."""
        return [self.unknown] if self.first_byte is None else [self.first_byte + b for b in character.encode()]


#: Score of each byte of a character without a piece.
BYTE_SCORE = -12.0


def read_pieces(path: str) -> PieceTable:
    """Read a SentencePiece model file on the driver."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    ranked = model.trainer_spec.model_type == 2
    rows, surfaces, first_byte, unknown = [], [], None, 0
    for i, piece in enumerate(model.pieces):
        text = piece.piece.replace("▁", " ")
        if piece.type == 6:
            first_byte = i if first_byte is None else first_byte
            surfaces.append(bytes([int(piece.piece[3:5], 16)]))
            continue
        unknown = i if piece.type == 2 else unknown
        surfaces.append(text.encode() if piece.type in (1, 4) else b"")
        if piece.type in (1, 4):
            rows.append((text, i, -float(np.log(len(rows) + 3)) if ranked else piece.score))
    return PieceTable(rows, max(len(text) for text, _, _ in rows), first_byte, unknown, surfaces)


def unit_starts(block: Block) -> np.ndarray:
    """First byte of each unit of a block."""
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64)
    kind = _CLASS[data]
    start = np.ones(len(data), bool)
    start[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != 0)
    # The last of several spaces belongs to what follows it.
    start[1:-1] |= (kind[1:-1] == 0) & (kind[:-2] == 0) & (kind[2:] != 0)
    start[block.offsets[:-1][block.offsets[:-1] < len(data)]] = True
    begin = np.flatnonzero(start)
    size = np.diff(begin, append=len(data))
    long = size > UNIT_BYTES
    if long.any():
        cuts = np.concatenate([np.arange(b + UNIT_BYTES, b + n, UNIT_BYTES) for b, n in zip(begin[long], size[long])])
        for _ in range(3):
            cuts = cuts[cuts < len(data)]
            cuts = cuts + ~HEAD[data[cuts]]
        start[cuts[cuts < len(data)]] = True
        begin = np.flatnonzero(start)
    return begin


def prefixed(column: pa.Array) -> pa.Array:
    """Texts with the space in front that the pieces of a first word begin with; empty texts stay empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts, pa.scalar(b"", pa.large_binary())))


def strings(flat: np.ndarray, size: np.ndarray) -> pa.Array:
    """A string column from UTF-8 bytes, one text behind the other."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))).cast(pa.string())


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        keys, counts, sizes = (np.concatenate([part[i] for part in held]) for i in range(3))
        flat = np.concatenate([part[3] for part in held])
        key, first, place = np.unique(keys, return_index=True, return_inverse=True)
        return key, np.bincount(place, counts, len(key)).astype(np.int64), sizes[first], take_ranges(flat, (np.cumsum(sizes) - sizes)[first], sizes[first])

    for batch in batches:
        for block in text_blocks(prefixed(batch.column(0))):
            start = unit_starts(block)
            size = np.diff(start, append=len(block.data))
            key, first, n = np.unique(span_keys(block.data, _NONE, start), return_index=True, return_counts=True)
            held.append((key, n, size[first], take_ranges(block.data, start[first], size[first])))
            if sum(len(part[0]) for part in held) > FLUSH:
                held = [merged()]
                if len(held[0][0]) > FLUSH // 2:
                    yield pa.record_batch([strings(held[0][3], held[0][2]), held[0][1]], ["unit", "n"])
                    held = []
    if held:
        _, n, size, flat = merged()
        yield pa.record_batch([strings(flat, size), n], ["unit", "n"])


def encode_units(units: DataFrame, table: PieceTable) -> DataFrame:
    """Best pieces of each distinct ``unit``: adds ``pieces``, an array of ids.

    Edges of the lattice are the substrings that are pieces, and single characters without a piece,
    which are spelled in bytes.  Among paths of equal score the one with the larger ids wins.
    """
    spark = units.sparkSession
    pieces = F.broadcast(spark.createDataFrame(table.rows, "piece string, id int, score double"))
    cut = F.expr(f"""flatten(transform(sequence(1, length(unit)), a -> transform(
        sequence(a, least(length(unit), a + {table.longest - 1})), b -> struct(a - 1 AS start, b AS stop, substring(unit, a, b - a + 1) AS part))))""")
    # Edges of some thousand units at a time stay small in memory.
    parts = max(8, units.count() // 4096)
    substrings = units.select("unit").repartition(parts, "unit").select("unit", F.explode(cut).alias("edge")).select("unit", "edge.*")
    spelled = f"array({table.unknown})" if table.first_byte is None else (
        f"transform(sequence(1, octet_length(part)), i -> {table.first_byte} + cast(conv(substring(hex(part), 2 * i - 1, 2), 16, 10) AS int))")
    edges = substrings.join(pieces, F.col("part") == F.col("piece"), "left").where("piece IS NOT NULL OR stop = start + 1").select(
        "unit", "start", "stop", F.expr(f"coalesce(score, {BYTE_SCORE}D * octet_length(part))").alias("score"), F.expr(f"if(id IS NULL, {spelled}, array(id))").alias("ids"))
    lattice = edges.groupBy("unit").agg(F.collect_list(F.struct("start", "stop", "score", "ids")).alias("edges"))
    return lattice.select("unit", F.expr("""aggregate(
        sequence(1, length(unit)),
        array(struct(0D AS score, cast(array() AS array<int>) AS ids)),
        (best, at) -> concat(best, array(array_max(transform(
            filter(edges, e -> e.stop = at),
            e -> struct(best[e.start].score + e.score AS score, concat(best[e.start].ids, e.ids) AS ids))))),
        best -> element_at(best, -1).ids)""").alias("pieces"))


def encode_unit(unit: str, pieces: dict[str, tuple[int, float]], table: PieceTable) -> list[int]:
    """The same fold for one unit, for those outside the dictionary."""
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for stop in range(1, len(unit) + 1):
        top: tuple[float, list[int]] | None = None
        for start in range(max(0, stop - table.longest), stop):
            found = pieces.get(unit[start:stop])
            if found:
                ids, score = [found[0]], found[1]
            elif start == stop - 1:
                ids, score = table.spelled(unit[start:stop]), BYTE_SCORE * len(unit[start:stop].encode())
            else:
                continue
            before = best[start]
            total = before[0] + score
            if top is None or total > top[0] or total == top[0] and before[1] + ids > top[1]:
                top = (total, before[1] + ids)
        best.append(top)
    return best[-1][1]


class Dictionary(NamedTuple):
    """Encoded units in order of their keys: where the pieces of each lie in ``flat``."""

    key: np.ndarray
    start: np.ndarray
    size: np.ndarray
    flat: np.ndarray


def dictionary(rows: pa.Table) -> Dictionary:
    """Pack a table of ``unit`` and ``pieces``."""
    units = rows.column("unit").combine_chunks()
    keys = [np.zeros(0, np.uint64)]
    for block in text_blocks(units):
        keys.append(span_keys(block.data, _NONE, block.offsets[:-1]))
    key = np.concatenate(keys)
    lists = rows.column("pieces").combine_chunks()
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(key)
    return Dictionary(key[order], (np.cumsum(size) - size)[order], size[order], lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32))


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", frequent: int = 1 << 18) -> DataFrame:
    """Piece ids of every text; one row for each row of ``docs``: the id, ``pieces``, ``n_pieces`` and ``exact``.

    ``exact`` says that decoding the pieces gave the text back.  Null and empty texts have no pieces.
    ``frequent`` bounds the dictionary that is sent to every worker, at some 30 bytes a unit.
    """
    spark = docs.sparkSession
    table = read_pieces(model_path)
    counts = map_batches(docs.select(text_column), _count_units, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    counts = saved(counts, "unit-counts")
    units = counts.where(F.col("n") >= max(2, frequency_floor(counts, "n", frequent)))
    shared = spark.sparkContext.broadcast((dictionary(encode_units(units, table).toArrow()), table))
    kind = docs.schema[id_column].dataType.simpleString()

    def replace(batches):
        known, table = shared.value
        pieces = {text: (i, score) for text, i, score in table.rows}
        surface = Surfaces.of(table)
        for batch in batches:
            for block in text_blocks(prefixed(batch.column(1))):
                start = unit_starts(block)
                ids, size = look_up(block, start, known, pieces, table)
                ends = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, block.offsets)]
                text, lengths = surface.spell(ids)
                places = np.concatenate([[0], np.cumsum(lengths)])[ends]
                same = np.diff(places) == np.diff(block.offsets)
                if len(text) == len(block.data):
                    wrong = np.concatenate([[0], np.cumsum(text != block.data)])
                    same &= np.diff(wrong[block.offsets]) == 0
                else:
                    same &= [text[a:b].tobytes() == block.data[c:d].tobytes() for a, b, c, d in zip(places, places[1:], block.offsets, block.offsets[1:])]
                rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(rows)), rows, pa.array(np.diff(ends)), pa.array(same)], ["id", "pieces", "n_pieces", "exact"])

    return map_batches(docs.select(id_column, text_column), replace, f"id {kind}, pieces array<int>, n_pieces long, exact boolean").withColumnRenamed("id", id_column)


def look_up(block: Block, start: np.ndarray, known: Dictionary, pieces: dict[str, tuple[int, float]], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all units of a block, one behind the other, and how many each unit has."""
    key = span_keys(block.data, _NONE, start)
    place = np.minimum(np.searchsorted(known.key, key), max(len(known.key) - 1, 0))
    found = known.key[place] == key if len(known.key) else np.zeros(len(key), bool)
    missing = np.flatnonzero(~found)
    _, first, again = np.unique(key[missing], return_index=True, return_inverse=True)
    stop, raw = np.append(start[1:], len(block.data)), block.data.tobytes()
    own = [encode_unit(raw[start[i] : stop[i]].decode(), pieces, table) for i in missing[first]]
    own_size = np.array([len(x) for x in own], np.int64)
    flat = np.concatenate([known.flat, np.array([i for x in own for i in x], np.int32)])
    at, size = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    at[found], size[found] = known.start[place[found]], known.size[place[found]]
    at[missing], size[missing] = (len(known.flat) + np.cumsum(own_size) - own_size)[again], own_size[again]
    return take_ranges(flat, at, size), size


class Surfaces(NamedTuple):
    """The bytes that each piece id stands for."""

    start: np.ndarray
    size: np.ndarray
    flat: np.ndarray

    @classmethod
    def of(cls, table: PieceTable) -> Surfaces:
        size = np.array([len(x) for x in table.surfaces], np.int64)
        return cls(np.cumsum(size) - size, size, np.frombuffer(b"".join(table.surfaces), np.uint8))

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all pieces, one behind the other, and how many each has."""
        return take_ranges(self.flat, self.start[ids], self.size[ids]), self.size[ids]


def decode(encoded: DataFrame, model_path: str, pieces_column: str = "pieces") -> DataFrame:
    """Replace the column of pieces by ``text``; all other columns stay.  Null and empty lists give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_path))
    others = [c for c in encoded.columns if c != pieces_column]
    rows = encoded.select(*others, pieces_column)

    def spell(batches):
        surface = Surfaces.of(shared.value)
        for batch in batches:
            texts = []
            for ids in batch.column(len(others)).to_pylist():
                texts.append(surface.spell(np.array(ids or [], np.int64))[0].tobytes()[1:].decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*others, "text"])

    return map_batches(rows, spell, rows.select(*others, F.lit("").alias("text")).schema)


def default_model() -> str:
    """The byte-fallback model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents."""
    return encode(read_documents(spark, folder), default_model())
