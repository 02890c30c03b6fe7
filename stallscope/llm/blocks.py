"""Words and lines of many texts at once, as NumPy arrays over their UTF-8 bytes.

Python stages of this package never loop over words.  A batch of texts is cut into blocks of
about a megabyte; inside a block, word borders, their text's number and a 64-bit key of each
word come from a few array operations.  Keys depend on the bytes alone, so they agree between
workers and runs; two different words share one with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Maps the bytes of A-Z to those of a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that begin a code point.
HEAD = (np.arange(256) & 0xC0) != 0x80


class Block(NamedTuple):
    """Texts ``first`` to ``last`` of a batch: their bytes, and where each begins (one more entry at the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Words or lines of a block: first byte, byte after the last, number of the text, key."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column (null: empty text) into blocks of whole texts of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Block(first, last, raw[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def span_keys(data: np.ndarray, ignored: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One key for each span of ``data`` from a start to the next, without ``ignored`` bytes behind it."""
    if not len(start):
        return np.zeros(0, np.uint64)
    code = _BYTE_CODE.copy()
    code[ignored] = 0
    size = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, size)
    values = code[data[start[0] :]] * _power_table(int(size.max()))[place]
    return mix(np.add.reduceat(values, start - start[0]))


def spans(block: Block, separator: np.ndarray, lower: bool = False) -> Spans:
    """Longest runs of bytes that are no ``separator``, none across two texts."""
    data = LOWER[block.data] if lower else block.data
    inside = ~separator[data]
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    border = block.offsets[1:-1]
    border = border[(border > 0) & (border < len(data))]
    begin[border] = inside[border]
    finish[border - 1] = inside[border - 1]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    text = np.repeat(np.arange(block.last - block.first), np.diff(np.searchsorted(start, block.offsets)))
    return Spans(start, end, text, span_keys(data, separator, start))


def per_text(block: Block, mask: np.ndarray) -> np.ndarray:
    """How many bytes of each text are set in ``mask`` (one entry for each byte of the block)."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return np.diff(total[block.offsets])


def take_ranges(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ranges ``flat[start : start + size]``, one behind the other."""
    total = int(size.sum())
    if not total:
        return flat[:0]
    ends = np.cumsum(size)
    return flat[np.arange(total) + np.repeat(start - (ends - size), size)]


def signed(keys: np.ndarray) -> np.ndarray:
    """Unsigned keys as the signed longs that Spark stores."""
    return keys.view(np.int64)
