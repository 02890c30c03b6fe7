"""Counts that describe each text of a block: characters by kind, words, lines and repeats."""

from __future__ import annotations

import numpy as np

from .blocks import HEAD, SPACE, Block, Spans, mix, per_text, spans

_BYTES = np.arange(256)
UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LETTER = UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 0xC2)
DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
LINE_END = _BYTES == 10


def words_of(block: Block) -> Spans:
    """The block's words: runs without ASCII white space."""
    return spans(block, SPACE)


def count(text: np.ndarray, block: Block) -> np.ndarray:
    """How often each text's number occurs in ``text``."""
    return np.bincount(text, minlength=block.last - block.first)


def characters(block: Block, kind: np.ndarray) -> np.ndarray:
    """Bytes of one kind in each text; with ``HEAD`` among its conditions, code points."""
    return per_text(block, kind[block.data])


def word_characters(block: Block) -> np.ndarray:
    """Code points inside words."""
    return characters(block, HEAD & ~SPACE)


def repeated_lines(block: Block) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of their text."""
    lines = spans(block, LINE_END)
    solid = np.concatenate([[0], np.cumsum(~SPACE[block.data])])
    full = solid[lines.end] > solid[lines.start]
    text = lines.text[full]
    keys = mix(lines.key[full] + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return count(text, block) - count(text[first], block)


def repeated_words(words: Spans, block: Block, window: int = 3) -> np.ndarray:
    """Words in windows of ``window`` words that occur twice or more in their text."""
    n = len(words.key) - window + 1
    if n < 1:
        return np.zeros(block.last - block.first, np.int64)
    keys = words.text[:n].astype(np.uint64)
    for i in range(window):
        keys = mix(keys + words.key[i : n + i])
    inside = words.text[:n] == words.text[window - 1 :]
    places = np.flatnonzero(inside)
    order = np.argsort(keys[places])
    ranked = keys[places][order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(places), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.key), bool)
    for i in range(window):
        covered[places[twice] + i] = True
    return count(words.text[covered], block)


def stuttered_words(words: Spans, block: Block) -> np.ndarray:
    """Words equal to the word before them in their text."""
    same = (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])
    return count(words.text[1:][same], block)
