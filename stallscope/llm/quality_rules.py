"""Rule-based quality filter: a cascade that asks the rules that reject most per second first.

Each rule looks at a block of texts and says which ones it rejects.  A text is kept when no rule
rejects it, so the order of the rules changes only the time.  Cost and rejections of every rule
are measured on a sample; then each rule sees only the texts that all rules before it let pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text_measures as measure
from .blocks import Block, take_ranges, text_blocks
from .corpus import map_batches, read_documents


class Rule(NamedTuple):
    """A named test: takes a block of texts, returns whether each is rejected."""

    name: str
    rejects: Callable[[Block], np.ndarray]


def _too_many_symbols(block: Block) -> np.ndarray:
    return measure.characters(block, measure.SYMBOL) * 10 > measure.count(measure.words_of(block).text, block) + 10


def _shouting(block: Block) -> np.ndarray:
    return measure.characters(block, measure.UPPER) * 10 > measure.characters(block, measure.LETTER) * 3


def _few_letters(block: Block) -> np.ndarray:
    return measure.characters(block, measure.LETTER) * 2 < measure.word_characters(block)


def _stutter(block: Block) -> np.ndarray:
    words = measure.words_of(block)
    return measure.stuttered_words(words, block) * 5 > measure.count(words.text, block)


def _odd_word_length(block: Block) -> np.ndarray:
    words, characters = measure.count(measure.words_of(block).text, block), measure.word_characters(block)
    return (characters < 2 * words) | (characters > 15 * words)


RULES = (
    Rule("more than one symbol for ten words", _too_many_symbols),
    Rule("over 30% of letters are capitals", _shouting),
    Rule("under half of the characters are letters", _few_letters),
    Rule("over 20% of words repeat the one before", _stutter),
    Rule("mean word length under 2 or over 15", _odd_word_length),
)


def subset(block: Block, keep: np.ndarray) -> Block:
    """The block with only the texts marked in ``keep``."""
    size = np.diff(block.offsets)[keep]
    return Block(0, len(size), take_ranges(block.data, block.offsets[:-1][keep], size), np.concatenate([[0], np.cumsum(size)]))


def order_rules(rules: Sequence[Rule], texts: pa.Array) -> list[Rule]:
    """``rules`` by texts rejected per second on a sample, best first."""
    worth = {}
    for rule in rules:
        began, rejected = time.perf_counter(), 0
        for block in text_blocks(texts):
            rejected += int(rule.rejects(block).sum())
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(block: Block, rules: Sequence[Rule], tried: np.ndarray) -> np.ndarray:
    """Place in ``rules`` of the rule that stops each text, -1 for texts that pass or are not ``tried``."""
    stopped, left = np.full(block.last - block.first, -1), np.flatnonzero(tried)
    for i, rule in enumerate(rules):
        if not len(left):
            break
        keep = np.zeros(len(stopped), bool)
        keep[left] = True
        rejected = rule.rejects(block if keep.all() else subset(block, keep))
        stopped[left[rejected]] = i
        left = left[~rejected]
    return stopped


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text",
    least_words: int = 50, sample: int = 1000, sample_chars: int = 10_000,
) -> DataFrame:
    """Measure every text and decide whether it is kept; one row for each row of ``docs``.

    ``base_failed`` marks texts with fewer than ``least_words`` words or with over half of their words
    in repeated three-word windows; only the others enter the cascade.  ``rejected_by`` names the
    rule that stopped a text there.  Null texts count as empty and fail.  The order of the rules
    comes from the first ``sample_chars`` characters of ``sample`` texts; it never changes ``kept``.
    """
    heads = [row[0] for row in docs.select(F.substring(F.col(text_column), 1, sample_chars)).take(sample)]
    ranked = order_rules(rules, pa.array(heads, pa.string()))
    kind = docs.schema[id_column].dataType.simpleString()

    def judge(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = measure.words_of(block)
                n_words, repeated = measure.count(words.text, block), measure.repeated_words(words, block)
                failed = (n_words < least_words) | (100 * repeated > 50 * n_words)
                stopped = first_rejection(block, ranked, ~failed)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.last - block.first), pa.array(n_words), pa.array(measure.word_characters(block)),
                        pa.array(measure.characters(block, measure.SYMBOL)), pa.array(measure.repeated_lines(block)), pa.array(repeated),
                        pa.array(failed), pa.array(~failed & (stopped < 0)), pa.array([ranked[i].name if i >= 0 else None for i in stopped], pa.string()),
                    ],
                    ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"],
                )

    return map_batches(
        docs.select(id_column, text_column), judge,
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string",
    ).withColumnRenamed("id", id_column)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rules to every document."""
    return apply_rules(read_documents(spark, folder))
