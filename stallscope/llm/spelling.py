"""Spelling variants: rare words that are one edit away from a much more frequent word.

Words are counted before anything else, so the search works on distinct words.  For each length, the
distinct words are divided into cells of bounded size by a k-d tree over letter counts, built from a
sample; every word goes to its own cell and, as a question, to the few cells that can hold a word one
edit away, of its own length or one letter longer.  Each cell then finds its pairs with a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches, saved
from .letter_trees import LONGER, SAME, LetterTree, letter_counts, letters, near_pairs, unary

LETTER_RUN = r"[^a-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word counts from this length and frequency on; a variant's form is at least ``RATIO`` times as frequent.
MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5
#: About how many words a cell holds, and how many sampled words place the borders of one cell.
CELL_WORDS, SAMPLE_PER_CELL = 20_000, 40


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and ``run``: each longest run of letters (a-z and U+00C0 to U+00FF) with A-Z lower-cased; null texts have none."""
    runs = F.explode(F.split(F.translate(text, UPPER, UPPER.lower()), LETTER_RUN))
    return docs.select("doc_id", runs.alias("run")).where("run <> ''")


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its number of rows in ``words``, for those long and frequent enough."""
    rows = words.select("word").where(F.length("word") >= min_letters)
    return rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _cell_trees(words: DataFrame, cell_words: int) -> dict[int, LetterTree]:
    """For every length of word a tree whose leaves are cells; the driver sees ``SAMPLE_PER_CELL`` words for each cell."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    large = {size: n for size, n in sizes.items() if n > cell_words}
    by_length = {}
    if large:
        sampled = F.pmod(F.xxhash64("word"), F.lit(max(1, cell_words // SAMPLE_PER_CELL))) == 0
        for row in words.where(sampled & F.length("word").isin(list(large))).select("word").collect():
            by_length.setdefault(len(row.word), []).append(row.word)
    some = {size: letter_counts(letters(sample)) for size, sample in by_length.items()}
    nothing = letter_counts(np.zeros((0, 1), np.uint32))
    return {size: LetterTree(some.get(size, nothing), SAMPLE_PER_CELL, regions=True) for size in sizes}


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def _deal(words: DataFrame, trees: dict[int, LetterTree]) -> DataFrame:
    """Send every word to its own cell (``home``) and to all others that can hold a word one edit away."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for size, rows in _by_length(texts):
                own = unary(letter_counts(letters([texts[i] for i in rows])))
                home = np.zeros(len(rows), np.int64)
                word, leaf = trees[size].leaves(own, 0, 0)
                home[word] = leaf
                for length, reach in ((size, SAME), (size + 1, LONGER)):
                    if length in trees:
                        word, leaf = trees[length].leaves(own, *reach)
                        place = pa.array(rows[word])
                        at_home = (home[word] == leaf) & (length == size)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(word), length, np.int32)), pa.array(leaf.astype(np.int32)), pa.array(at_home), batch.column(0).take(place), batch.column(1).take(place)],
                            ["length", "cell", "home", "word", "n"])

    return map_batches(words.select("word", "n"), deal, "length int, cell int, home boolean, word string, n long")


def _search(cell: pa.Table) -> pa.Table:
    """All pairs of one cell: a word of the cell and any word sent there, one edit apart, listed for both."""
    texts, home, length = cell["word"].to_pylist(), cell["home"].to_numpy(), cell["length"][0].as_py()
    points = np.flatnonzero(home)
    pairs = [(np.zeros(0, np.int64),) * 2]
    if len(points):
        codes = letters([texts[i] for i in points])
        for size, rows in _by_length(texts):
            word, point = near_pairs(letters([texts[i] for i in rows]), codes)
            pairs.append((rows[word], points[point]))
            if size < length:
                # Longer words are not sent to the cells of shorter ones, so the pair is found here only.
                pairs.append((points[point], rows[word]))
    word, near = (pa.array(np.concatenate([p[i] for p in pairs])) for i in (0, 1))
    return pa.table({"word": cell["word"].take(word), "near": cell["word"].take(near), "near_n": cell["n"].take(near)})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Every ordered pair of distinct words (word, n) that are one inserted, deleted or replaced code point apart: word, near, near_n."""
    dealt = _deal(words, _cell_trees(words, cell_words))
    return dealt.groupBy("length", "cell").applyInArrow(_search, "word string, near string, near_n long")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``: where following forms (word, form) ends; each step doubles how far is followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_forms(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """The usual spelling of every word of a table with one row for each occurrence (column ``word``).

    Returns word, n (occurrences), n_near (words one edit away), form (the most frequent of these, the
    first in code-point order among equals, if it is at least ``ratio`` times as frequent; else null),
    form_n, and root (where following forms ends; the word itself without a form).

    Null and empty words are ignored, as are other columns; an empty table gives no row.  Very long
    words are compared whole.
    """
    counted = saved(count_words(words, min_letters, min_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    nearest = near_words(counted, cell_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.n") >= ratio * F.col("n")
    rows = saved(counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    ), "spelling-forms")
    most = rows.agg(F.max("n")).first()[0] or 1
    # Each form is ``ratio`` times as frequent as its word, so chains are short.
    hops = 1
    while min_count * ratio ** (hops + 1) <= most:
        hops += 1
    roots = _roots(rows.where(F.col("form").isNotNull()), (hops - 1).bit_length())
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """``spelling_forms`` of all words of documents (doc_id, text)."""
    return spelling_forms(letter_runs(docs).select(F.col("run").alias("word")))
