"""Language-model scores of whole texts: a log-bilinear model trained by noise-contrastive estimation.

A token is a word (A-Z lower-cased, cut at ASCII white space) or the end of a text.  The model
predicts a token from the one before it: ``score(w | c) = context[c] . target[w] + bias[w]``.

It is normalised in two steps.  The first predicts one of ``classes`` frequent tokens or "another
token"; the second tells which other token.  Every word that occurs often enough has vectors of its
own in both roles, so what is learned grows with the corpus:

* the vectors of the classes are fitted to a table of how often each class follows each other one;
* with these fixed, the vectors of every further word are a small fit of their own, which Spark runs
  in parallel over the counts of (word, neighbouring class) in all training texts.

The expectation over noise tokens is written out instead of sampled, so reruns agree.  Vectors are
held back by a normal prior: a word seen a few times stays close to its plain frequency.

Frequent tokens (at most ``frequent``) are looked up where the text is; the others leave as
rows of (text, token), meet their count in a join and are added up for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import SPACE, Block, signed, spans, text_blocks
from .corpus import id_bucket, map_batches, read_documents, saved
from .vocabulary import frequency_floor

#: Key of the token that ends every text.
END = np.int64(-7046029254386353131)
#: Distinct tokens that a worker gathers before it hands their counts on.
FLUSH = 1 << 20
#: Noise tokens for each observed one.
NOISE = 25


class Model(NamedTuple):
    """Vectors and biases; class 0 is the end of a text, the last class any token without one of its own."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def log10_table(self) -> np.ndarray:
        """Normalised log10 probability of each class (column) after each class (row)."""
        table = self.context @ self.target.T + self.bias
        top = table.max(1, keepdims=True)
        table -= top + np.log(np.exp(table - top).sum(1, keepdims=True))
        return table / np.float32(np.log(10))


class Frequent(NamedTuple):
    """Frequent tokens in order of their keys: count in the training texts and class in the model."""

    key: np.ndarray
    count: np.ndarray
    cls: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token, and whether it is there at all."""
        if not len(self.key):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        place = np.minimum(np.searchsorted(self.key, tokens), len(self.key) - 1)
        return place, self.key[place] == tokens


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a block's tokens, each text's end included, and the number of tokens of each text."""
    words = spans(block, SPACE, lower=True)
    texts = block.last - block.first
    tokens = np.full(len(words.key) + texts, END)
    tokens[np.arange(len(words.key)) + words.text] = signed(words.key)
    return tokens, np.bincount(words.text, minlength=texts) + 1


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts, held = [], [], 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            key, n = np.unique(tokens_of(block)[0], return_counts=True)
            keys.append(key)
            counts.append(n)
            held += len(key)
            if held > FLUSH:
                key, n = _add_up(keys, counts)
                keys, counts, held = [key], [n], len(key)
                if held > FLUSH // 2:
                    yield pa.record_batch([key, n], ["key", "n"])
                    keys, counts, held = [], [], 0
    if keys:
        yield pa.record_batch(list(_add_up(keys, counts)), ["key", "n"])


def token_counts(texts: DataFrame) -> DataFrame:
    """(key, n) of every distinct token of a one-column DataFrame of texts."""
    return map_batches(texts, _count_tokens, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def follow_counts(texts: DataFrame, known: Frequent, classes: int) -> np.ndarray:
    """How often each model class follows each other one in ``texts``: a ``classes`` x ``classes`` table.

    Every task sends the non-zero cells of its own table, packed by row; rows are added up
    in Spark and only the ``classes`` finished ones come to the driver.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        table, known = np.zeros(classes * classes, np.int64), shared.value
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                place, there = known.find(tokens_of(block)[0])
                cls = np.where(there, known.cls[place], classes - 1) if len(known.key) else np.full(len(place), classes - 1)
                before = np.concatenate([[0], cls[:-1]])
                table += np.bincount(before * classes + cls, minlength=classes * classes)
        cells = np.flatnonzero(table)
        row = cells // classes
        rows, first = np.unique(row, return_index=True)
        pairs = np.stack([cells % classes, table[cells]], 1)
        if len(rows):
            packed = [x.tobytes() for x in np.split(pairs, first[1:])]
            yield pa.record_batch([rows, pa.array(packed, pa.binary())], ["before", "cells"])

    def add(batches):
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for before, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cell = np.frombuffer(cells, np.int64).reshape(-1, 2)
                rows.setdefault(before, np.zeros(classes, np.int64))[cell[:, 0]] += cell[:, 1]
        if rows:
            yield pa.record_batch([np.array(list(rows)), pa.array([x.tobytes() for x in rows.values()], pa.binary())], ["before", "cells"])

    parts = map_batches(texts, count, "before long, cells binary").repartition("before")
    table = np.zeros((classes, classes))
    for row in map_batches(parts, add, "before long, cells binary").collect():
        table[row["before"]] = np.frombuffer(bytes(row["cells"]), np.int64)
    return table


def train(follows: np.ndarray, width: int = 32, steps: int = 150, rate: float = 0.05, prior: float = 1.0, seed: int = 7) -> Model:
    """Fit the classes' vectors to a table of follow counts by noise-contrastive estimation.

    Each observed pair is told apart from ``NOISE`` tokens drawn from the smoothed unigram
    distribution; that draw enters as its expectation.  Adam on the whole table, ``steps`` times.
    """
    size = len(follows)
    rng = np.random.Generator(np.random.PCG64(seed))
    unigram = follows.sum(0) + 0.5
    log_noise = np.log(NOISE * unigram / unigram.sum()).astype(np.float32)
    total = max(1.0, follows.sum())
    seen = (follows / total).astype(np.float32)
    drawn = np.outer(follows.sum(1) / total, np.exp(log_noise)).astype(np.float32)
    values = [rng.normal(0, 0.1, (size, width)).astype(np.float32) for _ in range(2)]
    values.append(np.log(unigram / unigram.sum()).astype(np.float32))
    mean, spread = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    for step in range(1, steps + 1):
        context, target, bias = values
        is_data = 1 / (1 + np.exp(log_noise - bias - context @ target.T))
        slope = seen - (seen + drawn) * is_data
        hold = np.float32(prior / total)
        for i, g in enumerate((slope @ target - hold * context, slope.T @ context - hold * target, slope.sum(0))):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            spread[i] = 0.99 * spread[i] + 0.01 * g * g
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            values[i] = values[i] + pace * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-9)
    return Model(*values)


class Role(NamedTuple):
    """What a word's vector is fitted against: the classes' fixed vectors, their offsets and shares, and the vector to start from."""

    fixed: np.ndarray
    offset: np.ndarray
    share: np.ndarray
    start: np.ndarray


def roles(model: Model, follows: np.ndarray) -> tuple[Role, Role]:
    """The two roles of a word outside the classes: token that follows a class, and context of a class."""
    unigram, after = follows.sum(0) + 0.5, follows[:, -1] + 1e-3
    unigram, after = unigram / unigram.sum(), after / after.sum()
    none = np.zeros(len(after), np.float32)
    return (
        Role(model.context, none, after.astype(np.float32), np.zeros(model.context.shape[1], np.float32)),
        Role(model.target, (model.bias - np.log(unigram)).astype(np.float32), unigram.astype(np.float32), model.context[-1]),
    )


def fit_words(role: Role, word: np.ndarray, cls: np.ndarray, n: np.ndarray, prior: float = 4.0, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Vector and bias of each word, from how often (``n``) it met each class; ``word`` counts up from 0 and is sorted.

    The fits are independent logistic regressions of observed against ``NOISE`` times as many drawn
    pairs, solved together by Newton steps that share the curvature at the start.
    """
    words = int(word[-1]) + 1
    first = np.searchsorted(word, np.arange(words))
    total = np.add.reduceat(n, first).astype(np.float32)[:, None]
    level, turn = np.linalg.eigh((role.fixed * role.share[:, None]).T @ role.fixed)
    turn = turn.astype(np.float32)
    ease = 1 / (total * np.maximum(level, 0).astype(np.float32) + prior)
    vector, bias = np.repeat(role.start[None], words, 0), np.zeros((words, 1), np.float32)
    drawn, pace, last = NOISE * role.share, np.ones((words, 1), np.float32), (np.zeros_like(vector), np.zeros_like(bias))
    is_data = np.empty((words, len(role.fixed)), np.float32)
    level_out = np.float32(np.log(NOISE)) - role.offset
    for _ in range(steps):
        np.matmul(-vector, role.fixed.T, out=is_data)
        is_data += level_out
        is_data -= bias
        np.exp(is_data, out=is_data)
        is_data += 1
        np.reciprocal(is_data, out=is_data)
        missed = n * (1 - is_data[word, cls])
        is_data *= drawn
        is_data *= -total
        slope = is_data @ role.fixed + np.add.reduceat(missed[:, None] * role.fixed[cls], first) - prior * (vector - role.start)
        lean = (is_data.sum(1) + np.add.reduceat(missed, first))[:, None]
        # A step that went past the top is followed by shorter ones, and none changes a score by more than 1.5.
        pace[(slope * last[0]).sum(1) + (lean * last[1])[:, 0] < 0] *= 0.4
        move, shift = ((slope @ turn) * ease) @ turn.T, lean / total
        np.matmul(move, role.fixed.T, out=is_data)
        reach = np.maximum(is_data.max(1), -is_data.min(1))[:, None] + np.abs(shift)
        short = pace * np.minimum(1, 1.5 / np.maximum(reach, 1e-6))
        last = (short * move, short * shift)
        vector, bias = vector + last[0], bias + last[1]
    return vector, bias


class Words(NamedTuple):
    """Vectors of the words outside the classes, by place among the frequent tokens, and what normalises them.

    ``target`` and ``lean`` score a word among all other tokens, whose scores add up to ``others``
    (log) after each class; ``context`` predicts the classes, with scores that add up to ``level`` (log).
    """

    target: np.ndarray
    lean: np.ndarray
    others: np.ndarray
    context: np.ndarray
    level: np.ndarray


def neighbour_counts(texts: DataFrame, known: Frequent, classes: int, least: int) -> DataFrame:
    """(role, word, cls, n): how often each word outside the classes follows (role 0) or precedes (1) each class."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        known = shared.value
        own = (known.cls == classes - 1) & (known.count >= least)
        keys, counts, held = [], [], 0

        def rows():
            key, n = _add_up(keys, counts)
            pair = key // classes
            return pa.record_batch([pa.array(pair & 1, pa.int32()), pa.array(pair >> 1, pa.int32()), pa.array(key % classes, pa.int32()), n], names)

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                place, there = known.find(tokens_of(block)[0])
                cls = np.where(there, known.cls[place], classes - 1)
                before = np.concatenate([[0], cls[:-1]])
                has = there & own[place]
                follows, leads = np.flatnonzero(has), np.flatnonzero(has[:-1])
                pairs = [(place[follows] * 2) * classes + before[follows], (place[leads] * 2 + 1) * classes + cls[leads + 1]]
                key, n = np.unique(np.concatenate(pairs), return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > 2 * FLUSH:
                    yield rows()
                    keys, counts, held = [], [], 0
        if held:
            yield rows()

    names = ["role", "word", "cls", "n"]
    pairs = map_batches(texts, count, "role int, word int, cls int, n long").repartition("role", "word")
    return pairs.groupBy("role", "word", "cls").agg(F.sum("n").alias("n"))


def train_words(texts: DataFrame, known: Frequent, model: Model, follows: np.ndarray, others: float, least: int) -> Words:
    """Fit the vectors of every frequent word outside the classes that occurs ``least`` times; Spark shares out the words.

    ``others`` is the smoothed count of all tokens outside the classes.
    """
    classes, width = model.context.shape
    words = Words(
        np.zeros((len(known.key), width), np.float16), np.log((known.count + 0.5) / others).astype(np.float32), np.zeros(classes),
        np.zeros((len(known.key), width), np.float16), np.full(len(known.key), np.nan, np.float32),
    )
    own = (known.cls == classes - 1) & (known.count >= least)
    if not own.any():
        return words
    shared = texts.sparkSession.sparkContext.broadcast((roles(model, follows), words.lean, model.bias))

    def fit(batches):
        parts, shares, bias = shared.value
        sums = np.zeros(classes)

        def solve(role, word, cls, n):
            places, index = np.unique(word, return_inverse=True)
            vector, lean = fit_words(parts[role], index, cls, n.astype(np.float32))
            vector = vector.astype(np.float16)
            score = vector.astype(np.float32) @ parts[role].fixed.T
            if role:
                score += bias
                scalar = np.log(np.exp(score).sum(1))
            else:
                scalar = lean[:, 0] + shares[places]
                sums[:] += np.exp(score + scalar[:, None]).sum(0)
            return pa.record_batch([np.full(len(places), role, np.int32), places, scalar.astype(np.float32), pa.array([v.tobytes() for v in vector], pa.binary())], names)

        for role, *pairs in whole_words(batches):
            yield solve(role, *pairs)
        yield pa.record_batch([np.array([-1], np.int32), np.zeros(1, np.int32), np.zeros(1, np.float32), pa.array([sums.tobytes()], pa.binary())], names)

    names = ["role", "word", "scalar", "vector"]
    pairs = neighbour_counts(texts, known, classes, least).sortWithinPartitions("role", "word")
    found = map_batches(pairs, fit, "role int, word int, scalar float, vector binary").toArrow()
    role, place, scalar = (found.column(i).to_numpy() for i in range(3))
    for part, vectors, scalars in ((0, words.target, words.lean), (1, words.context, words.level)):
        at = np.flatnonzero(role == part)
        vectors[place[at]] = np.frombuffer(b"".join(found.column(3).take(pa.array(at)).to_pylist()), np.float16).reshape(-1, width)
        scalars[place[at]] = scalar[at]
    rest = 1 - (known.count[own] + 0.5).sum() / others
    sums = found.column(3).take(pa.array(np.flatnonzero(role == -1))).to_pylist()
    return words._replace(others=np.log(np.sum([np.frombuffer(x) for x in sums], 0) + rest))


def whole_words(batches: Iterator[pa.RecordBatch], words: int = 256) -> Iterator[tuple]:
    """Regroup sorted (role, word, cls, n) rows: up to ``words`` words of one role at a time, none of them cut."""
    held = np.zeros((4, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(4)])], 1)
        starts = np.flatnonzero(np.diff(held[0] * 2**32 + held[1], prepend=-1))
        turn = int((held[0, starts] == 0).sum())
        cuts = sorted({*range(0, turn, words), *range(turn, len(starts), words)})
        ends = [*starts[cuts[1:]], held.shape[1]] if cuts else []
        for first, end in list(zip(starts[cuts], ends))[: len(cuts) if batch is None else -1]:
            yield int(held[0, first]), held[1, first:end].astype(np.int32), held[2, first:end], held[3, first:end]
        if cuts:
            held = held[:, starts[cuts[-1]] :]


def token_logs(tokens: np.ndarray, known: Frequent, model: Model, words: Words, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log10 probability of each token after the one before it, its place among the frequent tokens, and whether it is there.

    ``table`` is that of the classes.  For a token that is not there, the share of the other tokens is left out.
    """
    last, unit = len(model.bias) - 1, np.float32(np.log(10))
    place, there = known.find(tokens)
    cls = np.where(there, known.cls[place], last) if len(known.key) else np.full(len(tokens), last)
    cls[tokens == END] = 0
    before = np.concatenate([[0], cls[:-1]])
    logs = table[before, cls].astype(float)
    # What follows a word outside the classes: its own vector predicts the class.
    at = np.flatnonzero(there[:-1] & (cls[:-1] == last))
    at = at[~np.isnan(words.level[place[at]])]
    own, follower = words.context[place[at]].astype(np.float32), cls[at + 1]
    logs[at + 1] = (np.einsum("ij,ij->i", own, model.target[follower]) + model.bias[follower] - words.level[place[at]]) / unit
    # Which word outside the classes it is.
    other = cls == last
    logs[other] -= words.others[before[other]] / unit
    at = np.flatnonzero(there & other)
    logs[at] += (np.einsum("ij,ij->i", words.target[place[at]].astype(np.float32), model.context[before[at]]) + words.lean[place[at]]) / unit
    return logs, place, there


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    classes: int = 1024, frequent: int = 1 << 18, least: int = 5,
) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``.

    Returns one row for each row of ``docs``: the id, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    token counts) and ``score`` (that of the model).  Null texts count as empty: they consist of
    their end.  Null ids stay null, repeated rows stay repeated, and no training text at all
    gives uniform probabilities.  Words of at least ``least`` occurrences have vectors of their own.
    ``frequent`` bounds what is sent to every worker, at 160 bytes each; rarer words keep their frequency.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text_column).alias("text"))
    counts = saved(token_counts(texts), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = frequency_floor(counts, "n", frequent)
    top = counts.where((F.col("n") >= floor) | (F.col("key") == int(END))).toPandas()
    top = top.sort_values(["n", "key"], ascending=[False, True])
    top = top.iloc[np.argsort(top["key"].to_numpy() != END, kind="stable")]
    cls = np.minimum(np.arange(len(top)) + (0 if (top["key"] == END).any() else 1), classes - 1)
    order = np.argsort(top["key"].to_numpy())
    known = Frequent(top["key"].to_numpy()[order], top["n"].to_numpy()[order], cls[order])
    follows = follow_counts(texts, known, classes)
    model = train(follows)
    own = known.cls < classes - 1
    others, kinds = total - int(known.count[own].sum()), distinct - int(own.sum())
    base_unit, other_unit = np.log10(total + 0.5 * (distinct + 1)), np.log10(others + 0.5 * (kinds + 1))
    words = train_words(texts, known, model, follows, others + 0.5 * (kinds + 1), least)
    shared = spark.sparkContext.broadcast((known, model, words))

    def score(batches):
        known, model, words = shared.value
        table = model.log10_table()
        log_count = np.log10(known.count + 0.5)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tokens, sizes = tokens_of(block)
                text = np.repeat(np.arange(len(sizes)), sizes)
                logs, place, there = token_logs(tokens, known, model, words, table)
                logs[~there & (tokens != END)] -= other_unit
                base = np.where(there, log_count[place], 0) if len(known.key) else np.zeros(len(tokens))
                sums = [np.bincount(text, x, len(sizes)) for x in (there, base - base_unit, logs)]
                ids, rare = batch.column(0).slice(block.first, len(sizes)), np.flatnonzero(~there)
                first = np.cumsum(sizes) - sizes
                step = np.arange(1, len(tokens) + 1) - np.repeat(first, sizes)
                mark = np.add.reduceat(tokens * (2 * step + 1), first)
                none = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([ids, ids.take(pa.array(text[rare]))]), pa.array(np.concatenate([mark, mark[text[rare]]])),
                        pa.array(np.concatenate([mark * 31 + 7, tokens[rare]])), pa.array(np.repeat([1, 0], [len(sizes), len(rare)])),
                        pa.array(np.concatenate([sizes, none]).astype(np.int64)), pa.array(np.concatenate([sums[0], none]).astype(np.int64)),
                        pa.array(np.concatenate([sums[1], none])), pa.array(np.concatenate([sums[2], none])),
                    ],
                    names,
                )

    names = ["id", "mark", "key", "copies", "n_tokens", "n_known", "base", "score"]
    kind = docs.schema[id_column].dataType.simpleString()
    rows = map_batches(docs.select(id_column, text_column), score, f"id {kind}, mark long, key long, copies long, n_tokens long, n_known long, base double, score double")
    rest = counts.where(F.col("n") < floor).select(F.col("key"), F.col("n").alias("count"))
    late = F.when(F.col("copies") == 0, F.log10(F.coalesce("count", F.lit(0)) + 0.5)).otherwise(0.0)
    sums = rows.join(rest, "key", "left").groupBy("id", "mark").agg(
        F.sum("copies").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when((F.col("copies") == 0) & F.col("count").isNotNull(), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + late).alias("base"), F.sum(F.col("score") + late).alias("score"),
    )
    one = lambda name: (F.col(name) / F.col("copies"))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_column), one("n_tokens").cast("long").alias("n_tokens"), one("n_known").cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), one("base").alias("base_score"), one("score").alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; ``held_out`` marks the others."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(id_bucket("doc_id", 5) == 1, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
