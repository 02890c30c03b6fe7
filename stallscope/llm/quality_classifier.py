"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text becomes a few statistics (shares of symbols, capitals, repeated lines and so on), transformed
so that clean texts lie in a compact cloud.  Spark adds up both classes' moments over all labelled
training rows; their covariances are shrunk towards the pooled one and towards its diagonal, and
their Cholesky factors are kept, so a score is two triangular products and a logistic function.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text_measures as measure
from .blocks import HEAD, Block, text_blocks
from .corpus import id_bucket, map_batches, read_documents, read_labels, saved

STATISTICS = ("length", "word_length", "symbols", "exclamations", "capitals", "other_characters", "digits", "stutter", "same_lines")
_EXCLAMATION = np.arange(256) == ord("!")


class Discriminant(NamedTuple):
    """For classes 0 and 1: mean, inverse Cholesky factor of the covariance, and log prior less half the log determinant."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for m, w, o in zip(self.mean, self.whiten, self.offset)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def statistics_of(block: Block) -> np.ndarray:
    """One row of transformed ``STATISTICS`` for each text.

    Shares are taken as if fifty ordinary words stood beside the text's own: those of a few words say
    little, and an empty text has a finite row too.
    """
    words = measure.words_of(block)
    n, characters = measure.count(words.text, block), measure.word_characters(block)
    letters = measure.characters(block, measure.LETTER & HEAD)
    share = lambda x, of, few=50: np.sqrt(x / (of + few))
    return np.stack([
        np.log1p(n), np.log((characters + 250) / (n + 50)), share(measure.characters(block, measure.SYMBOL), n), share(measure.characters(block, _EXCLAMATION), n),
        share(measure.characters(block, measure.UPPER), letters, 250), share(characters - letters, characters, 250), share(measure.characters(block, measure.DIGIT), characters, 250),
        share(measure.stuttered_words(words, block), n), share(measure.repeated_lines(block), n),
    ], 1)


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``x``, the array of transformed statistics, of every row; null texts count as empty."""
    kind = docs.schema[id_column].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                x = statistics_of(block)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(x)), rows], ["id", "x"])

    return map_batches(docs.select(id_column, text_column), describe, f"id {kind}, x array<double>")


def fit(rows: DataFrame, towards_pooled: float = 0.1, towards_diagonal: float = 0.1, floor: float = 1e-3) -> Discriminant:
    """Fit to ``rows`` of ``x`` and ``label`` (0 or 1; others are ignored).

    A class without rows takes the other one's cloud, so all scores are then the prior.
    ``floor`` is the least variance of a statistic: many are zero in every clean text.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(F.col("x")[i]) for i in range(size)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    found = {row[0]: np.array(row[1:], float) for row in rows.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count("*"), *sums).collect()}
    total = sum(found.values(), np.zeros(1 + len(sums)))

    def cloud(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(values[0], 1)
        mean, square = values[1 : size + 1] / n, np.zeros((size, size))
        for (i, j), value in zip(pairs, values[size + 1 :]):
            square[i, j] = square[j, i] = value / n
        return mean, square - np.outer(mean, mean)

    clouds = [cloud(found.get(k, total)) for k in (0, 1)]
    weight = [(found[k][0] if k in found else 0) + 1 for k in (0, 1)]
    pooled = sum(w * c for w, (_, c) in zip(weight, clouds)) / sum(weight)
    whiten, offset = [], []
    for w, (_, spread) in zip(weight, clouds):
        spread = (1 - towards_pooled) * spread + towards_pooled * pooled
        spread = (1 - towards_diagonal) * spread + towards_diagonal * np.diag(np.diag(spread)) + floor * np.eye(size)
        factor = np.linalg.cholesky(spread)
        whiten.append(np.linalg.inv(factor))
        offset.append(np.log(w / sum(weight)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array([m for m, _ in clouds]), np.array(whiten), np.array(offset))


def fit_to_labels(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, Discriminant]:
    """Saved statistics of every row of ``docs``, and the model of those that ``labels`` covers."""
    rows = saved(document_statistics(docs, id_column, text_column), "document-statistics")
    known = labels.select(F.col(id_column).alias("id"), F.col("label").cast("int").alias("label"))
    return rows, fit(rows.join(known, "id"))


def classify(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs``: the id, ``score`` (probability of label 1) and ``predicted`` (0 or 1).

    ``labels`` has the id and ``label``; it may cover any part of ``docs``.  Null and empty texts
    get a score like any other.  Repeated rows stay repeated.
    """
    rows, model = fit_to_labels(docs, labels, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches):
        for batch in batches:
            p = model.probability(batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    return map_batches(rows, score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column)


def keep_accepted(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, with all their columns; texts are judged in place."""
    _, model = fit_to_labels(docs, labels, id_column, text_column)
    place = docs.columns.index(text_column)

    def select(batches):
        for batch in batches:
            scores = [model.probability(statistics_of(block)) for block in text_blocks(batch.column(place))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return map_batches(docs, select, docs.schema)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; a fifth of the labels, marked ``held_out``, is never learned from."""
    held_out = F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False))
    labels = read_labels(spark, folder).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = classify(read_documents(spark, folder), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
