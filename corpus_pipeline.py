"""From raw documents to encoded training data: five stages, each saved and read again by the next.

``run`` writes every stage as Parquet in the folder that ``spark.checkpoint.dir`` names, so a stage that
fails is repeated from its predecessor's files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallscope.llm import corpus, mixing, near_dedup, pieces, pseudonyms, quality_classifier


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to the labelled ones, rejects."""
    labels = corpus.read_labels(spark, sf_dir).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.keep_accepted(docs, labels)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def hide_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; a document that the mix repeats has a row for each time."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", hide_people),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the encoded corpus."""
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = corpus.saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
