"""Prepares a training corpus from the table ``documents``: filters, de-duplicates, mixes and encodes it.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes each stage's result and reads it
again for the next one, so a lost executor never repeats more than one stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, lines, mixing, quality, simhash
from rivulet.llm.jobs import vocabulary
from rivulet.session import checkpoint_dir


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has. Those that have no word left go."""
    return _sized(lines.without_repeated_lines(docs).where(F.col("text").rlike(r"\S")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or sampled until each source has its share of words; a repeated document has a row per copy."""
    return _sized(mixing.mixed_documents(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document: ``doc_id`` and ``ids``."""
    return bpe.encoded(docs, vocabulary()).select("doc_id", "ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages on the table ``documents`` in ``data_dir``."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
