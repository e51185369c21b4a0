"""Jobs over a folder of tables, each a function of ``(spark, data_dir)``: what an operator finds, in columns that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, centroids, language, lines, minhash, mixing, quality, simhash, suffixes, surrogates, topk, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The word BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts that decide it."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with runs of lines removed that occur earlier in the collection."""
    found = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", F.col("line_dedup.lines").alias("n_lines"), F.col("line_dedup.removed").alias("n_removed"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates that it is in."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text that they decode to."""
    found = bpe.encoded(_table(spark, data_dir, "documents"), vocabulary())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from WARC archives."""
    found = warc.archived(_table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identified(docs, model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced, by the key in ``spark.rivulet.surrogate.key``."""
    found = surrogates.replaced(_table(spark, data_dir, "documents"), spark.conf.get("spark.rivulet.surrogate.key", "no key set"))
    return found.withColumn("n_entities", F.size("entities").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = suffixes.without_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that every document is in, and whether it is the one to keep."""
    found = minhash.near_copies(_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with the digest of its centroid."""
    found = centroids.clustered(_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
