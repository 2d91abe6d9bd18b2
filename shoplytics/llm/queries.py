"""Ready-to-run jobs over the text tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    benchmark_leaks,
    exact_copies,
    lexical_search,
    packing,
    page_text,
    repeated_bytes,
    repeated_passages,
    secret_spans,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from shoplytics.llm.tables import documents, tokenizer_file
from shoplytics.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token piece of every document goes in training sequences of 1,024 tokens."""
    return packing.packed_documents(documents(spark, data_dir), tokenizer_file(), capacity=1024)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without word passages of 35 words or more that occur elsewhere too."""
    kept = repeated_passages.without_repeats(documents(spark, data_dir), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files and list them as read back."""
    return token_files.token_file_index(documents(spark, data_dir), tokenizer_file())


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_copies.copy_groups(documents(spark, data_dir)).drop("text_hash")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values, and how much of it."""
    found = benchmark_leaks.leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_hash")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those with fixed patterns, and all spans."""
    found = secret_spans.secret_spans(documents(spark, data_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without strings of 100 bytes or more that occurred earlier."""
    kept = repeated_bytes.without_earlier_bytes(documents(spark, data_dir), size=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the table of labels."""
    return toxicity.toxicity_scores(documents(spark, data_dir), read_table(spark, data_dir, "labels")).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, data_dir), words_per_shingle=3).drop("text_hash")


def documents_of_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.best_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k=10)


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens; ``cache`` keeps counts for later runs."""
    return token_counts.token_counts(documents(spark, data_dir), tokenizer_file(), cache, limit=512)
