"""Prepare a training corpus: filter, deduplicate, decontaminate and pack documents.

Every stage reads all rows that the one before it kept.  ``run`` writes each
stage's result as Parquet to the shared work folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.llm import benchmark_leaks, exact_copies, packing, simhash, toxicity
from shoplytics.llm.tables import documents, tokenizer_file
from shoplytics.sinks.tables import stored
from shoplytics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the table of labels, does not reject."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs, words_per_shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each token piece of the documents left goes in sequences of 1,024 tokens."""
    # Workers still hold memory of the stages before, so this remembers fewer words.
    return packing.packed_documents(docs, tokenizer_file(), capacity=1024, remembered=200_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packing plan."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
