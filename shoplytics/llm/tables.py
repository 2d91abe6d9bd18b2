"""Reading the text tables and keeping chosen rows of them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.tables import read_table

# The white space that words are split at and that exact deduplication ignores.
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_of(docs: DataFrame) -> Column:
    """The text of a document; a null text counts as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def text_hash(docs: DataFrame) -> Column:
    """With ``doc_id`` this tells rows apart even where ids are missing or repeated."""
    return F.xxhash64(text_of(docs))


def _match(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    chosen = chosen.select(F.col("doc_id").alias("_chosen_id"), F.col("text_hash").alias("_chosen_hash"))
    same = docs["doc_id"].eqNullSafe(chosen["_chosen_id"]) & (text_hash(docs) == chosen["_chosen_hash"])
    return docs.join(chosen, same, how)


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` (null included) and ``text_hash`` are in ``chosen``, columns unchanged."""
    return _match(docs, chosen, "left_semi")


def drop_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The other rows of ``docs``."""
    return _match(docs, chosen, "left_anti")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
