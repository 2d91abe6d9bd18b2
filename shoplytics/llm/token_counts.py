"""Token counts of whole texts, from a table of the counts found before.

Encoding is the costly part, and most texts of a corpus come again: as copies,
or in the next run over a corpus that has grown.  So counts are kept under two
digests, of the text and of the tokenizer, and only texts without a stored count
are encoded, each once.

The table at ``cache`` is partitioned by the tokenizer's digest.  A run appends its
new counts in one write; a run that fails leaves the table as it was.  Two runs at
the same time may both store a text, which changes no count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import text_of
from shoplytics.llm.tokens import encoder
from shoplytics.sinks.tables import new_run_dir, read_or_empty, stored

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


@lru_cache(maxsize=8)
def _digest_of_file(path: str, library: str, changed: float) -> str:
    found = hashlib.sha256(f"{library} {version(library)}\n".encode())
    with open(path, "rb") as file:
        found.update(file.read())
    return found.hexdigest()


def tokenizer_digest(path: str) -> str:
    """Tells tokenizers apart by their vocabulary file and the version of their library."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    return _digest_of_file(path, library, os.path.getmtime(path))


@lru_cache(maxsize=2)
def counter(path: str) -> Callable[[str], int]:
    """Counts the tokens of a text as the library of the vocabulary file does, without added tokens."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text, add_bos=False, add_eos=False))
    encode = encoder(path).encode
    return lambda text: len(encode(text)) // 4


def _counted(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``digest, n_tokens`` of rows ``digest, text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            found = pa.array([tokens(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], found], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, tokenizer: str, cache: str | None = None, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``n_bytes`` is the length in UTF-8; ``over_limit`` tells whether a text has more than
    ``limit`` tokens.  A null text counts as empty and has no token.  Ids may be null or
    repeated, and other columns are ignored.

    ``cache`` is a folder that lasts from run to run; without it, this run starts with no counts.
    """
    spark = docs.sparkSession
    cache = cache or new_run_dir(spark, "token-counts")
    digest_of_tokenizer = tokenizer_digest(tokenizer)
    text = text_of(docs)
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    id_text = F.coalesce(docs["doc_id"].cast("string"), F.lit(""))
    # The rows of a very common text are spread over this many keys wherever rows are joined.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(
        docs.select(
            docs["doc_id"], digest.alias("digest"), id_text.alias("id_text"), F.octet_length(text).cast("long").alias("n_bytes"),
            F.pmod(F.xxhash64(id_text), F.lit(shares)).cast("int").alias("share"),
        ),
        "text-digests",
    )
    known = read_or_empty(spark, cache, CACHE_SCHEMA).filter(F.col("tokenizer") == digest_of_tokenizer).select("digest", "n_tokens")

    # One row stands for all rows of a text that has no count yet; only its text is read again.
    texts = rows.groupBy("digest", "share").agg(F.min("id_text").alias("id_text"))
    missing = texts.groupBy("digest").agg(F.min("id_text").alias("id_text")).join(known, "digest", "left_anti")
    whole = docs.select(digest.alias("digest"), id_text.alias("id_text"), text.alias("text"))
    to_count = whole.join(missing, ["digest", "id_text"], "left_semi").dropDuplicates(["digest", "id_text"])
    fresh = _counted(to_count, tokenizer).withColumn("tokenizer", F.lit(digest_of_tokenizer))
    fresh.write.mode("append").partitionBy("tokenizer").parquet(cache)

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == digest_of_tokenizer)
    counts = known.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    shared = texts.select("digest", "share").join(counts, "digest")
    return rows.join(shared, ["digest", "share"]).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
