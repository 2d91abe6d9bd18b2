"""Token counts: equal to the libraries' own, from stored counts where there are some, and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplytics.llm.tables import tokenizer_file
from shoplytics.llm.token_counts import CACHE_SCHEMA, token_counts, tokenizer_digest

SCHEMA = "doc_id long, text string, n_tokens int, digest string"
TEXTS = [
    "The cat sat.", "The cat sat.", None, "", "  two  spaces \n\n and a line", "x" * 40_000, "a <|endoftext|> inside <s> b </s>",
    "Größe, étés, 東京 😀", "The cat sat. ", "word " * 600, "\t", "The cat sat.",
]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, -1, "other") for i, t in enumerate(texts)], SCHEMA)


def _library_count(name: str, text: str) -> int:
    if name.endswith(".model"):
        return len(SentencePieceProcessor(model_file=tokenizer_file(name)).encode(text))
    return len(Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_the_library(spark, name):
    got = sorted(map(tuple, token_counts(_docs(spark), tokenizer_file(name)).collect()))
    counts = [_library_count(name, t or "") for t in TEXTS]
    assert got == [(i, len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(TEXTS, counts))]


def test_only_new_texts_are_encoded_and_stored(spark, scratch_dir):
    cache, path = f"{scratch_dir}/counts", tokenizer_file()
    token_counts(_docs(spark), path, cache).count()
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    assert stored.count() == len({t or "" for t in TEXTS})

    # A stored count is used as it is: these were changed by the test.
    changed = f"{scratch_dir}/changed"
    stored.withColumn("n_tokens", F.col("n_tokens") + 1000).write.partitionBy("tokenizer").parquet(changed)
    again = token_counts(_docs(spark, [*TEXTS, "a new text"]), path, changed).orderBy("doc_id").collect()
    assert [r.n_tokens > 999 for r in again] == [True] * len(TEXTS) + [False]
    assert spark.read.schema(CACHE_SCHEMA).parquet(changed).count() == stored.count() + 1

    # Another tokenizer has counts of its own.
    other = tokenizer_file("word_bpe_49k.json")
    assert tokenizer_digest(other) != tokenizer_digest(path)
    assert token_counts(_docs(spark), other, cache).filter("doc_id = 0").first().n_tokens == _library_count("word_bpe_49k.json", TEXTS[0])


def test_empty_table_null_and_repeated_ids(spark):
    assert token_counts(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0
    rows = [(None, "one two", 0, ""), (1, "one two", 0, ""), (1, "one two", 0, ""), (None, None, 0, "")]
    got = token_counts(spark.createDataFrame(rows, SCHEMA), os.path.abspath(tokenizer_file())).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 0), (0, 2), (1, 2), (1, 2)]
