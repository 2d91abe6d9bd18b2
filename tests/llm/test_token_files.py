"""Token files: exact round trips, random access and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shoplytics.llm.tables import tokenizer_file
from shoplytics.llm.token_files import DOCUMENT, TokenFile, encode_shard, read_token_files, write_token_files


def test_round_trip_and_random_access():
    draw = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = draw.choice([3, 255, 256, 50_000, 2**24 + 7, 2**32 - 1], n).astype("<u4")
        file = TokenFile(encode_shard(2, 5, np.array([(9, 1, n)], DOCUMENT), ids) + b"\n")
        assert file.tokens().tolist() == ids.tolist() and (file.part, file.shard, file.ids) == (2, 5, n)
        assert [file.token(i) for i in range(n)] == ids.tolist()


def test_documents_read_back(spark, scratch_dir):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["the", "côté", "file,", "\n", "tokens"], k=draw.choice([1, 9, 400]))) for _ in range(120)]
    texts += [None, "", "x" * 30000]
    order = list(enumerate(texts))
    draw.shuffle(order)
    docs = spark.createDataFrame([(i, t, 1) for i, t in order], "doc_id long, text string, start int")
    write_token_files(docs, f"{scratch_dir}/files", tokenizer_file(), shard_ids=2000, parts=3)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch_dir}/files").collect()))
    library, start, expected = Tokenizer.from_file(tokenizer_file()), 0, []
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_empty_table_null_and_repeated_ids(spark, scratch_dir):
    schema = "doc_id long, text string"
    write_token_files(spark.createDataFrame([], schema), f"{scratch_dir}/none", tokenizer_file())
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (1, "a")], schema)
    write_token_files(docs, f"{scratch_dir}/odd", tokenizer_file())
    assert [(r.doc_id, r.start) for r in read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()] == [(None, 0), (1, 2), (1, 4)]
