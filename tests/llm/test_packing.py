"""Packing: best combinations by brute force, and whole, gapless sequences."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplytics.llm.packing import fullest, packed_documents, plan_sequences
from shoplytics.llm.tables import tokenizer_file
from shoplytics.llm.tokens import Encoder


def test_fullest_combination_matches_brute_force():
    draw = random.Random(2)
    for _ in range(60):
        counts = {draw.randrange(1, 30): draw.randrange(1, 4) for _ in range(5)}
        capacity = draw.randrange(1, 60)
        items = [x for x, n in counts.items() for _ in range(n)]
        sums = {sum(c) for k in range(len(items) + 1) for c in itertools.combinations(items, k)}
        used = fullest(counts, capacity)
        assert sum(x * n for x, n in used) == max(s for s in sums if s <= capacity)
        assert all(n <= counts[x] for x, n in used)


def test_plan_wastes_little():
    draw = random.Random(4)
    counts = {x: draw.randrange(200) for x in range(1, 1024)} | {1024: 5000}
    last = max(p[4] + (p[2] - p[1] + 1) // p[3] for p in plan_sequences(counts, 1024))
    assert last <= 1.015 * sum(x * n for x, n in counts.items()) / 1024


def test_encoder_equals_the_library():
    path = tokenizer_file()
    encoder, library = Encoder(path, 5), Tokenizer.from_file(path)
    texts = ["a  b", "x \n y", " lead", "trail ", "<|endoftext|> b", "é, ñ. l'ami 12,5 a.b", "a b c", "x's 're", "", "a ,", "日本 語。", "une côté größe Ñandú, ﬁn ǅ ª ъ", "x é é́ y"]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_piece_is_placed_without_gaps(spark):
    draw = random.Random(6)
    words = ["the", "idea", "of", "packing", "é", "12", "\n"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 5, 60, 700, 5000]))) for _ in range(150)] + [None, "", "", "z" * 50000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 0), (3, texts[3], 0)], "doc_id long, text string, length int")
    rows = packed_documents(docs, tokenizer_file(), 256).collect()
    library = Tokenizer.from_file(tokenizer_file())
    cut, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        cut[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        mine = sorted(set((r.piece, r.start, r.length, r.ids_crc32) for r in cut[i]))
        assert sum(x[2] for x in mine) == len(ids) and all(x[2] == 256 for x in mine[1:])
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in mine)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 2
    empty = spark.createDataFrame([], docs.schema)
    assert packed_documents(empty, tokenizer_file()).count() == 0
