"""Repeated word passages against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplytics.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, row int"


def expected(rows, size):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    seen = Counter(tuple(w[k : k + size]) for _, w in split for k in range(len(w) - size + 1))
    out = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - size + 1):
            if seen[tuple(w[k : k + size])] > 1:
                gone.update(range(k, k + size))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(4000)] + ["né", "a\xa0b"]
    passages = [draw.choices(words, k=k) for k in (34, 35, 36, 60, 90)]
    texts = [None, "", " \n ", " ".join(["same"] * 36), " ".join(["alone"] * 35), " ".join(["many"] * 40000)]
    for _ in range(150):
        w = draw.choices(words, k=draw.choice([3, 40, 300]))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(w) + 1)
            w[at:at] = draw.choice(passages)
        texts.append(draw.choice([" ", "\n", "  "]).join(w))
    texts += texts[-2:] + ["x y " * 60]
    rows = list(enumerate(texts)) + [(None, texts[20]), (7, texts[7])]
    got = without_repeats(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), 35, documents_per_group=40)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 35)


def test_other_sizes_and_empty_table(spark):
    rows = [(i, "a b c d e f"[i % 3 * 2 :]) for i in range(5)] + [(9, "x a b")]
    for size in (1, 2, 5):
        got = without_repeats(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), size)
        assert sorted(map(tuple, got.collect()), key=str) == expected(rows, size)
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
