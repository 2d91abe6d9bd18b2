"""Removal of earlier byte strings against a brute-force version."""

from __future__ import annotations

import random

from shoplytics.llm.repeated_bytes import without_earlier_bytes

SCHEMA = "doc_id long, text string, row int"


def expected(rows, size):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - size + 1):
            if data[k : k + size] in seen:
                gone.update(range(k, k + size))
            seen.add(data[k : k + size])
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    draw = random.Random(21)
    letters = "abcdefgh é"
    make = lambda n: "".join(draw.choices(letters, k=n))
    shared = [make(n) for n in (90, 95, 120, 260, 700)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 120, make(60000)]
    for _ in range(120):
        texts.append("".join(draw.choice([make(draw.randrange(80)), draw.choice(shared), draw.choice(shared)[7:-9]]) for _ in range(draw.randrange(1, 6))))
    texts += texts[10:14]
    order = draw.sample(range(1000), len(texts))
    rows = list(zip(order, texts)) + [(None, texts[20])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = without_earlier_bytes(docs, 100, documents_per_group=30).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == expected(rows, 100)
    assert without_earlier_bytes(docs.limit(0)).count() == 0


def test_a_passage_in_most_documents_matches_brute_force(spark):
    draw = random.Random(22)
    make = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    shared = make(300)
    rows = [(i, make(draw.randrange(150)) + shared[draw.randrange(9) :] + make(draw.randrange(150))) for i in range(80)]
    rows += [(None, rows[3][1]), (90, rows[4][1]), (91, shared * 2)]
    draw.shuffle(rows)  # later copies are read first
    got = without_earlier_bytes(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).coalesce(2), 100).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == expected(rows, 100)
