"""SimHash groups against all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from shoplytics.llm.simhash import golay_keys, near_duplicates, near_links, nearest_codeword, without_near_duplicates
from shoplytics.operators.graph import linked_components
from tests.test_graph import brute_force

SCHEMA = "doc_id long, text string, bits int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_codewords_are_within_three_bits():
    values = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    words = np.unique(nearest_codeword(np.arange(1 << 23)), return_counts=True)
    assert len(words[0]) == 4096 and set(words[1]) == {2048}
    flipped = values ^ (1 << 3)
    assert len(nearest_codeword(flipped)) == 2000


def test_fingerprints_two_bits_apart_share_a_key():
    draw = random.Random(1)
    for _ in range(500):
        a = draw.getrandbits(64)
        b = a ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
        x, y = golay_keys(np.array([a, b], "<u8"))
        assert set(x) & set(y)
        assert len(set(x)) <= 18


def test_links_with_small_and_large_keys(spark):
    draw = random.Random(9)
    values = {0, 1 << 63}
    for _ in range(6):
        centre = draw.getrandbits(64)
        for _ in range(60):
            centre ^= 1 << draw.randrange(64)
            values.add(centre)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    distinct = spark.createDataFrame([(v,) for v in signed], "bits long")
    for most in (3, 1000):
        got = linked_components(near_links(distinct, most)).collect()
        assert {r.node: r.component for r in got} == brute_force(pairs)


def test_groups_of_documents(spark):
    draw = random.Random(3)
    words = "alpha Beta gamma delta épsilon zeta eta theta".split()
    base = " ".join(draw.choices(words, k=400))
    texts = [None, "", " \n", "one", "One", "one two"] + [base, base.upper(), base + " end", base.replace("Beta", "beta", 3)]
    texts += [" ".join(draw.choices(words, k=draw.choice([3, 50]))) for _ in range(60)] + ["w " * 80000]
    marks = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i + 1) if (marks[i] ^ marks[j]).bit_count() <= 2]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", c) for i, c in brute_force(links).items()}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(brute_force(links).values())


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d", 1), (4, "a b c d", 1), (None, "other words here now", 1)], SCHEMA)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(None, 4), (4, 4), (None, None)}
    assert {r.text for r in without_near_duplicates(docs).collect()} == {"a b c d", "other words here now"}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
