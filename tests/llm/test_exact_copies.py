"""Exact deduplication against a brute-force version on built rows."""

from __future__ import annotations

import hashlib
import random
import re

from shoplytics.llm.exact_copies import copy_groups, without_copies

SCHEMA = "doc_id long, text string, digest string, kept int"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = []
    for bare, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(doc_id, keep, len(members), doc_id == keep, digest) for _, doc_id in members]
    return sorted(out)


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "é x", "éx", "éx", "a b", "long " * 30000]
    rows = [(i, draw.choice(texts), "x", 1) for i in range(200)]
    got = copy_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.drop("text_hash").collect())) == expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a", "x", 1), (1, "a", "x", 1), (None, "a", "x", 1), (None, "b", "x", 1), (None, "b", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in copy_groups(docs).collect()} == {
        (1, 1, 3, True), (None, 1, 3, False), (None, None, 2, True)
    }
    assert sorted(map(tuple, without_copies(docs).collect()), key=str) == [(1, "a", "x", 1), (None, "b", "x", 1)]
    assert copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_of_a_frequent_text_stay_apart(spark):
    """The join that brings decisions back has a key for each salt of a text."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")
    found = copy_groups(docs, salts=63)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "salt" in next(line for line in plan.splitlines() if "Join Inner" in line)
    assert found.filter("keep_id = 0 AND group_size = 3000").count() == 3000
    assert found.filter("kept").count() == 1
