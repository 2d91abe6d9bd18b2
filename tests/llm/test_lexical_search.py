"""Lexical search against scores of all documents, and the grid it searches against plain sums."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from shoplytics.llm.impact_treap import BestDocuments, ImpactTreap
from shoplytics.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score int, item_id int", "item_id long, text string, rank int"


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, k):
    """Every document's score for every item."""
    held = [(i, _terms(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, words in held:
            score = 0
            for term in set(_terms(text)):
                df, tf = sum(term in w for _, w in held), words.count(term)
                if tf:
                    m = 100 - 90 + 90 * len(words) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("cells", [40, 2_000_000])
@pytest.mark.parametrize("terms_at_once", [5, 1_000_000])
def test_equals_scores_of_all_documents(spark, cells, terms_at_once):
    draw = random.Random(4)
    words = ["The", "tHE", "cat", "é", "É", "42", "x_y", "naïve-word", "東京", "rare", "a.b"]
    weights = [30, 10, 5, 2, 2, 2, 1, 1, 1, 0.2, 3]
    docs = [(i * 7 % 101, " ".join(draw.choices(words, weights, k=draw.choice([1, 3, 20, 200])))) for i in range(101)]
    docs += [(200 + i, "The cat has 42 copies") for i in range(30)] + [(300, None), (301, ""), (302, "?! ..."), (303, "cat " * 5000)]
    items = [(1, "the RARE cat"), (2, "nothing matches"), (3, None), (4, "42 42 copies é"), (5, "x y naïve 東京 b"), (6, "")]
    rows = spark.createDataFrame([(i, t, 1, 1) for i, t in docs], DOCS).repartition(3)
    found = best_documents(rows, spark.createDataFrame([(*i, 0) for i in items], ITEMS), 10, terms_at_once, cells)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 10)


def test_empty_tables_null_and_repeated_ids(spark):
    none_d, none_i = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs = spark.createDataFrame([(None, "one two", 0, 0), (5, "one", 0, 0), (5, "one", 0, 0), (6, "three", 0, 0)], DOCS)
    items = spark.createDataFrame([(7, "one", 0), (7, "two", 0), (7, "one", 0), (None, "three", 0)], ITEMS)
    assert best_documents(none_d, items).count() == 0 and best_documents(docs, none_i).count() == 0
    got = [(r.item_id, r.rank, r.doc_id) for r in best_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, 6), (7, 1, None), (7, 2, 5), (7, 3, 5)]


def test_grid_search_equals_sums():
    draw = np.random.default_rng(2)
    for n_rows, n_cols, n in ((1, 1, 1), (3, 700, 900), (40, 9, 100), (20, 5000, 20_000)):
        cells = np.unique(draw.integers(0, n_rows * n_cols, n))
        rows, cols, impacts = cells // n_cols, cells % n_cols, draw.integers(1, 6, len(cells))
        grid, ids = np.zeros((n_rows, n_cols), int), np.arange(n_cols) * 3
        grid[rows, cols] = impacts
        treap = ImpactTreap(rows, cols, impacts)
        for _ in range(5):
            asked = draw.choice(n_rows, min(n_rows, 6), replace=False)
            weights, best = draw.integers(1, 4, len(asked)), BestDocuments(10)
            treap.search(asked, weights, best, ids)
            scores = weights @ grid[asked]
            order = [i for i in np.lexsort((ids, -scores)) if scores[i] > 0][:10]
            assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == scores[order].tolist()
