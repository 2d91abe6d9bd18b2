"""The documents that match the words of an item best, in whole-number scores.

Documents are split into terms once, and what the items' terms do in them is
stored.  Counts over all documents then give every term its weight.  Each task
lays its documents in grids of terms and documents (:mod:`impact_treap`) and
searches them for every item, keeping the best found so far; at most ``k``
documents of each item leave a task.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.impact_treap import BestDocuments, ImpactTreap
from shoplytics.sinks.tables import stored

# Terms are runs of digits, Latin letters and everything outside ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_NO_ID = -(2**63)
RESULT = "item_number long, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order; a null text has none."""
    return text.translate(_TERM_BYTES).split() if text else []


def _item_terms(items: DataFrame, at_once: int) -> Iterator[dict]:
    """Terms by item id, for at most about ``at_once`` of them at a time.

    Rows of one id make one item with the terms of all of them.
    """
    rows = items.select("item_id", items["text"].cast("binary").alias("text")).orderBy("item_id")
    block, size, last = defaultdict(set), 0, None
    for row in rows.toLocalIterator():
        if size >= at_once and row.item_id != last:
            yield block
            block, size = defaultdict(set), 0
        found, last = terms(row.text), row.item_id
        block[last].update(found)
        size += len(block[last])
    yield block


def _occurrences(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its length in terms, and which of the numbered terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                lengths.append(len(words))
                found.append(held)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(lengths, pa.int64()),
                    pa.array([list(h) for h in found], pa.list_(pa.int32())),
                    pa.array([list(h.values()) for h in found], pa.list_(pa.int32())),
                ],
                names=["doc_id", "length", "terms", "times"],
            )

    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)).alias("doc_id")
    schema = "doc_id long, length long, terms array<int>, times array<int>"
    return docs.select(doc_id, docs["text"].cast("binary").alias("text")).mapInArrow(count, schema)


def _impacts(times: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term that occurs ``times`` in a document adds to its score, before the term's weight."""
    size = 10 + 90 * lengths * n_docs // n_terms
    return 1_000_000_000 * times // (1000 * times + 8 * size)


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.Table]:
    """Documents of several batches, about ``cells`` term occurrences at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= cells:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, items: dict, k: int, cells: int) -> DataFrame:
    numbers = {term: n for n, term in enumerate(sorted(set().union(*items.values())))}
    found = stored(_occurrences(docs, numbers), "term-occurrences")
    totals = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_docs, n_terms = totals
    holders = dict(map(tuple, found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weight = np.zeros(len(numbers), np.int64)
    for term, df in holders.items():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    # Terms without weight change no score.
    rows_of_items = [np.array(sorted(n for t in held if weight[n := numbers[t]] > 0), np.int64) for held in items.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(k) for _ in rows_of_items]
        for block in _blocks(batches, cells):
            block = block.sort_by("doc_id").combine_chunks()
            doc_ids, lengths = block["doc_id"].to_numpy(), block["length"].to_numpy()
            held = block["terms"].combine_chunks()
            cols = np.repeat(np.arange(len(doc_ids)), held.value_lengths().to_numpy(zero_copy_only=False))
            times = block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            impacts = _impacts(times, lengths[cols], n_docs, max(n_terms, 1))
            grid = ImpactTreap(held.flatten().to_numpy(), cols, impacts)
            for rows, documents in zip(rows_of_items, best):
                if len(rows):
                    grid.search(rows, weight[rows], documents, doc_ids)
        for number, documents in enumerate(best):
            if len(documents.ids):
                columns = [np.full(len(documents.ids), number), documents.ids, documents.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_number", "doc_id", "score"])

    ids = docs.sparkSession.createDataFrame(list(enumerate(items)), "item_number long, item_id long")
    order = Window.partitionBy("item_number").orderBy(F.desc("score"), "doc_id")
    top = found.mapInArrow(search, RESULT).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(ids, "item_number").select(
        "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, terms_at_once: int = 1_000_000, cells: int = 2_000_000) -> DataFrame:
    """The ``k`` documents of highest score for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.  A rare term, often in a short document, scores high.  Equal scores rank by ``doc_id``,
    null first; documents of score 0 and items without terms have no row.  Repeated rows of ``docs``
    are documents of their own; rows of one ``item_id`` are one item.

    The terms of the items go to every task, at most about ``terms_at_once`` at a time; more items
    take another pass over the documents.  ``cells`` bounds the size of a grid in memory.
    """
    results = [_search_block(docs, block, k, cells) for block in _item_terms(items, terms_at_once)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
