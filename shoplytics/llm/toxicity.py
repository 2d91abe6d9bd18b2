"""Toxicity scores of whole documents from overlapping windows.

The classifier is fitted on a bounded number of labelled documents and then
reads every document in full: windows overlap by half, and a document is as
toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.attentive_gru import AttentiveGRU
from shoplytics.llm.tables import keep_rows, text_hash, text_of

WIDTH = 32
_DOCUMENTS_AT_ONCE = 500
_WINDOWS_AT_ONCE = 8192


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used for learning; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def words_of(text: str) -> list[str]:
    return [w.strip(".,;:!?\"'()") or w for w in text.lower().split()]


def _windows(words: list, width: int = WIDTH) -> list[list]:
    return [words[at : at + width] for at in range(0, max(1, len(words) - width // 2), width // 2)]


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, vocabulary: int = 5000, seed: int = 0) -> AttentiveGRU | float:
    """Fit on up to ``per_class`` labelled documents of each class, taken in an order without meaning.

    Words get a starting weight from how much oftener toxic documents hold
    them, counted by Spark over the sample.  Only the eight most telling
    windows of a document come to the driver.  If the labels lack one of the
    classes, returns the share of toxic ones instead of a model.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = None
    for toxic in (0, 1):
        part = usable.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.select(F.col("doc_id").alias("_labelled"), F.col("toxic").alias("_toxic"))
        sample = part if sample is None else sample.unionByName(part)
    texts = docs.select(docs["doc_id"].alias("doc_id"), text_of(docs).alias("text")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("_labelled")  # at most twice per_class rows
    ).select("doc_id", "text", "_toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["_toxic"].to_pylist()):
                for w in set(words_of(text)):
                    found.setdefault(w, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), *(pa.array([n[c] for n in found.values()], pa.int64()) for c in (0, 1))],
                names=["word", "clean", "toxic"],
            )

    sizes = {r["_toxic"]: r["count"] for r in sample.groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return float(max(sizes, default=0))
    counts = texts.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1.0)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1.0))
    telling = counts.filter("clean + toxic >= 3").withColumn("odds", odds)
    strength = F.abs("odds") * F.sqrt(F.col("clean") + F.col("toxic"))
    evidence = {r["word"]: max(-3.0, min(3.0, r["odds"])) for r in telling.orderBy(strength.desc(), "word").limit(vocabulary).collect()}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for text in batch["text"].to_pylist():
                windows = _windows(words_of(text))
                windows.sort(key=lambda ws: -sum(evidence.get(w, 0) for w in ws))
                bags.append([" ".join(ws) for ws in windows[:8]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["_toxic"], pa.array(bags, pa.list_(pa.string()))], names=["doc_id", "toxic", "bag"])

    rows = sorted(texts.mapInArrow(choose, "doc_id long, toxic int, bag array<string>").collect())
    rows = [(r["toxic"], [w.split(" ") for w in r["bag"] if w]) for r in rows if any(r["bag"])]
    if len({toxic for toxic, _ in rows}) < 2:
        return float(max(sizes, key=sizes.get))
    model = AttentiveGRU(evidence, WIDTH, seed=seed)
    model.fit([bag for _, bag in rows], np.array([toxic for toxic, _ in rows], np.float32), seed=seed)
    return model


def score_texts(model: AttentiveGRU, texts: list[str]) -> np.ndarray:
    """Score of each text's worst window; texts without words score 0."""
    split = [words_of(t) for t in texts]
    number: dict[str, int] = {}
    ids = [np.fromiter((number.setdefault(w, len(number)) for w in ws), np.int64, len(ws)) for ws in split]
    vectors = model.inputs(list(number))
    rows, owner = [], []
    for at, words in enumerate(ids):
        if len(words):
            n = max(1, -(-(len(words) - WIDTH // 2) // (WIDTH // 2)))
            padded = np.full((n + 1) * WIDTH // 2, -1)
            padded[: len(words)] = words
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[:: WIDTH // 2])
            owner.append(np.full(n, at))
    scores = np.full(len(texts), -np.inf, np.float32)
    if rows:
        windows, owner = np.concatenate(rows), np.concatenate(owner)
        for at in range(0, len(windows), _WINDOWS_AT_ONCE):
            np.maximum.at(scores, owner[at : at + _WINDOWS_AT_ONCE], model.logits(vectors, windows[at : at + _WINDOWS_AT_ONCE]))
    return 1 / (1 + np.exp(-np.clip(scores.astype(np.float64), -700, 700)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """``doc_id, held_out, score, predicted, text_hash`` of every row of ``docs``; 1 is toxic from 0.5 on.

    Only texts are read for a score.  Null and empty texts score about 0.  With
    labels of one class only, or none, every text gets their share of toxic
    ones.  Repeated rows score alike; an empty table gives no rows.
    """
    model = train(docs, labels, per_class)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, _DOCUMENTS_AT_ONCE)
                texts = batch["text"].to_pylist()
                scores = np.full(len(texts), model) if isinstance(model, float) else score_texts(model, texts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(scores, pa.float64())], names=["doc_id", "text_hash", "score"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs).alias("text_hash"), text_of(docs).alias("text"))
    return rows.mapInArrow(judge, "doc_id long, text_hash long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_hash"
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` not predicted toxic, with their columns."""
    return keep_rows(docs, toxicity_scores(docs, labels).filter("predicted = 0"))
