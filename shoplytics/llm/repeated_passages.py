"""Removal of word passages that occur more than once in a corpus.

A long window can only repeat if the shorter windows in it repeat.  So windows
are first compared at a quarter of the wanted length; those that repeat are
extended to twice that length and compared again, and only what is left is
compared at full length.  At the shorter lengths one window in each stretch is
enough, picked by its hash, which equal texts pick alike.

What repeats at a length is kept as a bitmap of fixed size.  It only saves
work: a window let through by chance is sorted out at full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import text_of
from shoplytics.llm.windows import anchors, has_bits, sliding, window_hashes

_ENTRY = np.dtype([("hash", "<u8"), ("second", "<u4"), ("row", "<i8"), ("at", "<u4"), ("again", "u1")])
_MARK = np.dtype([("row", "<i8"), ("at", "<u4")])
_DOCUMENTS_AT_ONCE = 1000


def words_of(text: str) -> list[bytes]:
    """Words split at the six ASCII white space characters only."""
    return text.encode("utf-8", "surrogatepass").split()


def _hashed(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, the first word of each text, and which words start a window of ``size``."""
    from xxhash import xxh64_intdigest

    words = [words_of(t) for t in texts]
    lengths = np.array([len(w) for w in words])
    first = np.cumsum(lengths) - lengths
    values = np.fromiter((h for w in words for h in map(xxh64_intdigest, w)), np.uint64, int(lengths.sum()))
    starts = np.ones(max(0, len(values) - size + 1), bool)
    for begin, n in zip(first.tolist(), lengths.tolist()):
        starts[max(0, begin + n - size + 1, begin) : begin + n] = False
    return values, first, starts


def _surviving(values: np.ndarray, starts: np.ndarray, size: int, known: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Which windows of ``size`` still may repeat after the lengths in ``known``."""
    for length, bitmap in known:
        lowest = sliding(window_hashes(values, length), size - length + 1, np.minimum)
        starts = starts & has_bits(bitmap, lowest[: len(starts)])
    return starts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCUMENTS_AT_ONCE):
            yield batch.slice(at, _DOCUMENTS_AT_ONCE)


def _repeated(rows: DataFrame, length: int, size: int, known: list) -> tuple[np.ndarray, int]:
    """Bitmap of the windows of ``length`` that repeat, and at how many places they were seen."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, _, starts = _hashed(batch["text"].to_pylist(), size)
            inner = window_hashes(values, length)
            chosen = anchors(inner, _surviving(values, starts, size, shared.value), size - length + 1)[1]
            hashes, n = np.unique(inner[chosen], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view("<i8")), pa.array(n)], names=["hash", "n"])

    return repeated_bitmap(rows.mapInArrow(picked, "hash long, n long"))


def repeated_bitmap(seen: DataFrame, bits: int = 1 << 27) -> tuple[np.ndarray, int]:
    """Mark each ``hash`` whose ``n`` add up to more than one in a bitmap of ``bits``; also returns those sums' total."""
    counts = seen.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1")
    at = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1  # the bitmap functions number bits from 1
    parts = (
        counts.groupBy(F.bitmap_bucket_number(at).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"), F.sum("n").alias("n"))
        .collect()
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for r in parts:
        bitmap[(r["part"] - 1) * 4096 : r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bitmap, sum(r["n"] for r in parts)


def group_marks(marks: np.ndarray, groups: int) -> pa.Table:
    """Marked window starts as one row for each group of documents."""
    group = marks["row"] % groups
    order = np.argsort(group, kind="stable")
    marks, group = marks[order], group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    parts = np.split(marks, cuts) if len(marks) else []
    return pa.table({
        "group": pa.array(group[np.concatenate([[0], cuts]).astype(int)] if len(marks) else [], pa.int64()),
        "marks": pa.array([p.tobytes() for p in parts], pa.binary()),
    })


def without_repeats(docs: DataFrame, size: int = 35, documents_per_group: int = 2000) -> DataFrame:
    """Remove all words covered by a window of ``size`` words that occurs more than once.

    Every copy goes, the first one too, whether in one document or in several;
    windows are judged on the input.  Returns ``doc_id, n_words, n_removed,
    kept_text`` for every row, the kept words joined by one space.  Null and
    empty texts have no words.  A row repeated with its id loses all its
    windows; other columns are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    # Tells rows apart where ids are missing or repeated.
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    known, places = [], 0
    for length in (-(-size // 4), -(-size // 2)):
        if length < size:
            bitmap, places = _repeated(rows, length, size, known)
            known.append((length, bitmap))
    shared = spark.sparkContext.broadcast(known)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), places * size // 4 >> 20)
    groups = docs.count() // documents_per_group + 1

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in _slices(batches):
            values, first, starts = _hashed(batch["text"].to_pylist(), size)
            at = np.flatnonzero(_surviving(values, starts, size, shared.value))
            if not len(at):
                continue
            entries = np.zeros(len(at), _ENTRY)
            entries["hash"] = window_hashes(values, size)[at]
            entries["second"] = window_hashes(values, size, 1)[at] & np.uint64(0xFFFFFFFF)
            owner = np.searchsorted(first, at, "right") - 1
            entries["row"] = batch["row"].to_numpy()[owner]
            entries["at"] = at - first[owner]
            bucket = (entries["hash"] % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((entries["second"], entries["hash"], bucket))
            entries, bucket = entries[order], bucket[order]
            # Copies within these documents are settled here: one goes on for all of them.
            same = (entries["hash"][1:] == entries["hash"][:-1]) & (entries["second"][1:] == entries["second"][:-1])
            entries["again"][:-1] |= same
            more = np.concatenate([[False], same])
            settled, entries, bucket = entries[more], entries[~more], bucket[~more]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
            names, data = bucket[cuts[:-1]].tolist(), [entries[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            marks = np.zeros(len(settled), _MARK)
            marks["row"], marks["at"] = settled["row"], settled["at"]
            done = [None] * len(names)
            if len(marks):
                names, data, done = [*names, turn % buckets], [*data, None], [*done, marks.tobytes()]  # any bucket will do
                turn += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(data, pa.binary()), pa.array(done, pa.binary())], names=["bucket", "entries", "settled"]
            )

    def settle(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table["entries"].drop_null().to_pylist()), _ENTRY)
        entries = entries[np.lexsort((entries["second"], entries["hash"]))]
        same = (entries["hash"][1:] == entries["hash"][:-1]) & (entries["second"][1:] == entries["second"][:-1])
        repeated = entries["again"].astype(bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        marks = np.zeros(int(repeated.sum()), _MARK)
        marks["row"], marks["at"] = entries["row"][repeated], entries["at"][repeated]
        settled = np.frombuffer(b"".join(table["settled"].drop_null().to_pylist()), _MARK)
        return group_marks(np.concatenate([marks, settled]), groups)

    def remove(texts: pa.Table, marks: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(marks["marks"].to_pylist()), _MARK)
        found = found[np.argsort(found["row"], kind="stable")]
        ids = texts["row"].to_numpy()
        begin, end = np.searchsorted(found["row"], ids), np.searchsorted(found["row"], ids, "right")
        total, removed, kept = [], [], []
        for text, a, b in zip(texts["text"], begin, end):
            words = words_of(text.as_py())
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, found["at"][a:b], 1)
            np.add.at(covered, found["at"][a:b] + size, -1)
            gone = np.cumsum(covered)[:-1] > 0
            total.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if a < b else words))
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_words": pa.array(total, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    marks = rows.mapInArrow(candidates, "bucket long, entries binary, settled binary").groupBy("bucket").applyInArrow(
        settle, "group long, marks binary"
    )
    grouped = rows.withColumn("group", F.pmod("row", F.lit(groups)))
    return grouped.groupBy("group").cogroup(marks.groupBy("group")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )
