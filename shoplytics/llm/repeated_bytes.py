"""Removal of long byte strings that already occurred earlier in a corpus.

Every window of the wanted length has an anchor: of the short strings in it, the
one with the smallest hash.  Equal windows have equal anchors at the same place,
so only windows whose anchor occurs more than once can repeat.  Neighbouring
windows mostly share their anchor; such a run of windows travels as one string.
Runs with the same anchor meet in one task, where their bytes are compared.  A task
sends equal runs on only once, so a passage with very many copies arrives there from
each task, not from each document; what does arrive for each copy is the text at its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.repeated_passages import group_marks, repeated_bitmap
from shoplytics.llm.tables import text_of
from shoplytics.llm.windows import has_bits, sliding, window_hashes

_MARK = np.dtype([("row", "<i8"), ("at", "<u4"), ("end", "<u4")])
_BYTES_AT_ONCE = 1 << 20
_PLACE = np.uint64((1 << 28) - 1)


def _anchored(texts: list[bytes], size: int, inner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each text, the starts of all windows, each one's anchor, and the short strings' hashes."""
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    hashes = window_hashes(data, inner)
    # The leftmost of equal hashes wins, since the place is part of the value.
    placed = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    lowest = sliding(placed, size - inner + 1, np.minimum)
    valid = np.ones(len(lowest), bool)
    for begin, n in zip(first.tolist(), lengths.tolist()):
        valid[max(begin, begin + n - size + 1) : begin + n] = False
    starts = np.flatnonzero(valid)
    return first, starts, (lowest[starts] & _PLACE).astype(np.int64), hashes


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, row keys and texts as bytes, in id order, about a megabyte at a time."""
    for batch in batches:
        rows = sorted(range(batch.num_rows), key=lambda n: (batch["order"][n].as_py(), batch["row"][n].as_py()))
        ids, keys, texts, total = [], [], [], 0
        for n in rows:
            text = batch["text"][n].as_py().encode("utf-8", "surrogatepass")
            ids.append(batch["order"][n].as_py())
            keys.append(batch["row"][n].as_py())
            texts.append(text)
            total += len(text)
            if total > _BYTES_AT_ONCE:
                yield ids, keys, texts
                ids, keys, texts, total = [], [], [], 0
        if ids:
            yield ids, keys, texts


def _later_windows(runs: list[tuple], size: int) -> list[tuple[int, int, int]]:
    """Byte ranges ``(row, start, end)`` that occurred earlier; all runs have one anchor and are in corpus order.

    A run is ``(order, row, at, lead, data)``: ``lead`` bytes of ``data`` come before the anchor.
    Equal windows have it at the same place, so those with it at one place are compared at a time.
    """
    found, distinct = [], {}
    for _, row, at, lead, data in runs:
        known = distinct.setdefault((lead, data), (row, at))
        if known != (row, at):
            found.append((row, at, at + len(data)))
    if len(distinct) < 2:
        return found
    again = [[] for _ in distinct]
    for before in range(min(lead - len(data) + size for lead, data in distinct), max(lead for lead, _ in distinct) + 1):
        seen = set()
        for n, (lead, data) in enumerate(distinct):
            k = lead - before
            if 0 <= k <= len(data) - size:
                window = data[k : k + size]
                if window in seen:
                    again[n].append(k)
                seen.add(window)
    for (row, at), starts in zip(distinct.values(), again):
        # Starts come in falling order; neighbours make one range.
        last = None
        for k in starts:
            if last is not None and k == last - 1:
                found[-1] = (row, at + k, found[-1][2])
            else:
                found.append((row, at + k, at + k + size))
            last = k
    return found


class _SeenRuns:
    """Runs of windows that a task has sent on, by digest, with the earliest place of each.

    At most ``remembered`` are kept; a forgotten one is only sent again."""

    def __init__(self, remembered: int = 200_000):
        self._places: dict[bytes, tuple] = {}
        self._remembered = remembered

    def came_earlier(self, anchor: int, lead: int, data: bytes, place: tuple) -> bool:
        """Whether an equal run was sent from an earlier place of the corpus; if not, this one is kept as sent."""
        if len(self._places) >= self._remembered:
            self._places.clear()
        key = blake2b(data, digest_size=16, key=b"%d,%d" % (anchor, lead)).digest()
        if self._places.get(key, place) < place:
            return True
        self._places[key] = place
        return False


def without_earlier_bytes(docs: DataFrame, size: int = 100, documents_per_group: int = 2000) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document;
    null ids come first.  Strings are judged on the input, and the first copy
    stays.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for every row,
    ``kept`` being the remaining UTF-8 bytes.  A row repeated with its id counts
    as one document.  Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    rows = rows.withColumn("order", F.coalesce("doc_id", F.lit(-(2**63))))
    inner = max(1, size // 5)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, texts in _slices(batches):
            _, _, anchor, hashes = _anchored(texts, size, inner)
            found, n = np.unique(hashes[np.unique(anchor)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view("<i8")), pa.array(n)], names=["hash", "n"])

    anchors = rows.mapInArrow(picked, "hash long, n long")
    bitmap, places = repeated_bitmap(anchors)
    shared = spark.sparkContext.broadcast(bitmap)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), places >> 17)
    groups = docs.count() // documents_per_group + 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, turn = _SeenRuns(), TaskContext.get().partitionId()
        for ids, keys, texts in _slices(batches):
            first, starts, anchor, hashes = _anchored(texts, size, inner)
            maybe = has_bits(shared.value, hashes[anchor])
            starts, anchor = starts[maybe], anchor[maybe]
            if not len(starts):
                continue
            new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
            begin, end = starts[new], starts[np.concatenate([new[1:], [True]])] + size
            anchor = anchor[new]
            owner = np.searchsorted(first, begin, "right") - 1
            data, out, done = b"".join(texts), [], []
            for a, b, p, h, o, f in zip(begin.tolist(), end.tolist(), anchor.tolist(), hashes[anchor].view("<i8").tolist(), owner.tolist(), first[owner].tolist()):
                piece = data[a:b]
                if sent.came_earlier(h, p - a, piece, (ids[o], keys[o], a - f)):
                    done.append((keys[o], a - f, b - f))
                else:
                    out.append((h % buckets, h, ids[o], keys[o], a - f, p - a, piece))
            if done:  # these marks may go to any bucket
                out.append((turn % buckets, None, None, None, None, None, np.array(done, _MARK).tobytes()))
                turn += 1
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["bucket", "hash", "order", "row", "at", "lead", "data"])

    def settle(table: pa.Table) -> pa.Table:
        found, group, last = [], [], None
        settled = table.filter(pa.compute.is_null(table["hash"]))["data"].to_pylist()
        table = table.filter(pa.compute.is_valid(table["hash"])).sort_by([(c, "ascending") for c in ("hash", "order", "row", "at")])
        for part in table.to_batches(max_chunksize=10_000):
            for h, *run in zip(*(part[c].to_pylist() for c in ("hash", "order", "row", "at", "lead", "data"))):
                if h != last:
                    found += _later_windows(group, size)
                    group, last = [], h
                group.append(tuple(run))
        found += _later_windows(group, size)
        return group_marks(np.concatenate([np.array(found, _MARK), np.frombuffer(b"".join(settled), _MARK)]), groups)

    def remove(texts: pa.Table, marks: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(marks["marks"].to_pylist()), _MARK)
        found = found[np.argsort(found["row"], kind="stable")]
        keys = texts["row"].to_numpy()
        out = []
        for text, a, b in zip(texts["text"], np.searchsorted(found["row"], keys).tolist(), np.searchsorted(found["row"], keys, "right").tolist()):
            data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            change = np.bincount(found["at"][a:b], minlength=len(data) + 1) - np.bincount(found["end"][a:b], minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else [[]] * 4
        return pa.table([texts["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    fields, marked = "bucket long, hash long, order long, row long, at long, lead long, data binary", "group long, marks binary"
    marks = rows.mapInArrow(runs, fields).groupBy("bucket").applyInArrow(settle, marked)
    grouped = rows.select("doc_id", "row", "text", F.pmod("row", F.lit(groups)).alias("group"))
    return grouped.groupBy("group").cogroup(marks.groupBy("group")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
