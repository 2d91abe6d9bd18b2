"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then packed whole.
The packing uses minimum bin slack: each sequence takes the longest piece left
and the combination of remaining lengths that fills it best, found by a
subset-sum over the lengths as bits of one integer.  Only the number of pieces
of each length matters for that, so the search works on a histogram with one
entry per length, however large the corpus is, and a combination is used for
as many sequences at once as its lengths allow.  Spark then numbers the pieces
of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import text_of
from shoplytics.llm.tokens import encoder
from shoplytics.sinks.tables import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, remembered: int = 1_300_000) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids end with ``end_id``, so an empty or null text has one id.
    Documents of more than ``capacity`` ids are cut into pieces of that length,
    of which the first may be shorter.  ``remembered`` bounds the words that a
    worker keeps in memory, at about 150 bytes each.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, remembered).encode
        for batch in batches:
            rows = []
            for at in range(batch.num_rows):
                doc_id, text = batch[0][at].as_py(), batch[1][at].as_py()
                ids = encode(text) + end
                n = len(ids) // 4
                stops = [n % capacity or min(n, capacity)]
                stops += range(stops[0] + capacity, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """The lengths, with how often each is used, whose sum comes closest to ``capacity`` without passing it.

    Bit ``s`` of ``reach`` tells whether lengths seen so far can sum to ``s``.
    Among equal sums longer pieces are preferred, which leaves the short ones
    for later gaps.
    """
    full = (1 << (capacity + 1)) - 1
    reach, before = 1, []
    for length in sorted(x for x, n in counts.items() if n and x <= capacity):
        before.append((length, reach))
        left, step = min(counts[length], capacity // length), 1
        while left:
            step = min(step, left)
            reach |= (reach << (length * step)) & full
            left -= step
            step *= 2
    total, used = reach.bit_length() - 1, []
    for length, without in reversed(before):
        most = min(counts[length], total // length)
        times = next(t for t in range(most, -1, -1) if without >> (total - t * length) & 1)
        if times:
            used.append((length, times))
            total -= times * length
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: ``(length, first, last, per_sequence, sequence_id, offset)``.

    Pieces number ``first`` to ``last`` of a length go, ``per_sequence`` at a
    time, to consecutive sequences from ``sequence_id``, starting at ``offset``.
    Every entry of the plan uses up a length or more, so it has at most as many
    combinations as there are lengths.
    """
    left = {x: n for x, n in counts.items() if n}
    taken = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        chosen = dict(fullest(rest, capacity - longest))
        chosen[longest] = chosen.get(longest, 0) + 1
        copies = min(left[x] // n for x, n in chosen.items())
        offset = 0
        for length, times in sorted(chosen.items(), reverse=True):
            first = taken[length]
            taken[length] += copies * times
            places.append((length, first, taken[length] - 1, times, sequence, offset))
            offset += length * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += copies
    return places


def pack(cut: DataFrame, capacity: int = 1024, rows_per_group: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces of one length are numbered in groups of about ``rows_per_group``, so
    a length that very many documents share is spread over many tasks.  Repeated
    rows get a place each; no pieces give no rows.
    """
    spark = cut.sparkSession
    cut = stored(cut, "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    groups = max(1, sum(counts.values()) // rows_per_group + 1)
    key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    cut = cut.withColumn("_group", key)
    sizes = cut.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
    numbered = numbered.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few entries for each possible length, whatever the size of the corpus.
    places = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "_length long, _first long, _last long, _times long, _sequence long, _offset long",
    )
    since = F.col("_rank") - F.col("_first")
    return numbered.join(
        F.broadcast(places), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last"))
    ).select(
        *[c for c in cut.columns if c != "_group"],
        (F.col("_sequence") + F.floor(since / F.col("_times"))).alias("sequence_id"),
        (F.col("_offset") + since % F.col("_times") * F.col("length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, remembered: int = 1_300_000) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return pack(pieces(docs, tokenizer, capacity, remembered=remembered), capacity)
