"""Token ids in binary files that give any token without decoding a block.

The ids are stored as directly addressable codes.  Level 0 holds the lowest
eight bits of every id; an id with more bits continues on level 1, and so on.
A bitmap per level marks the ids that continue, and a directory holds the
number of marks before every 512th bit, so the place of an id on the next level
is one directory entry plus a count of at most 511 bits.

A file is one shard: consecutive documents in ascending ``doc_id`` order.
Files go through Spark's text writer, one record each, so they reach every file
system that Spark writes to; the line end that the writer adds is not read.

Layout, little-endian: ``HEADER``; per document its id, whether it has one, and
its number of ids (``DOCUMENT``); then per level the number of ids (uint64),
the low bytes, the bitmap and the directory (uint32 each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import text_of
from shoplytics.llm.tokens import encoder
from shoplytics.sinks.tables import new_run_dir, stored

MAGIC = 0x31434144
# Part and shard number of the file in document order, documents, ids and levels in it.
HEADER = np.dtype([("magic", "<u4"), ("part", "<u4"), ("shard", "<u4"), ("levels", "<u4"), ("documents", "<u8"), ("ids", "<u8")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("length", "<u8")])
_RANK_BITS = 512


def encode_shard(part: int, shard: int, documents: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes from its ``DOCUMENT`` rows and all their ids."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype="<u4") if len(more) else np.zeros(0, "<u4")
        directory = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4") if len(marks) else marks
        levels.append(np.uint64(len(rest)).tobytes() + (rest & 0xFF).astype("u1").tobytes() + bitmap.tobytes() + directory.tobytes())
        rest = rest[more] >> 8
    header = np.array([(MAGIC, part, shard, len(levels), len(documents), len(ids))], HEADER)
    return b"".join([header.tobytes(), documents.astype(DOCUMENT).tobytes(), *levels])


class TokenFile:
    """Reads one shard; ``data`` may be bytes or a memory map."""

    def __init__(self, data: bytes | memoryview):
        header = np.frombuffer(data, HEADER, 1)[0]
        if header["magic"] != MAGIC:
            raise ValueError("not a token file")
        self.part, self.shard, self.ids = int(header["part"]), int(header["shard"]), int(header["ids"])
        self.documents = np.frombuffer(data, DOCUMENT, int(header["documents"]), HEADER.itemsize)
        at = HEADER.itemsize + self.documents.nbytes
        self._levels = []
        for _ in range(int(header["levels"])):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            low = np.frombuffer(data, "u1", n, at + 8)
            bitmap = np.frombuffer(data, "u1", -(-n // 8), at + 8 + n)
            directory = np.frombuffer(data, "<u4", -(-n // _RANK_BITS), at + 8 + n + len(bitmap))
            at += 8 + n + len(bitmap) + directory.nbytes
            self._levels.append((low, bitmap, directory))

    def token(self, at: int) -> int:
        """The id at one position, from a byte and a short count per level."""
        value = 0
        for level, (low, bitmap, directory) in enumerate(self._levels):
            value |= int(low[at]) << (8 * level)
            if not bitmap[at >> 3] >> (at & 7) & 1:
                break
            block = at // _RANK_BITS
            bits = int.from_bytes(bitmap[block * _RANK_BITS // 8 : (at >> 3) + 1].tobytes(), "little")
            at = int(directory[block]) + (bits & ((1 << (at - block * _RANK_BITS)) - 1)).bit_count()
        return value

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, "<u4")
        for low, bitmap, _ in reversed(self._levels):
            more = np.unpackbits(bitmap, count=len(low), bitorder="little").astype(bool)
            here = low.astype("<u4")
            here[more] |= values << 8
            values = here
        return values


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_ids: int = 16_000_000, parts: int | None = None
) -> None:
    """Tokenise ``docs`` and write them as shards of about ``shard_ids`` ids, in ascending ``doc_id`` order.

    A task holds one shard in memory, at about 16 bytes an id while it is written.

    A document's ids end with ``end_id``; null and empty texts have that one
    id.  A null ``doc_id`` comes first.  A document is never split, so a very
    long one makes its file longer.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        held, ids, total, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            data = encode_shard(part, shard, np.array(held, DOCUMENT), np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])

        for batch in batches:
            for at in range(batch.num_rows):
                doc_id, found = batch[0][at].as_py(), encode(batch[1][at].as_py()) + end
                held.append((doc_id or 0, doc_id is not None, len(found) // 4))
                ids.append(found)
                total += len(found) // 4
                if total >= shard_ids:
                    yield close()
                    held, ids, total, shard = [], [], 0, shard + 1
        if held:
            yield close()

    spark = docs.sparkSession
    parts = parts or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(shards, "data binary")
        .select(F.col("data").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, across files.  The files are
    decoded once; what is kept of each document is a row of numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                file = TokenFile(data.as_buffer())
                ids, lengths = file.tokens(), file.documents["length"].astype(np.int64)
                stops = np.cumsum(lengths)
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(stops.tolist(), lengths.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, file.part), pa.int64()),
                        pa.array(np.full(n, file.shard), pa.int64()),
                        pa.array(file.documents["doc_id"], pa.int64(), mask=file.documents["has_id"] == 0),
                        pa.array(stops - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    schema = "part long, shard long, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = stored(files.mapInArrow(documents, schema), "token-file-documents")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, each of which holds many documents.
    totals = found.groupBy("part", "shard").agg(F.sum("n_tokens").alias("_ids"))
    starts = totals.select("part", "shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(docs: DataFrame, tokenizer: str, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, in a fresh shared folder unless ``path`` is given, and read their documents back."""
    path = path or new_run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path)
