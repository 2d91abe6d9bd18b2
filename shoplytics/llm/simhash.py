"""Near duplicates by SimHash fingerprints, found through a Golay code.

Fingerprints that differ in at most two of 64 bits are linked.  A fingerprint is
cut into three segments; of two errors, at least one segment has none and any
other segment has at most two.  The perfect (23,12) Golay code gives every
segment one nearest codeword.  Two segments within two bits of each other have
a value within one bit of both, so the codewords nearest to all values within
one bit of a segment, six at most, always share one.  The keys of a fingerprint
are one segment as it is together with such a codeword of the next segment.
Candidates that share a key are compared bit by bit.

Equal fingerprints are one candidate.  Where very many fingerprints share a
key, comparing all pairs would cost the square of their number; they are joined
through their one-bit neighbours instead, which finds the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import keep_rows, text_hash, text_of
from shoplytics.operators.graph import linked_components
from shoplytics.sinks.tables import stored

# Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASHES_AT_ONCE = 65_536


def fingerprint(text: str, words_per_shingle: int) -> int:
    """SimHash of the text's word shingles, letters A-Z in lower case: a bit is set if over half the hashes have it."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(sizes + 1) - 1
    starts = (stops - sizes).tolist()
    stops = stops.tolist()[min(words_per_shingle, len(words)) - 1 :]
    digest, counts, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(stops)
    for at in range(0, n, _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:], stops[at : at + _HASHES_AT_ONCE])], "<u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, text_hash, bits`` of every row; texts without words, null ones included, have bits 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]], "<u8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits.view("<i8"))], names=["doc_id", "text_hash", "bits"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs).alias("text_hash"), text_of(docs).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, text_hash long, bits long")


def _syndrome(values: np.ndarray) -> np.ndarray:
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error of at most three bits that belongs to each of the 2,048 syndromes."""
    one = [0] + [1 << i for i in range(23)]
    patterns = np.unique([a | b | c for a in one for b in one for c in one])
    table = np.zeros(2048, np.int64)
    table[_syndrome(patterns)] = patterns
    return table


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the Golay codeword within three bits of each 23-bit value."""
    return (values ^ _errors()[_syndrome(values)]) >> 11


def golay_keys(bits: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, one row each; keys in a row may repeat."""
    segments = [(bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
    keys = []
    for i, exact in enumerate(segments):
        after = (i + 1) % 3
        flips = [0] + [1 << b for b in range(_SEGMENTS[after][1])]
        keys += [i << 40 | exact << 12 | nearest_codeword(segments[after] ^ flip) for flip in flips]
    return np.stack(keys, 1)


def _keyed(distinct: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy(zero_copy_only=False)
            found = np.sort(golay_keys(bits.view("<u8")), 1)
            first = np.ones(found.shape, bool)
            first[:, 1:] = found[:, 1:] != found[:, :-1]
            row, _ = np.nonzero(first)
            yield pa.RecordBatch.from_arrays([pa.array(found[first]), pa.array(bits[row])], names=["key", "bits"])

    return distinct.select("bits").mapInArrow(keys, "key long, bits long")


def near_links(distinct: DataFrame, most_pairs: int = 50) -> DataFrame:
    """Links ``(a, b)`` that join all ``bits`` at most two apart, directly or through others as near.

    Keys with up to ``most_pairs`` fingerprints are compared pair by pair.  The
    fingerprints of larger ones all go, with the 64 values one bit away, to a
    second grouping: two fingerprints meet at such a value exactly if they are
    at most two bits apart, so each is linked to the smallest that it meets.
    """
    keyed = stored(_keyed(distinct), "fingerprint-keys")
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    few = keyed.join(counts.filter(F.col("n") <= most_pairs).select("key"), "key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    pairs = few.withColumnRenamed("bits", "a").join(few.withColumnRenamed("bits", "b"), "key").filter("a < b").filter(near)
    many = keyed.join(counts.filter(F.col("n") > most_pairs).select("key"), "key").select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)])
    around = many.select("bits", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("bits")))).alias("value"))
    lowest = around.groupBy("value").agg(F.min("bits").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = around.join(lowest, "value").filter("a <> bits").select("a", F.col("bits").alias("b"))
    return pairs.select("a", "b").unionByName(met).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most two bits apart.  Rows without an id take part but never name a group;
    a group of only such rows has a null ``component_id``.  Texts without words
    have fingerprint zero and are linked like any other.  Other columns are not
    read; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = linked_components(near_links(distinct))
    named = distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = stored(named.join(smallest, "component").select("bits", "component_id"), "fingerprint-groups")
    return marked.join(names, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id; groups without any id keep all rows."""
    found = near_duplicates(docs, words_per_shingle)
    return keep_rows(docs, found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))
