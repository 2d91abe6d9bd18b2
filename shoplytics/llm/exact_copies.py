"""Exact deduplication that stays even when one text makes up much of the corpus.

Texts are equal when they match after deleting white space.  Equal texts are
combined in three steps, each of which groups by the whole normalised text and
not just its digest: every task combines its own rows, the rows of a text that
come from one salt are merged, and the salts' winners are merged per text.  The
decision goes back to the rows by text and salt, so no task ever gathers the rows
of a frequent text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import SPACES, keep_rows, text_hash, text_of
from shoplytics.sinks.tables import stored

# One number that orders rows by length first and smaller id second; ids have at most 19 digits.
_LENGTH_UNIT = "100000000000000000000"


def _rank(length: Column, doc_id: Column) -> Column:
    """Higher for longer texts, then for smaller ids; a null id comes last among equal lengths."""
    unit = F.lit(_LENGTH_UNIT).cast("decimal(21,0)")
    wide = length.cast("decimal(10,0)") * unit
    return (wide - F.coalesce(doc_id, F.lit(2**63 - 1)).cast("decimal(20,0)")).cast("decimal(38,0)")


def copy_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``.

    Of equal texts the row with the most characters stays, then the one with
    the smallest ``doc_id``.  Null texts are empty and equal to each other.  A
    null ``doc_id`` stays only if no equal text of its length has an id.  Rows
    repeated with their id count in ``group_size`` and share one decision.
    Other columns are not read; an empty table gives no rows.  At most 63 ``salts``.
    """
    text = text_of(docs)
    bare = F.translate(text, SPACES, "")
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.length(text).alias("length"),
        F.sha2(bare.cast("binary"), 256).alias("digest"),
        # Tells texts apart should two ever share a digest.
        F.xxhash64(bare).alias("check"),
        text_hash(docs).alias("text_hash"),
        bare.alias("bare"),
        F.pmod(F.xxhash64(docs["doc_id"].cast("long")), F.lit(salts)).cast("int").alias("salt"),
    )
    rank = _rank(F.col("length"), F.col("doc_id"))
    salted = (
        rows.groupBy("digest", "check", "salt", "bare")
        .agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    # The salts of a text are kept as bits of a number.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))
    merged = salted.groupBy("digest", "check", "bare").agg(
        F.max("best").alias("best"), F.sum("n").alias("group_size"), F.bit_or(bit).alias("salts")
    )
    # best = length * unit - id, and an id is far below half a unit.
    length = F.round(F.col("best") / F.lit(_LENGTH_UNIT).cast("decimal(21,0)"), 0).cast("decimal(10,0)")
    keep_id = (length * F.lit(_LENGTH_UNIT).cast("decimal(21,0)") - F.col("best")).cast("long")
    used = F.filter(F.sequence(F.lit(0), F.lit(salts - 1)), lambda n: F.call_function("getbit", F.col("salts"), n) == 1)
    groups = merged.select("digest", "check", F.nullif(keep_id, F.lit(2**63 - 1)).alias("keep_id"), "group_size", "salts")
    groups = stored(groups, "copy-groups").withColumn("salt", F.explode(used)).drop("salts")
    return rows.drop("bare", "length").join(groups, ["digest", "check", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "text_hash",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; a row repeated with its id stays once."""
    kept = keep_rows(docs, copy_groups(docs).filter("kept")).withColumn("_text_hash", text_hash(docs))
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
