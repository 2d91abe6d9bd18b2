"""Finding benchmark questions in documents, also with other numbers and names.

Numbers, names and units become typed placeholders, so a question and a variant
of it have the same template.  Names are told by their capital letter; for copies
in other letter case each text also has a version in which they stay words.  Windows of template words are joined by hash.
Where most of a question's windows are found, its placeholders must be filled
consistently: the same value in the question always has the same value in the
document.  All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import drop_rows, text_hash, text_of
from shoplytics.sinks.tables import stored

# Units of measure and money that follow a number.
UNITS = (
    "%", "°c", "°f", "mm", "cm", "m", "km", "in", "inch", "inches", "ft", "feet", "yd", "yards", "mi", "mile", "miles",
    "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "cl", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
    "ms", "s", "sec", "second", "seconds", "min", "minute", "minutes", "h", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "meter", "meters", "metre", "metres", "gram", "grams", "eur", "usd", "gbp", "€", "$", "£",
    "euro", "euros", "dollar", "dollars", "cent", "cents", "pound", "pounds", "kw", "kwh", "w", "v", "hz", "kb", "mb", "gb", "tb",
)
# Placeholders are digits, which no other template word is, since every number becomes one.
_NUMBER, _NAME, _UNIT = "0", "1", "2"


def _marked(text: Column) -> Column:
    """Lower-case words parted by single spaces; a placeholder is followed by ``=`` and its value."""
    units = "|".join(sorted((u.replace("$", r"\$") for u in UNITS), key=len, reverse=True))
    text = F.translate(text, "=", " ")
    text = F.regexp_replace(text, r"\p{N}+(?:[.,:/]\p{N}+)*", f"{_NUMBER}=$0")
    text = F.regexp_replace(text, r"(?<=[\p{L},;] )\p{Lu}\p{Ll}+", f"{_NAME}=$0")
    text = F.lower(F.regexp_replace(text, rf"(?i)(?<=\p{{N}}) ?({units})(?![\p{{L}}\p{{N}}])", f" {_UNIT}=_$1"))
    # A point or slash between two digits belongs to the number.
    gap = r"(?:\s|(?<!\p{N})[^\p{L}\p{N}=_%°€$£]|[^\p{L}\p{N}=_%°€$£](?!\p{N}))+"
    return F.trim(F.regexp_replace(text, gap, " "))


def _with_versions(rows: DataFrame) -> DataFrame:
    """A row for each version of a text, as ``marked``: with names as placeholders and, if it has any, as lower-case words."""
    rows = rows.withColumn("named", _marked(F.col("text")))
    plain = F.regexp_replace("named", f"(?<![^ ]){_NAME}=", "")
    keys = [c for c in rows.columns if c not in ("text", "named")]
    return rows.select(*keys, F.explode(F.array_distinct(F.array("named", plain))).alias("marked"))


def _template(marked: Column) -> Column:
    return F.split(F.regexp_replace(marked, r"(?<![^ ])([012])=[^ ]*", "$1"), " ")


def _with_windows(rows: DataFrame, size: int) -> DataFrame:
    """Add to ``marked`` texts their ``words``, with placeholder values, and ``hashes`` of all runs of ``size`` template words.

    The words are columns of their own before any function goes through them,
    so that a text is split once and not for each of its windows.  For the same
    reason the windows are listed with ``explode_outer``: before the plain form
    the optimizer tests for empty lists, and computes them once more for that.
    """
    rows = rows.withColumn("template", _template(F.col("marked"))).withColumn("words", F.split("marked", " "))
    at = F.sequence(F.lit(0), F.size("template") - size)
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get("template", i + k) for k in range(size)]))
    empty = F.array().cast("array<bigint>")
    return rows.withColumn("hashes", F.when(F.size("template") >= size, hashes).otherwise(empty))


def _slots(rows: DataFrame, size: int) -> DataFrame:
    """One row for each window with placeholders: its place ``at``, ``hash``, and ``slots`` with their values in order."""
    keys = [c for c in rows.columns if c != "marked"]
    filled = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), F.filter(F.slice("words", i + 1, size), lambda w: w.rlike("^[012]=")).alias("slots")))
    found = _with_windows(rows, size).withColumn("windows", filled).select(*keys, F.posexplode_outer("windows").alias("at", "w"))
    return found.filter(F.size("w.slots") > 0).select(*keys, "at", "w.hash", "w.slots")


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, similarity, consistency, text_hash``.

    ``similarity`` is the share of the item's windows of ``size`` template words
    that the document holds.  ``consistency`` compares the item's placeholder
    values with the pairs they form with the document's, in the alignments of
    the two that fit best; it is 1 without placeholders.  Both must reach the limit, with names
    as placeholders or as words.  Null and
    empty texts hold nothing; items of fewer than ``size`` words are too short
    to tell.  Repeated documents or items give a row for each distinct pair.
    """
    items = benchmark.select(benchmark["item_id"].alias("item_id"), text_of(benchmark).alias("text")).distinct()
    # Each version is an item of its own until the end.
    items = _with_versions(items).withColumn("item", F.xxhash64("item_id", "marked"))
    wanted = _with_windows(items, size).select("item_id", "item", F.explode_outer("hashes").alias("hash")).filter("hash IS NOT NULL").distinct()
    # As a stored table its size is known, so that it is broadcast only if it is small.
    wanted = stored(wanted, "benchmark-windows")
    totals = wanted.groupBy("item_id", "item").agg(F.count(F.lit(1)).alias("windows"))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs).alias("text_hash"), text_of(docs).alias("text"))
    held = _with_windows(_with_versions(rows), size).select("doc_id", "text_hash", F.explode_outer("hashes").alias("hash"))
    found = (
        held.join(wanted, "hash").groupBy("doc_id", "text_hash", "item_id", "item").agg(F.count_distinct("hash").alias("n"))
        .join(totals.select("item", "windows"), "item")
        .withColumn("similarity", F.col("n") / F.col("windows"))
        .filter(F.col("similarity") >= similarity)
        .select("doc_id", "text_hash", "item_id", "item", "similarity")
    )
    found = stored(found, "benchmark-candidates")
    best = F.max(F.struct("similarity", "consistency")).alias("best")
    caught = _consistent(rows, items, found, size, similarity).filter(F.col("consistency") >= similarity)
    return caught.groupBy("doc_id", "text_hash", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", "best.consistency", "text_hash")


def _consistent(rows: DataFrame, items: DataFrame, found: DataFrame, size: int, similarity: float) -> DataFrame:
    """Add to the candidates how consistently the document fills the item's placeholders.

    A run of numbers also matches itself a few places on, with other values, so
    each alignment is judged on its own.  One that has ``similarity`` of the
    item's windows counts alone.  Where words were put in, the copy lies in
    several alignments: then each window counts with the one that fits best.
    """
    wanted = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "item")
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["_id"]) & (rows["text_hash"] == wanted["_hash"]))
    in_text = _slots(_with_versions(texts.select("doc_id", "text_hash", "item", "text")), size).withColumnRenamed("slots", "theirs")
    in_item = _slots(items.join(found.select("item").distinct(), "item", "left_semi").select("item", "marked"), size)
    in_item = in_item.select("item", "hash", F.col("at").alias("item_at"), F.col("slots").alias("ours"))
    keys = ["doc_id", "text_hash", "item"]
    windows = in_text.join(in_item, ["item", "hash"]).select(
        *keys, (F.col("at") - F.col("item_at")).alias("shift"), F.struct("item_at", F.arrays_zip("ours", "theirs").alias("pairs")).alias("window")
    )
    # A set holds at most the item's own windows, however often the document is repeated.
    fills = windows.groupBy(*keys, "shift").agg(F.collect_set("window").alias("windows"))
    fills = fills.withColumn("pairs", F.array_distinct(F.flatten("windows.pairs"))).select(
        *keys, F.col("windows.item_at").alias("places"), F.size("windows").alias("n"),
        (F.size(F.array_distinct("pairs.ours")) / F.size("pairs")).alias("share"),
    )
    slotted = in_item.groupBy("item").agg(F.count(F.lit(1)).alias("slotted"))
    fills = fills.join(slotted, "item").withColumn("whole", F.when(F.col("n") >= similarity * F.col("slotted"), F.col("share")))
    best = fills.select(*keys, "whole", "n", "share", F.explode("places").alias("place")).groupBy(*keys, "place").agg(
        F.max("whole").alias("whole"), F.max(F.struct((F.col("n") * F.col("share")).alias("fit"), "share")).alias("best")
    )
    shares = best.groupBy(*keys).agg(F.greatest(F.max("whole"), F.avg("best.share")).alias("share"))
    shares = shares.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("item").alias("_item"), "share")
    same = found["doc_id"].eqNullSafe(shares["_id"]) & (found["text_hash"] == shares["_hash"]) & (found["item"] == shares["_item"])
    return found.join(shares, same, "left").withColumn("consistency", F.coalesce("share", F.lit(1.0)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns."""
    return drop_rows(docs, stored(leaks(docs, benchmark).select("doc_id", "text_hash").distinct(), "benchmark-leaks"))
