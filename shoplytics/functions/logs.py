"""Parsing of app logs (start-ups and events) carried as JSON text.

A topic record is a valid log when its value is a JSON object whose ``mid``
is a non-empty string and whose ``ts`` is an integer (epoch milliseconds).
Keys are case-sensitive; other fields are read as text, numbers as their
decimal text.  ``from_json`` binds the known fields in one pass (a repeated
key keeps its last value); the value is read as the only item of a JSON array,
so that text after the object does not go unnoticed.  ``mid`` and ``ts`` are bound as VARIANT so their
JSON types can be checked exactly without materialising the whole object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.timecols import utc_date_from_millis, utc_hour_from_millis

# Text fields copied from a start-up log, in table order.
STARTUP_FIELDS = ("uid", "appid", "area", "os", "ch", "vs", "type")
# Text fields copied from an event log.
EVENT_FIELDS = ("uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid", "itemid")

# Variant type names that are JSON integers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

BAD_JSON = "bad_json"
NO_MID = "no_mid"
NO_TS = "no_ts"


def log_schema(fields: tuple[str, ...]) -> str:
    text = ", ".join(f"`{f}`: string" for f in fields)
    return f"array<struct<mid: variant, ts: variant, {text}>>"


def parse_log(value: Column, fields: tuple[str, ...]) -> Column:
    """Array with one struct: ``is_object``, ``mid``/``ts`` (VARIANT) and the text ``fields``."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), value, F.lit("]")), log_schema(fields), strict)

    def only(found: Column) -> Column:
        log = F.get(found, F.lit(0))
        single = F.coalesce((F.size(found) == 1) & log.isNotNull(), F.lit(False))
        return F.struct(single.alias("is_object"), *[log[f].alias(f) for f in ("mid", "ts", *fields)])

    # The function's argument is computed once for all the fields taken from it.
    return F.transform(F.array(items), only)


def log_reject_reason(value: Column, mid: Column, ts: Column, is_object: Column) -> Column:
    """First failing check of a parsed log: bad_json, no_mid, no_ts; null when valid."""
    opens = F.ltrim(value, F.lit(" \t\n\r")).startswith("{")
    is_object = is_object & F.coalesce(opens, F.lit(False))
    mid_ok = (F.schema_of_variant(mid) == "STRING") & (F.length(F.try_variant_get(mid, "$", "string")) > 0)
    ts_ok = F.schema_of_variant(ts).isin(*_INTEGER_TYPES)
    return (
        F.when(~is_object, F.lit(BAD_JSON))
        .when(~F.coalesce(mid_ok, F.lit(False)), F.lit(NO_MID))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit(NO_TS))
    )


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects inside a log repeat a key (the last value stays); by default Spark
    takes no such text as a VARIANT, so the whole log would be lost."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_log(records: DataFrame, fields: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null when valid), ``mid``, ``ts``, the text ``fields``,
    ``log_date`` and ``log_hour`` (UTC of ``ts``) to topic records.

    Invalid records keep null fields; callers split on ``reason``.
    """
    accept_repeated_keys(records.sparkSession)
    # The parsed struct is expanded by a generator so that the JSON is parsed
    # once per row: filters on the result cannot be pushed below a generator,
    # which would otherwise copy the parse into every predicate.
    parsed = records.select("*", F.inline(parse_log(F.col(value_col), fields)))
    out = parsed.select(
        *records.columns,
        log_reject_reason(F.col(value_col), F.col("mid"), F.col("ts"), F.col("is_object")).alias("reason"),
        F.try_variant_get(F.col("mid"), "$", "string").alias("mid"),
        F.try_variant_get(F.col("ts"), "$", "bigint").alias("ts"),
        *fields,
    )
    return out.withColumn("log_date", utc_date_from_millis(F.col("ts"))).withColumn(
        "log_hour", utc_hour_from_millis(F.col("ts"))
    )


def value_fingerprint(value: Column) -> Column:
    """Compact identity of a log text: 64-bit and 32-bit hashes plus the length.

    Used together with ``mid`` and ``ts`` as the dedup key for "equal values
    count once", so shuffles carry a few numbers instead of the whole text.
    """
    return F.struct(F.xxhash64(value).alias("h64"), F.hash(value).alias("h32"), F.length(value).alias("len"))
