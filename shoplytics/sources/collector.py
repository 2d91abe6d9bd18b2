"""The log collector's work, as a job over landed request bodies.

A post body is a URL-encoded form; its ``log`` field carries one JSON log.
Accepted logs get ``ts`` set to the arrival time (replacing any client
value, keeping every other key and nested value), are routed to the
start-up topic when ``type`` is exactly ``startup`` and to the event topic
otherwise, and are archived by UTC day of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.logs import accept_repeated_keys
from shoplytics.functions.timecols import utc_date_of_timestamp

EMPTY_BODY = "empty_body"
NO_LOG_FIELD = "no_log_field"
BAD_JSON = "bad_json"


def log_field(body):
    """Decoded value of the first form field named ``log``; null when there is none."""
    fields = F.transform(
        F.split(body, "&"),
        lambda f: F.struct(
            F.try_url_decode(F.substring_index(f, "=", 1)).alias("name"),
            F.when(F.instr(f, "=") > 0, F.substring(f, F.instr(f, "=") + 1, 1 << 30)).otherwise(F.lit("")).alias("raw"),
        ),
    )
    hit = F.try_element_at(F.filter(fields, lambda x: x["name"] == F.lit("log")), F.lit(1))
    return F.struct(hit.isNotNull().alias("present"), F.try_url_decode(hit["raw"]).alias("text"))


def log_object(text):
    """Map from key to VARIANT of a text that is exactly one JSON object; null for any other text.

    The text is read as the only item of a JSON array, so text after the object
    does not go unnoticed.  A repeated key keeps its last value.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string, variant>>", strict)
    opens = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    return F.when(opens & (F.size(items) == 1), F.get(items, F.lit(0)))


def last_values(fields):
    """The map with one entry for each key: the last."""
    keys = F.array_distinct(F.map_keys(fields))
    entries = F.map_entries(fields)
    return F.map_from_arrays(
        keys, F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"])
    )


def collect_posts(posts: DataFrame) -> DataFrame:
    """All distinct posts with ``reason`` (null when accepted), ``topic``,
    ``log_date`` and the stamped ``value``.

    Posts landed twice are equal in every column and so are their results;
    the distinct runs after the parse so the parse keeps the scan's parallelism.
    """
    accept_repeated_keys(posts.sparkSession)
    f = log_field(F.col("body"))
    # Decode and parse once per post: the generators keep later expressions
    # from re-evaluating the parse for every reference.
    decoded = posts.select("*", F.inline(F.array(F.struct(f["present"].alias("has_log"), f["text"].alias("log_text")))))
    parsed = decoded.select("*", F.explode(F.array(log_object(F.col("log_text")))).alias("found"))
    fields = last_values(F.col("found"))
    reason = (
        F.when(F.coalesce(F.length("body"), F.lit(0)) == 0, F.lit(EMPTY_BODY))
        .when(~F.col("has_log"), F.lit(NO_LOG_FIELD))
        .when(F.col("found").isNull(), F.lit(BAD_JSON))
    )
    stamped = F.map_concat(
        F.map_filter(fields, lambda k, _: k != F.lit("ts")),
        F.create_map(F.lit("ts"), F.unix_millis(F.col("received_at")).cast("variant")),
    )
    typ = F.try_variant_get(F.try_element_at(fields, F.lit("type")), "$", "string")
    return parsed.select(
        "request_id",
        "received_at",
        "client_ip",
        "user_agent",
        "body",
        reason.alias("reason"),
        F.when(typ == "startup", F.lit("startup")).otherwise(F.lit("event")).alias("topic"),
        utc_date_of_timestamp(F.col("received_at")).alias("log_date"),
        F.when(reason.isNull(), F.to_json(stamped)).alias("value"),
    ).distinct()


def accepted(collected: DataFrame) -> DataFrame:
    return collected.filter(F.col("reason").isNull()).select("request_id", "received_at", "topic", "log_date", "value")


def rejected(collected: DataFrame) -> DataFrame:
    return collected.filter(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "client_ip", "user_agent", "body", "reason", "log_date"
    )
