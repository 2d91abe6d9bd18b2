"""Log topics: records of the start-up and event topics as landed from the broker.

A record is ``(partition, offset, msg_time, value)``.  A record may be landed
twice (same partition and offset) and a producer may re-send a log (same value,
new offset), so "equal values count once" wherever logs are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.logs import EVENT_FIELDS, STARTUP_FIELDS, value_fingerprint, with_parsed_log
from shoplytics.sources.tables import TOPIC_SCHEMA, read_folder_stream, read_table_stream

STARTUP_TOPIC = "startup_topic"
EVENT_TOPIC = "event_topic"


def parse_startup_records(topic: DataFrame) -> DataFrame:
    """Every start-up record with ``reason`` (null when valid) and the parsed fields."""
    return with_parsed_log(topic, STARTUP_FIELDS)


def parse_event_records(topic: DataFrame) -> DataFrame:
    """Every event record with ``reason`` (null when valid) and the parsed fields."""
    return with_parsed_log(topic, EVENT_FIELDS)


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason").withColumn("fp", value_fingerprint(F.col("value")))


def startups(topic: DataFrame) -> DataFrame:
    """Valid start-up logs, one row per topic record (copies included).

    Columns: partition, offset, msg_time, value, mid, ts, uid, appid, area, os,
    ch, vs, type, log_date, log_hour, fp (value fingerprint).
    """
    return _valid(parse_startup_records(topic))


def events(topic: DataFrame) -> DataFrame:
    """Valid event logs, one row per topic record (copies included).

    Columns: partition, offset, msg_time, value, mid, ts, uid, appid, area, os,
    ch, type, evid, pgid, npgid, itemid, log_date, log_hour, fp.
    """
    return _valid(parse_event_records(topic)).withColumnRenamed("log_date", "event_date")


def distinct_logs(logs: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct log value, keeping ``cols``.

    Equal values have equal ``mid``, ``ts`` and fingerprint, so the dedup key is
    that triple; the shuffle carries only the requested columns.
    """
    keep = [c for c in cols if c not in ("mid", "ts", "fp")]
    # Columns derived from one value are equal across its copies, so a plain
    # distinct over the key and those columns is the dedup (hash aggregate).
    return logs.select("mid", "ts", "fp", *keep).distinct()


def from_broker(records: DataFrame) -> DataFrame:
    """Broker records as ``(partition, offset, msg_time, value)``, the columns of landed topic files."""
    return records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )


def broker_topic(source: str) -> tuple[str, str] | None:
    """Servers and topic of a source such as ``kafka://host1:9092,host2:9092/shop_event``; null for a folder."""
    if not source.startswith("kafka://"):
        return None
    servers, _, topic = source.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"a broker source is kafka://<servers>/<topic>, not {source!r}")
    return servers, topic


def topic_stream(
    spark: SparkSession, data_dir: str, name: str, source: str | None = None, max_files: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream of a log topic's records from where ``source`` says: a broker (see :func:`broker_topic`;
    needs Spark's Kafka connector), a folder of landed part files, or by default the landed table ``name``.

    Every job runs unchanged on each of them, as its checkpoint keeps the progress.  Without
    a checkpoint, a broker is read from ``starting_offsets`` on.
    """
    broker = broker_topic(source) if source else None
    if broker:
        options = {"kafka.bootstrap.servers": broker[0], "subscribe": broker[1], "startingOffsets": starting_offsets}
        return from_broker(spark.readStream.format("kafka").options(**options).load())
    if source:
        return read_folder_stream(spark, source, TOPIC_SCHEMA, max_files)
    return read_table_stream(spark, data_dir, name, TOPIC_SCHEMA, max_files)


def write_to_topics(df: DataFrame, bootstrap_servers: str, topics: dict[str, str]) -> None:
    """Publish ``(topic, value)`` rows to Kafka, mapping route names to topic names
    (e.g. ``{"startup": "shop_startup", "event": "shop_event"}``); values are unkeyed."""
    mapping = F.create_map(*[x for k, v in topics.items() for x in (F.lit(k), F.lit(v))])
    (
        df.select(mapping[F.col("topic")].alias("topic"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
