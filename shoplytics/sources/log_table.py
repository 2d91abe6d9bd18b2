"""The log table: both log topics as typed rows, by topic and date.

A stream keeps it (:mod:`shoplytics.streaming.logs`).  Where a data folder has one, log jobs
read it instead of parsing the topics' JSON; a question about some days reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.logs import EVENT_FIELDS, STARTUP_FIELDS
from shoplytics.sinks.tables import table_exists
from shoplytics.sources.tables import read_table
from shoplytics.sources.topics import EVENT_TOPIC, STARTUP_TOPIC, events, startups

LOG_TABLE = "log_table"
LOG_FIELDS = ("uid", "type", "os", "appid", "area", "ch", "vs", "evid", "pgid", "npgid", "itemid")
LOG_COLUMNS = ("topic", "partition", "offset", "msg_time", "log_date", "log_hour", "ts", "mid", *LOG_FIELDS)
PARTITION_COLUMNS = ["topic", "log_date"]
SCHEMA = (
    "partition int, offset bigint, msg_time timestamp, log_hour string, ts bigint, mid string, "
    "fp struct<h64: bigint, h32: int, len: int>, "
    + ", ".join(f"{f} string" for f in LOG_FIELDS)
    + ", topic string, log_date date, batch string"
)


def one_row_per_log(rows: DataFrame) -> DataFrame:
    """Equal logs as one row with their smallest ``(partition, offset)`` and ``msg_time``."""
    keys = [c for c in rows.columns if c not in ("partition", "offset", "msg_time", "batch")]
    first = rows.groupBy(*keys).agg(F.min(F.struct("partition", "offset")).alias("at"), F.min("msg_time").alias("msg_time"))
    return first.select("at.partition", "at.offset", "msg_time", *keys)


def read_logs(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Logs of the table at ``path``, each once, with the value's fingerprint ``fp``."""
    rows = spark.read.schema(SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], SCHEMA)
    # Filters on the date reach the scan, as it is one of the keys.
    return one_row_per_log(rows if topic is None else rows.filter(F.col("topic") == topic))


def startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid start-ups of a data folder, from its log table or else from the topic."""
    if not table_exists(spark, f"{data_dir}/{LOG_TABLE}"):
        return startups(read_table(spark, data_dir, STARTUP_TOPIC))
    logs = read_logs(spark, f"{data_dir}/{LOG_TABLE}", "startup")
    return logs.select("partition", "offset", "msg_time", "mid", "ts", *STARTUP_FIELDS, "log_date", "log_hour", "fp")


def event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of a data folder, from its log table or else from the topic."""
    if not table_exists(spark, f"{data_dir}/{LOG_TABLE}"):
        return events(read_table(spark, data_dir, EVENT_TOPIC))
    logs = read_logs(spark, f"{data_dir}/{LOG_TABLE}", "event").withColumnRenamed("log_date", "event_date")
    return logs.select("partition", "offset", "msg_time", "mid", "ts", *EVENT_FIELDS, "event_date", "log_hour", "fp")
