"""The log collector as a stream: posts are stamped, archived and sent on as they arrive.

Each batch adds files of its own to three outputs and changes no earlier ones:

- ``archive``: accepted logs as JSON lines, by day of arrival
- ``topics``: their stamped values, by topic and day
- ``rejects``: other posts, with the reason

``seen`` holds a digest of every post by day.  A post that was landed again is found there,
whichever batch brings it; only the days of a batch are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sinks.batches import add_batch, merge_batches
from shoplytics.sinks.tables import any_of, once, overwrite_partitions, read_or_empty, table_exists, touched_values
from shoplytics.sources import collector
from shoplytics.streaming.runner import start_batches

POST_COLUMNS = ("request_id", "received_at", "client_ip", "user_agent", "body")
ARCHIVE_SCHEMA = "request_id string, received_at timestamp, topic string, value string, log_date date"
SEEN_SCHEMA = "post string, log_date date, batch string"
# Times keep their microseconds in the JSON lines.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def start_collector_stream(posts: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Collect a stream of raw posts into the outputs under ``base``."""

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        spark = batch.sparkSession
        found = collector.collect_posts(batch)
        columns = [F.unix_micros(c).alias(c) if c == "received_at" else F.col(c) for c in POST_COLUMNS]
        found = found.withColumn("post", F.sha2(F.to_json(F.struct(*columns)).cast("binary"), 256))
        earlier = read_or_empty(spark, f"{base}/seen", SEEN_SCHEMA).filter(
            any_of("log_date", touched_values(found, "log_date")) & (F.col("batch") != name)
        )
        new = once(found.join(earlier, "post", "left_anti"), f"{folder}/new").withColumn("batch", F.lit(name))
        accepted = new.filter(F.col("reason").isNull())
        lines = accepted.select("request_id", "received_at", "topic", "value", "log_date", "batch")
        lines.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **_TIMES).partitionBy("log_date", "batch").json(f"{base}/archive")
        overwrite_partitions(
            accepted.select("value", "topic", "log_date", "batch"), f"{base}/topics", "topic", "log_date", "batch", file_format="text"
        )
        bad = new.filter(F.col("reason").isNotNull()).select(*POST_COLUMNS, "reason", "log_date", "batch")
        overwrite_partitions(bad, f"{base}/rejects", "log_date", "batch")
        seen = new.select("post", "log_date")
        add_batch(seen, f"{base}/seen", ["log_date"], name)
        merge_batches(seen, f"{base}/seen", ["log_date"], name, f"{folder}/seen")

    return start_batches(posts, handle, checkpoint, trigger)


def archived_logs(spark: SparkSession, base: str) -> DataFrame:
    """Accepted logs as the archive holds them."""
    if not table_exists(spark, f"{base}/archive"):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    lines = spark.read.schema(ARCHIVE_SCHEMA).options(**_TIMES).json(f"{base}/archive")
    return lines.select("request_id", "received_at", "topic", "log_date", "value")
