"""Device sessions: runs of events separated by more than a quiet gap.

Sessionising with one window over each device's raw events would send a very
busy device's whole history to one task.  Instead events are first folded
into per-device time buckets no wider than the gap: events inside one bucket
are always in the same session, so this is a plain aggregation that combines
map-side.  Only the bucket summaries (at most one per device per bucket
width) are ordered per device to find where sessions break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.timecols import later, period_number, utc_date_from_millis

GAP_MS = 30 * 60 * 1000


def bucket_summaries(evs: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Per (mid, bucket of ``gap_ms``): first and last ts, counts and distinct accounts."""
    return evs.groupBy("mid", period_number(F.col("ts"), gap_ms).alias("bucket")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("evid") == "coupon").alias("coupons"),
        F.count_if(F.col("evid") == "clickItem").alias("clicks"),
        F.collect_set("uid").alias("uids"),
    )


def sessions_from_buckets(buckets: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Stitch bucket summaries into sessions (a gap above ``gap_ms`` starts a new one)."""
    w = Window.partitionBy("mid").orderBy("first_ts")
    prev_last = F.lag("last_ts").over(w)
    starts = buckets.withColumn(
        "brk", F.when(prev_last.isNull() | (F.col("first_ts") > later(prev_last, gap_ms)), 1).otherwise(0)
    ).withColumn("sid", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("mid", "sid").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("coupons").cast("bigint").alias("coupons"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("uids")))).cast("bigint").alias("accounts"),
    ).drop("sid")


def device_sessions(evs: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per session: mid, session_start, session_end, events, coupons, clicks, accounts."""
    return sessions_from_buckets(bucket_summaries(evs, gap_ms), gap_ms)


def session_daily_stats(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, devices, mean events and mean length in seconds."""
    return sessions.groupBy(utc_date_from_millis(F.col("session_start")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("mid").alias("devices"),
        F.avg("events").cast("double").alias("avg_events"),
        F.avg((F.col("session_end") - F.col("session_start")) / 1000.0).cast("double").alias("avg_seconds"),
    )
