"""Streaming jobs over event logs: coupon alerts, per-minute counts and sessions.

Each job keeps a log table of the events it has read.  A batch adds its events,
then recomputes from that table the minutes, sessions or alerts that they belong
to.  So an event counts however late it comes, a copy counts once, and no state
has to expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.logs import value_fingerprint
from shoplytics.functions.timecols import (
    MS_PER_DAY, MS_PER_MINUTE, earlier, later, period_number, period_start, utc_date_from_millis, utc_date_of_timestamp,
    utc_minute_from_millis,
)
from shoplytics.operators import alerts as al
from shoplytics.operators.sessions import GAP_MS, device_sessions
from shoplytics.sinks.batches import add_batch, merge_batches
from shoplytics.sinks.tables import any_of, once, table_exists, touched_values, upsert
from shoplytics.sources.topics import distinct_logs, parse_event_records
from shoplytics.streaming.logs import reject_record, write_rejects
from shoplytics.streaming.runner import start_batches

FIELDS = ("evid", "uid", "itemid")
LOG_SCHEMA = (
    "mid string, ts bigint, fp struct<h64: bigint, h32: int, len: int>, evid string, uid string, itemid string, "
    "event_day bigint, batch string"
)


def start_of(ms: Column, length_ms: int) -> Column:
    """Start of the period of ``length_ms`` that holds an instant."""
    return period_start(period_number(ms, length_ms), length_ms)


def day_number(ms: Column) -> Column:
    """Days since the epoch."""
    return period_number(ms, MS_PER_DAY)


# -------------------------------------------------------------- event log


def start_event_batches(
    event_records: DataFrame, handle: Callable[[DataFrame, str, str], Callable[[], None] | None], rejects: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a job over topic records: ``handle`` gets the valid events of each batch, with the
    columns that the log keeps; the others go to ``rejects`` with their reason."""
    judged = parse_event_records(event_records).select(
        "mid", "ts", value_fingerprint(F.col("value")).alias("fp"), *FIELDS, reject_record().alias("record")
    )

    def handle_valid(batch: DataFrame, name: str, folder: str) -> Callable[[], None] | None:
        write_rejects(batch, rejects, name)
        return handle(batch.filter(F.col("record").isNull()).drop("record"), name, folder)

    return start_batches(judged, handle_valid, checkpoint, trigger)


def start_reject_stream(event_records: DataFrame, rejects: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Only keep the records that the event jobs cannot use."""
    return start_event_batches(event_records, lambda *_: None, rejects, checkpoint, trigger)


def add_events(batch: DataFrame, log: str, name: str, folder: str) -> DataFrame:
    """Add a batch's events to the log table, by day, and return them.  Copies stay in; readers drop them."""
    found = batch.select("mid", "ts", "fp", *FIELDS)
    rows = found.withColumn("event_day", day_number(F.col("ts")))
    add_batch(rows, log, ["event_day"], name)
    merge_batches(rows, log, ["event_day"], name, f"{folder}/events")
    return found


def events_of_days(spark: SparkSession, log: str, days: list[int]) -> DataFrame:
    """Logged events of some days, copies included; no other day is listed or read."""
    folders = [f"{log}/event_day={day}" for day in days]
    folders = [f for f in folders if table_exists(spark, f)]
    return spark.read.schema(LOG_SCHEMA).option("basePath", log).parquet(*folders)


def logged_events(spark: SparkSession, log: str, periods: DataFrame, length_ms: int) -> DataFrame:
    """Distinct logged events of ``periods``: their ``start`` and, if given, device ``mid``.

    Only the days of those periods are listed and read.
    """
    ends = F.array(F.col("start"), later(F.col("start"), length_ms - 1))
    days = touched_values(periods.select(F.explode(F.transform(ends, day_number)).alias("day")), "day")
    rows = events_of_days(spark, log, days)
    rows = rows.withColumn("start", start_of(F.col("ts"), length_ms)).join(periods, periods.columns, "left_semi")
    return distinct_logs(rows, *FIELDS)


def _each_start(first: Column, last: Column, length_ms: int) -> Column:
    """One row for each period from the one that holds ``first`` to the one that holds ``last``."""
    numbers = F.sequence(period_number(first, length_ms), period_number(last, length_ms))
    return F.explode(F.transform(numbers, lambda n: period_start(n, length_ms)))


# ---------------------------------------------------------------- alerts


def _days_from(parts: DataFrame, length_ms: int, before_ms: int = 0) -> list[int]:
    """Days that the parts of time touch, and those up to ``before_ms`` before them."""
    start = period_start(F.col("part"), length_ms)
    days = F.sequence(day_number(earlier(start, before_ms)), day_number(later(start, length_ms - 1)))
    return touched_values(parts.select("part").distinct().select(F.explode(days).alias("day")), "day")


def replace_alerts(found: DataFrame, parts: DataFrame, length_ms: int, table: str, keys: list[str], folder: str) -> None:
    """Give the devices' ``parts`` of time exactly the alerts ``found``, of those that the table keeps by ``keys``."""
    spark = found.sparkSession
    fresh = found.withColumn("alert_date", utc_date_from_millis(F.col("ts"))).withColumn("live", F.lit(True))
    if table_exists(spark, table):
        numbers = spark.createDataFrame([(day,) for day in _days_from(parts, length_ms)], "day long")
        dates = touched_values(numbers.select(utc_date_from_millis(period_start(F.col("day"), MS_PER_DAY)).alias("date")), "date")
        held = spark.read.schema(fresh.drop("live").schema).parquet(table).filter(any_of("alert_date", dates))
        held = held.withColumn("part", period_number(F.col("ts"), length_ms)).join(parts, al.PART_KEYS, "left_semi")
        gone = once(held.select("alert_date", *keys).join(fresh, keys, "left_anti"), f"{folder}/gone")
        fresh = fresh.unionByName(gone.withColumn("live", F.lit(False)), allowMissingColumns=True)
    upsert(fresh, table, ["alert_date", *keys], "alert_date", folder, live="live")


def start_alert_stream(
    event_records: DataFrame,
    log: str,
    index: str,
    rejects: str,
    checkpoint: str,
    size: str = "30 seconds",
    slide: str = "5 seconds",
    rule: str = "items",
    m: int = 3,
    history: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Evaluate the coupon rule per device at every slide and keep the alert index.

    The index holds one alert per device and minute, the last of the windows that
    end in it.  A batch decides again the parts of a device's time in which a window
    with one of its events ends, from all events of those windows: a late click can
    delete an alert, a late coupon can raise or move one.

    ``history``, if given, is a table that also keeps the alerts that later ones of
    their minute replaced, each with the end of the window that did.
    """
    size_ms, slide_ms = al.parse_duration_ms(size), al.parse_duration_ms(slide)
    length = al.part_length_ms(size_ms, slide_ms)

    def handle(batch: DataFrame, name: str, folder: str) -> Callable[[], None]:
        added = al.with_parts(add_events(batch, log, name, folder).select("mid", "ts"), size_ms, slide_ms)
        parts = once(added.select(*al.PART_KEYS).distinct(), f"{folder}/parts")
        return lambda: decide(parts, folder)  # from the log, without the batch

    def decide(parts: DataFrame, folder: str) -> None:
        logged = events_of_days(parts.sparkSession, log, _days_from(parts, length, size_ms))
        touched = al.with_parts(logged, size_ms, slide_ms).join(parts, al.PART_KEYS, "left_semi")
        windows = once(
            al.alerts_of_parts(touched, size_ms, slide_ms, rule, m, latest=history is None), f"{folder}/windows"
        )
        if history:
            replace_alerts(windows, parts, length, history, ["alert_id", "ts"], f"{folder}/history")
        index_rows = windows.filter(F.col("replaced_by").isNull()).drop("replaced_by")
        replace_alerts(index_rows, parts, length, index, ["alert_id"], f"{folder}/index")

    return start_event_batches(event_records, handle, rejects, checkpoint, trigger)


# ---------------------------------------------------------- minute counts


def start_minute_counts(
    event_records: DataFrame, log: str, table: str, rejects: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per UTC minute and action, the number of distinct events; each batch
    counts the minutes it touched again."""

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        minutes = add_events(batch, log, name, folder).select(start_of(F.col("ts"), MS_PER_MINUTE).alias("start")).distinct()
        found = logged_events(batch.sparkSession, log, minutes, MS_PER_MINUTE)
        counts = found.groupBy(utc_minute_from_millis(F.col("ts")).alias("minute"), "evid").agg(
            F.count(F.lit(1)).alias("ct")
        ).withColumn("minute_date", utc_date_of_timestamp(F.col("minute")))
        upsert(counts, table, ["minute_date", "minute", "evid"], "minute_date", f"{folder}/table")

    return start_event_batches(event_records, handle, rejects, checkpoint, trigger)


# --------------------------------------------------------------- sessions


def start_session_stream(
    event_records: DataFrame,
    log: str,
    sessions: str,
    rejects: str,
    checkpoint: str,
    gap_ms: int = GAP_MS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain device sessions split by ``gap_ms`` of inactivity.

    A batch's own sessions are found first.  Those stored sessions of the same
    devices that lie within the gap of one of them are replaced by what all events
    of both give, so a late event can join two sessions.
    """
    interval = ("mid", "session_start", "session_end")

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        spark = batch.sparkSession
        spans = once(device_sessions(add_events(batch, log, name, folder), gap_ms).select(*interval), f"{folder}/spans")
        near = spans.limit(0)
        if table_exists(spark, sessions):
            near = spark.read.parquet(sessions).select(*interval).alias("old").join(
                spans.alias("new"),
                (F.col("old.mid") == F.col("new.mid"))
                & (F.col("old.session_start") <= later(F.col("new.session_end"), gap_ms))
                & (F.col("old.session_end") >= earlier(F.col("new.session_start"), gap_ms)),
                "left_semi",
            )
        near = once(near, f"{folder}/near")
        # Events of one gap-long period are always in one session.
        periods = spans.union(near).select(
            "mid", _each_start(F.col("session_start"), F.col("session_end"), gap_ms).alias("start")
        )
        fresh = device_sessions(logged_events(spark, log, periods.distinct(), gap_ms), gap_ms)
        gone = near.select("mid", "session_start").join(fresh, ["mid", "session_start"], "left_anti")
        rows = fresh.withColumn("live", F.lit(True)).unionByName(
            gone.withColumn("live", F.lit(False)), allowMissingColumns=True
        ).withColumn("start_date", utc_date_from_millis(F.col("session_start")))
        upsert(rows, sessions, ["start_date", "mid", "session_start"], "start_date", f"{folder}/table", live="live")

    return start_event_batches(event_records, handle, rejects, checkpoint, trigger)
