"""The products clicked most in the last hour, ranked anew every few minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.timecols import MS_PER_DAY, MS_PER_MINUTE, period_number, period_start
from shoplytics.sinks.tables import upsert
from shoplytics.streaming.events import add_events, logged_events, start_event_batches


def _numbers_from(first: Column, count: int) -> Column:
    """One row for each of ``count`` successive period numbers."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: first + i))


def window_ranking(clicks: DataFrame, slide_ms: int, slides: int, k: int) -> DataFrame:
    """The ``k`` items clicked most in each window of ``slides`` periods of ``slide_ms``; ties by smaller item.

    ``clicks`` holds distinct clicks.  They are counted by period first, so only counts are
    copied into the windows that hold them.  Windows whose bounds are no 64-bit number are left out.
    """
    counted = clicks.groupBy(period_number(F.col("ts"), slide_ms).alias("period"), "itemid").agg(F.count(F.lit(1)).alias("clicks"))
    windows = counted.select(_numbers_from(F.col("period") - (slides - 1), slides).alias("first"), "itemid", "clicks")
    totals = windows.groupBy("first", "itemid").agg(F.sum("clicks").alias("clicks"))
    length = F.lit(slide_ms).cast("bigint")
    start, end = F.try_multiply(F.col("first"), length), F.try_multiply(F.col("first") + slides, length)
    order = Window.partitionBy("first").orderBy(F.col("clicks").desc(), "itemid")
    ranked = totals.filter(start.isNotNull() & end.isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("first", end.alias("window_end"), "rank", "itemid", "clicks")


def start_trending_stream(
    event_records: DataFrame, log: str, table: str, rejects: str, checkpoint: str,
    slide_ms: int = 5 * MS_PER_MINUTE, slides: int = 12, k: int = 10, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the ranking of every window that holds a click, partitioned by the day of the window's end.

    A batch ranks the windows of its clicks again from the log of clicks, so late clicks
    correct rankings that were stored before.
    """

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        clicks = batch.filter((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
        if clicks.isEmpty():
            return
        period = period_number(F.col("ts"), slide_ms)
        touched = add_events(clicks, log, name, folder).select(period.alias("period")).distinct()
        windows = touched.select(_numbers_from(F.col("period") - (slides - 1), slides).alias("first")).distinct()
        held = windows.select(_numbers_from(F.col("first"), slides).alias("number")).distinct()
        found = logged_events(batch.sparkSession, log, held.select(period_start(F.col("number"), slide_ms).alias("start")), slide_ms)
        ranking = window_ranking(found, slide_ms, slides, k).join(windows, "first", "left_semi").drop("first")
        ranking = ranking.withColumn("end_day", period_number(F.col("window_end"), MS_PER_DAY))
        upsert(ranking, table, ["end_day", "window_end", "rank"], "end_day", f"{folder}/table")

    return start_event_batches(event_records, handle, rejects, checkpoint, trigger)
