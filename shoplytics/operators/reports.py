"""Dashboard reports: the daily tiles and the today-versus-yesterday hourly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.activity import as_date

METRICS = ("dau", "order_amount")
TILES = (
    (1, "dau", "Daily active devices"),
    (2, "newMid", "New devices"),
    (3, "order_amount", "Order revenue"),
)


def realtime_total(dau: DataFrame, first_days: DataFrame, orders_df: DataFrame, day) -> DataFrame:
    """Three tiles in a fixed order: active devices, new devices, order revenue.

    ``first_days`` holds each device's first ``log_date`` as ``first_day``.
    """
    d = as_date(day)
    active = dau.filter(F.col("log_date") == d).agg(F.count(F.lit(1)).cast("double").alias("value"))
    new = first_days.filter(F.col("first_day") == d).agg(F.count(F.lit(1)).cast("double").alias("value"))
    revenue = orders_df.filter(F.col("create_date") == d).agg(F.sum("total_amount").cast("double").alias("value"))
    parts = []
    for (pos, id_, name), df in zip(TILES, (active, new, revenue)):
        parts.append(df.select(F.lit(pos).alias("pos"), F.lit(id_).alias("id"), F.lit(name).alias("name"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_values(metric: str, dau: DataFrame | None, orders_df: DataFrame | None, day) -> DataFrame:
    """``(day, hour, value)`` for the report date (``day = 'today'``) and the
    calendar day before (``'yesterday'``), from one scan of the source."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    y = d - dt.timedelta(days=1)
    if metric == "dau":
        src, date_col, hour_col = dau, "log_date", "log_hour"
        value = F.count(F.lit(1)).cast("double")
    else:
        src, date_col, hour_col = orders_df, "create_date", "create_hour"
        value = F.sum("total_amount").cast("double")
    label = F.when(F.col(date_col) == F.lit(d), F.lit("today")).otherwise(F.lit("yesterday"))
    return (
        src.filter(F.col(date_col).between(F.lit(y), F.lit(d)))
        .groupBy(label.alias("day"), F.col(hour_col).alias("hour"))
        .agg(value.alias("value"))
    )


def realtime_hour(values: DataFrame) -> DataFrame:
    """One row of two sparse maps, ``yesterday`` and ``today``, from hour to value."""

    def folded(which: str):
        entries = F.collect_list(F.when(F.col("day") == which, F.struct("hour", "value")))
        return F.map_from_entries(F.array_sort(entries)).alias(which)

    return values.agg(folded("yesterday"), folded("today"))


def hourly_chart_fill(values: DataFrame) -> DataFrame:
    """24 rows, hour ``00``..``23``, with today's and yesterday's value (0 when missing)."""
    spark = values.sparkSession
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    wide = values.groupBy("hour").agg(
        F.max(F.when(F.col("day") == "today", F.col("value"))).alias("today"),
        F.max(F.when(F.col("day") == "yesterday", F.col("value"))).alias("yesterday"),
    )
    out = hours.join(F.broadcast(wide), "hour", "left")
    return out.select(
        "hour",
        F.coalesce("today", F.lit(0.0)).cast("double").alias("today"),
        F.coalesce("yesterday", F.lit(0.0)).cast("double").alias("yesterday"),
    )


def order_amount_quantiles(orders_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: order count and approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` keeps a mergeable summary per task, so its memory
    does not grow with the number of orders; ``accuracy`` bounds the rank
    error at ``n / accuracy``.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    daily = (
        orders_df.filter(F.col("total_amount").isNotNull())
        .groupBy("create_date")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    )
    return daily.select(
        "create_date", "orders",
        *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def tiles_json(tiles: DataFrame) -> DataFrame:
    """The tiles as one JSON array ``[{"id":..,"name":..,"value":..}, ..]`` in tile order."""
    ordered = F.transform(
        F.sort_array(F.collect_list(F.struct("pos", "id", "name", "value"))),
        lambda t: F.struct(t["id"].alias("id"), t["name"].alias("name"), t["value"].alias("value")),
    )
    return tiles.agg(F.to_json(ordered).alias("json"))


def hourly_json(series: DataFrame) -> DataFrame:
    """The hourly report as one JSON object ``{"yesterday": {..}, "today": {..}}``."""
    return series.select(F.to_json(F.struct("yesterday", "today")).alias("json"))
