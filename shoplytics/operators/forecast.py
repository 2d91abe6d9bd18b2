"""Hourly revenue forecast for the real-time chart.

A seasonal average: the expected revenue of an hour of the day is the mean
of that hour's revenue over the last ``days`` complete days before the
forecast starts, with hours that had no orders counted as 0.  It is cheap,
needs no model state, and is what the chart needs: an expected line to hold
today's hours against.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_revenue(orders_df: DataFrame) -> DataFrame:
    return orders_df.groupBy("create_date", "create_hour").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue")
    )


def seasonal_forecast(hourly: DataFrame, start_day: str | dt.date, days: int = 7, horizon_hours: int = 24) -> DataFrame:
    """Expected revenue for each of ``horizon_hours`` hours from midnight of ``start_day``."""
    start = start_day if isinstance(start_day, dt.date) else dt.date.fromisoformat(start_day)
    lo = start - dt.timedelta(days=days)
    window = hourly.filter((F.col("create_date") >= F.lit(lo)) & (F.col("create_date") < F.lit(start)))
    per_hour = window.groupBy("create_hour").agg((F.sum("revenue") / F.lit(days)).alias("expected"))
    spark = hourly.sparkSession
    slots = spark.range(horizon_hours).select(
        F.col("id").cast("int").alias("step"),
        (F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz") + F.make_interval(hours=F.col("id").cast("int"))).alias("forecast_hour"),
    ).withColumn("create_hour", F.date_format("forecast_hour", "HH"))
    out = slots.join(F.broadcast(per_hour), "create_hour", "left")
    return out.select(
        "forecast_hour",
        F.to_date("forecast_hour").alias("forecast_date"),
        F.col("create_hour").alias("hour"),
        F.coalesce("expected", F.lit(0.0)).cast("double").alias("expected_amount"),
        F.lit(days).alias("history_days"),
    ).orderBy("forecast_hour")
