"""The dashboard's figures from small tables of hourly counts, which the streams keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dashboard_figures(devices: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per date 24 hourly rows and one with a null hour for the whole day:
    ``report_date, hour, dau, new_devices, order_amount``.

    ``devices`` has ``log_date, log_hour, dau, new_devices``, ``revenue`` has ``create_date,
    create_hour, amount``; each at most one row for an hour.  An hour without amounts has 0, a
    day without any has null.
    """
    rows = devices.select(F.col("log_date").alias("report_date"), F.col("log_hour").alias("hour"), "dau", "new_devices").unionByName(
        revenue.select(F.col("create_date").alias("report_date"), F.col("create_hour").alias("hour"), "amount"),
        allowMissingColumns=True,
    ).filter(F.col("report_date").isNotNull())
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    empty = rows.select("report_date").distinct().select("report_date", F.explode(hours).alias("hour"))
    # Each row counts for its hour and, with a null hour, for its day.
    both = rows.unionByName(empty, allowMissingColumns=True).withColumn("hour", F.explode(F.array("hour", F.lit(None).cast("string"))))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    amount = F.sum("amount").cast("decimal(18,2)")
    found = both.groupBy("report_date", "hour").agg(total("dau"), total("new_devices"), amount.alias("amount"))
    shown = F.when(F.col("hour").isNull(), F.col("amount")).otherwise(F.coalesce("amount", F.lit(0).cast("decimal(18,2)")))
    return found.select("report_date", "hour", "dau", "new_devices", shown.alias("order_amount"))
