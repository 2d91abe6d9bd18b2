"""Streaming daily-active-device table and hourly active-device counts.

Each micro-batch: invalid values go to a reject folder for that batch; valid
start-ups are reduced to one earliest row per (log_date, mid) within the
batch; those rows are merged earliest-wins into the DAU table, whose keys for
a day are the set of devices already seen that day.  Late rows merge into
their own day's partition however late they arrive, so no watermark is
needed and no state is kept outside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.activity import DAU_COLUMNS, daily_devices
from shoplytics.sinks.tables import any_of, once, overwrite_partitions, table_exists, touched_values, upsert
from shoplytics.sources.topics import parse_startup_records
from shoplytics.streaming.runner import start_batches

DAU_TABLE_COLUMNS = DAU_COLUMNS + ("partition", "offset")


def refresh_hourly(spark, table: str, hourly_table: str, days: list) -> None:
    """Recount devices by first-start hour for ``days`` and replace those days."""
    dau = spark.read.parquet(table).filter(any_of("log_date", days))
    counts = dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("ct"))
    overwrite_partitions(counts, hourly_table, "log_date")


def refresh_first_starts(rows: DataFrame, table: str, folder: str) -> DataFrame:
    """Keep each device's first start-up ever, by its date, and return the dates where that changed."""
    spark = rows.sparkSession
    order = ["ts", "partition", "offset"]
    first = rows.filter(F.col("log_date").isNotNull()).groupBy("mid").agg(F.min(F.struct(*order, "log_date", "log_hour")).alias("f"))
    first = first.select("mid", "f.*").withColumnsRenamed({"log_date": "first_date", "log_hour": "first_hour"})
    dates = first.select("first_date")
    if table_exists(spark, table):
        held = spark.read.schema(first.schema).parquet(table).join(first.select("mid"), "mid", "left_semi")
        dates = dates.union(held.select("first_date"))
    dates = once(dates.distinct(), f"{folder}/first_dates")
    upsert(first, table, ["mid"], "first_date", f"{folder}/firsts", order, "min")
    return dates


def refresh_device_figures(spark: SparkSession, table: str, firsts: str, figures: str, days: list) -> None:
    """Count devices, and those never seen before, by hour for ``days`` and replace those days."""
    dau = spark.read.parquet(table).filter(any_of("log_date", days)).select("log_date", "log_hour", F.lit(1).alias("dau"))
    new = spark.read.parquet(firsts).filter(any_of("first_date", days)).select(
        F.col("first_date").alias("log_date"), F.col("first_hour").alias("log_hour"), F.lit(1).alias("new_devices")
    )
    rows = dau.unionByName(new, allowMissingColumns=True).filter(F.col("log_date").isNotNull())
    counts = rows.groupBy("log_date", "log_hour").agg(F.count("dau").alias("dau"), F.count("new_devices").alias("new_devices"))
    overwrite_partitions(counts, figures, "log_date")


def start_dau_stream(
    startup_records: DataFrame,
    table: str,
    rejects: str,
    checkpoint: str,
    hourly_table: str | None = None,
    figures_table: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the DAU table from a stream of start-up topic records ``(partition, offset, msg_time, value)``.

    ``hourly_table``, if given, gets the devices of each hour; ``figures_table`` also how many
    of them were never seen on an earlier day, with a table of first start-ups beside it."""
    parsed = parse_startup_records(startup_records)

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        bad = batch.filter(F.col("reason").isNotNull()).select("partition", "offset", "msg_time", "value", "reason")
        bad.write.mode("overwrite").parquet(f"{rejects}/batch={name}")
        rows = daily_devices(batch.filter(F.col("reason").isNull())).select(*DAU_TABLE_COLUMNS)
        upsert(rows, table, ["log_date", "mid"], "log_date", f"{folder}/table", ["ts", "partition", "offset"], "min")
        days = touched_values(rows, "log_date")
        if hourly_table and days:
            refresh_hourly(batch.sparkSession, table, hourly_table, days)
        if figures_table and days:
            changed = refresh_first_starts(rows, f"{figures_table}_firsts", folder)
            dates = sorted({d for d in touched_values(changed, "first_date") + days if d is not None})
            if dates:
                refresh_device_figures(batch.sparkSession, table, f"{figures_table}_firsts", figures_table, dates)

    return start_batches(parsed, handle, checkpoint, trigger)
