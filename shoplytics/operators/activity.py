"""Device and account activity from start-up logs: DAU and its breakdowns.

Inputs are valid start-ups from :func:`shoplytics.sources.topics.startups`.
A device counts once per UTC day, represented by its earliest start-up that
day (smallest ``ts``, ties by smallest ``(partition, offset)``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.timecols import whole_years_between

DAU_COLUMNS = ("log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "type", "ts", "log_hour")
DIMENSIONS = ("area", "os", "ch", "vs")


def as_date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def daily_devices(startups: DataFrame) -> DataFrame:
    """DAU rows: one per (log_date, mid), holding the day's earliest start-up.

    The ordering key ``(ts, partition, offset)`` leads the struct, so ``min``
    picks the earliest record; partial aggregation runs before the shuffle,
    which keeps a very busy device from loading one task.
    """
    payload = F.struct(
        "ts", "partition", "offset", "uid", "appid", "area", "os", "ch", "vs", "type", "log_hour"
    )
    first = startups.groupBy("log_date", "mid").agg(F.min(payload).alias("f"))
    return first.select(
        "log_date", "mid", *[F.col(f"f.{c}").alias(c) for c in DAU_COLUMNS[2:]], "f.partition", "f.offset"
    )


def dau_total(dau: DataFrame, day) -> DataFrame:
    """Number of active devices on ``day`` (0 on an empty day)."""
    return dau.filter(F.col("log_date") == as_date(day)).agg(F.count(F.lit(1)).alias("ct"))


def dau_hourly(dau: DataFrame, day) -> DataFrame:
    """Active devices of ``day`` by the hour of their first start-up; sums to the day's DAU."""
    return (
        dau.filter(F.col("log_date") == as_date(day))
        .groupBy("log_hour")
        .agg(F.count(F.lit(1)).alias("ct"))
    )


def dau_by_day(dau: DataFrame) -> DataFrame:
    return dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def first_seen(logs: DataFrame, key: str) -> DataFrame:
    """Smallest ``log_date`` per non-null ``key`` over the whole input."""
    return logs.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("log_date").alias("first_day"))


def new_per_day(logs: DataFrame, key: str) -> DataFrame:
    """Count of ``key`` values per first-seen day: ``(log_date, ct)``."""
    return (
        first_seen(logs, key)
        .groupBy(F.col("first_day").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("ct"))
    )


def launch_count(distinct_startups: DataFrame) -> DataFrame:
    """App launches per day: distinct start-up logs, copies counted once."""
    return distinct_startups.groupBy("log_date").agg(F.count(F.lit(1)).alias("ct"))


def dau_cumulative(dau: DataFrame) -> DataFrame:
    """Running device count through each hour of each day."""
    hourly = dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("log_date").orderBy("log_hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select("log_date", "log_hour", F.sum("n").over(w).cast("bigint").alias("ct"))


def hourly_active(startups: DataFrame) -> DataFrame:
    """Distinct devices with a start-up in each (day, hour)."""
    return (
        startups.select("log_date", "log_hour", "mid")
        .distinct()
        .groupBy("log_date", "log_hour")
        .agg(F.count(F.lit(1)).alias("ct"))
    )


def day_over_day(daily: DataFrame, value: str = "dau") -> DataFrame:
    """Add the previous calendar day's value and the percent change to a daily series."""
    prev = daily.select(F.date_add("log_date", 1).alias("log_date"), F.col(value).alias(f"prev_{value}"))
    joined = daily.join(prev, "log_date", "left")
    pct = F.when(
        F.col(f"prev_{value}").isNull() | (F.col(f"prev_{value}") == 0), F.lit(None).cast("double")
    ).otherwise((F.col(value) - F.col(f"prev_{value}")) * 100.0 / F.col(f"prev_{value}"))
    return joined.select("log_date", value, f"prev_{value}", pct.cast("double").alias("pct_change"))


def dau_by_dimension(dau: DataFrame, dim: str) -> DataFrame:
    """DAU per day split by one attribute of each device's first start-up that day."""
    if dim not in DIMENSIONS:
        raise ValueError(f"dim must be one of {DIMENSIONS}, got {dim!r}")
    return dau.groupBy("log_date", F.col(dim).alias("value")).agg(F.count(F.lit(1)).alias("ct"))


def device_days(startups: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs."""
    return startups.select("log_date", "mid").distinct()


def retention_cohort(days: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention by first-seen day, from distinct device-days.

    A window over each device's days (at most one row per calendar day) finds
    its first day without a second shuffle; day1/day7 are null when that day
    lies after the last day of data.
    """
    w = Window.partitionBy("mid")
    tagged = days.withColumn("first_day", F.min("log_date").over(w))
    last_day = days.agg(F.max("log_date").alias("last_day"))
    cohort = tagged.groupBy("first_day").agg(
        F.count_if(F.col("log_date") == F.col("first_day")).alias("cohort"),
        F.count_if(F.col("log_date") == F.date_add("first_day", 1)).alias("d1"),
        F.count_if(F.col("log_date") == F.date_add("first_day", 7)).alias("d7"),
    )
    # One-row side: its size is fixed at one row whatever the input.
    out = cohort.crossJoin(F.broadcast(last_day))
    return out.select(
        "first_day",
        F.col("cohort").cast("bigint").alias("cohort"),
        F.when(F.date_add("first_day", 1) <= F.col("last_day"), F.col("d1")).cast("bigint").alias("day1"),
        F.when(F.date_add("first_day", 7) <= F.col("last_day"), F.col("d7")).cast("bigint").alias("day7"),
    )


def _rolling_distinct(days: DataFrame, span: int, name: str) -> DataFrame:
    """Distinct devices active within ``span`` days ending on each day.

    Each active day covers ``[day, day + span - 1]``.  Per device, overlapping
    covers merge into islands (a window over that device's days only), then
    each island adds +1 at its start and -1 after its end; a running sum over
    the calendar gives the count.  Work is linear in device-days, whatever
    the span.
    """
    w = Window.partitionBy("mid").orderBy("log_date")
    prev = F.lag("log_date").over(w)
    starts = days.withColumn(
        "new_island", F.when(prev.isNull() | (F.datediff("log_date", prev) >= span), 1).otherwise(0)
    ).withColumn("island", F.sum("new_island").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = starts.groupBy("mid", "island").agg(
        F.min("log_date").alias("start"), F.date_add(F.max("log_date"), span).alias("stop")
    )
    deltas = islands.select(F.col("start").alias("d"), F.lit(1).alias("delta")).unionAll(
        islands.select(F.col("stop").alias("d"), F.lit(-1).alias("delta"))
    )
    return deltas.groupBy("d").agg(F.sum("delta").alias(f"{name}_delta"))


def rolling_active_devices(days: DataFrame) -> DataFrame:
    """DAU, WAU (7 days) and MAU (30 days) for every calendar day of the data."""
    bounds = days.agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    dau = days.groupBy(F.col("log_date").alias("d")).agg(F.count(F.lit(1)).alias("dau"))
    out = calendar.join(dau, "d", "left")
    for span, name in ((7, "wau"), (30, "mau")):
        out = out.join(_rolling_distinct(days, span, name), "d", "left")
    # The calendar has one row per day, so this window orders a few hundred rows.
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        F.col("d").alias("log_date"),
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce("wau_delta", F.lit(0))).over(w).cast("bigint").alias("wau"),
        F.sum(F.coalesce("mau_delta", F.lit(0))).over(w).cast("bigint").alias("mau"),
    )


def approx_daily_active(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative std. error ``rsd``)."""
    return startups.groupBy("log_date").agg(F.approx_count_distinct("mid", rsd).cast("bigint").alias("approx_dau"))


def channel_acquisition(startups: DataFrame) -> DataFrame:
    """New devices per first day and the channel of their very first start-up."""
    first = startups.groupBy("mid").agg(F.min(F.struct("ts", "partition", "offset", "log_date", "ch")).alias("f"))
    return first.groupBy(F.col("f.log_date").alias("first_day"), F.col("f.ch").alias("ch")).agg(
        F.count(F.lit(1)).alias("ct")
    )


def age_band(age: Column) -> Column:
    """Age bands used by the dashboard: '<20', '20-29', '>=30'; null age stays null."""
    return F.when(age < 20, "<20").when(age < 30, "20-29").when(age >= 30, ">=30")


def active_users_by_profile(startups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Daily active accounts by gender and age band (age on the day of activity)."""
    accounts = startups.filter(F.col("uid").isNotNull()).select("log_date", "uid").distinct()
    people = profiles.select(F.col("id").cast("string").alias("uid"), "gender", "birthday")
    joined = accounts.join(people, "uid", "left")
    band = age_band(whole_years_between(F.col("birthday"), F.col("log_date")))
    return joined.groupBy("log_date", "gender", band.alias("age_band")).agg(F.count(F.lit(1)).alias("users"))
