"""Jobs over start-up logs: daily active devices and their breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import activity as act
from shoplytics.plans import REPORT_DATE
from shoplytics.plans.logs_sql import DAU_CTE, STARTUPS_CTE
from shoplytics.sources.log_table import startup_logs as load_startups
from shoplytics.sources.tables import read_table
from shoplytics.sources.topics import STARTUP_TOPIC, distinct_logs, startups


def load_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.daily_devices(load_startups(spark, data_dir))


def dau_total(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Active devices on one day."""
    return act.dau_total(load_dau(spark, data_dir), day)


def dau_hourly(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Active devices of one day by the hour of their first start-up."""
    return act.dau_hourly(load_dau(spark, data_dir), day)


def dau_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: valid start-up records, distinct logs and surviving devices."""
    from pyspark.sql import functions as F

    logs = startups(read_table(spark, data_dir, STARTUP_TOPIC))  # the log table has no copies to count
    per_log = logs.groupBy("log_date", "mid", "ts", "fp").agg(F.count(F.lit(1)).alias("copies"))
    per_device = per_log.groupBy("log_date", "mid").agg(
        F.sum("copies").alias("rows_in"), F.count(F.lit(1)).alias("rows_distinct")
    )
    return per_device.groupBy("log_date").agg(
        F.sum("rows_in").cast("bigint").alias("rows_in"),
        F.sum("rows_distinct").cast("bigint").alias("rows_distinct"),
        F.count(F.lit(1)).alias("rows_out"),
    )


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per the day they were first seen."""
    return act.new_per_day(load_startups(spark, data_dir), "mid")


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per the day they first appear in start-ups."""
    return act.new_per_day(load_startups(spark, data_dir), "uid")


def launch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches per day (distinct start-up logs)."""
    return act.launch_count(distinct_logs(load_startups(spark, data_dir), "log_date"))


def dau_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running active-device count through each hour of each day."""
    return act.dau_cumulative(load_dau(spark, data_dir))


def hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices active in each hour of each day."""
    return act.hourly_active(load_startups(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices with the change from the previous calendar day."""
    return act.day_over_day(act.dau_by_day(load_dau(spark, data_dir)))


def dau_by_dimension(spark: SparkSession, data_dir: str, dim: str = "os") -> DataFrame:
    """Daily active devices by one device attribute (area, os, ch or vs)."""
    return act.dau_by_dimension(load_dau(spark, data_dir), dim)


def retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 device retention by first-seen day."""
    return act.retention_cohort(act.device_days(load_startups(spark, data_dir)))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU, WAU and MAU for every calendar day of the data."""
    return act.rolling_active_devices(act.device_days(load_startups(spark, data_dir)))


def approx_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per day (HyperLogLog++)."""
    return act.approx_daily_active(load_startups(spark, data_dir))


def channel_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per day by the channel of their first start-up."""
    return act.channel_acquisition(load_startups(spark, data_dir))


def active_users_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active accounts by gender and age band."""
    return act.active_users_by_profile(load_startups(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


DAU_TOTAL_SQL = f"""
WITH {STARTUPS_CTE}
SELECT count(DISTINCT mid) AS ct FROM startups WHERE log_date = DATE '{REPORT_DATE}'
"""

DAU_HOURLY_SQL = f"""
WITH {STARTUPS_CTE}, {DAU_CTE}
SELECT log_hour, count(*) AS ct FROM dau WHERE log_date = DATE '{REPORT_DATE}' GROUP BY log_hour
"""

DAU_DEDUP_COUNTS_SQL = f"""
WITH {STARTUPS_CTE}
SELECT log_date, count(*) AS rows_in, count(DISTINCT value) AS rows_distinct, count(DISTINCT mid) AS rows_out
FROM startups GROUP BY log_date
"""

NEW_DEVICES_SQL = f"""
WITH {STARTUPS_CTE}
SELECT first_day AS log_date, count(*) AS ct
FROM (SELECT mid, min(log_date) AS first_day FROM startups GROUP BY mid) GROUP BY first_day
"""

NEW_USERS_SQL = f"""
WITH {STARTUPS_CTE}
SELECT first_day AS log_date, count(*) AS ct
FROM (SELECT uid, min(log_date) AS first_day FROM startups WHERE uid IS NOT NULL GROUP BY uid) GROUP BY first_day
"""

LAUNCH_COUNT_SQL = f"""
WITH {STARTUPS_CTE}
SELECT log_date, count(DISTINCT value) AS ct FROM startups GROUP BY log_date
"""

DAU_CUMULATIVE_SQL = f"""
WITH {STARTUPS_CTE}, {DAU_CTE}
SELECT log_date, log_hour,
       CAST(sum(n) OVER (PARTITION BY log_date ORDER BY log_hour) AS BIGINT) AS ct
FROM (SELECT log_date, log_hour, count(*) AS n FROM dau GROUP BY ALL)
"""

HOURLY_ACTIVE_SQL = f"""
WITH {STARTUPS_CTE}
SELECT log_date, log_hour, count(DISTINCT mid) AS ct FROM startups GROUP BY ALL
"""

DAY_OVER_DAY_SQL = f"""
WITH {STARTUPS_CTE},
d AS (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY log_date)
SELECT a.log_date, a.dau, b.dau AS prev_dau,
       CASE WHEN b.dau IS NULL OR b.dau = 0 THEN NULL ELSE (a.dau - b.dau) * 100.0 / b.dau END AS pct_change
FROM d a LEFT JOIN d b ON b.log_date = a.log_date - INTERVAL 1 DAY
"""

DAU_BY_DIMENSION_SQL = f"""
WITH {STARTUPS_CTE}, {DAU_CTE}
SELECT log_date, os AS value, count(*) AS ct FROM dau GROUP BY ALL
"""

RETENTION_COHORT_SQL = f"""
WITH {STARTUPS_CTE},
dd AS (SELECT DISTINCT log_date, mid FROM startups),
f AS (SELECT mid, min(log_date) AS first_day FROM dd GROUP BY mid),
last AS (SELECT max(log_date) AS last_day FROM dd)
SELECT f.first_day, count(DISTINCT f.mid) AS cohort,
  CASE WHEN f.first_day + 1 <= any_value(last.last_day)
       THEN count(DISTINCT CASE WHEN dd.log_date = f.first_day + 1 THEN f.mid END) END AS day1,
  CASE WHEN f.first_day + 7 <= any_value(last.last_day)
       THEN count(DISTINCT CASE WHEN dd.log_date = f.first_day + 7 THEN f.mid END) END AS day7
FROM f JOIN dd USING (mid) CROSS JOIN last GROUP BY f.first_day
"""

ROLLING_ACTIVE_DEVICES_SQL = f"""
WITH {STARTUPS_CTE},
dd AS (SELECT DISTINCT log_date, mid FROM startups),
cal AS (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS d FROM dd)
SELECT cal.d AS log_date,
  count(DISTINCT CASE WHEN dd.log_date = cal.d THEN dd.mid END) AS dau,
  count(DISTINCT CASE WHEN dd.log_date > cal.d - 7 THEN dd.mid END) AS wau,
  count(DISTINCT dd.mid) AS mau
FROM cal LEFT JOIN dd ON dd.log_date <= cal.d AND dd.log_date > cal.d - 30
GROUP BY cal.d
"""

CHANNEL_ACQUISITION_SQL = f"""
WITH {STARTUPS_CTE}
SELECT log_date AS first_day, ch, count(*) AS ct FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, partition, "offset") AS rn FROM startups
) WHERE rn = 1 GROUP BY ALL
"""

ACTIVE_USERS_BY_PROFILE_SQL = f"""
WITH {STARTUPS_CTE},
a AS (SELECT DISTINCT log_date, uid FROM startups WHERE uid IS NOT NULL),
j AS (
  SELECT a.log_date, p.gender,
    CASE WHEN p.birthday IS NULL THEN NULL ELSE
      year(a.log_date) - year(p.birthday)
      - CASE WHEN month(a.log_date) < month(p.birthday)
              OR (month(a.log_date) = month(p.birthday) AND day(a.log_date) < day(p.birthday)) THEN 1 ELSE 0 END
    END AS age
  FROM a LEFT JOIN user_profiles p ON CAST(p.id AS VARCHAR) = a.uid
)
SELECT log_date, gender,
  CASE WHEN age < 20 THEN '<20' WHEN age < 30 THEN '20-29' WHEN age >= 30 THEN '>=30' END AS age_band,
  count(*) AS users
FROM j GROUP BY ALL
"""
