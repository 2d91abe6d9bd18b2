"""The dashboard answered from maintained tables instead of raw logs and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.activity import as_date
from shoplytics.operators.dashboard import dashboard_figures
from shoplytics.plans.logs_sql import DAU_CTE, STARTUPS_CTE
from shoplytics.plans.orders_sql import ORDERS_CTE
from shoplytics.plans.streams import change_stream
from shoplytics.sinks.tables import new_run_dir, read_or_empty
from shoplytics.sources.topics import topic_stream
from shoplytics.streaming.activity import start_dau_stream
from shoplytics.streaming.orders import start_order_stream
from shoplytics.streaming.runner import paths, run_until_done

DEVICE_SCHEMA = "log_hour string, dau bigint, new_devices bigint, log_date date"
REVENUE_SCHEMA = "create_hour string, orders bigint, amount decimal(18,2), create_date date"


def update_dashboard(
    spark: SparkSession, data_dir: str, base: str, startup_source: str | None = None, change_source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> None:
    """Bring the device and order tables under ``base``, and their hourly figures, up to date with new input."""
    devices, orders = paths(f"{base}/devices"), paths(f"{base}/orders")
    run_until_done(
        start_dau_stream(
            topic_stream(spark, data_dir, "startup_topic", startup_source, max_files),
            devices["table"], devices["rejects"], devices["checkpoint"], figures_table=f"{base}/device_figures", trigger=trigger,
        ),
        start_order_stream(
            change_stream(spark, data_dir, change_source, max_files),
            orders["table"], orders["rejects"], orders["checkpoint"], hourly_table=f"{base}/order_figures", trigger=trigger,
        ),
    )


def dashboard(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Figures of every day, or of one, from the tables under ``base``; one day reads one partition of each."""
    devices = read_or_empty(spark, f"{base}/device_figures", DEVICE_SCHEMA)
    revenue = read_or_empty(spark, f"{base}/order_figures", REVENUE_SCHEMA)
    if day:
        devices, revenue = devices.filter(F.col("log_date") == as_date(day)), revenue.filter(F.col("create_date") == as_date(day))
    return dashboard_figures(devices, revenue)


def dashboard_from_tables(spark: SparkSession, data_dir: str, base: str | None = None, day: str | None = None) -> DataFrame:
    """Read new input into the tables under ``base``, then answer from them."""
    base = base or new_run_dir(spark, "dashboard")
    update_dashboard(spark, data_dir, base)
    return dashboard(spark, base, day)


DASHBOARD_FROM_TABLES_SQL = f"""
WITH {STARTUPS_CTE}, {DAU_CTE}, {ORDERS_CTE},
devices AS (SELECT log_date AS d, log_hour AS h, log_date = min(log_date) OVER (PARTITION BY mid) AS new FROM dau WHERE log_date IS NOT NULL),
dates AS (SELECT d FROM devices UNION SELECT create_date FROM orders),
slots AS (SELECT d, lpad(CAST(i AS VARCHAR), 2, '0') AS h FROM dates, range(24) AS r(i) UNION ALL SELECT d, NULL FROM dates)
SELECT d AS report_date, h AS hour,
  (SELECT count(*) FROM devices v WHERE v.d = s.d AND v.h = coalesce(s.h, v.h)) AS dau,
  (SELECT count(*) FROM devices v WHERE v.d = s.d AND v.h = coalesce(s.h, v.h) AND new) AS new_devices,
  CAST(coalesce((SELECT sum(total_amount) FROM orders o WHERE o.create_date = s.d AND o.create_hour = coalesce(s.h, o.create_hour)),
                CASE WHEN s.h IS NOT NULL THEN 0 END) AS DECIMAL(18,2)) AS order_amount
FROM slots s
"""
