"""Dashboard jobs: daily tiles, hourly series, percentiles, forecast and the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import activity as act
from shoplytics.operators import forecast as fc
from shoplytics.operators import orders as ops
from shoplytics.operators import reports as rep
from shoplytics.plans import REPORT_DATE
from shoplytics.plans.activity import load_dau, load_startups
from shoplytics.plans.logs_sql import DAU_CTE, STARTUPS_CTE
from shoplytics.plans.orders import load_orders
from shoplytics.plans.orders_sql import ORDERS_CTE
from shoplytics.sinks.tables import new_run_dir
from shoplytics.sources.tables import read_table


def realtime_total(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Dashboard tiles for one day: active devices, new devices, order revenue."""
    sus = load_startups(spark, data_dir)
    firsts = act.first_seen(sus, "mid")
    return rep.realtime_total(act.daily_devices(sus), firsts, load_orders(spark, data_dir), day)


def _values(spark: SparkSession, data_dir: str, metric: str, day: str) -> DataFrame:
    if metric == "dau":
        return rep.hourly_values(metric, load_dau(spark, data_dir), None, day)
    if metric == "order_amount":
        return rep.hourly_values(metric, None, load_orders(spark, data_dir), day)
    raise ValueError(f"metric must be one of {rep.METRICS}, got {metric!r}")


def realtime_hour(spark: SparkSession, data_dir: str, metric: str = "dau", day: str = REPORT_DATE) -> DataFrame:
    """Hourly series of one metric for a day and the day before, as two sparse maps."""
    return rep.realtime_hour(_values(spark, data_dir, metric, day))


def hourly_chart_fill(spark: SparkSession, data_dir: str, metric: str = "dau", day: str = REPORT_DATE) -> DataFrame:
    """24 hours of today beside yesterday, missing hours as zero."""
    return rep.hourly_chart_fill(_values(spark, data_dir, metric, day))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amounts per day."""
    return rep.order_amount_quantiles(load_orders(spark, data_dir))


def gmv_hourly_forecast(spark: SparkSession, data_dir: str, start_day: str = REPORT_DATE, days: int = 7) -> DataFrame:
    """Expected hourly revenue for the 24 hours of ``start_day`` from the previous ``days`` days."""
    return fc.seasonal_forecast(fc.hourly_revenue(load_orders(spark, data_dir)), start_day, days)


def order_feed_publish(
    spark: SparkSession, data_dir: str, pattern: str = r"shopdb\.order_info", out_dir: str | None = None
) -> DataFrame:
    """Publish one flat JSON message per inserted order row of the subscribed tables.

    The messages are written as text lines to ``out_dir`` (the order topic's
    landing folder; a fresh folder under the work root by default) and returned.
    """
    out = out_dir or new_run_dir(spark, "order_feed")
    msgs = ops.feed_messages(read_table(spark, data_dir, "order_changes"), pattern)
    msgs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


REALTIME_TOTAL_SQL = f"""
WITH {STARTUPS_CTE}, {ORDERS_CTE}
SELECT 1 AS pos, 'dau' AS id, 'Daily active devices' AS name,
       CAST((SELECT count(DISTINCT mid) FROM startups WHERE log_date = DATE '{REPORT_DATE}') AS DOUBLE) AS value
UNION ALL
SELECT 2, 'newMid', 'New devices', CAST((SELECT count(*) FROM (SELECT mid FROM startups GROUP BY mid
       HAVING min(log_date) = DATE '{REPORT_DATE}')) AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', 'Order revenue',
       CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '{REPORT_DATE}') AS DOUBLE)
"""

_DAU_HOURS = f"""
WITH {STARTUPS_CTE}, {DAU_CTE},
v AS (SELECT CASE WHEN log_date = DATE '{REPORT_DATE}' THEN 'today' ELSE 'yesterday' END AS day, log_hour AS hour,
             CAST(count(*) AS DOUBLE) AS value
      FROM dau WHERE log_date BETWEEN DATE '{REPORT_DATE}' - INTERVAL 1 DAY AND DATE '{REPORT_DATE}' GROUP BY ALL)
"""

REALTIME_HOUR_SQL = _DAU_HOURS + """
SELECT coalesce(map_from_entries(list((hour, value)) FILTER (WHERE day = 'yesterday')), MAP {}) AS yesterday,
       coalesce(map_from_entries(list((hour, value)) FILTER (WHERE day = 'today')), MAP {}) AS today FROM v
"""

HOURLY_CHART_FILL_SQL = _DAU_HOURS + """
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour,
       coalesce(max(value) FILTER (WHERE day = 'today'), 0) AS today,
       coalesce(max(value) FILTER (WHERE day = 'yesterday'), 0) AS yesterday
FROM range(24) r(h) LEFT JOIN v ON v.hour = lpad(CAST(h AS VARCHAR), 2, '0') GROUP BY h
"""

ORDER_FEED_PUBLISH_SQL = """
SELECT seq, CAST(idx - 1 AS INTEGER) AS row_index,
       to_json(map_from_entries(list_transform(rows[idx].after, lambda x: (x.name, x.value))))::VARCHAR AS value
FROM (SELECT *, generate_subscripts(rows, 1) AS idx FROM (SELECT DISTINCT ON (seq) * FROM order_changes
      WHERE entry_type = 'ROWDATA' AND db = 'shopdb' AND tbl = 'order_info' AND op = 'INSERT'))
"""
