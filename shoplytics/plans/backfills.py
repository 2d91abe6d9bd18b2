"""Backfills: rebuild date ranges of the stream-maintained tables from the raw topics.

Both jobs recompute the range with the batch operators, which give the same
rows as the streams, and replace only the affected date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.timecols import utc_date_from_millis
from shoplytics.operators import activity as act
from shoplytics.operators import alerts as al
from shoplytics.plans.activity import load_startups
from shoplytics.plans.events import load_alert_events
from shoplytics.sinks.tables import new_run_dir, read_or_empty, replace_partitions, table_exists
from shoplytics.streaming.activity import DAU_TABLE_COLUMNS

BACKFILL_FROM = "2026-05-08"
BACKFILL_TO = "2026-05-11"


def dau_backfill_range(
    spark: SparkSession, data_dir: str, date_from: str = BACKFILL_FROM, date_to: str = BACKFILL_TO,
    table: str | None = None,
) -> DataFrame:
    """Recompute DAU rows for ``date_from..date_to`` (inclusive) and replace
    exactly those date partitions of the DAU table; return the range."""
    path = table or new_run_dir(spark, "dau_table")
    lo, hi = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    sus = load_startups(spark, data_dir).filter(F.col("log_date").between(F.lit(lo), F.lit(hi)))
    rows = act.daily_devices(sus).select(*DAU_TABLE_COLUMNS)
    in_range = F.col("log_date").between(F.lit(lo), F.lit(hi))
    replace_partitions(rows, path, "log_date", in_range)
    stored = read_or_empty(spark, path, rows.schema).filter(in_range)
    return stored.select(*act.DAU_COLUMNS)


def _ms(day: str) -> int:
    return int(dt.datetime.combine(dt.date.fromisoformat(day), dt.time(), dt.timezone.utc).timestamp() * 1000)


def coupon_alert_backfill(
    spark: SparkSession, data_dir: str, t1: int | None = None, t2: int | None = None,
    size: str = "5 minutes", slide: str = "5 seconds", rule: str = "accounts", m: int = 3,
    index: str | None = None,
) -> DataFrame:
    """Recompute alerts whose window ends in ``[t1, t2)`` (epoch ms) with the given
    rule and window, replace the index's alerts in that range (other alerts
    stay), and return the index's alerts in the range."""
    t1 = _ms(BACKFILL_FROM) if t1 is None else t1
    t2 = _ms(BACKFILL_TO) if t2 is None else t2
    size_ms = al.parse_duration_ms(size)
    path = index or new_run_dir(spark, "alert_index")
    evs = load_alert_events(spark, data_dir).filter(
        (F.col("ts") >= F.lit(t1 - size_ms)) & (F.col("ts") < F.lit(t2))
    )
    in_range = (F.col("ts") >= F.lit(t1)) & (F.col("ts") < F.lit(t2))
    alerts = al.coupon_alerts(evs, size, slide, rule, m, ends_in=(t1, t2))
    fresh = alerts.withColumn("alert_date", utc_date_from_millis(F.col("ts")))
    first, last = (dt.date(1970, 1, 1) + dt.timedelta(days=t // 86_400_000) for t in (t1, t2 - 1))
    days = F.col("alert_date").between(F.lit(first), F.lit(last))
    if table_exists(spark, path):
        kept = read_or_empty(spark, path, fresh.schema).filter(days & ~in_range)
        fresh = al.throttle(kept.unionByName(fresh)).withColumn("alert_date", utc_date_from_millis(F.col("ts")))
    replace_partitions(fresh, path, "alert_date", days)
    return read_or_empty(spark, path, fresh.schema).filter(days & in_range).select(*al.ALERT_COLUMNS)
