"""Jobs over event logs: action mix, items, pages, sessions, accounts and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import alerts as al
from shoplytics.operators import events as ev
from shoplytics.operators import graph, sessions
from shoplytics.plans.logs_sql import DISTINCT_EVENTS_CTE, EVENTS_CTE, STARTUPS_CTE
from shoplytics.sources.log_table import event_logs, startup_logs
from shoplytics.sources.topics import distinct_logs

EVENT_COLUMNS = ("event_date", "uid", "evid", "pgid", "npgid", "itemid")


def load_distinct_events(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct valid events (equal values once) with the given columns."""
    return distinct_logs(event_logs(spark, data_dir), *(cols or EVENT_COLUMNS))


def load_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with the columns the alert rules read; copies are left in,
    since the alert aggregations are sets keyed by the value fingerprint."""
    return event_logs(spark, data_dir).select("mid", "ts", "fp", "uid", "evid", "itemid")


def event_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of events per action type."""
    return ev.event_mix_daily(load_distinct_events(spark, data_dir, "event_date", "evid"))


def item_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: clicks, coupons, carts, favours and comments."""
    return ev.item_engagement_daily(load_distinct_events(spark, data_dir, "event_date", "evid", "itemid"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page -> next page move counts and shares."""
    return ev.page_transitions(load_distinct_events(spark, data_dir, "pgid", "npgid"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page importance in the page -> next page flow graph."""
    seen = load_distinct_events(spark, data_dir, "pgid", "npgid")
    pages = seen.select(F.explode(F.array_distinct(F.array("pgid", "npgid"))).alias("page")).filter("page IS NOT NULL")
    moves = ev.page_transitions(seen)
    edges = moves.select(F.col("pgid").alias("src"), F.col("npgid").alias("dst"), F.col("ct").alias("w"))
    return graph.page_rank(edges, pages.distinct())


def approx_item_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items drawing at least 1% of item events, with their counts."""
    return ev.heavy_hitter_items(load_distinct_events(spark, data_dir, "itemid"), support=0.01)


def coupon_claim_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily coupon claims, claiming devices, accounts, items and top-device share."""
    return ev.coupon_claim_stats(load_distinct_events(spark, data_dir, "event_date", "uid", "evid", "itemid"))


def device_account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days on which three or more accounts were used."""
    evs = load_distinct_events(spark, data_dir, "event_date", "uid", "evid")
    sus = startup_logs(spark, data_dir).select("log_date", "mid", "uid")
    return ev.device_account_fanout(evs, sus)


def account_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into rings linked by shared devices."""
    evs = event_logs(spark, data_dir).select("uid", "mid")
    sus = startup_logs(spark, data_dir).select("uid", "mid")
    links = evs.unionByName(sus).filter(F.col("uid").isNotNull()).distinct()
    return graph.account_components(links)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per device, split by 30 minutes of inactivity."""
    return sessions.device_sessions(load_distinct_events(spark, data_dir, "uid", "evid"))


def session_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session counts and average session size and length."""
    return sessions.session_daily_stats(device_sessions(spark, data_dir))


def coupon_alerts(
    spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "5 seconds", rule: str = "items"
) -> DataFrame:
    """Throttled coupon alerts (one per device and minute) over all events."""
    return al.coupon_alerts(load_alert_events(spark, data_dir), size, slide, rule)


def coupon_alerts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented rule: three or more accounts claim coupons on one device within
    five minutes without an item click."""
    return coupon_alerts(spark, data_dir, "5 minutes", "5 seconds", "accounts")


def alert_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alerts, alerting devices, items and accounts of the stored item-rule alerts."""
    return al.alert_summary_daily(coupon_alerts(spark, data_dir))


EVENT_MIX_DAILY_SQL = f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE}
SELECT event_date, evid, count(*) AS ct FROM devents GROUP BY ALL
"""

ITEM_ENGAGEMENT_DAILY_SQL = f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE}
SELECT event_date, itemid,
  count(*) FILTER (WHERE evid = 'clickItem') AS clicks, count(*) FILTER (WHERE evid = 'coupon') AS coupons,
  count(*) FILTER (WHERE evid = 'addCart') AS carts, count(*) FILTER (WHERE evid = 'addFavor') AS favors,
  count(*) FILTER (WHERE evid = 'addComment') AS comments
FROM devents WHERE itemid IS NOT NULL GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE}
SELECT pgid, npgid, count(*) AS ct, count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM devents WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid
"""

COUPON_CLAIM_STATS_SQL = f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE},
c AS (SELECT * FROM devents WHERE evid = 'coupon'),
top AS (SELECT event_date, max(n) AS top FROM (SELECT event_date, mid, count(*) AS n FROM c GROUP BY ALL) GROUP BY ALL)
SELECT c.event_date, count(*) AS claims, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts,
       count(DISTINCT itemid) AS items, any_value(top.top) / count(*) AS top_device_share
FROM c JOIN top USING (event_date) GROUP BY c.event_date
"""

DEVICE_ACCOUNT_FANOUT_SQL = f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE}, {STARTUPS_CTE},
l AS (SELECT event_date AS log_date, mid, uid FROM events WHERE uid IS NOT NULL
      UNION SELECT log_date, mid, uid FROM startups WHERE uid IS NOT NULL),
a AS (SELECT log_date, mid, count(DISTINCT uid) AS accounts FROM l GROUP BY ALL HAVING count(DISTINCT uid) >= 3)
SELECT a.log_date, a.mid, a.accounts,
  (SELECT count(*) FROM devents e WHERE e.event_date = a.log_date AND e.mid = a.mid AND e.evid = 'coupon') AS coupons,
  (SELECT count(*) FROM devents e WHERE e.event_date = a.log_date AND e.mid = a.mid AND e.evid = 'clickItem') AS clicks
FROM a
"""

DEVICE_SESSIONS_SQL = f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE},
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY mid ORDER BY ts) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS brk
      FROM devents),
s AS (SELECT *, sum(brk) OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE evid = 'coupon') AS coupons, count(*) FILTER (WHERE evid = 'clickItem') AS clicks,
       count(DISTINCT uid) AS accounts
FROM s GROUP BY mid, sid
"""

SESSION_DAILY_STATS_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(session_start / 86400000) AS INTEGER) AS DATE) AS session_date,
       count(*) AS sessions, count(DISTINCT mid) AS devices, avg(events) AS avg_events,
       avg((session_end - session_start) / 1000.0) AS avg_seconds
FROM ({DEVICE_SESSIONS_SQL}) GROUP BY 1
"""


def _alerts_sql(size_ms: int, slide_ms: int, target: str) -> str:
    k = size_ms // slide_ms
    return f"""
WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE},
ew AS (SELECT mid, uid, evid, itemid, ts,
              unnest(generate_series(CAST(floor(ts / {slide_ms}) AS BIGINT) - {k - 1}, CAST(floor(ts / {slide_ms}) AS BIGINT))) AS w
       FROM devents),
win AS (SELECT mid, w,
          list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
          list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
          coalesce(bool_or(evid = 'clickItem'), false) AS clicked,
          list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL) AS events
        FROM ew GROUP BY mid, w),
al AS (SELECT mid || '_' || CAST(floor((w * {slide_ms} + {size_ms}) / 60000) AS BIGINT) AS alert_id, mid,
              coalesce(uids, []) AS uids, coalesce(item_ids, []) AS item_ids, coalesce(events, []) AS events,
              w * {slide_ms} + {size_ms} AS ts
       FROM win WHERE len(coalesce({target}, [])) >= 3 AND NOT clicked)
SELECT alert_id, mid, uids, item_ids, events, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn FROM al) WHERE rn = 1
"""


COUPON_ALERTS_SQL = _alerts_sql(30_000, 5_000, "item_ids")
COUPON_ALERTS_BY_ACCOUNT_SQL = _alerts_sql(300_000, 5_000, "uids")

ALERT_SUMMARY_DAILY_SQL = f"""
WITH a AS ({COUPON_ALERTS_SQL}),
d AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS DATE) AS alert_date FROM a)
SELECT alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices,
  (SELECT count(DISTINCT x) FROM (SELECT unnest(item_ids) AS x FROM d d2 WHERE d2.alert_date = d.alert_date)) AS items,
  (SELECT count(DISTINCT x) FROM (SELECT unnest(uids) AS x FROM d d2 WHERE d2.alert_date = d.alert_date)) AS accounts
FROM d GROUP BY alert_date
"""
