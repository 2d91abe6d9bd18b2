"""Streaming jobs run as replays of the landed topics and change feed.

Each job starts its Structured Streaming query (or queries) over the landed
files with an ``availableNow`` trigger, waits for the replay to finish and
returns the table the stream maintains.  Pass ``trigger=REALTIME_TRIGGER``
and a long-lived ``base`` folder to run the same job continuously;
``source`` points a job at a folder of part files instead of the landed
table (e.g. one file per landed batch) or, for the log topics, at a broker:
``kafka://host1:9092,host2:9092/shop_event``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.activity import DAU_COLUMNS
from shoplytics.operators.orders import ORDER_TABLE_COLUMNS, existing_orders, flag_first_orders
from shoplytics.plans.orders import ORDER_SCHEMA, ORDER_TABLE
from shoplytics.plans.logs_sql import DISTINCT_EVENTS_CTE, EVENTS_CTE, STARTUPS_CTE
from shoplytics.plans.orders_sql import ORDERS_CTE
from shoplytics.sinks.tables import new_run_dir, read_or_empty
from shoplytics.sources.log_table import LOG_COLUMNS, LOG_FIELDS, LOG_TABLE, read_logs
from shoplytics.sources.tables import CHANGE_SCHEMA, ORDER_LINE_SCHEMA, read_folder_stream, read_table, read_table_stream
from shoplytics.sources.topics import topic_stream
from shoplytics.streaming import activity as sa
from shoplytics.streaming import collector as sc
from shoplytics.streaming import events as se
from shoplytics.streaming import logs as sl
from shoplytics.streaming import orders as so
from shoplytics.streaming import sale_lines as ss
from shoplytics.streaming import seen_devices as sd
from shoplytics.streaming import trending as st
from shoplytics.streaming.runner import paths, run_until_done

DAU_SCHEMA = (
    "log_date date, mid string, uid string, appid string, area string, os string, ch string, vs string, "
    "type string, ts bigint, log_hour string, partition int, offset bigint"
)
ORDER_STATE_SCHEMA = (
    "id string, last_seq bigint, row_index int, deleted boolean, user_id string, order_status string, "
    "total_amount string, create_time string, operate_time string, tracking_no string, placed_date date"
)


def change_stream(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """The landed change feed, or a folder of its part files, as a stream."""
    if source:
        return read_folder_stream(spark, source, CHANGE_SCHEMA, max_files)
    return read_table_stream(spark, data_dir, "order_changes", CHANGE_SCHEMA, max_files)


def dau_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Daily-active-device table kept by the start-up stream."""
    p = paths(base or new_run_dir(spark, "dau_stream"))
    src = topic_stream(spark, data_dir, "startup_topic", source, max_files)
    run_until_done(sa.start_dau_stream(src, p["table"], p["rejects"], p["checkpoint"], trigger=trigger))
    return read_or_empty(spark, p["table"], DAU_SCHEMA).select(*DAU_COLUMNS)


def stream_dau_hourly(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Hourly active-device counts per day, refreshed for the days each batch touches."""
    p = paths(base or new_run_dir(spark, "stream_dau_hourly"))
    hourly = f"{p['table']}_hourly"
    src = topic_stream(spark, data_dir, "startup_topic", source, max_files)
    run_until_done(
        sa.start_dau_stream(src, p["table"], p["rejects"], p["checkpoint"], hourly, trigger=trigger)
    )
    return read_or_empty(spark, hourly, "log_hour string, ct bigint, log_date date").select("log_date", "log_hour", "ct")


def order_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Order table kept by the change-feed stream: inserts only, phone masked."""
    p = paths(base or new_run_dir(spark, "order_stream"))
    src = change_stream(spark, data_dir, source, max_files)
    run_until_done(so.start_order_stream(src, p["table"], p["rejects"], p["checkpoint"], trigger=trigger))
    return read_or_empty(spark, p["table"], ORDER_SCHEMA).select(*ORDER_TABLE_COLUMNS)


def stream_hourly_gmv(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Orders and revenue per day and hour, refreshed for the hours each batch touches."""
    p = paths(base or new_run_dir(spark, "stream_hourly_gmv"))
    hourly = f"{p['table']}_hourly"
    src = change_stream(spark, data_dir, source, max_files)
    run_until_done(
        so.start_order_stream(src, p["table"], p["rejects"], p["checkpoint"], hourly, trigger=trigger)
    )
    schema = "create_hour string, orders bigint, amount decimal(18,2), create_date date"
    return read_or_empty(spark, hourly, schema).select("create_date", "create_hour", "orders", "amount")


def first_order_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Orders with the first-order flag, from the order stream and its table of first orders."""
    p = paths(base or new_run_dir(spark, "first_order_stream"))
    firsts = f"{p['table']}_firsts"
    src = change_stream(spark, data_dir, source, max_files)
    run_until_done(
        so.start_order_stream(src, p["table"], p["rejects"], p["checkpoint"], firsts_table=firsts, trigger=trigger)
    )
    orders = read_or_empty(spark, p["table"], ORDER_SCHEMA)
    flagged = flag_first_orders(orders, read_or_empty(spark, firsts, "user_id string, first_id string, first_date date"))
    return flagged.select("id", "user_id", "create_time", "create_date", "total_amount", "first_order")


def order_current_state(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Each order's state after every insert, update and delete, kept by a stream of changes."""
    p = paths(base or new_run_dir(spark, "order_current_state"))
    src = change_stream(spark, data_dir, source, max_files)
    run_until_done(so.start_order_state_stream(src, p["table"], p["checkpoint"], trigger=trigger))
    return existing_orders(read_or_empty(spark, p["table"], ORDER_STATE_SCHEMA))


ALERT_INDEX_SCHEMA = (
    "alert_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, ts bigint, "
    "alert_date date"
)


def coupon_alert_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
    size: str = "30 seconds", slide: str = "5 seconds", rule: str = "items",
) -> DataFrame:
    """Coupon-abuse alert index kept by the event stream, one alert per device and minute."""
    base = base or new_run_dir(spark, "coupon_alert_stream")
    p = paths(base)
    src = topic_stream(spark, data_dir, "event_topic", source, max_files)
    run_until_done(
        se.start_alert_stream(src, f"{base}/events", p["table"], p["rejects"], p["checkpoint"], size, slide, rule, trigger=trigger)
    )
    return read_or_empty(spark, p["table"], ALERT_INDEX_SCHEMA).select("alert_id", "mid", "uids", "item_ids", "events", "ts")


def stream_minute_event_counts(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Per-minute counts of each action type, updated for the minutes each batch touches."""
    base = base or new_run_dir(spark, "stream_minute_event_counts")
    p = paths(base)
    src = topic_stream(spark, data_dir, "event_topic", source, max_files)
    run_until_done(se.start_minute_counts(src, f"{base}/events", p["table"], p["rejects"], p["checkpoint"], trigger=trigger))
    return read_or_empty(spark, p["table"], "minute timestamp, evid string, ct bigint, minute_date date").select(
        "minute", "evid", "ct"
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Device sessions (30 quiet minutes end a session) kept by the event stream."""
    base = base or new_run_dir(spark, "stream_device_sessions")
    p = paths(base)
    src = topic_stream(spark, data_dir, "event_topic", source, max_files)
    run_until_done(se.start_session_stream(src, f"{base}/events", p["table"], p["rejects"], p["checkpoint"], trigger=trigger))
    schema = (
        "mid string, session_start bigint, session_end bigint, events bigint, coupons bigint, clicks bigint, "
        "accounts bigint, start_date date"
    )
    return read_or_empty(spark, p["table"], schema).select(
        "mid", "session_start", "session_end", "events", "coupons", "clicks", "accounts"
    )


def trending_items_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """The ten products clicked most in each hour that ends at a multiple of five minutes."""
    base = base or new_run_dir(spark, "trending_items_stream")
    p = paths(base)
    src = topic_stream(spark, data_dir, "event_topic", source, max_files)
    run_until_done(st.start_trending_stream(src, f"{base}/events", p["table"], p["rejects"], p["checkpoint"], trigger=trigger))
    schema = "window_end bigint, rank int, itemid string, clicks bigint, end_day bigint"
    return read_or_empty(spark, p["table"], schema).drop("end_day")


ALERT_HISTORY_SCHEMA = ALERT_INDEX_SCHEMA.replace("alert_date date", "replaced_by bigint, alert_date date")


def alert_index_history(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
    size: str = "30 seconds", slide: str = "5 seconds", rule: str = "items",
) -> DataFrame:
    """Every alert that the alert stream raised, with the end of the later window that replaced it."""
    base = base or new_run_dir(spark, "alert_index_history")
    p = paths(base)
    src = topic_stream(spark, data_dir, "event_topic", source, max_files)
    run_until_done(
        se.start_alert_stream(
            src, f"{base}/events", p["table"], p["rejects"], p["checkpoint"], size, slide, rule,
            history=f"{base}/history", trigger=trigger,
        )
    )
    history = read_or_empty(spark, f"{base}/history", ALERT_HISTORY_SCHEMA)
    return history.select("alert_id", "mid", "uids", "item_ids", "events", "ts", "replaced_by")


def stream_event_reject_quarantine(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Event records that no event job can use, with the reason; every event stream keeps this table."""
    p = paths(base or new_run_dir(spark, "stream_event_reject_quarantine"))
    src = topic_stream(spark, data_dir, "event_topic", source, max_files)
    run_until_done(se.start_reject_stream(src, p["rejects"], p["checkpoint"], trigger))
    return sl.read_rejects(spark, p["rejects"])


def log_table_load(
    spark: SparkSession, data_dir: str, base: str | None = None, startup_source: str | None = None,
    event_source: str | None = None, max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Both log topics as one table of typed rows, each log once.

    With ``base=data_dir`` the table lies where the log jobs look for it, so they
    no longer parse the topics.
    """
    base = base or new_run_dir(spark, "log_table_load")
    topics = {
        "startup": topic_stream(spark, data_dir, "startup_topic", startup_source, max_files),
        "event": topic_stream(spark, data_dir, "event_topic", event_source, max_files),
    }
    run_until_done(
        sl.start_log_table(topics, f"{base}/{LOG_TABLE}", f"{base}/{LOG_TABLE}_rejects", f"{base}/{LOG_TABLE}_checkpoint", trigger=trigger)
    )
    return read_logs(spark, f"{base}/{LOG_TABLE}").select(*LOG_COLUMNS)


def order_table_load(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """The order table where, with ``base=data_dir``, the order reports look for it instead of reading the change feed."""
    base = base or new_run_dir(spark, "order_table_load")
    table = f"{base}/{ORDER_TABLE}"
    src = change_stream(spark, data_dir, source, max_files)
    run_until_done(so.start_order_stream(src, table, f"{table}_rejects", f"{table}_checkpoint", trigger=trigger))
    return read_or_empty(spark, table, ORDER_SCHEMA)


def sale_line_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    line_source: str | None = None, max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Sold order lines with their order, buyer and product, kept as orders and lines arrive in any order."""
    base = base or new_run_dir(spark, "sale_line_stream")
    p = paths(base)
    if line_source:
        lines = read_folder_stream(spark, line_source, ORDER_LINE_SCHEMA, max_files)
    else:
        lines = read_table_stream(spark, data_dir, "order_details", ORDER_LINE_SCHEMA, max_files)
    run_until_done(
        ss.start_sale_line_stream(
            change_stream(spark, data_dir, source, max_files), lines, read_table(spark, data_dir, "user_profiles"),
            read_table(spark, data_dir, "sku_catalog"), f"{base}/orders", p["table"], p["checkpoint"], trigger=trigger,
        )
    )
    return read_or_empty(spark, p["table"], ss.LINE_SCHEMA).drop("order_range")


def seen_device_set(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """The devices seen on each day; the stream passes on one start-up of each."""
    base = base or new_run_dir(spark, "seen_device_set")
    p = paths(base)
    src = topic_stream(spark, data_dir, "startup_topic", source, max_files)
    run_until_done(sd.start_seen_device_stream(src, base, p["rejects"], p["checkpoint"], trigger=trigger))
    return sd.seen_devices(spark, base)


POST_SCHEMA = "request_id string, received_at timestamp, client_ip string, user_agent string, body string"


def log_collector_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, source: str | None = None,
    max_files: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Raw posts stamped, archived and sent to their topic as they arrive; returns the archive."""
    base = base or new_run_dir(spark, "log_collector_stream")
    if source:
        posts = read_folder_stream(spark, source, POST_SCHEMA, max_files)
    else:
        posts = read_table_stream(spark, data_dir, "log_posts", POST_SCHEMA, max_files)
    run_until_done(sc.start_collector_stream(posts, base, paths(base)["checkpoint"], trigger))
    return sc.archived_logs(spark, base)


def _log_rows_sql(name: str, topic: str) -> str:
    """Logs of one topic, each once, from the CTE of its valid records."""
    absent = {"startup": ("evid", "pgid", "npgid", "itemid"), "event": ("vs",)}[name]
    fields = ", ".join(f"json_extract_string(value, '$.{f}') AS {f}" if f in absent else f"any_value({f}) AS {f}" for f in LOG_FIELDS)
    return (
        f"""SELECT '{name}' AS topic, min((partition, "offset"))[1] AS partition, min((partition, "offset"))[2] AS "offset", """
        f"min(msg_time) AS msg_time, any_value({'log' if name == 'startup' else 'event'}_date) AS log_date, "
        f"any_value(log_hour) AS log_hour, any_value(ts) AS ts, any_value(mid) AS mid, {fields} FROM {topic} GROUP BY value"
    )


LOG_TABLE_LOAD_SQL = f"WITH {STARTUPS_CTE}, {EVENTS_CTE} {_log_rows_sql('startup', 'startups')} UNION ALL {_log_rows_sql('event', 'events')}"

SEEN_DEVICE_SET_SQL = f"WITH {STARTUPS_CTE} SELECT DISTINCT log_date, mid FROM startups WHERE log_date IS NOT NULL"

SALE_LINE_STREAM_SQL = (
    f"WITH {ORDERS_CTE} SELECT l.id AS line_id, l.order_id, l.sku_id, l.sku_num, "
    "TRY_CAST(l.order_price * l.sku_num AS DECIMAL(18,2)) AS amount, o.user_id, o.province_id, o.create_time, "
    "u.gender AS user_gender, CAST(u.user_level AS INTEGER) AS user_level, s.sku_name "
    "FROM (SELECT DISTINCT ON (id) * FROM order_details) l LEFT JOIN orders o ON o.id = CAST(l.order_id AS VARCHAR) "
    "LEFT JOIN user_profiles u ON CAST(u.id AS VARCHAR) = o.user_id LEFT JOIN sku_catalog s ON s.sku_id = l.sku_id"
)

# Each click counts in the twelve windows that hold it; sums beyond 64 bits are left out.
TRENDING_ITEMS_STREAM_SQL = (
    f"WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE}, "
    "clicks AS (SELECT itemid, CAST(ts AS HUGEINT) - ((CAST(ts AS HUGEINT) % 300000) + 300000) % 300000 AS slot "
    "FROM devents WHERE evid = 'clickItem' AND itemid IS NOT NULL), "
    "ends AS (SELECT itemid, slot + 300000 * unnest(range(1, 13)) AS window_end FROM clicks), "
    "counts AS (SELECT window_end, itemid, count(*) AS clicks FROM ends WHERE window_end - 3600000 >= -9223372036854775808 "
    "AND window_end <= 9223372036854775807 GROUP BY ALL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY clicks DESC, itemid) AS rank FROM counts) "
    "SELECT CAST(window_end AS BIGINT) AS window_end, CAST(rank AS INTEGER) AS rank, itemid, clicks FROM ranked WHERE rank <= 10"
)
