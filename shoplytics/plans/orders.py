"""Jobs over the order change feed: revenue, buyers, order state and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import orders as ops
from shoplytics.plans import REPORT_DATE
from shoplytics.plans.orders_sql import ALL_ROWS_CTE, IMAGE, INS_ROWS_CTE, ORDERS_CTE, VALID_ORDER_CONDITION
from shoplytics.sinks.tables import read_or_empty, table_exists
from shoplytics.sources.tables import read_table

CHANGES = "order_changes"
# The table that the order stream keeps, where a data folder has one.
ORDER_TABLE = "order_table"
ORDER_SCHEMA = (
    ", ".join(f"{c} string" for c in ops.ORDER_TABLE_COLUMNS if c not in ("total_amount", "create_date", "create_hour"))
    + ", total_amount decimal(18,2), create_date date, create_hour string, seq bigint, row_index int"
)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders of a data folder, from its order table if it has one, or else from the change feed."""
    if table_exists(spark, f"{data_dir}/{ORDER_TABLE}"):
        return read_or_empty(spark, f"{data_dir}/{ORDER_TABLE}", ORDER_SCHEMA)
    return ops.orders(read_table(spark, data_dir, CHANGES))


def gmv_total(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Order revenue of one day, whatever the status."""
    return ops.gmv_total(load_orders(spark, data_dir), day)


def gmv_hourly(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Order revenue of one day per creation hour."""
    return ops.gmv_hourly(load_orders(spark, data_dir), day)


def new_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buyers and how many placed their first order ever that day."""
    return ops.new_buyers_daily(load_orders(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's buyers who ordered on an earlier day."""
    return ops.repeat_purchase_rate(load_orders(spark, data_dir))


def buyer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: orders, total and average spend, first and last order time."""
    return ops.buyer_lifetime_value(load_orders(spark, data_dir))


def province_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue per province."""
    return ops.province_gmv_daily(load_orders(spark, data_dir), read_table(spark, data_dir, "provinces"))


def payment_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, revenue and order share per payment method."""
    return ops.payment_mix_daily(load_orders(spark, data_dir))


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's state after every insert, update and delete."""
    return ops.order_current_state(read_table(spark, data_dir, CHANGES))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order status change in the feed."""
    return ops.order_status_history(read_table(spark, data_dir, CHANGES))


def net_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue before and after cancelled or deleted orders."""
    changes = read_table(spark, data_dir, CHANGES)
    return ops.net_gmv_daily(ops.orders(changes), changes)


def order_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-order rows the order job cannot load, with the reason."""
    return ops.rejected_inserts(ops.insert_rows(read_table(spark, data_dir, CHANGES)))


def cdc_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, row changes and landed copies of the change feed."""
    return ops.change_audit(read_table(spark, data_dir, CHANGES))


GMV_TOTAL_SQL = f"""
WITH {ORDERS_CTE}
SELECT CAST(sum(total_amount) AS DOUBLE) AS sum_amount FROM orders WHERE create_date = DATE '{REPORT_DATE}'
"""

GMV_HOURLY_SQL = f"""
WITH {ORDERS_CTE}
SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS sum_amount
FROM orders WHERE create_date = DATE '{REPORT_DATE}' GROUP BY create_hour
"""

_FIRSTS = """
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY create_time, seq, id) AS rn
           FROM orders WHERE user_id IS NOT NULL) WHERE rn = 1)
"""

NEW_BUYERS_DAILY_SQL = f"""
WITH {ORDERS_CTE}, {_FIRSTS}
SELECT o.create_date, count(DISTINCT o.user_id) AS buyers,
       (SELECT count(*) FROM firsts f WHERE f.create_date = o.create_date) AS new_buyers
FROM orders o WHERE o.user_id IS NOT NULL GROUP BY o.create_date
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {ORDERS_CTE},
d AS (SELECT DISTINCT user_id, create_date FROM orders WHERE user_id IS NOT NULL),
m AS (SELECT user_id, min(create_date) AS first_date FROM d GROUP BY user_id)
SELECT create_date, count(*) AS buyers, count(*) FILTER (WHERE create_date > first_date) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE create_date > first_date) AS DOUBLE) / count(*) AS share
FROM d JOIN m USING (user_id) GROUP BY create_date
"""

BUYER_LIFETIME_VALUE_SQL = f"""
WITH {ORDERS_CTE}
SELECT user_id, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(avg(total_amount) AS DOUBLE) AS avg_amount, min(create_time) AS first_order_time,
       max(create_time) AS last_order_time
FROM orders WHERE user_id IS NOT NULL GROUP BY user_id
"""

PROVINCE_GMV_DAILY_SQL = f"""
WITH {ORDERS_CTE}
SELECT o.create_date, o.province_id, any_value(p.province_name) AS province_name, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(18,2)) AS amount
FROM orders o LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = o.province_id
GROUP BY o.create_date, o.province_id
"""

PAYMENT_MIX_DAILY_SQL = f"""
WITH {ORDERS_CTE}
SELECT create_date, payment_way, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY create_date) AS share
FROM orders GROUP BY create_date, payment_way
"""

_STATE = f"""
keyed AS (
  SELECT CASE WHEN op = 'DELETE' THEN {IMAGE('r.before', 'id')} ELSE {IMAGE('r.after', 'id')} END AS id,
         seq, row_index, op = 'DELETE' AS deleted,
         {IMAGE('r.after', 'user_id')} AS user_id, {IMAGE('r.after', 'order_status')} AS order_status,
         {IMAGE('r.after', 'total_amount')} AS total_amount, {IMAGE('r.after', 'create_time')} AS create_time,
         {IMAGE('r.after', 'operate_time')} AS operate_time, {IMAGE('r.after', 'tracking_no')} AS tracking_no
  FROM chg_rows WHERE op IN ('INSERT', 'UPDATE', 'DELETE')),
state AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn
          FROM keyed WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
"""

ORDER_CURRENT_STATE_SQL = f"""
WITH {ALL_ROWS_CTE}, {_STATE}
SELECT id, user_id, order_status, TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS total_amount,
       create_time, operate_time, tracking_no, seq AS last_seq
FROM state WHERE NOT deleted
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH {ALL_ROWS_CTE}
SELECT {IMAGE('r.after', 'id')} AS id, seq, CAST(row_index AS INTEGER) AS row_index, exec_time,
       {IMAGE('r.before', 'order_status')} AS from_status, {IMAGE('r.after', 'order_status')} AS to_status
FROM chg_rows WHERE op = 'UPDATE'
  AND {IMAGE('r.before', 'order_status')} IS DISTINCT FROM {IMAGE('r.after', 'order_status')}
"""

NET_GMV_DAILY_SQL = f"""
WITH {ORDERS_CTE}, {ALL_ROWS_CTE}, {_STATE},
j AS (SELECT o.create_date, o.total_amount,
             (s.id IS NULL OR s.deleted OR coalesce(s.order_status = '1003', false)) AS cancelled
      FROM orders o LEFT JOIN state s ON s.id = o.id)
SELECT create_date, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS gross_amount,
       count(*) FILTER (WHERE cancelled) AS cancelled,
       CAST(coalesce(sum(total_amount), 0) - coalesce(sum(total_amount) FILTER (WHERE cancelled), 0)
            AS DECIMAL(18,2)) AS net_amount
FROM j GROUP BY create_date
"""

ORDER_REJECT_QUARANTINE_SQL = f"""
WITH {INS_ROWS_CTE}
SELECT seq, CAST(row_index AS INTEGER) AS row_index, id, create_time,
       CASE WHEN id IS NULL OR id = '' THEN 'bad_id' ELSE 'bad_create_time' END AS reason
FROM ins_rows WHERE NOT coalesce({VALID_ORDER_CONDITION}, false)
"""

CDC_CHANGE_AUDIT_SQL = """
SELECT CAST(exec_time AS DATE) AS change_date, db, tbl, op, entry_type,
       count(DISTINCT seq) AS entries,
       (SELECT 0) + sum(CASE WHEN first THEN coalesce(len(rows), 0) ELSE 0 END) AS row_changes,
       count(*) - count(DISTINCT seq) AS copies
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY log_pos) = 1 AS first FROM order_changes)
GROUP BY ALL
"""
