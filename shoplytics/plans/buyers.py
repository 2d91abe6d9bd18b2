"""Jobs that put orders beside the buyer's app activity, alerts and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import attribution, order_book, payments, recommend
from shoplytics.plans.activity import load_startups
from shoplytics.plans.events import COUPON_ALERTS_SQL, coupon_alerts, load_distinct_events
from shoplytics.plans.logs_sql import EVENTS_CTE, STARTUPS_CTE
from shoplytics.plans.orders import load_orders
from shoplytics.plans.orders_sql import IMAGE, ORDERS_CTE
from shoplytics.plans.sales import load_lines
from shoplytics.plans.streams import ALERT_INDEX_SCHEMA
from shoplytics.sinks.tables import read_or_empty, stored
from shoplytics.sources.tables import read_table


def coupon_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold order lines with the buyer's last coupon claim for the product."""
    events = load_distinct_events(spark, data_dir, "evid", "uid", "itemid")
    return attribution.coupon_attribution(events, load_orders(spark, data_dir), read_table(spark, data_dir, "order_details"))


def orders_after_alerts(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """Orders whose buyer had been named in a coupon-abuse alert, from the alert index at ``index``
    or, without one, from all events."""
    if index:
        alerts = read_or_empty(spark, index, ALERT_INDEX_SCHEMA)
    else:
        # Read twice below; a device's windows are slid over its events once.
        alerts = stored(coupon_alerts(spark, data_dir).select("alert_id", "uids", "ts"), "alerts")
    return attribution.orders_after_alerts(load_orders(spark, data_dir), alerts)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with refunds due, missing payments or wrong amounts, and payments without an order."""
    return payments.reconciled_payments(read_table(spark, data_dir, "order_changes"))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order was created, paid, shipped, received, cancelled or deleted."""
    return order_book.order_lifecycle(read_table(spark, data_dir, "order_changes"))


def order_book_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their amount in each status at the end of each day."""
    return order_book.order_book_daily(read_table(spark, data_dir, "order_changes"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product how many accounts clicked, carted and ordered it."""
    events = load_distinct_events(spark, data_dir, "evid", "uid", "itemid")
    return attribution.purchase_funnel(events, load_orders(spark, data_dir), read_table(spark, data_dir, "order_details"))


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, buyers, orders and revenue by install channel and day of the first start-up."""
    return attribution.channel_revenue(load_startups(spark, data_dir), load_orders(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten products for each account that it has not touched yet."""
    events = load_distinct_events(spark, data_dir, "evid", "uid", "itemid")
    seen = stored(recommend.interactions(events, load_lines(spark, data_dir)), "interactions")
    if seen.isEmpty():
        return spark.createDataFrame([], "user int, rank int, item int, score double")
    return recommend.recommendations(recommend.fit_preferences(seen), seen, k)


_CREATE_MS = "epoch_ms(strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))"

COUPON_ORDER_ATTRIBUTION_SQL = f"""
WITH {EVENTS_CTE}, {ORDERS_CTE},
claims AS (SELECT uid, itemid, ts, min(mid) AS mid FROM events
           WHERE evid = 'coupon' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL)
SELECT l.id AS line_id, l.order_id, o.user_id, l.sku_id, c.ts AS claim_ts, c.mid AS claim_mid
FROM (SELECT DISTINCT ON (id) * FROM order_details) l JOIN orders o ON o.id = CAST(l.order_id AS VARCHAR)
JOIN claims c ON c.uid = o.user_id AND c.itemid = CAST(l.sku_id AS VARCHAR) AND c.ts <= {_CREATE_MS}
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts DESC) = 1
"""

ORDERS_AFTER_ALERTS_SQL = f"""
WITH {ORDERS_CTE}, alerts AS (SELECT * FROM ({COUPON_ALERTS_SQL}))
SELECT o.id, o.user_id, o.create_time, o.total_amount, count(*) AS alerts, max((a.ts, a.alert_id))[2] AS last_alert_id
FROM orders o JOIN alerts a ON list_contains(a.uids, o.user_id) AND a.ts <= {_CREATE_MS}
GROUP BY ALL
"""


def _latest_sql(tbl: str, ops: str, columns: tuple[str, ...]) -> str:
    values = ", ".join(f"{IMAGE('i', c)} AS {c}" for c in ("id", *columns))
    return (
        f"SELECT op, {values} FROM (SELECT *, CASE WHEN op = 'DELETE' THEN rows[n].before ELSE rows[n].after END AS i FROM ("
        f"SELECT *, generate_subscripts(rows, 1) AS n FROM (SELECT DISTINCT ON (seq) * FROM order_changes "
        f"WHERE entry_type = 'ROWDATA' AND db = 'shopdb' AND tbl = '{tbl}' AND op IN ({ops})))) "
        f"WHERE {IMAGE('i', 'id')} <> '' QUALIFY row_number() OVER (PARTITION BY {IMAGE('i', 'id')} ORDER BY seq DESC, n DESC) = 1"
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT id, op = 'DELETE' AS deleted, coalesce(order_status, '') AS status, TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) AS amount
           FROM ({_latest_sql('order_info', "'INSERT', 'UPDATE', 'DELETE'", ('order_status', 'total_amount'))})),
p AS (SELECT nullif(order_id, '') AS order_id, sum(TRY_CAST(trim(total_amount) AS DECIMAL(18,2))) AS paid, count(*) AS n
      FROM ({_latest_sql('payment_info', "'INSERT'", ('order_id', 'total_amount'))}) GROUP BY 1)
SELECT coalesce(id, order_id) AS order_id,
  CASE WHEN n > 0 AND id IS NULL THEN 'no_order' WHEN n > 0 AND (deleted OR status = '1003') THEN 'refund_due'
       WHEN n IS NULL AND NOT deleted AND status IN ('1002', '1004', '1005') THEN 'no_payment'
       WHEN n > 0 AND amount <> paid THEN 'amount' END AS issue,
  amount AS order_amount, CAST(paid AS DECIMAL(18,2)) AS paid_amount, coalesce(n, 0) AS payments
FROM o FULL JOIN p ON o.id = p.order_id WHERE issue IS NOT NULL
"""

_CHANGED_ORDERS_CTE = f"""changed AS (SELECT DISTINCT ON (seq, n) seq, n AS row_index, op, exec_time, {IMAGE('i', 'id')} AS id,
  {IMAGE('i', 'order_status')} AS status, TRY_CAST(trim({IMAGE('i', 'total_amount')}) AS DECIMAL(18,2)) AS amount
  FROM (SELECT *, CASE WHEN op = 'DELETE' THEN rows[n].before ELSE rows[n].after END AS i FROM (
    SELECT *, generate_subscripts(rows, 1) AS n FROM order_changes
    WHERE entry_type = 'ROWDATA' AND db = 'shopdb' AND tbl = 'order_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')))
  WHERE {IMAGE('i', 'id')} <> '')"""

ORDER_LIFECYCLE_SQL = f"""
WITH {_CHANGED_ORDERS_CTE}
SELECT id, min(exec_time) FILTER (op = 'INSERT') AS created_at, min(exec_time) FILTER (op <> 'DELETE' AND status = '1002') AS paid_at,
  min(exec_time) FILTER (op <> 'DELETE' AND status = '1004') AS shipped_at, min(exec_time) FILTER (op <> 'DELETE' AND status = '1005') AS received_at,
  min(exec_time) FILTER (op <> 'DELETE' AND status = '1003') AS cancelled_at, max(exec_time) FILTER (op = 'DELETE') AS deleted_at
FROM changed GROUP BY id
"""

ORDER_BOOK_DAILY_SQL = f"""
WITH {_CHANGED_ORDERS_CTE},
days AS (SELECT CAST(unnest(generate_series(min(exec_time)::DATE, max(exec_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM changed),
states AS (SELECT day, id, op, status, amount FROM days JOIN changed ON exec_time::DATE <= day
           QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY seq DESC, row_index DESC) = 1)
SELECT day, status AS order_status, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM states WHERE op <> 'DELETE' GROUP BY ALL
"""

PURCHASE_FUNNEL_SQL = f"""
WITH {EVENTS_CTE}, {ORDERS_CTE},
clicks AS (SELECT uid, itemid, min(ts) AS t FROM events WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL),
carts AS (SELECT c.uid, c.itemid, min(ts) AS t FROM clicks c JOIN events e ON e.uid = c.uid AND e.itemid = c.itemid
          WHERE evid = 'addCart' AND ts >= c.t GROUP BY ALL),
bought AS (SELECT o.user_id AS uid, CAST(l.sku_id AS VARCHAR) AS itemid, {_CREATE_MS} AS t
           FROM orders o JOIN order_details l ON o.id = CAST(l.order_id AS VARCHAR))
SELECT c.itemid, count(*) AS clicked, count(k.t) AS carted,
  count(*) FILTER (EXISTS (SELECT 1 FROM bought b WHERE b.uid = c.uid AND b.itemid = c.itemid AND b.t >= c.t)) AS ordered,
  count(*) FILTER (EXISTS (SELECT 1 FROM bought b WHERE b.uid = c.uid AND b.itemid = c.itemid AND b.t >= k.t)) AS ordered_from_cart
FROM clicks c LEFT JOIN carts k ON k.uid = c.uid AND k.itemid = c.itemid GROUP BY c.itemid
"""

CHANNEL_REVENUE_SQL = f"""
WITH {STARTUPS_CTE}, {ORDERS_CTE},
accounts AS (SELECT uid, log_date AS d, ch FROM startups WHERE uid IS NOT NULL AND log_date IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts, partition, "offset") = 1)
SELECT d AS first_day, ch, count(DISTINCT uid) AS accounts, count(DISTINCT user_id) AS buyers, count(id) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM accounts FULL JOIN orders ON uid = user_id GROUP BY ALL
"""
