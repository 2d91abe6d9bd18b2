"""Orders from the change feed: loading, revenue, buyers and order state.

The order table holds new-order inserts only (``op = 'INSERT'`` on
``shopdb.order_info``): later updates and deletes never change it, as in the
real-time revenue figure.  Per order id the row with the largest ``seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions import orders as fo
from shoplytics.functions.timecols import utc_date_of_timestamp
from shoplytics.sources import cdc

ORDER_TABLE_COLUMNS = cdc.ORDER_COLUMNS + ("create_date", "create_hour")


def insert_rows(changes: DataFrame, db: str = cdc.SHOP_DB) -> DataFrame:
    """Order insert rows with all order columns as text, plus ``seq``,
    ``row_index``, ``exec_time`` and ``reason`` (null when loadable)."""
    entries = cdc.table_changes(changes, db=db, op="INSERT")
    rows = cdc.explode_rows(entries, "seq", "exec_time")
    cols = cdc.image_columns(F.col("row.after"))
    out = rows.select("seq", "row_index", "exec_time", *cols)
    return out.withColumn("reason", fo.order_reject_reason(F.col("id"), F.col("create_time")))


def rejected_inserts(rows: DataFrame) -> DataFrame:
    """Quarantine view of insert rows that cannot be loaded, copies counted once."""
    return (
        rows.filter(F.col("reason").isNotNull())
        .select("seq", "row_index", "id", "create_time", "reason")
        .distinct()
    )


def latest_per_id(rows: DataFrame, cols) -> DataFrame:
    """Keep the row with the largest ``(seq, row_index)`` per ``id``.

    ``max`` over a struct led by the ordering key combines map-side, so a
    re-polled or re-sent entry adds no shuffle volume beyond its rows.
    """
    payload = F.struct("seq", "row_index", *[c for c in cols if c != "id"])
    best = rows.groupBy("id").agg(F.max(payload).alias("w"))
    return best.select("id", *[F.col(f"w.{c}").alias(c) for c in ("seq", "row_index", *cols) if c != "id"])


def orders(changes: DataFrame, db: str = cdc.SHOP_DB) -> DataFrame:
    """Valid orders, one row per id: the 18 order columns (text), ``total_amount``
    as ``decimal(18,2)``, ``create_date``, ``create_hour``, ``seq``, ``row_index``."""
    rows = insert_rows(changes, db).filter(F.col("reason").isNull())
    best = latest_per_id(rows, cdc.ORDER_COLUMNS)
    return best.withColumn("total_amount", fo.amount(F.col("total_amount"))).withColumn(
        "create_date", fo.create_date(F.col("create_time"))
    ).withColumn("create_hour", fo.create_hour(F.col("create_time")))


def masked_orders(orders_df: DataFrame) -> DataFrame:
    """The order table as stored: phone masked, in table column order."""
    return orders_df.withColumn("consignee_tel", fo.mask_phone(F.col("consignee_tel"))).select(*ORDER_TABLE_COLUMNS)


def gmv_total(orders_df: DataFrame, day) -> DataFrame:
    """Revenue of one day, whatever the status; null when no amount that day."""
    from shoplytics.operators.activity import as_date

    return orders_df.filter(F.col("create_date") == as_date(day)).agg(
        F.sum("total_amount").cast("double").alias("sum_amount")
    )


def gmv_hourly(orders_df: DataFrame, day) -> DataFrame:
    """Revenue of one day per creation hour."""
    from shoplytics.operators.activity import as_date

    return (
        orders_df.filter(F.col("create_date") == as_date(day))
        .groupBy("create_hour")
        .agg(F.sum("total_amount").cast("double").alias("sum_amount"))
    )


def first_orders(orders_df: DataFrame) -> DataFrame:
    """Each buyer's first order: smallest create_time, then seq, then id."""
    first = (
        orders_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("create_time", "seq", "id", "create_date")).alias("f"))
    )
    return first.select("user_id", F.col("f.id").alias("first_id"), F.col("f.create_date").alias("first_date"))


def flag_first_orders(orders_df: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``first_order``: true for exactly one order per non-null buyer."""
    marks = firsts.select(F.col("first_id").alias("id"), F.lit(True).alias("first_order"))
    return orders_df.join(marks, "id", "left").withColumn("first_order", F.coalesce("first_order", F.lit(False)))


def new_buyers_daily(orders_df: DataFrame) -> DataFrame:
    buyers = (
        orders_df.filter(F.col("user_id").isNotNull())
        .groupBy("create_date")
        .agg(F.count_distinct("user_id").alias("buyers"))
    )
    new = first_orders(orders_df).groupBy(F.col("first_date").alias("create_date")).agg(
        F.count(F.lit(1)).alias("new_buyers")
    )
    return buyers.join(new, "create_date", "left").select(
        "create_date", "buyers", F.coalesce("new_buyers", F.lit(0)).alias("new_buyers")
    )


def repeat_purchase_rate(orders_df: DataFrame) -> DataFrame:
    """Share of each day's buyers who ordered on an earlier day."""
    days = orders_df.filter(F.col("user_id").isNotNull()).select("user_id", "create_date").distinct()
    w = Window.partitionBy("user_id")
    tagged = days.withColumn("first_date", F.min("create_date").over(w))
    out = tagged.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("create_date") > F.col("first_date")).alias("repeat_buyers"),
    )
    return out.withColumn("share", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


def buyer_lifetime_value(orders_df: DataFrame) -> DataFrame:
    return (
        orders_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
            F.avg("total_amount").cast("double").alias("avg_amount"),
            F.min("create_time").alias("first_order_time"),
            F.max("create_time").alias("last_order_time"),
        )
    )


def province_gmv_daily(orders_df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Daily orders and revenue per province id (text), with the province name.

    The province list is a fixed dimension (a few dozen rows), so it is
    broadcast; the order side is aggregated before the join.
    """
    daily = orders_df.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("amount")
    )
    names = provinces.select(F.col("province_id").cast("string").alias("province_id"), "province_name")
    return daily.join(F.broadcast(names), "province_id", "left").select(
        "create_date", "province_id", "province_name", "orders", "amount"
    )


def payment_mix_daily(orders_df: DataFrame) -> DataFrame:
    daily = orders_df.groupBy("create_date", "payment_way").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("amount")
    )
    w = Window.partitionBy("create_date")
    return daily.withColumn("share", (F.col("orders") / F.sum("orders").over(w)).cast("double"))


def order_changes_applied(changes: DataFrame) -> DataFrame:
    """Current state of every order after applying inserts, updates and deletes
    in (seq, row order).  Columns: id, last_seq, row_index, deleted, placed_date (of either
    image's create time, null if that is no date) and after-image columns."""
    entries = cdc.table_changes(changes).filter(F.col("op").isin("INSERT", "UPDATE", "DELETE"))
    rows = cdc.explode_rows(entries, "seq", "op")
    key = F.when(F.col("op") == "DELETE", cdc.image_value(F.col("row.before"), "id")).otherwise(
        cdc.image_value(F.col("row.after"), "id")
    )
    cols = ("user_id", "order_status", "total_amount", "create_time", "operate_time", "tracking_no")
    placed = F.coalesce(*[cdc.image_value(F.col(f"row.{image}"), "create_time") for image in ("after", "before")])
    keyed = rows.select(
        key.alias("id"), "seq", "row_index", (F.col("op") == "DELETE").alias("deleted"),
        F.substring(placed, 1, 10).try_cast("date").alias("placed_date"),
        *[cdc.image_value(F.col("row.after"), c).alias(c) for c in cols],
    ).filter(F.col("id").isNotNull() & (F.col("id") != ""))
    last = keyed.groupBy("id").agg(F.max(F.struct("seq", "row_index", "deleted", "placed_date", *cols)).alias("w"))
    return last.select("id", F.col("w.seq").alias("last_seq"),
                       *[F.col(f"w.{c}").alias(c) for c in ("row_index", "deleted", "placed_date", *cols)])


def existing_orders(last_changes: DataFrame) -> DataFrame:
    """State of the orders whose last change did not delete them."""
    return last_changes.filter(~F.col("deleted")).select(
        "id", "user_id", "order_status", fo.amount(F.col("total_amount")).alias("total_amount"),
        "create_time", "operate_time", "tracking_no", "last_seq",
    )


def order_current_state(changes: DataFrame) -> DataFrame:
    return existing_orders(order_changes_applied(changes))


def order_status_history(changes: DataFrame) -> DataFrame:
    entries = cdc.table_changes(changes, op="UPDATE")
    rows = cdc.explode_rows(entries, "seq", "exec_time")
    before = cdc.image_value(F.col("row.before"), "order_status")
    after = cdc.image_value(F.col("row.after"), "order_status")
    out = rows.filter(~before.eqNullSafe(after)).select(
        cdc.image_value(F.col("row.after"), "id").alias("id"), "seq", "row_index", "exec_time",
        before.alias("from_status"), after.alias("to_status"),
    )
    return out.distinct()


def net_gmv_daily(orders_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Gross revenue of valid orders per day and the revenue left after
    cancellations (last status 1003) and deletions."""
    state = order_changes_applied(changes).select("id", "deleted", F.col("order_status").alias("last_status"))
    joined = orders_df.select("id", "create_date", "total_amount").join(state, "id", "left")
    cancelled = F.coalesce(F.col("deleted"), F.lit(True)) | (F.col("last_status") == "1003")
    cancelled = F.coalesce(cancelled, F.lit(False))
    return joined.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("gross_amount"),
        F.count_if(cancelled).alias("cancelled"),
        (
            F.coalesce(F.sum("total_amount"), F.lit(0))
            - F.coalesce(F.sum(F.when(cancelled, F.col("total_amount"))), F.lit(0))
        ).cast("decimal(18,2)").alias("net_amount"),
    )


def _last_of_each_name(columns: Column) -> Column:
    """Column images with a repeated name keep its last value."""
    def is_last(c: Column, at: Column) -> Column:
        return ~F.exists(F.slice(columns, at + 2, F.size(columns)), lambda later: later["name"] == c["name"])

    names = F.transform(columns, lambda c: c["name"])
    return F.when(F.size(F.array_distinct(names)) == F.size(columns), columns).otherwise(F.filter(columns, is_last))


def feed_messages(changes: DataFrame, pattern: str = r"shopdb\.order_info") -> DataFrame:
    """One flat JSON message per inserted order row of the subscribed tables:
    ``(seq, row_index, value)``; copies of an entry publish once."""
    entries = cdc.subscribe(changes, pattern).filter(
        (F.col("entry_type") == "ROWDATA") & (F.col("op") == "INSERT") & (F.col("tbl") == cdc.ORDER_TABLE)
    )
    rows = cdc.explode_rows(entries.select("seq", "rows").dropDuplicates(["seq"]), "seq")
    value = F.to_json(F.map_from_entries(_last_of_each_name(F.col("row.after"))))
    return rows.select("seq", F.col("row_index").cast("int").alias("row_index"), value.alias("value"))


def change_audit(changes: DataFrame) -> DataFrame:
    """Entries, row changes and landed copies per day, db, table, op and entry type."""
    keys = [utc_date_of_timestamp(F.col("exec_time")).alias("change_date"), "db", "tbl", "op", "entry_type"]
    n_rows = F.when(F.col("rows").isNull(), 0).otherwise(F.size("rows"))
    per_seq = changes.groupBy(*keys, "seq").agg(F.count(F.lit(1)).alias("n"), F.max(n_rows).alias("row_changes"))
    return per_seq.groupBy("change_date", "db", "tbl", "op", "entry_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("row_changes").cast("bigint").alias("row_changes"),
        F.sum(F.col("n") - 1).cast("bigint").alias("copies"),
    )


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Order rows from order-topic messages (one flat JSON object of text
    values per order, as published by :func:`feed_messages`).

    Returns the order columns as text plus ``reason`` (null when loadable),
    keeping ``seq`` and ``row_index`` when the messages carry them.  A value
    that is not a JSON object yields a row of nulls with reason ``bad_id``.
    """
    schema = ", ".join(f"`{c}` string" for c in cdc.ORDER_COLUMNS)
    keep = [c for c in ("seq", "row_index") if c in messages.columns]
    parsed = messages.select(*keep, F.inline(F.array(F.from_json(F.col("value"), schema))))
    return parsed.withColumn("reason", fo.order_reject_reason(F.col("id"), F.col("create_time")))


def orders_from_messages(messages: DataFrame) -> DataFrame:
    """Valid orders from order-topic messages, latest ``(seq, row_index)`` per id."""
    rows = parse_order_messages(messages).filter(F.col("reason").isNull())
    for c, t in (("seq", "bigint"), ("row_index", "int")):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast(t))
    best = latest_per_id(rows, cdc.ORDER_COLUMNS)
    return best.withColumn("total_amount", fo.amount(F.col("total_amount"))).withColumn(
        "create_date", fo.create_date(F.col("create_time"))
    ).withColumn("create_hour", fo.create_hour(F.col("create_time")))
