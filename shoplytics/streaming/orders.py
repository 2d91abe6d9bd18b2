"""Streaming tables from the change feed: orders, hourly revenue, first orders and order state.

The order job subscribes to the shop database's tables by a name pattern,
keeps new-order inserts, quarantines rows with a bad id or create time, and
merges the rest latest-``seq``-wins into the order table partitioned by
``create_date``.  Updates and deletes never reach that table; the order-state
job applies them to its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions import orders as fo
from shoplytics.operators.orders import (
    ORDER_TABLE_COLUMNS, first_orders, insert_rows, latest_per_id, order_changes_applied, rejected_inserts,
)
from shoplytics.sinks.tables import any_of, once, table_exists, touched_values, upsert
from shoplytics.sources import cdc
from shoplytics.streaming.runner import start_batches

SUBSCRIPTION = r"shopdb\..*"
ORDER_STORE_COLUMNS = ORDER_TABLE_COLUMNS + ("seq", "row_index")


def _order_rows(batch: DataFrame) -> DataFrame:
    rows = latest_per_id(batch.filter(F.col("reason").isNull()), cdc.ORDER_COLUMNS)
    return (
        rows.withColumn("total_amount", fo.amount(F.col("total_amount")))
        .withColumn("create_date", fo.create_date(F.col("create_time")))
        .withColumn("create_hour", fo.create_hour(F.col("create_time")))
        .withColumn("consignee_tel", fo.mask_phone(F.col("consignee_tel")))
        .select(*ORDER_STORE_COLUMNS)
    )


def refresh_hourly_gmv(table: DataFrame, hourly_table: str, hours: DataFrame, folder: str) -> None:
    """Recompute orders and revenue for the (create_date, create_hour) pairs ``hours``."""
    keys = ["create_date", "create_hour"]
    current = table.filter(any_of("create_date", touched_values(hours, "create_date")))
    totals = current.join(hours, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("amount")
    )
    rows = hours.join(totals, keys, "left").withColumn("live", F.col("orders").isNotNull())
    upsert(rows, hourly_table, keys, "create_date", folder, live="live")


def refresh_first_orders(table: DataFrame, firsts_table: str, buyers: DataFrame, folder: str) -> None:
    """Find the first order of each of ``buyers`` again; only their keys and times are read."""
    found = first_orders(table.join(buyers, "user_id", "left_semi"))
    rows = buyers.join(found, "user_id", "left").withColumn("live", F.col("first_id").isNotNull())
    upsert(rows, firsts_table, ["user_id"], "first_date", folder, live="live")


def start_order_stream(
    changes: DataFrame,
    table: str,
    rejects: str,
    checkpoint: str,
    hourly_table: str | None = None,
    firsts_table: str | None = None,
    pattern: str = SUBSCRIPTION,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the order table from a change-feed stream, and with it, if wanted, the
    hourly revenue and each buyer's first order.

    An id that is inserted again leaves its old date, hour and buyer, so those are
    refreshed too.  They are noted before the table changes.
    """
    rows = insert_rows(cdc.subscribe(changes, pattern))

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        spark = batch.sparkSession
        rejected_inserts(batch).write.mode("overwrite").parquet(f"{rejects}/batch={name}")
        orders = once(_order_rows(batch), f"{folder}/orders")
        places = orders.select("create_date", "create_hour", "user_id")
        if table_exists(spark, table):
            before = spark.read.schema(orders.schema).parquet(table).join(orders.select("id"), "id", "left_semi")
            places = places.union(before.select(*places.columns))
        places = once(places.distinct(), f"{folder}/places")
        upsert(orders, table, ["id"], "create_date", f"{folder}/table", ["seq", "row_index"], "max")
        if not table_exists(spark, table):
            return
        current = spark.read.schema(orders.schema).parquet(table)
        if hourly_table:
            hours = places.select("create_date", "create_hour").distinct()
            refresh_hourly_gmv(current, hourly_table, hours, f"{folder}/hourly")
        if firsts_table:
            buyers = places.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
            refresh_first_orders(current, firsts_table, buyers, f"{folder}/firsts")

    return start_batches(rows, handle, checkpoint, trigger)


def start_order_state_stream(
    changes: DataFrame, table: str, checkpoint: str, pattern: str = SUBSCRIPTION, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each order's last change, partitioned by its create date.

    A deleted order stays as a row marked ``deleted``, so that an older change that
    is read after the deletion does not bring it back.
    """

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        last = order_changes_applied(batch)
        upsert(last, table, ["id"], "placed_date", f"{folder}/table", ["last_seq", "row_index"], "max")

    return start_batches(cdc.subscribe(changes, pattern), handle, checkpoint, trigger)
