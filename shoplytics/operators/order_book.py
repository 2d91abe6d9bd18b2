"""Orders over time: when each reached a stage, and what the order book held at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.orders import amount
from shoplytics.functions.timecols import utc_date_of_timestamp
from shoplytics.sources import cdc

STAGES = {"paid_at": "1002", "shipped_at": "1004", "received_at": "1005", "cancelled_at": "1003"}


def _order_changes(changes: DataFrame) -> DataFrame:
    """Changed order rows with the values that they have after the change, or had before a deletion."""
    rows = cdc.explode_rows(cdc.table_changes(changes).filter(F.col("op").isin("INSERT", "UPDATE", "DELETE")), "seq", "op", "exec_time")
    image = F.when(F.col("op") == "DELETE", F.col("row.before")).otherwise(F.col("row.after"))
    found = rows.select("seq", "row_index", "op", "exec_time", *cdc.image_columns(image, ("id", "order_status", "total_amount")))
    return found.filter(F.col("id") != "")


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """Per order the first time that it was created and reached each stage, and the last time it was deleted."""
    when = F.col("exec_time")
    kept = F.col("op") != "DELETE"
    stages = [F.min(F.when(kept & (F.col("order_status") == status), when)).alias(name) for name, status in STAGES.items()]
    return _order_changes(changes).groupBy("id").agg(
        F.min(F.when(F.col("op") == "INSERT", when)).alias("created_at"), *stages, F.max(F.when(~kept, when)).alias("deleted_at")
    )


def order_versions(changes: DataFrame) -> DataFrame:
    """Every state of an order with the days at whose end it held: ``valid_from`` up to but not ``valid_to``.

    Changes apply by ``seq`` and row order.  One that was executed on an earlier day than its
    predecessor takes over from that day on.  The last state has no ``valid_to``."""
    rows = _order_changes(changes).withColumn("valid_from", utc_date_of_timestamp(F.col("exec_time"))).dropDuplicates(["seq", "row_index"])
    later = Window.partitionBy("id").orderBy("seq", "row_index").rowsBetween(1, Window.unboundedFollowing)  # a few changes an order
    spans = rows.withColumn("valid_to", F.min("valid_from").over(later))
    return spans.filter("valid_to IS NULL OR valid_to > valid_from").select(
        "id", "valid_from", "valid_to", (F.col("op") == "DELETE").alias("deleted"), "order_status",
        amount(F.col("total_amount")).alias("total_amount"),
    )


def order_book_daily(changes: DataFrame) -> DataFrame:
    """Orders and their amount by status at the end of every day from the first change to the last.

    Each version adds to its status on its first day and takes away after its last; running
    sums of these give every day, so no order is repeated for the days that it stays the same."""
    versions = order_versions(changes)
    value = F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)")
    moves = versions.filter(~F.col("deleted")).select(
        "order_status", F.inline(F.array(
            F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("orders"), value.alias("amount")),
            F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("orders"), (-value).cast("decimal(28,2)").alias("amount")),
        )),
    ).filter("day IS NOT NULL").groupBy("day", "order_status").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    days = _order_changes(changes).select(utc_date_of_timestamp(F.col("exec_time")).alias("day")).agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = days.filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    calendar = days.crossJoin(moves.select("order_status").distinct())  # days times a handful of states
    running = Window.partitionBy("order_status").orderBy("day")
    totals = calendar.withColumns({"orders": F.lit(0).cast("bigint"), "amount": F.lit(0).cast("decimal(38,2)")}).unionByName(moves)
    totals = totals.groupBy("day", "order_status").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    return totals.select(
        "day", "order_status", F.sum("orders").over(running).alias("orders"), F.sum("amount").over(running).cast("decimal(18,2)").alias("amount")
    ).filter("orders > 0")
