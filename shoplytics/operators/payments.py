"""Payments matched to orders, both from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.orders import amount
from shoplytics.sources import cdc

PAYMENT_TABLE = "payment_info"
CANCELLED = "1003"
PAID_STATES = ("1002", "1004", "1005")


def latest_images(changes: DataFrame, tbl: str, columns: tuple[str, ...], ops: tuple[str, ...] = ("INSERT", "UPDATE", "DELETE")) -> DataFrame:
    """Per non-empty id of a table, ``deleted`` and ``columns`` of its last change by ``seq`` and row order.

    A deleted row keeps the values that it had before."""
    rows = cdc.explode_rows(cdc.table_changes(changes, tbl=tbl).filter(F.col("op").isin(*ops)), "seq", "op")
    image = F.when(F.col("op") == "DELETE", F.col("row.before")).otherwise(F.col("row.after"))
    rows = rows.select("seq", "row_index", (F.col("op") == "DELETE").alias("deleted"), *cdc.image_columns(image, ("id", *columns)))
    last = rows.filter(F.col("id") != "").groupBy("id").agg(F.max(F.struct("seq", "row_index", "deleted", *columns)).alias("w"))
    return last.select("id", *[F.col(f"w.{c}").alias(c) for c in ("deleted", *columns)])


def reconciled_payments(changes: DataFrame) -> DataFrame:
    """Orders whose payments call for action, one row per order with the first issue that applies:

    - ``no_order``: payments for an order that does not exist; all payments without an order id are one row
    - ``refund_due``: payments for a deleted or cancelled order
    - ``no_payment``: an order that counts as paid, without a payment
    - ``amount``: the payments' sum differs from the order's amount
    """
    orders = latest_images(changes, cdc.ORDER_TABLE, ("order_status", "total_amount")).select(
        F.col("id").alias("order_id"), "deleted", "order_status", amount(F.col("total_amount")).alias("order_amount")
    )
    payments = latest_images(changes, PAYMENT_TABLE, ("order_id", "total_amount"), ("INSERT",))
    paid = payments.groupBy(F.nullif(F.col("order_id"), F.lit("")).alias("order_id")).agg(
        F.sum(amount(F.col("total_amount"))).cast("decimal(18,2)").alias("paid_amount"), F.count(F.lit(1)).alias("payments")
    )
    both = orders.join(paid, "order_id", "full").withColumn("payments", F.coalesce("payments", F.lit(0)))
    has_payment, status = F.col("payments") > 0, F.coalesce("order_status", F.lit(""))
    issue = (
        F.when(has_payment & F.col("deleted").isNull(), "no_order")
        .when(has_payment & (F.col("deleted") | (status == CANCELLED)), "refund_due")
        .when(~has_payment & ~F.col("deleted") & status.isin(*PAID_STATES), "no_payment")
        .when(has_payment & (F.col("order_amount") != F.col("paid_amount")), "amount")
    )
    return both.withColumn("issue", issue).filter("issue IS NOT NULL").select(
        "order_id", "issue", "order_amount", "paid_amount", "payments"
    )
