"""A live table of sold order lines, from the change feed and the order lines as both arrive.

An order and its lines come in any order and any time apart.  The job keeps two tables,
orders and lines, both partitioned by ranges of order numbers.  A batch reads and writes
only the ranges that it touches: its lines look for their stored order, and its orders
for the stored lines that wait for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.timecols import period_number
from shoplytics.operators.orders import insert_rows, latest_per_id
from shoplytics.sinks.tables import any_of, once, read_or_empty, touched_values, upsert
from shoplytics.streaming.runner import start_batches

ORDER_FIELDS = ("user_id", "province_id", "create_time")
LINE_FIELDS = ("line_id", "order_id", "sku_id", "sku_num", "amount")
LINE_SCHEMA = (
    "line_id bigint, order_id bigint, sku_id bigint, sku_num bigint, amount decimal(18,2), user_id string, "
    "province_id string, create_time string, user_gender string, user_level int, sku_name string, order_range bigint"
)


def order_number(id_: Column) -> Column:
    """The number that an order id spells exactly as a line would; null for other ids, which no line can name."""
    number = id_.try_cast("bigint")
    return F.when(number.cast("string") == id_, number)


def _order_records(changes: DataFrame) -> DataFrame:
    rows = insert_rows(changes).filter(F.col("reason").isNull()).withColumn("number", order_number(F.col("id")))
    return rows.filter(F.col("number").isNotNull()).select(F.struct("id", "number", "seq", "row_index", *ORDER_FIELDS).alias("head"))


def _line_records(details: DataFrame) -> DataFrame:
    amount = F.try_multiply(F.col("order_price"), F.col("sku_num")).try_cast("decimal(18,2)")
    lines = details.select(F.col("id").alias("line_id"), "order_id", "sku_id", "sku_num", amount.alias("amount"))
    return lines.select(F.struct(*LINE_FIELDS).alias("line"))


def start_sale_line_stream(
    changes: DataFrame, details: DataFrame, profiles: DataFrame, skus: DataFrame, orders: str, table: str,
    checkpoint: str, orders_per_range: int = 1_000_000, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one row for each order line in ``table``, with its order, buyer and product once they are known.

    ``changes`` and ``details`` are streams, read by one query so that no two batches write the
    tables at a time.  ``orders`` keeps what lines need of each order.
    """
    records = _order_records(changes).unionByName(_line_records(details), allowMissingColumns=True)
    users = profiles.select(F.col("id").cast("string").alias("user_id"), F.col("gender").alias("user_gender"), F.col("user_level").cast("int"))
    names = skus.select("sku_id", "sku_name")

    def in_range(rows: DataFrame) -> DataFrame:
        return rows.withColumn("order_range", period_number(F.col("order_id"), orders_per_range))

    def handle(batch: DataFrame, name: str, folder: str) -> None:
        spark = batch.sparkSession
        heads = latest_per_id(batch.filter("head IS NOT NULL").select("head.*"), ("number", *ORDER_FIELDS))
        heads = once(in_range(heads.drop("id").withColumnRenamed("number", "order_id")), f"{folder}/heads")
        upsert(heads, orders, ["order_range", "order_id"], "order_range", f"{folder}/orders", ["seq", "row_index"], "max")

        waiting = read_or_empty(spark, table, LINE_SCHEMA).filter(any_of("order_range", touched_values(heads, "order_range")))
        waiting = waiting.join(heads.select("order_id"), "order_id", "left_semi").select(*LINE_FIELDS, "order_range")
        arrived = in_range(batch.filter("line IS NOT NULL").select("line.*"))
        lines = once(arrived.unionByName(waiting).dropDuplicates(["line_id"]), f"{folder}/lines")

        known = read_or_empty(spark, orders, heads.schema).filter(any_of("order_range", touched_values(lines, "order_range")))
        sold = (
            lines.join(known.select("order_id", *ORDER_FIELDS), "order_id", "left")
            .join(users, "user_id", "left")
            .join(names, "sku_id", "left")
        )
        columns = [field.split()[0] for field in LINE_SCHEMA.split(", ")]
        upsert(sold.select(*columns), table, ["order_range", "line_id"], "order_range", f"{folder}/table")

    return start_batches(records, handle, checkpoint, trigger)
