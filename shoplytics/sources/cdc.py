"""The database change feed: entries read from the shop database's binary log.

An entry is ``(seq, log_file, log_pos, exec_time, entry_type, db, tbl, op,
rows)``; ``rows`` holds before/after images as ``(name, value)`` lists.
Transaction markers carry no rows.  A re-polled entry is landed twice with
the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = (
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
)

SHOP_DB = "shopdb"
ORDER_TABLE = "order_info"


def subscribe(changes: DataFrame, pattern: str) -> DataFrame:
    """Entries whose ``db.tbl`` fully matches the regular expression ``pattern``
    (e.g. ``shopdb\\..*`` for a whole schema or ``shopdb\\.order_info`` for one table)."""
    return changes.filter(F.concat_ws(".", "db", "tbl").rlike(f"^(?:{pattern})$"))


def row_data(changes: DataFrame) -> DataFrame:
    """Only ``ROWDATA`` entries; transaction markers are dropped."""
    return changes.filter(F.col("entry_type") == "ROWDATA")


def table_changes(changes: DataFrame, db: str = SHOP_DB, tbl: str = ORDER_TABLE, op: str | None = None) -> DataFrame:
    """Row-data entries of one table, optionally of one operation."""
    cond = (F.col("entry_type") == "ROWDATA") & (F.col("db") == db) & (F.col("tbl") == tbl)
    if op is not None:
        cond = cond & (F.col("op") == op)
    return changes.filter(cond)


def explode_rows(entries: DataFrame, *keep: str) -> DataFrame:
    """One row per changed row: ``keep`` columns, ``row_index`` (0-based) and ``row``."""
    return entries.select(*keep, F.posexplode("rows").alias("row_index", "row"))


def image_value(image: Column, name: str) -> Column:
    """Value of column ``name`` in a row image (last one if repeated); null if absent."""
    return F.try_element_at(F.filter(image, lambda x: x["name"] == F.lit(name)), F.lit(-1))["value"]


def image_columns(image: Column, names=ORDER_COLUMNS) -> list[Column]:
    return [image_value(image, n).alias(n) for n in names]
