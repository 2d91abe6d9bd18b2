"""Column helpers for order rows taken from the change feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

BAD_ID = "bad_id"
BAD_CREATE_TIME = "bad_create_time"

PHONE_MASK = "*******"


def valid_create_time(ct: Column) -> Column:
    """True when ``ct`` is exactly ``yyyy-MM-dd HH:mm:ss`` and a real date and time."""
    real = F.try_to_timestamp(ct, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.coalesce(ct.rlike(CREATE_TIME_PATTERN) & real, F.lit(False))


def order_reject_reason(id_: Column, create_time: Column) -> Column:
    """``bad_id`` for a null or empty id, else ``bad_create_time``; null when loadable."""
    return F.when(id_.isNull() | (id_ == ""), F.lit(BAD_ID)).when(~valid_create_time(create_time), F.lit(BAD_CREATE_TIME))


def amount(total_amount: Column) -> Column:
    """Trimmed text as ``decimal(18,2)``; null when it is not a number."""
    return F.trim(total_amount).try_cast("decimal(18,2)")


def create_date(create_time: Column) -> Column:
    return F.to_date(F.substring(create_time, 1, 10))


def create_hour(create_time: Column) -> Column:
    return F.substring(create_time, 12, 2)


def mask_phone(tel: Column) -> Column:
    """Replace the first seven characters with asterisks; shorter values become
    seven asterisks; null stays null."""
    return F.concat(F.lit(PHONE_MASK), F.substring(tel, 8, 1 << 30))


def create_millis(create_time: Column) -> Column:
    """Epoch milliseconds of a valid create time, read as UTC whatever the session's time zone."""
    seconds = sum(F.substring(create_time, at, 2).cast("bigint") * unit for at, unit in ((12, 3600), (15, 60), (18, 1)))
    return (F.unix_date(create_date(create_time)).cast("bigint") * 86_400 + seconds) * 1000
