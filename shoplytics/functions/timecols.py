"""Time columns computed in UTC, independent of the session time zone.

Epoch milliseconds and instants are turned into dates and hours with integer
arithmetic, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
# The instants that a calendar date can be given for.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


def later(ms: Column, by: int | Column) -> Column:
    """``ms + by``, or the largest number where that does not fit (``by`` is positive)."""
    return F.when(ms.isNotNull(), F.coalesce(F.try_add(ms, F.lit(by).cast("bigint")), F.lit(_LARGEST)))


def earlier(ms: Column, by: int | Column) -> Column:
    """``ms - by``, or the smallest number where that does not fit (``by`` is positive)."""
    return F.when(ms.isNotNull(), F.coalesce(F.try_subtract(ms, F.lit(by).cast("bigint")), F.lit(_SMALLEST)))


def difference(end: Column, start: Column) -> Column:
    """``end - start``, or the nearest number where that does not fit."""
    nearest = F.when(start < 0, F.lit(_LARGEST)).otherwise(F.lit(_SMALLEST))
    return F.when(end.isNotNull() & start.isNotNull(), F.coalesce(F.try_subtract(end, start), nearest))


def period_number(ms: Column, length_ms: int) -> Column:
    """Number of the period of ``length_ms`` since the epoch that holds an instant, whatever its size."""
    length = F.lit(length_ms).cast("bigint")
    return F.call_function("div", ms, length) - F.when(ms % length < 0, F.lit(1)).otherwise(F.lit(0))


def period_start(number: Column, length_ms: int) -> Column:
    """First instant of a period; that of the earliest one is the smallest number."""
    start = F.try_multiply(number, F.lit(length_ms).cast("bigint"))
    return F.when(number.isNotNull(), F.coalesce(start, F.lit(_SMALLEST)))


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond column; null outside the years 1 to 9999."""
    day = F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int"))
    return F.when(ms.between(FIRST_MS, LAST_MS), day)


def utc_hour_from_millis(ms: Column) -> Column:
    """Zero-padded UTC hour ``'00'``..``'23'`` of an epoch-millisecond column."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def millis_of_timestamp(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp (an instant)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def utc_minute_from_millis(ms: Column) -> Column:
    """Start of the UTC minute holding an epoch-millisecond instant, as a timestamp;
    null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(FIRST_MS, LAST_MS), ms - F.pmod(ms, F.lit(MS_PER_MINUTE))))


def whole_years_between(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (an age), null if either is null."""
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def local_date_hour_from_millis(ms: Column, tz: str = "UTC") -> tuple[Column, Column]:
    """Calendar date and zero-padded hour of epoch milliseconds in time zone ``tz``.

    ``from_utc_timestamp`` moves the instant by the zone's offset at that
    instant, so the UTC arithmetic of the shifted value reads the local wall
    clock; neither path depends on the session time zone.
    """
    if tz.upper() == "UTC":
        return utc_date_from_millis(ms), utc_hour_from_millis(ms)
    wall = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))
    return utc_date_from_millis(wall), utc_hour_from_millis(wall)
