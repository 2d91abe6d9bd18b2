"""Coupon-abuse alerts over sliding event-time windows.

A device's window alerts when its coupon events carry at least ``m``
distinct items (rule ``items``) or accounts (rule ``accounts``) and none of
its events is an item click.  An alert holds the window's distinct coupon
accounts and items, every action in time order, and the window end as
``ts``; its id ``mid_<minute of ts>`` keeps at most one alert per device and
minute (the latest window wins).

A device's time is cut into parts of some windows' length, and every event goes to
the parts in which a window of its ends.  So one shuffle brings together all that
decides a part's windows, and a busy device is spread over many tasks.  Parts with too
few accounts or items are dropped at once; in the others a window slides over the
events in time order, so no event is copied for each window that holds it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.timecols import MS_PER_MINUTE, later, period_number, utc_date_from_millis

RULES = ("items", "accounts")
ALERT_COLUMNS = ("alert_id", "mid", "uids", "item_ids", "events", "ts")
PART_KEYS = ["mid", "part"]
_FOUND = pa.schema([
    ("mid", pa.string()), ("uids", pa.list_(pa.string())), ("item_ids", pa.list_(pa.string())),
    ("events", pa.list_(pa.string())), ("ts", pa.int64()), ("replaced_by", pa.int64()),
])


def parse_duration_ms(text: str | int) -> int:
    """``'30 seconds'``, ``'5 minutes'``, ``'6 hours'`` or plain milliseconds."""
    if isinstance(text, int):
        return text
    qty, unit = text.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(float(qty) * scale[unit.rstrip("s")])


def alert_id(mid, ts):
    """Key of a device's alert in the minute that holds ``ts``."""
    return F.concat_ws("_", mid, period_number(ts, MS_PER_MINUTE).cast("string"))


def part_length_ms(size_ms: int, slide_ms: int) -> int:
    """Length of the parts of time: at least twelve windows, in whole minutes and slides."""
    if size_ms % slide_ms:
        raise ValueError("slide must divide size")
    step = math.lcm(MS_PER_MINUTE, slide_ms)
    return step * math.ceil(12 * size_ms / step)


def with_parts(evs: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Events with each ``part`` of time in which a window of theirs ends: one, or two near a border."""
    length = part_length_ms(size_ms, slide_ms)
    ends = F.array(period_number(F.col("ts"), length), period_number(later(F.col("ts"), size_ms), length))
    return evs.withColumn("part", F.explode(F.array_distinct(ends)))


def alerting_windows(
    firsts: list[int], values: list[str | None], clicks: list[bool], ends: range, slides: int, m: int
) -> Iterator[tuple[int, int, int]]:
    """``(end, i, j)`` of the windows that alert: their end's number and the events ``[i, j)`` they hold.

    ``firsts`` has the number of the first window end after each event, ascending;
    a window is ``slides`` long.  ``values`` are what coupon events count.
    """
    held, clicked, i, j = Counter(), 0, 0, 0
    end = max(ends.start, firsts[0])
    while end < ends.stop:
        while j < len(firsts) and firsts[j] <= end:
            if values[j] is not None:
                held[values[j]] += 1
            clicked += clicks[j]
            j += 1
        while i < j and firsts[i] <= end - slides:
            if values[i] is not None:
                held[values[i]] -= 1
                if not held[values[i]]:
                    del held[values[i]]
            clicked -= clicks[i]
            i += 1
        if len(held) >= m:
            if not clicked:
                yield end, i, j
            end += 1
        elif j < len(firsts):
            end = firsts[j]  # only another event can make the window alert
        else:
            return


def alerts_of_parts(
    evs: DataFrame, size_ms: int, slide_ms: int, rule: str = "items", m: int = 3, latest: bool = False,
    ends_in: tuple[int, int] | None = None,
) -> DataFrame:
    """Alerting windows that end in the devices' parts of time in ``evs``, as alert rows with ``replaced_by``.

    ``evs`` are as :func:`with_parts` gives them, copies allowed.  ``replaced_by`` is the
    end of the next alerting window with the same ``alert_id``; with ``latest`` only those
    without one are returned.  ``ends_in`` limits the windows to those that end in ``[t1, t2)``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    counted = "itemid" if rule == "items" else "uid"
    slides, ends = size_ms // slide_ms, part_length_ms(size_ms, slide_ms) // slide_ms
    # A window whose start or end is no 64-bit number raises no alert.
    lowest, highest = size_ms - 2**63, 2**63
    if ends_in:
        lowest, highest = max(lowest, ends_in[0]), min(highest, ends_in[1])
    lowest, highest = -(-lowest // slide_ms), -(-highest // slide_ms)

    def of_coupon(name: str):
        return F.when(F.col("evid") == "coupon", F.col(name)).alias(name)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        alerts, size = [], 0
        for (mid, part), group in groupby(rows, key=itemgetter(0, 1)):
            _, _, times, evids, uids, items = zip(*group)
            within = range(max(part * ends, lowest), min((part + 1) * ends, highest))
            found = list(alerting_windows(
                [t // slide_ms + 1 for t in times], items if rule == "items" else uids, [e == "clickItem" for e in evids],
                within, slides, m,
            ))
            for n, (end, i, j) in enumerate(found):
                ts, after = end * slide_ms, found[n + 1][0] * slide_ms if n + 1 < len(found) else None
                if after is not None and after // MS_PER_MINUTE != ts // MS_PER_MINUTE:
                    after = None
                if latest and after is not None:
                    continue
                alerts.append((
                    mid, sorted({u for u in uids[i:j] if u is not None}), sorted({x for x in items[i:j] if x is not None}),
                    [e for e in evids[i:j] if e is not None], ts, after,
                ))
                size += j - i
                if size > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*alerts), _FOUND)], schema=_FOUND)
                    alerts, size = [], 0
        if alerts:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*alerts), _FOUND)], schema=_FOUND)

    logs = evs.select(*PART_KEYS, "ts", "fp", "evid", of_coupon("uid"), of_coupon("itemid"))
    # Distributed by the parts' keys, the rows need no further shuffle.
    logs = logs.repartition(*PART_KEYS).distinct()
    # The window's order is that of the rows below, so they are sorted once.
    whole = Window.partitionBy(*PART_KEYS).orderBy("ts", "evid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    enough = F.size(F.collect_set(counted).over(whole)) >= m
    logs = logs.withColumn("enough", enough).filter("enough").sortWithinPartitions(*PART_KEYS, "ts", "evid")
    found = logs.select(*PART_KEYS, "ts", "evid", "uid", "itemid").mapInArrow(
        find, "mid string, uids array<string>, item_ids array<string>, events array<string>, ts bigint, replaced_by bigint"
    )
    return found.select(alert_id(F.col("mid"), F.col("ts")).alias("alert_id"), *ALERT_COLUMNS[1:], "replaced_by")


def coupon_alert_windows(
    evs: DataFrame, size: str | int = "30 seconds", slide: str | int = "5 seconds", rule: str = "items", m: int = 3,
    latest: bool = False, ends_in: tuple[int, int] | None = None,
) -> DataFrame:
    """Every alerting (device, window) as an alert row; see :func:`alerts_of_parts`.

    ``evs`` are valid events (copies allowed) with ``fp``, the value fingerprint.
    """
    size_ms, slide_ms = parse_duration_ms(size), parse_duration_ms(slide)
    return alerts_of_parts(with_parts(evs, size_ms, slide_ms), size_ms, slide_ms, rule, m, latest, ends_in)


def throttle(alerts: DataFrame) -> DataFrame:
    """One alert per ``alert_id`` (device and minute): the one with the largest ``ts``."""
    best = alerts.groupBy("alert_id").agg(F.max(F.struct("ts", "mid", "uids", "item_ids", "events")).alias("a"))
    return best.select("alert_id", *[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS[1:]])


def alert_history(windows: DataFrame) -> DataFrame:
    """Every alerting window with ``replaced_by``: the end of the next one with the same ``alert_id``."""
    return windows.select(*ALERT_COLUMNS, "replaced_by")


def coupon_alerts(evs: DataFrame, size="30 seconds", slide="5 seconds", rule="items", m=3, ends_in=None) -> DataFrame:
    """One alert per device and minute: its last alerting window."""
    return coupon_alert_windows(evs, size, slide, rule, m, latest=True, ends_in=ends_in).drop("replaced_by")


def alert_summary_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC day of alert ts: alerts, alerting devices, items and accounts involved."""
    dated = alerts.withColumn("alert_date", utc_date_from_millis(F.col("ts")))
    base = dated.groupBy("alert_date").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"))
    items = dated.select("alert_date", F.explode("item_ids").alias("x")).groupBy("alert_date").agg(
        F.count_distinct("x").alias("items")
    )
    accounts = dated.select("alert_date", F.explode("uids").alias("x")).groupBy("alert_date").agg(
        F.count_distinct("x").alias("accounts")
    )
    out = base.join(items, "alert_date", "left").join(accounts, "alert_date", "left")
    return out.select(
        "alert_date", "alerts", "devices",
        F.coalesce("items", F.lit(0)).alias("items"), F.coalesce("accounts", F.lit(0)).alias("accounts"),
    )
