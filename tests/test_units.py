"""Edge cases on small rows built here (all ids, accounts and phone numbers are made up)."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from shoplytics.functions import orders as fo
from shoplytics.operators import activity as act
from shoplytics.operators import alerts as al
from shoplytics.operators import orders as ops
from shoplytics.operators import sales
from shoplytics.operators import sessions as sess
from shoplytics.sources.topics import events, parse_event_records, startups

BASE = 1561766400000  # 2019-06-29 00:00:00 UTC, minute 26029440


def _topic(spark, values):
    rows = [(0, i, dt.datetime(2019, 6, 29), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, msg_time timestamp, value string")


def test_log_reject_reasons(spark):
    values = [
        '{bad', '[1]', '"text"', '{"mid":5,"ts":1}', '{"mid":"","ts":1}', '{"ts":1}',
        '{"mid":"a","ts":"1"}', '{"mid":"a","ts":1.5}', '{"MID":"a","ts":1}',
        '{"mid":"a","ts":7,"itemid":44,"ext":{"k":[1,2]}}',
    ]
    got = [r["reason"] for r in parse_event_records(_topic(spark, values)).orderBy("offset").collect()]
    assert got == ["bad_json", "bad_json", "bad_json", "no_mid", "no_mid", "no_mid", "no_ts", "no_ts", "no_mid", None]
    valid = events(_topic(spark, values)).collect()
    assert len(valid) == 1 and valid[0]["itemid"] == "44" and valid[0]["ts"] == 7


def test_phone_mask_and_create_time(spark):
    df = spark.createDataFrame(
        [("13800001234", "2019-06-28 09:05:00"), ("123", "2019-06-28T09:05:00"), ("", "2019-06-28"),
         (None, "2019-02-30 10:00:00"), ("1-800-555", None)],
        "tel string, ct string",
    )
    rows = df.select(fo.mask_phone(F.col("tel")).alias("m"), fo.valid_create_time(F.col("ct")).alias("ok")).collect()
    assert [r["m"] for r in rows] == ["*******1234", "*******", "*******", None, "*******55"]
    assert [r["ok"] for r in rows] == [True, False, False, False, False]


def test_log_date_and_hour_are_utc(spark):
    value = json.dumps({"type": "startup", "mid": "m", "ts": 1561796624932})
    row = startups(_topic(spark, [value])).collect()[0]
    assert row["log_date"] == dt.date(2019, 6, 29) and row["log_hour"] == "08"


def test_local_date_and_hour_follow_the_zone(spark):
    from shoplytics.functions.timecols import local_date_hour_from_millis

    df = spark.createDataFrame([(1561796624932,)], "ms long")
    for tz, day, hour in (("UTC", dt.date(2019, 6, 29), "08"), ("Asia/Shanghai", dt.date(2019, 6, 29), "16"),
                          ("America/Los_Angeles", dt.date(2019, 6, 29), "01")):
        d, h = local_date_hour_from_millis(F.col("ms"), tz)
        row = df.select(d.alias("d"), h.alias("h")).first()
        assert (row["d"], row["h"]) == (day, hour)


def test_dau_splits_midnight_and_keeps_earliest_hour(spark):
    def log(mid, ts):
        return json.dumps({"type": "startup", "mid": mid, "ts": ts})

    values = [log("a", BASE - 1000), log("a", BASE + 1000), log("b", BASE + 10 * 3600_000 + 1800_000),
              log("b", BASE + 9 * 3600_000 + 600_000)]
    dau = act.daily_devices(startups(_topic(spark, values)))
    assert sorted((r["log_date"], r["mid"]) for r in dau.collect()) == [
        (dt.date(2019, 6, 28), "a"), (dt.date(2019, 6, 29), "a"), (dt.date(2019, 6, 29), "b"),
    ]
    hourly = {r["log_hour"]: r["ct"] for r in act.dau_hourly(dau, "2019-06-29").collect()}
    assert hourly == {"00": 1, "09": 1}
    assert act.dau_total(dau, "2019-07-01").collect()[0]["ct"] == 0


# Made-up coupon traffic: (device, second, account, item, action).
ALERT_TRAFFIC = [
    *[("m1", s, str(s), it, "coupon") for s, it in ((1, "a"), (2, "b"), (3, "c"))],
    *[("m2", s, "1", it, "coupon") for s, it in ((1, "a"), (2, "b"), (3, "c"))],
    *[("m3", s, str(s), "a", "coupon") for s in (1, 2, 3)],
    *[("m4", s, str(s), it, "coupon") for s, it in ((1, "a"), (2, "b"), (3, "c"))], ("m4", 4, "1", "x", "clickItem"),
    *[("m5", s, str(s), it, "coupon") for s, it in ((1, "a"), (2, "b"))],
    *[("m6", s, str(s), it, "coupon") for s, it in ((41, "a"), (42, "b"), (43, "c"))],
    *[("m7", s, str(i), it, "coupon") for i, (s, it) in enumerate(((0, "a"), (15, "b"), (30, "c")))],
    *[("m8", s, str(s), it, "coupon") for s, it in ((1, "a"), (2, "b"), (3, "c"))], ("m8", 12, "1", "x", "clickItem"),
    *[("m9", s, "1", it, "coupon") for s, it in ((1, "a"), (2, "b"), (3, None))],
]


def _alert_events(spark):
    values = []
    for mid, sec, uid, item, evid in ALERT_TRAFFIC:
        body = {"type": "event", "mid": mid, "uid": uid, "evid": evid, "ts": BASE + sec * 1000}
        if item is not None:
            body["itemid"] = item
        values.append(json.dumps(body))
    values.append(values[0])  # a re-sent copy must not change anything
    return events(_topic(spark, values))


@pytest.mark.parametrize("rule,expected", [
    ("items", {"m1": list(range(5, 35, 5)), "m2": list(range(5, 35, 5)), "m6": list(range(45, 75, 5)),
               "m8": [5, 10]}),
    ("accounts", {"m1": list(range(5, 35, 5)), "m3": list(range(5, 35, 5)), "m6": list(range(45, 75, 5)),
                  "m8": [5, 10]}),
])
def test_alert_windows_golden(spark, rule, expected):
    rows = al.coupon_alert_windows(_alert_events(spark), "30 seconds", "5 seconds", rule).collect()
    got = {}
    for r in rows:
        got.setdefault(r["mid"], []).append((r["ts"] - BASE) // 1000)
    assert {k: sorted(v) for k, v in got.items()} == expected
    m1 = [r for r in rows if r["mid"] == "m1"][0]
    assert m1["events"] == ["coupon", "coupon", "coupon"]


def test_alert_throttle_keeps_latest_per_minute(spark):
    got = {r["alert_id"]: (r["ts"] - BASE) // 1000 for r in al.coupon_alerts(_alert_events(spark)).collect()}
    assert got == {"m1_26029440": 30, "m2_26029440": 30, "m6_26029440": 55, "m6_26029441": 70, "m8_26029440": 10}


def test_alerting_windows_equal_plain_search():
    draw = random.Random(3)
    for _ in range(2000):
        firsts = sorted(draw.randrange(40) for _ in range(draw.randrange(1, 12)))
        values = [draw.choice(["a", "b", "c", "d", None]) for _ in firsts]
        clicks = [draw.random() < 0.1 for _ in firsts]
        ends, slides = range(draw.randrange(10), draw.randrange(20, 60)), draw.randrange(1, 15)
        expected = []
        for end in ends:
            held = [n for n, first in enumerate(firsts) if end - slides < first <= end]
            if len({values[n] for n in held} - {None}) >= 3 and not any(clicks[n] for n in held):
                expected.append((end, held[0], held[-1] + 1))
        assert list(al.alerting_windows(firsts, values, clicks, ends, slides, 3)) == expected


def test_alerts_take_one_shuffle_and_no_copy_for_each_window(spark):
    evs = _alert_events(spark)
    plan = al.coupon_alerts(evs, "5 minutes", "5 seconds", "accounts")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert al.with_parts(evs, 300_000, 5_000).count() <= 2 * evs.count()


def test_first_order_ties(spark):
    rows = [("1", "u", "2020-01-01 10:00:00", 7, 0), ("2", "u", "2020-01-01 09:00:00", 9, 0),
            ("3", "u", "2020-01-01 09:00:00", 8, 0), ("4", None, "2019-01-01 00:00:00", 1, 0)]
    df = spark.createDataFrame(rows, "id string, user_id string, create_time string, seq bigint, row_index int")
    df = df.withColumn("create_date", fo.create_date(F.col("create_time")))
    flagged = ops.flag_first_orders(df, ops.first_orders(df))
    assert sorted(r["id"] for r in flagged.filter("first_order").collect()) == ["3"]


def test_age_share_bands(spark):
    df = spark.createDataFrame([(19,), (20,), (29,), (30,), (None,)], "user_age int")
    got = {r["name"]: (r["value"], r["pct"]) for r in sales.age_share(df).collect()}
    assert got == {"<20": (1, 25.0), "20-29": (2, 50.0), ">=30": (1, 25.0)}


def test_session_gap_is_exclusive(spark):
    gap = sess.GAP_MS
    rows = [("d", 0, "u1", "coupon"), ("d", gap, "u2", "clickItem"), ("d", 2 * gap + 1, "u1", "addCart"),
            ("e", 5, None, "coupon")]
    evs = spark.createDataFrame(rows, "mid string, ts bigint, uid string, evid string")
    got = sorted(tuple(r) for r in sess.device_sessions(evs).collect())
    assert got == [("d", 0, gap, 2, 1, 1, 2), ("d", 2 * gap + 1, 2 * gap + 1, 1, 0, 0, 1), ("e", 5, 5, 1, 1, 0, 0)]


def test_rolling_active_devices_counts_each_window(spark):
    days = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "a"), (dt.date(2024, 1, 8), "a"), (dt.date(2024, 1, 3), "b")], "log_date date, mid string"
    )
    got = {r["log_date"]: (r["dau"], r["wau"], r["mau"]) for r in act.rolling_active_devices(days).collect()}
    assert got[dt.date(2024, 1, 1)] == (1, 1, 1)
    assert got[dt.date(2024, 1, 2)] == (0, 1, 1)
    assert got[dt.date(2024, 1, 7)] == (0, 2, 2)
    assert got[dt.date(2024, 1, 8)] == (1, 2, 2)
    assert got[dt.date(2024, 1, 5)] == (0, 2, 2)
    assert len(got) == 8
