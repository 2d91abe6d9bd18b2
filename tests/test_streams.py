"""Streaming jobs: the replayed stream equals the batch answer, in one batch and
in several, after a restart, and when the last batch is replayed."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.operators import alerts
from shoplytics.operators import orders as order_ops
from shoplytics.plans import events, orders, streams
from shoplytics.sources.tables import CHANGE_SCHEMA, TOPIC_SCHEMA, read_folder_stream, read_table
from shoplytics.sources.topics import distinct_logs
from shoplytics.sources.topics import events as event_logs
from shoplytics.streaming import events as event_jobs
from shoplytics.streaming.activity import start_dau_stream
from shoplytics.streaming.runner import run_until_done
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _split(spark, name, folder, parts=4, order_col="msg_time"):
    """Write the landed table as ``parts`` folders in arrival order, one per batch."""
    df = spark.read.parquet(os.path.join(sf_dir(), f"{name}.parquet"))
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def _hourly(found):
    return found.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("amount")
    )


def _minute_counts(records):
    evs = distinct_logs(event_logs(records), "evid")
    return evs.groupBy(F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(60000))).alias("minute"), "evid").agg(
        F.count(F.lit(1)).alias("ct")
    )


SOURCES = {
    streams.dau_stream: ("startup_topic", "msg_time"),
    streams.stream_dau_hourly: ("startup_topic", "msg_time"),
    streams.seen_device_set: ("startup_topic", "msg_time"),
    streams.log_collector_stream: ("log_posts", "received_at"),
    streams.order_stream: ("order_changes", "seq"),
    streams.stream_hourly_gmv: ("order_changes", "seq"),
    streams.first_order_stream: ("order_changes", "seq"),
    streams.order_current_state: ("order_changes", "seq"),
    streams.coupon_alert_stream: ("event_topic", "msg_time"),
    streams.alert_index_history: ("event_topic", "msg_time"),
    streams.stream_event_reject_quarantine: ("event_topic", "msg_time"),
    streams.stream_minute_event_counts: ("event_topic", "msg_time"),
    streams.stream_device_sessions: ("event_topic", "msg_time"),
}
JOBS = list(SOURCES)


def test_events_read_in_reverse_order_still_count(spark, scratch_dir):
    """The newest events come first, so all others are late by up to two weeks."""
    records = read_table(spark, sf_dir("0.001"), "event_topic")
    day = F.to_date("msg_time")
    for i, (lo, hi) in enumerate([("2026-05-11", "2026-06-01"), ("2026-05-07", "2026-05-11"), ("2000-01-01", "2026-05-07")]):
        records.filter((day >= lo) & (day < hi)).coalesce(1).write.parquet(f"{scratch_dir}/src/part{i}")
    expected = {
        streams.coupon_alert_stream: events.coupon_alerts(spark, sf_dir("0.001")),
        streams.stream_device_sessions: events.device_sessions(spark, sf_dir("0.001")),
        streams.stream_minute_event_counts: _minute_counts(records),
    }
    for job, rows in expected.items():
        source = f"{scratch_dir}/src/part"
        for i in range(3):
            got = job(spark, "", base=f"{scratch_dir}/{job.__name__}", source=f"{source}[0-{i}]")
        assert_same_rows(got.collect(), rows.select(*got.columns).collect(), got.columns)


def test_a_late_click_removes_a_replaced_alert_from_the_history(spark, scratch_dir):
    """Made-up events: three coupons alert in several windows of a minute; a click comes late."""
    start = 1_778_112_000_000
    coupons = [{"evid": "coupon", "itemid": i, "ts": start + i} for i in range(3)]
    click = {"evid": "clickItem", "itemid": 9, "ts": start + 12_000}
    source = f"{scratch_dir}/src"
    for i, found in enumerate([coupons, [click]]):
        _post(spark, source, i, [(0, 10 * i + n, None, json.dumps({"mid": "mid_1", **e})) for n, e in enumerate(found)], TOPIC_SCHEMA)
        got = streams.alert_index_history(spark, "", base=f"{scratch_dir}/job", source=f"{source}/part*").orderBy("ts").collect()
        ends = [start + 5000 * n for n in range(1, 7 if i == 0 else 3)]
        assert [r.ts for r in got] == ends
        assert [r.replaced_by for r in got] == [*ends[1:], None]


@pytest.mark.parametrize("job", [streams.coupon_alert_stream, streams.alert_index_history])
def test_events_without_alerts_write_nothing_to_the_index(spark, scratch_dir, monkeypatch, job):
    """Made-up clicks, each in a minute of its own."""
    merged = []
    monkeypatch.setattr(event_jobs, "upsert", lambda rows, *_, **__: merged.append(rows.count()))
    clicks = [{"mid": f"mid_{i}", "evid": "clickItem", "itemid": i, "ts": 1_778_112_000_000 + i * 60_000} for i in range(20)]
    _post(spark, f"{scratch_dir}/src", 0, [(0, i, None, json.dumps(e)) for i, e in enumerate(clicks)], TOPIC_SCHEMA)
    job(spark, "", base=f"{scratch_dir}/job", source=f"{scratch_dir}/src/part*")
    assert merged and sum(merged) == 0


def test_alerts_are_decided_after_the_batch_has_left_the_cache(spark, scratch_dir, monkeypatch):
    """Made-up coupon claims of one device, enough for an alert."""
    cached, decide = [], alerts.alerts_of_parts

    def kept() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    def watched(*args, **kwargs):
        cached.append(kept() - before)
        return decide(*args, **kwargs)

    monkeypatch.setattr(alerts, "alerts_of_parts", watched)
    claims = [{"mid": "mid_1", "uid": "1", "evid": "coupon", "itemid": i, "ts": 1_778_112_000_000 + i} for i in range(3)]
    _post(spark, f"{scratch_dir}/src", 0, [(0, i, None, json.dumps(e)) for i, e in enumerate(claims)], TOPIC_SCHEMA)
    before = kept()
    got = streams.coupon_alert_stream(spark, "", base=f"{scratch_dir}/job", source=f"{scratch_dir}/src/part*")
    assert got.count() > 0
    assert cached == [set()]


EXTREMES = [-(2**63), -(2**63) + 1, -62_135_596_800_001, -1, 0, 253_402_300_800_000, 2**63 - 1]


@pytest.mark.parametrize("job", [streams.coupon_alert_stream, streams.stream_minute_event_counts, streams.stream_device_sessions])
def test_times_of_any_size_stop_no_event_stream(spark, job, scratch_dir):
    """Made-up coupon claims of three accounts at the smallest, largest and other far instants."""
    rows = [
        (0, 10 * i + n, None, json.dumps({"mid": "mid_1", "uid": f"u{n}", "evid": "coupon", "itemid": n, "ts": ts}))
        for i, ts in enumerate(EXTREMES) for n in range(3)
    ]
    source = f"{scratch_dir}/src"
    for part in (0, 1):
        _post(spark, source, part, rows[part::2], TOPIC_SCHEMA)
        got = job(spark, "", base=f"{scratch_dir}/job", source=f"{source}/part*")
    records = spark.read.parquet(f"{source}/part*")
    evs = distinct_logs(event_logs(records), "evid", "uid", "itemid")
    if job is streams.stream_minute_event_counts:
        assert sum(r.ct for r in got.collect()) == len(rows)
    elif job is streams.stream_device_sessions:
        assert sorted((r.session_start, r.events) for r in got.collect()) == [
            (-(2**63), 6), (EXTREMES[2], 3), (-1, 6), (EXTREMES[5], 3), (EXTREMES[6], 3)
        ]
    else:
        found = alerts.coupon_alerts(evs).collect()
        assert_same_rows(got.collect(), found)
        assert 0 < min(r.ts for r in found if r.ts > -1) <= 30_000 and max(r.ts for r in found) < 2**63
    account_rule = alerts.coupon_alerts(evs, "5 minutes", "5 seconds", "accounts")
    assert alerts.alert_summary_daily(account_rule).count() > 0


def _post(spark, folder, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{number}")


def test_a_late_event_at_midnight_raises_no_false_alert(spark, scratch_dir):
    """Made-up events: a click after midnight belongs to a window of coupons before it."""
    def records(*events_):
        return [(0, i, None, json.dumps({"mid": "mid_1", "uid": "1", **e})) for i, e in enumerate(events_)]

    midnight = 1_778_112_000_000
    day = 86_400_000
    coupons = [{"evid": "coupon", "itemid": i, "ts": midnight - 10_000 + i * 1000} for i in range(3)]
    click = {"evid": "clickItem", "itemid": 9, "ts": midnight + 1000}
    old, new = ({"evid": "addCart", "ts": midnight + n * day} for n in (-1, 4))
    source = f"{scratch_dir}/src"
    _post(spark, source, 0, records(*coupons, click), TOPIC_SCHEMA)
    streams.coupon_alert_stream(spark, "", base=f"{scratch_dir}/job", source=f"{source}/part*")
    _post(spark, source, 1, records(old, new), TOPIC_SCHEMA)
    got = streams.coupon_alert_stream(spark, "", base=f"{scratch_dir}/job", source=f"{source}/part*")
    both = spark.read.parquet(f"{source}/part0", f"{source}/part1")
    assert_same_rows(got.collect(), alerts.coupon_alerts(event_logs(both)).collect())
    assert max(r.ts for r in got.collect()) < midnight + 1001


def _order(seq, op="INSERT", **values):
    image = [(c, values.get(c)) for c in ("id", "user_id", "create_time", "total_amount", "order_status")]
    row = (image if op == "DELETE" else None, None if op == "DELETE" else image)
    return (seq, "log", seq, None, "ROWDATA", "shopdb", "order_info", op, [row])


def test_an_order_inserted_again_leaves_its_old_date_hour_and_buyer(spark, scratch_dir):
    source = f"{scratch_dir}/src"
    jobs = (streams.order_stream, streams.stream_hourly_gmv, streams.first_order_stream, streams.order_current_state)
    batches = [
        [_order(1, id="a", user_id="u", create_time="2026-05-04 10:00:00", total_amount="5"),
         _order(2, id="b", user_id="u", create_time="2026-05-04 11:00:00", total_amount="7"),
         _order(3, id="c", user_id="w", create_time="2026-05-05 11:00:00", total_amount="1")],
        # Another date, hour and buyer; then the same time as another order, but a later entry.
        [_order(4, id="a", user_id="v", create_time="2026-05-06 12:00:00", total_amount="6"),
         _order(5, "DELETE", id="c", create_time="2026-05-05 11:00:00")],
        [_order(6, id="a", user_id="u", create_time="2026-05-04 11:00:00", total_amount="6"),
         _order(7, id="c", user_id="w", create_time="2026-05-05 09:00:00", total_amount="2")],
        [_order(8, "DELETE", id="b", create_time="2026-05-04 11:00:00")],
    ]
    for i, rows in enumerate(batches):
        _post(spark, source, i, rows, CHANGE_SCHEMA)
        changes = spark.read.parquet(f"{source}/part*")
        found = order_ops.orders(changes)
        expected = {
            streams.order_stream: order_ops.masked_orders(found),
            streams.stream_hourly_gmv: _hourly(found),
            streams.first_order_stream: order_ops.flag_first_orders(found, order_ops.first_orders(found)),
            streams.order_current_state: order_ops.order_current_state(changes),
        }
        for job in jobs:
            got = job(spark, "", base=f"{scratch_dir}/{job.__name__}", source=f"{source}/part*")
            assert_same_rows(got.collect(), expected[job].select(*got.columns).collect(), got.columns)


def test_a_new_checkpoint_keeps_the_table_and_staging_is_removed(spark, scratch_dir):
    def start_up(mid, ts):
        return (0, ts, None, json.dumps({"type": "startup", "mid": mid, "ts": ts}))

    for i, mid in enumerate(("mid_1", "mid_2")):
        _post(spark, f"{scratch_dir}/src{i}", 0, [start_up(mid, 1_778_112_000_000 + i)], TOPIC_SCHEMA)
        stream = read_folder_stream(spark, f"{scratch_dir}/src{i}/*", TOPIC_SCHEMA)
        run_until_done(start_dau_stream(stream, f"{scratch_dir}/dau", f"{scratch_dir}/bad", f"{scratch_dir}/checkpoint{i}"))
    assert {r.mid for r in spark.read.parquet(f"{scratch_dir}/dau").collect()} == {"mid_1", "mid_2"}
    assert not glob.glob(f"{scratch_dir}/checkpoint*/staging/*")
