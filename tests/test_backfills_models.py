"""Backfills replace only their range; the abuse model scores held-out devices well."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplytics.operators import alerts as al
from shoplytics.operators import models
from shoplytics.plans import activity, backfills, events
from shoplytics.plans.activity import load_startups
from shoplytics.plans.events import load_distinct_events
from shoplytics.sinks.tables import overwrite_partitions
from shoplytics.streaming.activity import DAU_TABLE_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def test_dau_backfill_replaces_only_its_days(spark, scratch_dir):
    table = f"{scratch_dir}/dau"
    full = activity.load_dau(spark, sf_dir()).select(*DAU_TABLE_COLUMNS)
    # Seed the table with made-up rows on every day so replaced days are visible.
    fake = full.withColumn("uid", F.lit("stale"))
    overwrite_partitions(fake, table, "log_date")
    got = backfills.dau_backfill_range(spark, sf_dir(), "2026-05-08", "2026-05-11", table=table)
    lo, hi = dt.date(2026, 5, 8), dt.date(2026, 5, 11)
    exp = full.filter(F.col("log_date").between(lo, hi)).select(*activity.act.DAU_COLUMNS)
    assert_same_rows(got.collect(), exp.collect(), got.columns)
    outside = spark.read.parquet(table).filter(~F.col("log_date").between(lo, hi))
    assert outside.count() > 0
    assert outside.filter(F.col("uid") != "stale").count() == 0


def test_dau_backfill_clears_a_day_without_start_ups(spark, scratch_dir):
    table = f"{scratch_dir}/dau"
    rows = activity.load_dau(spark, sf_dir("0.001")).select(*DAU_TABLE_COLUMNS).filter("log_date = '2026-05-08'")
    for day in ("2026-06-01", "2026-06-02"):
        overwrite_partitions(rows.withColumn("log_date", F.lit(day).cast("date")), table, "log_date")
    assert backfills.dau_backfill_range(spark, sf_dir("0.001"), "2026-06-01", "2026-06-01", table=table).count() == 0
    assert spark.read.parquet(table).select("log_date").distinct().collect() == [(dt.date(2026, 6, 2),)]


def test_alert_backfill_replaces_only_its_range(spark, scratch_dir):
    index = f"{scratch_dir}/index"
    stream_like = events.coupon_alerts(spark, sf_dir())
    seeded = stream_like.withColumn("alert_date", F.date_from_unix_date(F.floor(F.col("ts") / 86400000).cast("int")))
    overwrite_partitions(seeded, index, "alert_date")
    t1, t2 = backfills._ms("2026-05-08"), backfills._ms("2026-05-11")
    got = backfills.coupon_alert_backfill(spark, sf_dir(), t1, t2, "5 minutes", "5 seconds", "accounts", index=index)
    exp = events.coupon_alerts_by_account(spark, sf_dir()).filter((F.col("ts") >= t1) & (F.col("ts") < t2))
    assert_same_rows(got.collect(), exp.collect(), got.columns)
    outside = spark.read.parquet(index).filter((F.col("ts") < t1) | (F.col("ts") >= t2)).select(*al.ALERT_COLUMNS)
    exp_out = stream_like.filter((F.col("ts") < t1) | (F.col("ts") >= t2))
    assert_same_rows(outside.collect(), exp_out.collect(), outside.columns)


def test_alert_backfill_ends_within_a_minute(spark, scratch_dir):
    """The last alert before the range's end stays, though a later one of its minute lies outside."""
    evs = events.load_alert_events(spark, sf_dir())
    every = al.coupon_alert_windows(evs, "5 minutes", "5 seconds", "accounts")
    first = every.filter("replaced_by IS NOT NULL").orderBy("ts", "mid").first()
    t1, t2 = first.ts, first.replaced_by
    got = backfills.coupon_alert_backfill(spark, sf_dir(), t1, t2, index=f"{scratch_dir}/index")
    exp = every.filter((F.col("ts") >= t1) & (F.col("ts") < t2))
    assert_same_rows(got.collect(), exp.select(*got.columns).collect(), got.columns)
    assert first.alert_id in {r.alert_id for r in got.collect()}


def test_abuse_model_holds_up_on_unseen_devices(spark):
    evs = load_distinct_events(spark, sf_dir(), "event_date", "uid", "evid", "itemid")
    feats = models.device_features(evs, load_startups(spark, sf_dir()))
    alerts = al.coupon_alerts(evs, "5 minutes", "5 seconds", "accounts")
    labelled = models.label_devices(feats, alerts)
    scored, metrics = models.train_and_score(labelled)
    assert metrics["n"] > 0 and metrics["auc"] > 0.9  # a constant score has 0.5
    devices = evs.select("mid").union(load_startups(spark, sf_dir()).select("mid")).distinct()
    assert scored.count() == devices.count()
