"""The log table: equal to SQL over the topics in any batching, and what jobs read from it."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from shoplytics.plans import activity, events, orders, reports, sales, streams
from shoplytics.sources.tables import TOPIC_SCHEMA
from shoplytics.sources.topics import broker_topic, from_broker
from tests.compare import assert_same_rows
from tests.conftest import TABLES, sf_dir


def test_equals_sql(spark, duck):
    got = streams.log_table_load(spark, sf_dir())
    rows = duck.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in got.columns)} FROM ({streams.LOG_TABLE_LOAD_SQL})").fetchall()
    assert_same_rows(got.collect(), rows, got.columns)


def _topic_parts(spark, name, folder, parts=5):
    """The topic in ``parts`` files, the newest records first."""
    records = spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet").toPandas().sort_values("msg_time", ascending=False)
    size = -(-len(records) // parts)
    for i in range(parts):
        part = records.iloc[i * size : (i + 1) * size]
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}/part{i}")
    return f"{folder}/{name}/*"


def test_log_jobs_read_the_table_instead_of_the_topics(spark, scratch_dir):
    source, folder = sf_dir("0.001"), f"{scratch_dir}/data"
    os.makedirs(folder)
    for name in TABLES:
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    for _ in range(2):  # the table itself is no input of a later run
        streams.log_table_load(spark, folder, base=folder)
    for name in ("startup_topic", "event_topic"):
        os.remove(f"{folder}/{name}.parquet")
    jobs = [
        activity.dau_hourly, activity.new_users, activity.launch_count, activity.retention_cohort, activity.channel_acquisition,
        events.event_mix_daily, events.device_sessions, events.coupon_alerts, events.device_account_fanout, sales.item_click_to_sale,
    ]
    for job in jobs:
        assert_same_rows(job(spark, folder).collect(), job(spark, source).collect())
    plan = activity.dau_hourly(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan and "log_date" in plan.split("PartitionFilters")[1].split("]")[0]


def test_reports_of_one_day_read_one_partition(spark, scratch_dir):
    source, folder = sf_dir("0.001"), f"{scratch_dir}/data"
    os.makedirs(folder)
    for name in TABLES:
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    streams.log_table_load(spark, folder, base=folder)
    streams.order_table_load(spark, folder, base=folder)
    for job in (activity.dau_total, activity.dau_hourly, orders.gmv_total, orders.gmv_hourly, reports.realtime_total, reports.realtime_hour, reports.hourly_chart_fill):
        got = job(spark, folder)
        assert_same_rows(got.collect(), job(spark, source).collect())
        scans = got._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" not in scans
    for job in (activity.dau_total, orders.gmv_total):
        scan = job(spark, folder)._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1]
        assert "_date" in scan.split("]")[0]


def test_a_source_can_be_a_broker(spark):
    assert broker_topic("kafka://a:9092,b:9092/shop_event") == ("a:9092,b:9092", "shop_event")
    assert broker_topic("/data/landed") is None
    with pytest.raises(ValueError):
        broker_topic("kafka://a:9092")
    with pytest.raises(AnalysisException, match="kafka"):  # the connector is not installed here
        streams.stream_minute_event_counts(spark, "", source="kafka://a:9092/shop_event")
    raw = spark.createDataFrame(
        [(None, bytearray(b'{"mid": "m"}'), "t", 3, 7, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    assert tuple(from_broker(raw).first()) == (3, 7, None, '{"mid": "m"}')
