"""Order-topic messages round-trip to the same orders; report JSON keeps the tiles' order."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoplytics.operators import orders as ops
from shoplytics.operators import reports as rep
from shoplytics.plans import reports
from shoplytics.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def test_order_messages_round_trip(spark):
    changes = read_table(spark, sf_dir(), "order_changes")
    direct = ops.orders(changes)
    via_topic = ops.orders_from_messages(ops.feed_messages(changes))
    cols = list(direct.columns)
    assert_same_rows(via_topic.select(*cols).collect(), direct.collect(), cols)


def test_bad_order_message_is_rejected(spark):
    # Made-up messages: one loadable order, one truncated text, one with a bare date.
    msgs = spark.createDataFrame(
        [('{"id":"1","create_time":"2020-01-01 10:00:00","total_amount":" 12.5"}',), ('{"id":"2"',),
         ('{"id":"3","create_time":"2020-01-01"}',)],
        "value string",
    )
    got = sorted(((r["id"] or ""), r["reason"] or "") for r in ops.parse_order_messages(msgs).collect())
    assert got == [("", "bad_id"), ("1", ""), ("3", "bad_create_time")]
    amount = ops.orders_from_messages(msgs).select("total_amount").first()[0]
    assert str(amount) == "12.50"


def test_report_json(spark):
    tiles = reports.realtime_total(spark, sf_dir())
    doc = json.loads(rep.tiles_json(tiles).first()["json"])
    assert [t["id"] for t in doc] == ["dau", "newMid", "order_amount"]
    series = reports.realtime_hour(spark, sf_dir())
    hourly = json.loads(rep.hourly_json(series).first()["json"])
    row = series.first()
    assert set(hourly) == {"yesterday", "today"}
    assert hourly["today"] == {k: v for k, v in row["today"].items()}
    assert tiles.filter(F.col("pos") == 1).first()["value"] == doc[0]["value"]
