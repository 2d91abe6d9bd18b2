"""Sold lines and product rankings kept by streams: equal to SQL over the whole tables, in
one batch and in several, in any order of arrival, after a restart and a repeated batch."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shoplytics.plans import streams
from shoplytics.sources.tables import read_table
from shoplytics.sources.topics import TOPIC_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _sql_rows(duck, sql, columns):
    return duck.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()


def _forget_last_batch(checkpoint):
    """Remove the note that the last batch was done, so a restart runs it again."""
    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_sale_lines_equal_sql(spark, duck):
    got = streams.sale_line_stream(spark, sf_dir())
    rows = got.collect()
    assert_same_rows(rows, _sql_rows(duck, streams.SALE_LINE_STREAM_SQL, got.columns), got.columns)
    assert any(r.create_time is None for r in rows) and any(r.create_time for r in rows)


def test_lines_wait_for_orders_and_orders_for_lines(spark, duck, scratch_dir):
    changes, lines = read_table(spark, sf_dir(), "order_changes"), read_table(spark, sf_dir(), "order_details")
    folders = {"source": f"{scratch_dir}/changes", "line_source": f"{scratch_dir}/lines"}
    # First the late orders with the early lines, then the others.
    for late in (True, False):
        half = (F.col("seq") > changes.agg(F.avg("seq")).first()[0]) == F.lit(late)
        changes.filter(half).coalesce(1).write.mode("append").parquet(folders["source"])
        lines.filter((F.col("id") % 2 == 0) == F.lit(late)).coalesce(1).write.mode("append").parquet(folders["line_source"])
        got = streams.sale_line_stream(spark, sf_dir(), base=f"{scratch_dir}/job", max_files=1, **folders)
    expected = _sql_rows(duck, streams.SALE_LINE_STREAM_SQL, got.columns)
    assert_same_rows(got.collect(), expected, got.columns)
    _forget_last_batch(f"{scratch_dir}/job/checkpoint")
    again = streams.sale_line_stream(spark, sf_dir(), base=f"{scratch_dir}/job", max_files=1, **folders)
    assert_same_rows(again.collect(), expected, got.columns)


def test_trending_items_equal_sql(spark, duck):
    got = streams.trending_items_stream(spark, sf_dir())
    assert_same_rows(got.collect(), _sql_rows(duck, streams.TRENDING_ITEMS_STREAM_SQL, got.columns), got.columns)


def _clicks(spark, folder, clicks):
    """Add one file of clicks (item, ts), made up for the test, to a topic's folder."""
    values = [json.dumps({"mid": f"m{n}", "ts": ts, "evid": "clickItem", "itemid": item}) for n, (item, ts) in enumerate(clicks)]
    rows = [(0, n, None, value) for n, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_clicks_correct_a_stored_ranking(spark, scratch_dir):
    source, job = f"{scratch_dir}/topic", f"{scratch_dir}/job"
    minute = 60_000
    _clicks(spark, source, [("a", 0), ("a", minute), ("b", 59 * minute), ("b", 3 * 60 * minute)])
    first = streams.trending_items_stream(spark, "", base=job, source=source)
    top = {r.rank: (r.itemid, r.clicks) for r in first.filter(F.col("window_end") == 60 * minute).collect()}
    assert top == {1: ("a", 2), 2: ("b", 1)}
    # The clicks of "b" come late; one at each end of 64 bits has windows only where both bounds fit.
    _clicks(spark, source, [("b", 2 * minute), ("b", 4 * minute), ("c", 2**63 - 1), ("c", -(2**63))])
    second = streams.trending_items_stream(spark, "", base=job, source=source).collect()
    top = {r.rank: (r.itemid, r.clicks) for r in second if r.window_end == 60 * minute}
    assert top == {1: ("b", 3), 2: ("a", 2)}
    slide = 5 * minute
    for ts in (2**63 - 1, -(2**63)):
        ends = [(ts // slide + n) * slide for n in range(1, 13)]
        fits = {end for end in ends if end < 2**63 and end - 12 * slide >= -(2**63)}
        assert {r.window_end for r in second if r.itemid == "c" and (r.window_end > 0) == (ts > 0)} == fits
    _forget_last_batch(f"{job}/checkpoint")
    assert_same_rows(streams.trending_items_stream(spark, "", base=job, source=source).collect(), second)
