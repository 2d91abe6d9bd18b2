"""Quality, collector and dashboard jobs against DuckDB SQL and direct checks."""

from __future__ import annotations

import json
import urllib.parse
from datetime import datetime

import pytest

from shoplytics.plans import reports
from shoplytics.plans.orders_sql import ORDERS_CTE
from tests.conftest import sf_dir


def test_order_feed_publish(spark, duck):
    got = {(r["seq"], r["row_index"]): json.loads(r["value"]) for r in reports.order_feed_publish(spark, sf_dir()).collect()}
    exp = {(s, i): json.loads(v) for s, i, v in duck.execute(reports.ORDER_FEED_PUBLISH_SQL).fetchall()}
    assert got == exp and got


def test_order_amount_quantiles_rank_bounds(spark, duck):
    amounts = {}
    for d, a in duck.execute(f"WITH {ORDERS_CTE} SELECT create_date, total_amount FROM orders WHERE total_amount IS NOT NULL").fetchall():
        amounts.setdefault(d, []).append(a)
    rows = reports.approx_order_amount_quantiles(spark, sf_dir()).collect()
    assert {r["create_date"] for r in rows} == set(amounts)
    for r in rows:
        xs = sorted(amounts[r["create_date"]])
        n = len(xs)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, f"{col} {v} is not an amount of that day"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_gmv_forecast_is_seasonal_mean(spark, duck):
    import datetime as dt

    start = dt.date(2026, 5, 10)
    rows = duck.execute(
        f"WITH {ORDERS_CTE} SELECT create_hour, coalesce(sum(total_amount), 0) FROM orders "
        "WHERE create_date >= DATE '2026-05-03' AND create_date < DATE '2026-05-10' GROUP BY 1"
    ).fetchall()
    expected = {h: float(v) / 7 for h, v in rows}
    got = reports.gmv_hourly_forecast(spark, sf_dir(), "2026-05-10").collect()
    assert len(got) == 24
    for r in got:
        assert r["forecast_date"] == start
        assert abs(r["expected_amount"] - expected.get(r["hour"], 0.0)) < 1e-6


def _expected_collector(duck):
    out = []
    posts = duck.execute("SELECT DISTINCT request_id, received_at, body, client_ip, user_agent FROM log_posts").fetchall()
    for request_id, received_at, body, *_ in posts:
        if not body:
            continue
        fields = [f.split("=", 1) for f in body.split("&")]
        logs = [urllib.parse.unquote_plus(kv[1]) if len(kv) > 1 else "" for kv in fields
                if urllib.parse.unquote_plus(kv[0]) == "log"]
        if not logs:
            continue
        try:
            obj = json.loads(logs[0])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        ms = int(received_at.timestamp() * 1000)
        obj["ts"] = ms
        topic = "startup" if obj.get("type") == "startup" else "event"
        out.append((request_id, ms, topic, obj))
    return out


def _collector_key(t):
    return (t[0], t[1], t[2], json.dumps(t[3], sort_keys=True))


def _land(spark, folder, posts):
    """Land made-up posts ``(request_id, arrival, log text)`` as the only posts of ``folder``."""
    rows = [(i, datetime.fromisoformat(at), "10.0.0.1", "test", "log=" + urllib.parse.quote(text)) for i, at, text in posts]
    schema = "request_id string, received_at timestamp, client_ip string, user_agent string, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/log_posts.parquet")
    return folder
