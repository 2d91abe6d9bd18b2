"""Orders beside claims, alerts and payments against SQL and brute force; recommendations by recall."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import recommend
from shoplytics.operators.asof import with_earlier_facts
from shoplytics.plans import buyers
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = [
    (buyers.coupon_order_attribution, buyers.COUPON_ORDER_ATTRIBUTION_SQL),
    (buyers.orders_after_alerts, buyers.ORDERS_AFTER_ALERTS_SQL),
    (buyers.payment_reconciliation, buyers.PAYMENT_RECONCILIATION_SQL),
    (buyers.order_lifecycle, buyers.ORDER_LIFECYCLE_SQL),
    (buyers.order_book_daily, buyers.ORDER_BOOK_DAILY_SQL),
    (buyers.purchase_funnel, buyers.PURCHASE_FUNNEL_SQL),
    (buyers.channel_revenue, buyers.CHANNEL_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    got = job(spark, sf_dir())
    expected = duck.execute(sql).fetchall()
    assert_same_rows(got.collect(), expected, got.columns)
    assert expected


def test_earlier_facts_equal_brute_force(spark):
    draw = random.Random(5)
    times = [*range(-25, 25, 3), 2**63 - 1, -(2**63)]
    facts = [(draw.choice("aab"), draw.choice(times), draw.randrange(4)) for _ in range(80)] + [(None, 1, 1), ("a", None, 9)]
    events = [(i, draw.choice(["a", "b", "c", None]), draw.choice([*times, None])) for i in range(60)]
    got = with_earlier_facts(
        spark.createDataFrame(events, "n int, k string, at long"), spark.createDataFrame(facts, "k string, at long, v int"), ["k"], 10
    ).select("n", F.col("last_fact.at"), F.col("last_fact.v"), "facts_before").collect()
    expected = []
    for n, key, at in events:
        before = [(t, v) for k, t, v in facts if None not in (k, t, key, at) and k == key and t <= at]
        expected.append((n, *(max(before) if before else (None, None)), len(before)))
    assert sorted(map(tuple, got)) == expected


def test_alerts_before_orders_are_found_once(spark):
    plan = buyers.orders_after_alerts(spark, sf_dir("0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") <= 1


def test_a_busy_buyer_is_not_paired_with_all_its_claims(spark):
    n = 20_000
    facts = spark.range(n).select(F.lit("a").alias("k"), (F.col("id") * 5000).alias("at"))
    events = spark.range(n).select(F.lit("a").alias("k"), (F.col("id") * 5000 + 1).alias("at"), F.col("id").alias("n"))
    found = with_earlier_facts(events, facts, ["k"])
    assert found.filter("facts_before = n + 1 AND last_fact.at = at - 1").count() == n


def test_recommendations_find_held_out_products(spark):
    """Made-up accounts with a taste each: nearly all products of one of four groups, one of them held out."""
    draw = random.Random(1)
    seen, held = [], {}
    for user in range(200):
        items = [40 * (user % 4) + i for i in range(15)]
        draw.shuffle(items)
        held[user] = items[0]
        seen += [(user, item, float(draw.choice([1, 3, 5]))) for item in items[1:]] + [(user, draw.randrange(160), 1.0)]
    seen = spark.createDataFrame([r for r in {(u, i): (u, i, w) for u, i, w in seen if i != held[u]}.values()], "user int, item int, weight double")
    found = recommend.recommendations(recommend.fit_preferences(seen), seen, 5)
    assert found.join(seen, ["user", "item"]).count() == 0
    assert found.groupBy("user").count().filter("count = 5").count() == 200
    hits = sum(held[r.user] == r.item for r in found.collect())
    assert hits / 200 >= 0.9


def test_every_account_gets_recommendations(spark):
    got = buyers.item_recommendations(spark, sf_dir("0.001"), k=3)
    assert got.count() > 0 and got.groupBy("user", "rank").count().filter("count > 1").count() == 0
