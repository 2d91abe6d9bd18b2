"""Buyers that order again: features of a day use only what came before it, and the
scores rank unseen buyers better than chance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplytics.operators import returning_buyers as rb
from shoplytics.plans import models
from shoplytics.plans.activity import load_startups
from shoplytics.plans.events import load_distinct_events
from shoplytics.plans.orders import load_orders
from shoplytics.sources.tables import read_table
from tests.conftest import sf_dir

DAY = dt.date(2026, 5, 11)


def _daily(spark, orders, events=(), startups=()):
    return rb.daily_activity(
        spark.createDataFrame(list(orders), "user_id string, create_date date, total_amount int"),
        spark.createDataFrame(list(events), "uid string, event_date date, evid string"),
        spark.createDataFrame(list(startups), "uid string, log_date date"),
    )


def test_features_of_a_day_end_before_it(spark):
    def day(n):
        return DAY + dt.timedelta(days=n)

    orders = [
        ("1", day(-20), 5), ("1", day(-2), 7), ("1", day(-2), None), ("1", day(0), 100),
        ("2", day(-7), 3), ("2", day(7), 1), ("3", day(1), 1), (None, day(-1), 1), ("4", day(-8), 2), ("4", day(6), 2),
    ]
    events = [("1", day(-1), "clickItem"), ("1", day(0), "clickItem"), ("2", day(-8), "addCart"), ("5", day(-1), "coupon")]
    profiles = spark.createDataFrame([(1, "3"), (2, None)], "id bigint, user_level string")
    found = rb.buyers_as_of(_daily(spark, orders, events, [("2", day(-3)), ("2", None)]), profiles, DAY)
    rows = {r.user_id: r for r in found.collect()}
    assert set(rows) == {"1", "2", "4"}
    one, two, four = rows["1"], rows["2"], rows["4"]
    assert (one.recent_orders, one.recent_amount, one.recent_clicks, one.active_days, one.days_since_order) == (2, 7, 1, 2, 2)
    assert math.isclose(one.orders_per_week, 3 * 7 / 20) and one.user_level == 3 and one.returned
    assert (two.recent_orders, two.recent_carts, two.recent_starts, two.user_level, two.returned) == (1, 0, 1, 0, False)
    assert (four.recent_orders, four.active_days, four.days_since_order, four.returned) == (0, 0, 8, True)


def test_scores_without_anything_to_learn_from(spark):
    profiles = spark.createDataFrame([], "id bigint, user_level string")
    buyers = rb.buyers_as_of(_daily(spark, [("1", DAY - dt.timedelta(days=1), 1)]), profiles, DAY)
    assert rb.score_returns(buyers.limit(0), buyers).first().score is None
    assert rb.score_returns(buyers, buyers).first().score == 0.0


def test_model_ranks_unseen_buyers(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = sf_dir("0.1")
    daily = rb.daily_activity(
        load_orders(spark, folder), load_distinct_events(spark, folder, "event_date", "uid", "evid"), load_startups(spark, folder)
    )
    past = rb.buyers_as_of(daily, read_table(spark, folder, "user_profiles"), DAY).cache()
    held = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    scored = rb.score_returns(past.filter(~held), past.filter(held)).withColumn("label", F.col("returned").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) > 0.6  # a constant score has 0.5


def test_every_buyer_is_scored(spark):
    found = models.buyer_return_prediction(spark, sf_dir())
    buyers = load_orders(spark, sf_dir()).filter("user_id IS NOT NULL AND create_date < '2026-05-18'").select("user_id").distinct()
    assert found.count() == buyers.count() == found.filter("score BETWEEN 0 AND 1").count()
