"""Which buyers will order again within a week, learned from how earlier buyers behaved.

A buyer is described as of a day by what happened before it: orders and app activity of the
week before, time since the last order, and how often the buyer orders.  The model learns from
all buyers as of one week earlier, of whom it is known whether they came back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.models import classifier

WEEK = 7
ACTIONS = {"clicks": "clickItem", "carts": "addCart", "favourites": "addFavor", "coupons": "coupon"}
RECENT = ("orders", "amount", "starts", *ACTIONS)
FEATURES = (*(f"recent_{name}" for name in RECENT), "active_days", "days_since_order", "orders_per_week", "user_level")


def daily_activity(orders: DataFrame, events: DataFrame, startups: DataFrame) -> DataFrame:
    """One row per account and day with its orders, their amount, app starts and item actions.

    Each input is summed up before they meet, so a very busy account adds one row a day.
    """
    bought = orders.groupBy("user_id", F.col("create_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("total_amount").cast("double")).alias("amount")
    )
    acted = events.groupBy(F.col("uid").alias("user_id"), F.col("event_date").alias("day")).agg(
        *[F.count_if(F.col("evid") == action).alias(name) for name, action in ACTIONS.items()]
    )
    started = startups.groupBy(F.col("uid").alias("user_id"), F.col("log_date").alias("day")).agg(F.count(F.lit(1)).alias("starts"))
    rows = bought.unionByName(acted, allowMissingColumns=True).unionByName(started, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in RECENT]
    return rows.filter("user_id IS NOT NULL AND day IS NOT NULL").groupBy("user_id", "day").agg(*sums)


def buyers_as_of(daily: DataFrame, profiles: DataFrame, day: dt.date) -> DataFrame:
    """Every account that ordered before ``day`` with its features, and ``returned``: whether it
    ordered in the week from ``day`` on."""
    age = F.date_diff(F.lit(day), "day")  # positive before the day
    recent, ordered = age.between(1, WEEK), (F.col("orders") > 0) & (age > 0)
    known = daily.filter(age > -WEEK).groupBy("user_id").agg(
        *[F.sum(F.when(recent, F.col(name)).otherwise(0.0)).alias(f"recent_{name}") for name in RECENT],
        F.count_if(recent).cast("double").alias("active_days"),
        F.min(F.when(ordered, age)).cast("double").alias("days_since_order"),
        (F.sum(F.when(ordered, F.col("orders"))) * WEEK / F.greatest(F.max(F.when(ordered, age)), F.lit(WEEK))).alias("orders_per_week"),
        F.coalesce(F.max((F.col("orders") > 0) & (age <= 0)), F.lit(False)).alias("returned"),
    )
    levels = profiles.select(F.col("id").cast("string").alias("user_id"), F.col("user_level").try_cast("double").alias("user_level"))
    return known.filter(F.col("days_since_order").isNotNull()).join(levels, "user_id", "left").fillna(0.0, ["user_level"])


def score_returns(past: DataFrame, buyers: DataFrame) -> DataFrame:
    """``buyers`` with the probability ``score`` that each orders within the week, learned from ``past``.

    Without past buyers, or if all or none of them returned, the score is the share that did (null without any).
    """
    from pyspark.ml.functions import vector_to_array

    seen = past.agg(F.count(F.lit(1)).alias("buyers"), F.count_if("returned").alias("returned")).first()
    if seen.returned in (0, seen.buyers):
        share = seen.returned / seen.buyers if seen.buyers else None
        return buyers.withColumn("score", F.lit(share).cast("double"))
    # A few buyers do very much, so the model sees magnitudes.
    sizes = {f"size_{name}": F.log1p(F.greatest(F.col(name), F.lit(0.0))) for name in FEATURES}
    model = classifier(tuple(sizes)).fit(past.withColumns(sizes).withColumn("label", F.col("returned").cast("double")))
    scored = model.transform(buyers.withColumns(sizes)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*buyers.columns, "score")
