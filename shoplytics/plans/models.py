"""Model jobs: devices that abuse coupons, buyers that will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import alerts as al
from shoplytics.operators import models
from shoplytics.operators import returning_buyers as rb
from shoplytics.plans.activity import load_startups
from shoplytics.plans.events import load_alert_events, load_distinct_events
from shoplytics.plans.orders import load_orders
from shoplytics.sinks.tables import stored
from shoplytics.sources.tables import read_table


def abuse_device_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every device for coupon abuse with a model trained on its activity features."""
    evs = load_distinct_events(spark, data_dir, "event_date", "uid", "evid", "itemid")
    feats = models.device_features(evs, load_startups(spark, data_dir))
    alerts = al.coupon_alerts(load_alert_events(spark, data_dir), "5 minutes", "5 seconds", "accounts")
    scored, _ = models.train_and_score(models.label_devices(feats, alerts), evaluate=False)
    return scored


def buyer_return_prediction(spark: SparkSession, data_dir: str, day: str = "2026-05-18") -> DataFrame:
    """Every buyer before ``day`` with the probability of another order in the week from then on.

    The model learns from the buyers of one week before, so the data must reach back further than that.
    """
    daily = stored(
        rb.daily_activity(
            load_orders(spark, data_dir), load_distinct_events(spark, data_dir, "event_date", "uid", "evid"),
            load_startups(spark, data_dir),
        ),
        "account-days",
    )
    profiles = read_table(spark, data_dir, "user_profiles")
    as_of = dt.date.fromisoformat(day)
    past = stored(rb.buyers_as_of(daily, profiles, as_of - dt.timedelta(days=rb.WEEK)), "past-buyers")
    # What happens from the day on is not known yet.
    buyers = rb.buyers_as_of(daily.filter(daily["day"] < as_of), profiles, as_of).drop("returned")
    return rb.score_returns(past, buyers)
