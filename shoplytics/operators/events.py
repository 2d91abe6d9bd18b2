"""App events: action mix, item engagement, page flow and account sharing.

Inputs are distinct event logs (equal values count once), from
:func:`shoplytics.sources.topics.distinct_logs` over valid events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIONS = {"clicks": "clickItem", "coupons": "coupon", "carts": "addCart", "favors": "addFavor", "comments": "addComment"}


def event_mix_daily(evs: DataFrame) -> DataFrame:
    return evs.groupBy("event_date", "evid").agg(F.count(F.lit(1)).alias("ct"))


def item_engagement_daily(evs: DataFrame) -> DataFrame:
    """Per item and day, events of each action type (exact action names)."""
    return (
        evs.filter(F.col("itemid").isNotNull())
        .groupBy("event_date", "itemid")
        .agg(*[F.count_if(F.col("evid") == a).alias(name) for name, a in ACTIONS.items()])
    )


def page_transitions(evs: DataFrame) -> DataFrame:
    """Counts of page -> next page moves and their share of moves from that page."""
    moves = (
        evs.filter(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
        .groupBy("pgid", "npgid")
        .agg(F.count(F.lit(1)).alias("ct"))
    )
    totals = moves.groupBy("pgid").agg(F.sum("ct").alias("out"))
    return moves.join(totals, "pgid").select(
        "pgid", "npgid", "ct", (F.col("ct") / F.col("out")).cast("double").alias("share")
    )


def coupon_claim_stats(evs: DataFrame) -> DataFrame:
    """Daily coupon claims, claiming devices, accounts, items and the top device's share."""
    coupons = evs.filter(F.col("evid") == "coupon")
    per_device = coupons.groupBy("event_date", "mid").agg(F.count(F.lit(1)).alias("n"))
    top = per_device.groupBy("event_date").agg(
        F.max("n").alias("top"), F.sum("n").alias("claims"), F.count(F.lit(1)).alias("devices")
    )
    distincts = coupons.groupBy("event_date").agg(
        F.count_distinct("uid").alias("accounts"), F.count_distinct("itemid").alias("items")
    )
    return top.join(distincts, "event_date").select(
        "event_date",
        F.col("claims").cast("bigint").alias("claims"),
        "devices",
        "accounts",
        "items",
        (F.col("top") / F.col("claims")).cast("double").alias("top_device_share"),
    )


def device_account_fanout(evs: DataFrame, sus: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Device-days whose events and start-ups carry ``min_accounts`` or more accounts."""
    links = (
        evs.select(F.col("event_date").alias("log_date"), "mid", "uid")
        .unionByName(sus.select("log_date", "mid", "uid"))
        .filter(F.col("uid").isNotNull())
        .distinct()
    )
    accounts = links.groupBy("log_date", "mid").agg(F.count(F.lit(1)).alias("accounts")).filter(
        F.col("accounts") >= min_accounts
    )
    acts = evs.groupBy(F.col("event_date").alias("log_date"), "mid").agg(
        F.count_if(F.col("evid") == "coupon").alias("coupons"),
        F.count_if(F.col("evid") == "clickItem").alias("clicks"),
    )
    out = accounts.join(acts, ["log_date", "mid"], "left")
    return out.select(
        "log_date", "mid", "accounts",
        F.coalesce("coupons", F.lit(0)).alias("coupons"), F.coalesce("clicks", F.lit(0)).alias("clicks"),
    )


def heavy_hitter_items(evs: DataFrame, support: float = 0.01) -> DataFrame:
    """Items drawing at least ``support`` of all events with an item.

    One pass: a hash aggregate counts per item with map-side combining, so
    each task sends at most one partial count per item it saw, and hot items
    cost no more shuffle than cold ones.  The counts are exact, which meets
    any approximate-count error bound.
    """
    items = evs.filter(F.col("itemid").isNotNull())
    counts = items.groupBy("itemid").agg(F.count(F.lit(1)).alias("est_count"))
    n = items.agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.crossJoin(F.broadcast(n))
        .filter(F.col("est_count") >= F.col("n") * F.lit(support))
        .select("itemid", "est_count")
    )
