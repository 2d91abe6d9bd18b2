"""Orders seen beside what their buyer did, or was named in, before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.orders import create_millis
from shoplytics.operators.asof import with_earlier_facts


def coupon_attribution(events: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines whose buyer had claimed a coupon for the product, with the last such claim."""
    claims = (
        events.filter((F.col("evid") == "coupon") & F.col("uid").isNotNull() & F.col("itemid").isNotNull())
        .groupBy(F.col("uid").alias("user_id"), F.col("itemid").alias("item"), F.col("ts").alias("at"))
        .agg(F.min("mid").alias("mid"))  # copies of a claim, or claims at the same instant
    )
    lines = details.select("id", "order_id", "sku_id", F.col("order_id").cast("string").alias("order_key")).distinct()
    bought = orders.select(F.col("id").alias("order_key"), "user_id", create_millis(F.col("create_time")).alias("at"))
    sold = lines.join(bought, "order_key").withColumn("item", F.col("sku_id").cast("string")).drop("order_key")
    found = with_earlier_facts(sold, claims, ["user_id", "item"]).filter(F.col("last_fact").isNotNull())
    return found.select(
        F.col("id").alias("line_id"), "order_id", "user_id", "sku_id",
        F.col("last_fact.at").alias("claim_ts"), F.col("last_fact.mid").alias("claim_mid"),
    )


def orders_after_alerts(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Orders whose buyer an alert had named, with the number of such alerts and the last of them."""
    named = alerts.select(F.explode(F.array_distinct("uids")).alias("user_id"), F.col("ts").alias("at"), "alert_id")
    placed = orders.select("id", "user_id", "create_time", "total_amount", create_millis(F.col("create_time")).alias("at"))
    found = with_earlier_facts(placed, named, ["user_id"]).filter(F.col("facts_before") > 0)
    return found.select(
        "id", "user_id", "create_time", "total_amount", F.col("facts_before").alias("alerts"),
        F.col("last_fact.alert_id").alias("last_alert_id"),
    )


def purchase_funnel(events: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per product the accounts that clicked it, then put it in the cart, and then ordered it."""
    keys = ["uid", "itemid"]
    acts = events.filter(F.col("uid").isNotNull() & F.col("itemid").isNotNull())
    clicks = acts.filter("evid = 'clickItem'").groupBy(*keys).agg(F.min("ts").alias("click"))
    carts = acts.filter("evid = 'addCart'").select(*keys, "ts").join(clicks, keys).filter("ts >= click").groupBy(*keys).agg(F.min("ts").alias("cart"))
    lines = details.select(F.col("order_id").cast("string").alias("id"), F.col("sku_id").cast("string").alias("itemid"))
    bought = lines.join(orders.select("id", F.col("user_id").alias("uid"), create_millis(F.col("create_time")).alias("at")), "id")
    # An order after a click exists if the last one is.
    bought = bought.groupBy(*keys).agg(F.max("at").alias("order"))
    paths = clicks.join(carts, keys, "left").join(bought, keys, "left")
    return paths.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("clicked"), F.count("cart").alias("carted"),
        F.count_if(F.col("order") >= F.col("click")).alias("ordered"), F.count_if(F.col("order") >= F.col("cart")).alias("ordered_from_cart"),
    )


def channel_revenue(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts by day and channel of their first start-up, with all their orders; orders of
    buyers without a start-up are one more row without day and channel."""
    seen = startups.filter(F.col("uid").isNotNull() & F.col("log_date").isNotNull())
    first = seen.groupBy("uid").agg(F.min(F.struct("ts", "partition", "offset", "log_date", "ch")).alias("f"))
    first = first.select("uid", F.col("f.log_date").alias("first_day"), F.col("f.ch").alias("ch"))
    spent = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    both = first.join(spent, F.col("uid") == F.col("user_id"), "full")
    return both.groupBy("first_day", "ch").agg(
        F.count("uid").alias("accounts"), F.count("user_id").alias("buyers"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
