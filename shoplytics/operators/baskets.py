"""Market-basket analysis over order lines: SKU pairs and frequent SKU sets.

A basket is the set of distinct SKUs of one order (line ids landed twice
count once).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(details: DataFrame) -> DataFrame:
    """Distinct ``(order_id, sku_id)`` pairs of non-null SKUs."""
    return details.filter(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()


def sku_pair_counts(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs ``sku_a < sku_b`` bought together in at least ``min_orders`` baskets.

    SKUs in fewer than ``min_orders`` baskets cannot be in a qualifying pair,
    so baskets are first pruned to the others (Apriori); the pairs then come
    from an equi-join on the order key, whose groups are single orders.
    """
    n_baskets = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    sku_orders = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("sku_orders"))
    frequent = sku_orders.filter(F.col("sku_orders") >= min_orders)
    pruned = items.join(frequent.select("sku_id"), "sku_id", "left_semi")
    a = pruned.select("order_id", F.col("sku_id").alias("sku_a"))
    b = pruned.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (
        a.join(b, "order_id")
        .filter(F.col("sku_a") < F.col("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    out = pairs.join(frequent.select(F.col("sku_id").alias("sku_a"), "sku_orders"), "sku_a").crossJoin(
        F.broadcast(n_baskets)
    )
    return out.select(
        "sku_a", "sku_b", "orders",
        (F.col("orders") / F.col("n")).cast("double").alias("support"),
        (F.col("orders") / F.col("sku_orders")).cast("double").alias("confidence"),
    )


def frequent_sku_sets(items: DataFrame, min_share: float = 0.001, min_orders: int = 2) -> DataFrame:
    """All SKU sets contained in at least ``max(min_orders, min_share * n)`` baskets.

    Uses Spark ML's parallel FP-growth.  The support threshold is turned into
    an exact basket count: FP-growth keeps sets with at least
    ``ceil(minSupport * n)`` baskets, so ``minSupport`` is set half a basket
    below the integer bound to stay exact under floating point.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = items.groupBy("order_id").agg(F.collect_set("sku_id").alias("items"))
    n = baskets.count()
    if n == 0:
        return items.sparkSession.createDataFrame([], "items array<bigint>, size int, orders bigint")
    need = max(min_orders, math.ceil(min_share * n - 1e-9))
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
    ).filter(F.col("orders") >= need)
