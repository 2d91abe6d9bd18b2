"""Product recommendations learned from what all accounts did.

Preferences come from implicit feedback: each click, favourite, cart and order adds weight
to an account's interest in a product.  Alternating least squares learns a short
vector for each account and product, whose product tells the interest in those not yet touched.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How much an action tells about the interest in a product.
WEIGHTS = {"clickItem": 1.0, "addFavor": 2.0, "addCart": 3.0, "order": 5.0}


def interactions(events: DataFrame, lines: DataFrame) -> DataFrame:
    """``user, item, weight`` per account and product, from distinct ``events`` and sold order ``lines``.

    Account and product ids are numbers; actions with another id are left out."""
    acts = events.select(F.col("uid").alias("user"), F.col("itemid").alias("item"), F.col("evid").alias("action"))
    bought = lines.select(F.col("user_id").alias("user"), F.col("sku_id").cast("string").alias("item"), F.lit("order").alias("action"))
    weight = F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair])[F.col("action")]
    known = acts.unionByName(bought).select(
        F.col("user").try_cast("int").alias("user"), F.col("item").try_cast("int").alias("item"), weight.alias("weight")
    )
    return known.dropna().groupBy("user", "item").agg(F.sum("weight").alias("weight"))


def fit_preferences(seen: DataFrame, rank: int = 16, iterations: int = 8, seed: int = 7) -> ALSModel:
    """Learn the vectors from ``user, item, weight``.  Weights count on a log scale, so that a
    device that clicks without end does not outweigh all others."""
    als = ALS(
        rank=rank, maxIter=iterations, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed,
        userCol="user", itemCol="item", ratingCol="rating",
    )
    return als.fit(seen.withColumn("rating", F.log1p("weight").cast("float")))


def recommendations(model: ALSModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of highest ``score`` for each account that it has not touched: ``user, rank, item, score``.

    An account that touched n products needs its best k + n.  Accounts are taken in groups by
    the size of n, so that a few very busy ones do not lengthen the lists of all.
    """
    touched = seen.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size"))
    found = None
    for (size,) in touched.select("size").distinct().orderBy("size").collect():  # at most 15 for 20,000 products
        lists = model.recommendForUserSubset(touched.filter(F.col("size") == size), k + 2**size)
        found = lists if found is None else found.unionByName(lists)
    if found is None:
        return seen.sparkSession.createDataFrame([], "user int, rank int, item int, score double")
    rows = found.select("user", F.inline("recommendations")).join(seen, ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("user", "rank", "item", F.col("rating").cast("double").alias("score"))
