"""Coupon-abuse scoring: device activity features and a logistic-regression model.

Features are per-device aggregates of its distinct events and start-ups.
The label marks devices that raised an alert under the documented account
rule (three or more accounts claiming coupons within five minutes without an
item click).  Training and scoring run on Spark ML, so both scale with the
number of devices; a hash of the device id holds out a fixed fifth of the
devices for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "events", "coupons", "clicks", "carts", "accounts", "coupon_items", "active_days",
    "coupon_share", "click_share", "max_daily_accounts", "startups",
)


def device_features(evs: DataFrame, sus: DataFrame) -> DataFrame:
    """Per-device activity features from distinct events and start-ups.

    Two aggregation levels: per device and day (counts and the day's account
    and coupon-item sets, bounded by one device's daily activity), then per
    device.  Each level combines map-side, so a very busy device adds no
    single large group.
    """
    is_coupon = F.col("evid") == "coupon"
    daily = evs.groupBy("mid", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_coupon).alias("coupons"),
        F.count_if(F.col("evid") == "clickItem").alias("clicks"),
        F.count_if(F.col("evid") == "addCart").alias("carts"),
        F.collect_set("uid").alias("uids"),
        F.collect_set(F.when(is_coupon, F.col("itemid"))).alias("items"),
    )
    per_device = daily.groupBy("mid").agg(
        F.sum("events").alias("events"),
        F.sum("coupons").alias("coupons"),
        F.sum("clicks").alias("clicks"),
        F.sum("carts").alias("carts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("uids")))).alias("accounts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).alias("coupon_items"),
        F.count(F.lit(1)).alias("active_days"),
        F.max(F.size("uids")).alias("max_daily_accounts"),
    )
    starts = sus.groupBy("mid").agg(F.count(F.lit(1)).alias("startups"))
    out = per_device.join(starts, "mid", "full")  # some devices only started the app
    out = out.withColumn("coupon_share", F.col("coupons") / F.col("events")).withColumn(
        "click_share", F.col("clicks") / F.col("events")
    )
    return out.select("mid", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def label_devices(features: DataFrame, alerts: DataFrame) -> DataFrame:
    flagged = alerts.select("mid").distinct().withColumn("label", F.lit(1.0))
    return features.join(flagged, "mid", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def classifier(features: tuple[str, ...]):
    """Logistic regression over scaled feature columns, to be fitted to a column ``label``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def train_and_score(labelled: DataFrame, holdout_buckets: int = 5, evaluate: bool = True) -> tuple[DataFrame, dict]:
    """Fit on four fifths of the devices, score every device, evaluate on the rest.

    Returns the scored devices (``score`` = probability of abuse) and, with
    ``evaluate``, held-out metrics (accuracy and area under the ROC curve).
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    from shoplytics.operators.graph import materialize

    # One row per device: computed once, so fitting passes do not recompute
    # the event aggregations behind the features and labels.
    data = materialize(labelled.withColumn("holdout", F.pmod(F.xxhash64("mid"), F.lit(holdout_buckets)) == 0))
    model = classifier(FEATURES).fit(data.filter(~F.col("holdout")))
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    out = scored.select("mid", *FEATURES, "label", "score", F.col("prediction").alias("predicted"), "holdout")
    if not evaluate:
        return out, {}
    test = scored.filter(F.col("holdout"))
    metrics = test.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    ).first().asDict()
    if test.select("label").distinct().count() == 2:
        metrics["auc"] = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return out, metrics
