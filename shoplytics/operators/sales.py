"""Sales from order lines: the wide sale-detail table and its dashboard views.

Lines are ``order_details`` rows (a line id landed twice counts once) joined
to the valid order whose id equals the line's ``order_id`` as text; the
order gives the sale date ``dt`` (its ``create_date``), buyer and province.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.timecols import whole_years_between
from shoplytics.operators.activity import age_band, as_date

SALE_DETAIL_COLUMNS = (
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "order_price", "sku_name", "sku_tm_id",
    "sku_category1_id", "sku_category2_id", "sku_category3_id", "sku_category1_name", "sku_category2_name",
    "sku_category3_name", "spu_id", "sku_num", "order_count", "order_amount", "dt",
)
AGE_BANDS = ("<20", "20-29", ">=30")


def order_lines(details: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Deduplicated lines joined to their valid order.

    Lines are hash-partitioned once on the text order key; the dedup (a
    distinct over columns that include that key) and the join to the orders,
    which are already clustered by ``id``, then reuse that partitioning.
    """
    lines = (
        details.select(
            F.col("order_id").cast("string").alias("order_key"), "id", "sku_id", "order_price", "sku_num"
        )
        .repartition("order_key")
        .distinct()
    )
    heads = orders_df.select(
        F.col("id").alias("order_key"), F.col("create_date").alias("dt"), "user_id", "province_id"
    )
    return lines.join(heads, "order_key").withColumn(
        "line_amount", F.col("order_price") * F.col("sku_num")
    )


def sku_dimension(skus: DataFrame, categories: DataFrame) -> DataFrame:
    """SKU attributes with their level-3 category and its two ancestors.

    Both inputs are bounded dimensions (the catalog stops at 20,000 SKUs and
    the category tree at a few hundred nodes), so they are small enough to
    broadcast; only the needed columns are kept.
    """
    cat = categories.select("category_id", "category_name", "parent_id")
    c3 = cat.select(F.col("category_id").alias("c3"), F.col("category_name").alias("n3"), F.col("parent_id").alias("c2"))
    c2 = cat.select(F.col("category_id").alias("c2"), F.col("category_name").alias("n2"), F.col("parent_id").alias("c1"))
    c1 = cat.select(F.col("category_id").alias("c1"), F.col("category_name").alias("n1"))
    tree = c3.join(c2, "c2", "left").join(c1, "c1", "left")
    sku = skus.select("sku_id", "spu_id", "price", "sku_name", "tm_id", F.col("category3_id").alias("c3"))
    return sku.join(F.broadcast(tree), "c3", "left")


def sale_detail(lines: DataFrame, profiles: DataFrame, skus: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (dt, user_id, sku_id) with units, distinct orders and amount,
    plus user and product attributes; ids as decimal text."""
    per_order = (
        lines.filter(F.col("user_id").isNotNull())
        .groupBy("dt", "user_id", "sku_id", "order_key")
        .agg(F.sum("sku_num").alias("n"), F.sum("line_amount").alias("a"))
    )
    agg = per_order.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("n").cast("bigint").alias("sku_num"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("a").cast("decimal(18,2)").alias("order_amount"),
    )
    users = profiles.select(
        F.col("id").cast("string").alias("user_id"), F.col("gender").alias("user_gender"), "user_level", "birthday"
    )
    dim = sku_dimension(skus, categories)
    out = agg.join(users, "user_id", "left").join(dim, "sku_id", "left")

    def txt(c: str):
        return F.col(c).cast("string")

    return out.select(
        "user_id",
        txt("sku_id").alias("sku_id"),
        "user_gender",
        whole_years_between(F.col("birthday"), F.col("dt")).alias("user_age"),
        F.col("user_level").cast("int").alias("user_level"),
        F.col("price").cast("decimal(18,2)").alias("order_price"),
        "sku_name",
        txt("tm_id").alias("sku_tm_id"),
        txt("c1").alias("sku_category1_id"),
        txt("c2").alias("sku_category2_id"),
        txt("c3").alias("sku_category3_id"),
        F.col("n1").alias("sku_category1_name"),
        F.col("n2").alias("sku_category2_name"),
        F.col("n3").alias("sku_category3_name"),
        txt("spu_id").alias("spu_id"),
        "sku_num",
        "order_count",
        "order_amount",
        "dt",
    )


def keyword_condition(keyword: str | None):
    """Every whitespace-separated term of ``keyword`` occurs in ``sku_name``,
    ignoring case; a blank keyword matches everything."""
    terms = (keyword or "").split()
    if not terms:
        return F.lit(True)
    name = F.lower(F.col("sku_name"))
    cond = F.lit(True)
    for t in terms:
        cond = cond & name.contains(t.lower())
    return F.coalesce(cond, F.lit(False))


def sale_search(detail: DataFrame, day, keyword: str | None) -> DataFrame:
    return detail.filter((F.col("dt") == as_date(day)) & keyword_condition(keyword))


def sale_page(matches: DataFrame, offset: int, size: int) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` by (user_id, sku_id) with the total match count.

    The page is a sorted offset/limit (a top-k per task, then a small merge);
    the count is one row joined to every page row.
    """
    if offset < 0 or size <= 0:
        raise ValueError("offset must be >= 0 and size > 0")
    page = matches.orderBy("user_id", "sku_id").offset(offset).limit(size)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    return page.crossJoin(F.broadcast(total))


def age_share(matches: DataFrame) -> DataFrame:
    """Exactly three bands with row counts and percent of rows with a known age."""
    spark = matches.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(AGE_BANDS)], "name string, ord int")
    counts = matches.groupBy(age_band(F.col("user_age")).alias("name")).agg(F.count(F.lit(1)).alias("value"))
    known = counts.filter(F.col("name").isNotNull()).agg(F.sum("value").alias("known"))
    out = F.broadcast(bands).join(counts, "name", "left").crossJoin(F.broadcast(known))
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    pct = F.when(F.coalesce(F.col("known"), F.lit(0)) > 0, value * 100.0 / F.col("known"))
    return out.select("name", value.alias("value"), pct.cast("double").alias("pct"))


def gender_share(matches: DataFrame) -> DataFrame:
    counts = matches.groupBy(F.col("user_gender").alias("name")).agg(F.count(F.lit(1)).alias("value"))
    total = counts.agg(F.sum("value").alias("total"))
    out = counts.crossJoin(F.broadcast(total))
    return out.select("name", "value", (F.col("value") * 100.0 / F.col("total")).cast("double").alias("pct"))


def province_sales(lines: DataFrame, provinces: DataFrame, day) -> DataFrame:
    """Units per province on ``day``; every province listed, 0 when none."""
    units = (
        lines.filter(F.col("dt") == as_date(day))
        .groupBy("province_id")
        .agg(F.sum("sku_num").alias("value"))
    )
    prov = provinces.select(
        F.col("province_id"), F.col("province_id").cast("string").alias("pkey"), F.col("province_name").alias("name")
    )
    out = prov.join(units.withColumnRenamed("province_id", "pkey"), "pkey", "left")
    return out.select("province_id", "name", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))


def value_bands(df: DataFrame, lo: float = 0, hi: float = 600, n: int = 6) -> DataFrame:
    """Equal-width colour bands: 0 below ``lo``, 1..n inside, ``n + 1`` from ``hi`` up."""
    v = F.col("value")
    band = (
        F.when(v < lo, 0)
        .when(v >= hi, n + 1)
        .otherwise(1 + F.floor((v - F.lit(lo)) * n / F.lit(hi - lo)))
    )
    return df.withColumn("band", band.cast("int"))


def category_rollup(lines: DataFrame, skus: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, amount and distinct orders per day and category at levels 1-3,
    plus a level-0 day total that includes lines of unknown SKUs."""
    dim = sku_dimension(skus, categories).select("sku_id", "c1", "c2", "c3", "n1", "n2", "n3")
    tagged = lines.join(dim, "sku_id", "left")
    levels = F.array(
        F.struct(F.lit(0).alias("level"), F.lit(None).cast("bigint").alias("category_id"), F.lit(None).cast("string").alias("category_name")),
        F.struct(F.lit(1).alias("level"), F.col("c1").alias("category_id"), F.col("n1").alias("category_name")),
        F.struct(F.lit(2).alias("level"), F.col("c2").alias("category_id"), F.col("n2").alias("category_name")),
        F.struct(F.lit(3).alias("level"), F.col("c3").alias("category_id"), F.col("n3").alias("category_name")),
    )
    exploded = tagged.select("dt", "order_key", "sku_num", "line_amount", F.explode(levels).alias("c")).filter(
        (F.col("c.level") == 0) | F.col("c.category_id").isNotNull()
    )
    per_order = exploded.groupBy("dt", "c.level", "c.category_id", "c.category_name", "order_key").agg(
        F.sum("sku_num").alias("u"), F.sum("line_amount").alias("a")
    )
    return per_order.groupBy("dt", "level", "category_id", "category_name").agg(
        F.sum("u").cast("bigint").alias("units"),
        F.sum("a").cast("decimal(18,2)").alias("amount"),
        F.count(F.lit(1)).alias("orders"),
    ).select("dt", F.col("level").cast("int").alias("level"), "category_id", "category_name", "units", "amount", "orders")


def top_skus_daily(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` SKUs per day by amount (ties by smaller sku_id).

    The rank filter lets Spark keep only ``k`` rows per day and task before
    the final ranking (a window group limit).
    """
    per_sku = (
        lines.filter(F.col("sku_id").isNotNull())
        .groupBy(F.col("dt").alias("create_date"), "sku_id")
        .agg(F.sum("line_amount").alias("amount"), F.sum("sku_num").alias("units"))
    )
    w = Window.partitionBy("create_date").orderBy(F.col("amount").desc(), F.col("sku_id").asc())
    ranked = per_sku.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "create_date", F.col("rank").cast("int").alias("rank"), "sku_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"), F.col("units").cast("bigint").alias("units"),
    )


def line_reconciliation(lines: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Valid orders with an amount whose total differs from the sum of their lines."""
    per_order = lines.groupBy("order_key").agg(
        F.sum("line_amount").alias("lines_amount"), F.count(F.lit(1)).alias("lines")
    )
    heads = orders_df.filter(F.col("total_amount").isNotNull()).select(F.col("id").alias("order_key"), "total_amount")
    out = heads.join(per_order, "order_key").filter(F.col("total_amount") != F.col("lines_amount"))
    return out.select(
        F.col("order_key").alias("id"),
        "total_amount",
        F.col("lines_amount").cast("decimal(18,2)").alias("lines_amount"),
        (F.col("total_amount") - F.col("lines_amount")).cast("decimal(18,2)").alias("diff"),
        "lines",
    )


def click_to_sale(distinct_events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per day and SKU (as text): item clicks in the app beside units sold."""
    clicks = (
        distinct_events.filter((F.col("evid") == "clickItem") & F.col("itemid").isNotNull())
        .groupBy(F.col("event_date").alias("day"), F.col("itemid").alias("sku_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    units = (
        lines.filter(F.col("sku_id").isNotNull())
        .groupBy(F.col("dt").alias("day"), F.col("sku_id").cast("string").alias("sku_id"))
        .agg(F.sum("sku_num").alias("units"))
    )
    out = clicks.join(units, ["day", "sku_id"], "full")
    c = F.coalesce("clicks", F.lit(0)).cast("bigint")
    u = F.coalesce("units", F.lit(0)).cast("bigint")
    return out.select(
        "day", "sku_id", c.alias("clicks"), u.alias("units"),
        F.when(c > 0, u / c).cast("double").alias("conversion"),
    ).filter((F.col("clicks") > 0) | (F.col("units") > 0))
