"""Jobs over order lines: the sale-detail table, its dashboard views and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import baskets
from shoplytics.operators import sales as ops
from shoplytics.operators.orders import orders
from shoplytics.plans import REPORT_DATE
from shoplytics.plans.orders_sql import LINES_CTE, ORDERS_CTE
from shoplytics.sinks.tables import new_run_dir, read_or_empty, replace_partitions
from shoplytics.sources.tables import read_table

KEYWORD = "widget"


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_lines(read_table(spark, data_dir, "order_details"), orders(read_table(spark, data_dir, "order_changes")))


def build_sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sale_detail(
        load_lines(spark, data_dir),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "sku_catalog"),
        read_table(spark, data_dir, "categories"),
    )


def sale_detail(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Build the wide sale table, write it partitioned by ``dt`` (a day
    without sales loses its old rows) and return the stored table."""
    path = table_path or new_run_dir(spark, "sale_detail")
    rows = build_sale_detail(spark, data_dir)
    replace_partitions(rows, path, "dt")
    return read_or_empty(spark, path, rows.schema).select(*ops.SALE_DETAIL_COLUMNS)


def sale_search(spark: SparkSession, data_dir: str, day: str = REPORT_DATE, keyword: str = KEYWORD) -> DataFrame:
    """Sale rows of one day whose product name holds every keyword term."""
    return ops.sale_search(build_sale_detail(spark, data_dir), day, keyword)


def sale_page(
    spark: SparkSession, data_dir: str, day: str = REPORT_DATE, keyword: str = KEYWORD, offset: int = 0, size: int = 20
) -> DataFrame:
    """One page of a day's keyword matches with the total match count."""
    return ops.sale_page(sale_search(spark, data_dir, day, keyword), offset, size)


def sale_age_share(spark: SparkSession, data_dir: str, day: str = REPORT_DATE, keyword: str = KEYWORD) -> DataFrame:
    """Share of a day's keyword matches per age band."""
    return ops.age_share(sale_search(spark, data_dir, day, keyword))


def sale_gender_share(spark: SparkSession, data_dir: str, day: str = REPORT_DATE, keyword: str = KEYWORD) -> DataFrame:
    """Share of a day's keyword matches per gender."""
    return ops.gender_share(sale_search(spark, data_dir, day, keyword))


def sale_detail_endpoint(
    spark: SparkSession, data_dir: str, day: str = REPORT_DATE, keyword: str = KEYWORD, offset: int = 0, size: int = 20
) -> DataFrame:
    """The dashboard's sale-detail response as one row: total matches, the page
    of rows and the age and gender shares (each an array of structs)."""
    matches = sale_search(spark, data_dir, day, keyword).cache()
    page = ops.sale_page(matches, offset, size).drop("total")
    page_arr = page.agg(F.sort_array(F.collect_list(F.struct(*page.columns))).alias("page"))
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    band_order = F.array_position(F.array(*[F.lit(b) for b in ops.AGE_BANDS]), F.col("name"))
    ages = ops.age_share(matches).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(band_order.alias("o"), "name", "value", "pct"))),
            lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value"), x["pct"].alias("pct")),
        ).alias("age_share")
    )
    genders = ops.gender_share(matches).agg(
        F.sort_array(F.collect_list(F.struct("name", "value", "pct"))).alias("gender_share")
    )
    head = spark.range(1).select(F.lit(day).cast("date").alias("dt"), F.lit(keyword).alias("keyword"))
    return head.crossJoin(total).crossJoin(page_arr).crossJoin(ages).crossJoin(genders)


def province_sales(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Units sold per province on one day, every province listed."""
    return ops.province_sales(load_lines(spark, data_dir), read_table(spark, data_dir, "provinces"), day)


def province_sales_bands(
    spark: SparkSession, data_dir: str, day: str = REPORT_DATE, lo: float = 0, hi: float = 600, n: int = 6
) -> DataFrame:
    """Province units of one day in equal-width colour bands."""
    return ops.value_bands(province_sales(spark, data_dir, day), lo, hi, n)


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units, amount and orders per category level, with day totals."""
    return ops.category_rollup(
        load_lines(spark, data_dir), read_table(spark, data_dir, "sku_catalog"), read_table(spark, data_dir, "categories")
    )


def top_skus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten SKUs with the highest sales amount each day."""
    return ops.top_skus_daily(load_lines(spark, data_dir))


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines."""
    changes = read_table(spark, data_dir, "order_changes")
    o = orders(changes)
    return ops.line_reconciliation(ops.order_lines(read_table(spark, data_dir, "order_details"), o), o)


def item_click_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and day: item clicks in the app beside units sold."""
    from shoplytics.sources.log_table import event_logs
    from shoplytics.sources.topics import distinct_logs

    evs = distinct_logs(event_logs(spark, data_dir), "event_date", "evid", "itemid")
    return ops.click_to_sale(evs, load_lines(spark, data_dir))


def sku_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU pairs bought together in at least two orders."""
    return baskets.sku_pair_counts(baskets.basket_items(read_table(spark, data_dir, "order_details")))


def frequent_sku_sets(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """All SKU sets bought together in at least the given share of orders."""
    return baskets.frequent_sku_sets(baskets.basket_items(read_table(spark, data_dir, "order_details")), min_share)


_USERS = """
users AS (SELECT CAST(id AS VARCHAR) AS user_id, gender, user_level, birthday FROM user_profiles)
"""

SALE_DETAIL_SQL = f"""
WITH {ORDERS_CTE}, {LINES_CTE}, {_USERS},
agg AS (SELECT dt, user_id, sku_id, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
               CAST(sum(order_price * sku_num) AS DECIMAL(18,2)) AS order_amount
        FROM lines WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT a.user_id, CAST(a.sku_id AS VARCHAR) AS sku_id, u.gender AS user_gender,
  CAST(year(a.dt) - year(u.birthday) - CASE WHEN month(a.dt) < month(u.birthday)
       OR (month(a.dt) = month(u.birthday) AND day(a.dt) < day(u.birthday)) THEN 1 ELSE 0 END AS INTEGER) AS user_age,
  u.user_level, CAST(s.price AS DECIMAL(18,2)) AS order_price, s.sku_name, CAST(s.tm_id AS VARCHAR) AS sku_tm_id,
  CAST(c2.parent_id AS VARCHAR) AS sku_category1_id, CAST(c3.parent_id AS VARCHAR) AS sku_category2_id,
  CAST(s.category3_id AS VARCHAR) AS sku_category3_id, c1.category_name AS sku_category1_name,
  c2.category_name AS sku_category2_name, c3.category_name AS sku_category3_name,
  CAST(s.spu_id AS VARCHAR) AS spu_id, a.sku_num, a.order_count, a.order_amount, a.dt
FROM agg a LEFT JOIN users u ON u.user_id = a.user_id
LEFT JOIN sku_catalog s ON s.sku_id = a.sku_id
LEFT JOIN categories c3 ON c3.category_id = s.category3_id
LEFT JOIN categories c2 ON c2.category_id = c3.parent_id
LEFT JOIN categories c1 ON c1.category_id = c2.parent_id
"""

_SEARCH = f"""
search AS (SELECT * FROM ({SALE_DETAIL_SQL}) WHERE dt = DATE '{REPORT_DATE}'
           AND lower(sku_name) LIKE '%' || lower('{KEYWORD}') || '%')
"""

SALE_SEARCH_SQL = f"WITH {_SEARCH} SELECT * FROM search"

SALE_PAGE_SQL = f"""
WITH {_SEARCH}
SELECT *, (SELECT count(*) FROM search) AS total FROM search ORDER BY user_id, sku_id LIMIT 20 OFFSET 0
"""

SALE_AGE_SHARE_SQL = f"""
WITH {_SEARCH},
b AS (SELECT * FROM (VALUES ('<20'), ('20-29'), ('>=30')) t(name)),
c AS (SELECT CASE WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29' WHEN user_age >= 30 THEN '>=30' END
             AS name, count(*) AS value FROM search GROUP BY 1),
k AS (SELECT count(*) AS known FROM search WHERE user_age IS NOT NULL)
SELECT b.name, coalesce(c.value, 0) AS value, CASE WHEN k.known > 0 THEN coalesce(c.value, 0) * 100.0 / k.known END AS pct
FROM b LEFT JOIN c USING (name) CROSS JOIN k
"""

SALE_GENDER_SHARE_SQL = f"""
WITH {_SEARCH}
SELECT user_gender AS name, count(*) AS value, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM search GROUP BY user_gender
"""

PROVINCE_SALES_SQL = f"""
WITH {ORDERS_CTE}, {LINES_CTE}
SELECT p.province_id, p.province_name AS name, coalesce(sum(l.sku_num), 0) AS value
FROM provinces p LEFT JOIN lines l ON l.province_id = CAST(p.province_id AS VARCHAR) AND l.dt = DATE '{REPORT_DATE}'
GROUP BY p.province_id, p.province_name
"""

PROVINCE_SALES_BANDS_SQL = f"""
SELECT *, CAST(CASE WHEN value < 0 THEN 0 WHEN value >= 600 THEN 7 ELSE 1 + floor(value * 6 / 600) END AS INTEGER) AS band
FROM ({PROVINCE_SALES_SQL})
"""

CATEGORY_SALES_ROLLUP_SQL = f"""
WITH {ORDERS_CTE}, {LINES_CTE},
t AS (SELECT l.dt, l.order_id, l.sku_num, l.order_price * l.sku_num AS amt, s.category3_id AS c3, c3.category_name AS n3,
             c3.parent_id AS c2, c2.category_name AS n2, c2.parent_id AS c1, c1.category_name AS n1
      FROM lines l LEFT JOIN sku_catalog s ON s.sku_id = l.sku_id
      LEFT JOIN categories c3 ON c3.category_id = s.category3_id
      LEFT JOIN categories c2 ON c2.category_id = c3.parent_id
      LEFT JOIN categories c1 ON c1.category_id = c2.parent_id),
x AS (SELECT dt, 0 AS level, CAST(NULL AS BIGINT) AS category_id, CAST(NULL AS VARCHAR) AS category_name, order_id, sku_num, amt FROM t
      UNION ALL SELECT dt, 1, c1, n1, order_id, sku_num, amt FROM t WHERE c1 IS NOT NULL
      UNION ALL SELECT dt, 2, c2, n2, order_id, sku_num, amt FROM t WHERE c2 IS NOT NULL
      UNION ALL SELECT dt, 3, c3, n3, order_id, sku_num, amt FROM t WHERE c3 IS NOT NULL)
SELECT dt, level, category_id, any_value(category_name) AS category_name, sum(sku_num) AS units,
       CAST(sum(amt) AS DECIMAL(18,2)) AS amount, count(DISTINCT order_id) AS orders
FROM x GROUP BY dt, level, category_id
"""

TOP_SKUS_DAILY_SQL = f"""
WITH {ORDERS_CTE}, {LINES_CTE},
s AS (SELECT dt AS create_date, sku_id, sum(order_price * sku_num) AS amount, sum(sku_num) AS units
      FROM lines WHERE sku_id IS NOT NULL GROUP BY ALL)
SELECT create_date, CAST(rank AS INTEGER) AS rank, sku_id, CAST(amount AS DECIMAL(18,2)) AS amount, units FROM (
  SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY amount DESC, sku_id) AS rank FROM s) WHERE rank <= 10
"""

ORDER_LINE_RECONCILIATION_SQL = f"""
WITH {ORDERS_CTE}, {LINES_CTE}
SELECT o.id, o.total_amount, CAST(sum(l.order_price * l.sku_num) AS DECIMAL(18,2)) AS lines_amount,
       CAST(o.total_amount - sum(l.order_price * l.sku_num) AS DECIMAL(18,2)) AS diff, count(*) AS lines
FROM orders o JOIN lines l ON CAST(l.order_id AS VARCHAR) = o.id
WHERE o.total_amount IS NOT NULL GROUP BY o.id, o.total_amount
HAVING o.total_amount <> sum(l.order_price * l.sku_num)
"""

_BASKETS = "b AS (SELECT DISTINCT order_id, sku_id FROM order_details WHERE sku_id IS NOT NULL)"

SKU_PAIR_COUNTS_SQL = f"""
WITH {_BASKETS},
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT sku_id, count(*) AS c FROM b GROUP BY sku_id),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL HAVING count(*) >= 2)
SELECT p.sku_a, p.sku_b, p.orders, p.orders / n.n AS support, p.orders / s.c AS confidence
FROM p JOIN s ON s.sku_id = p.sku_a CROSS JOIN n
"""
