"""Sales and basket jobs against independent DuckDB SQL and brute force."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from shoplytics.plans import sales as plans
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = [
    (plans.sale_detail, plans.SALE_DETAIL_SQL),
    (plans.sale_search, plans.SALE_SEARCH_SQL),
    (plans.sale_page, plans.SALE_PAGE_SQL),
    (plans.sale_age_share, plans.SALE_AGE_SHARE_SQL),
    (plans.sale_gender_share, plans.SALE_GENDER_SHARE_SQL),
    (plans.province_sales, plans.PROVINCE_SALES_SQL),
    (plans.province_sales_bands, plans.PROVINCE_SALES_BANDS_SQL),
    (plans.category_sales_rollup, plans.CATEGORY_SALES_ROLLUP_SQL),
    (plans.top_skus_daily, plans.TOP_SKUS_DAILY_SQL),
    (plans.order_line_reconciliation, plans.ORDER_LINE_RECONCILIATION_SQL),
    (plans.sku_pair_counts, plans.SKU_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    df = job(spark, sf_dir())
    expected = duck.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
    assert len(expected) > 0


def test_frequent_sku_sets_brute_force(spark, duck):
    baskets = {}
    for order_id, sku in duck.execute(
        "SELECT DISTINCT order_id, sku_id FROM order_details WHERE sku_id IS NOT NULL"
    ).fetchall():
        baskets.setdefault(order_id, set()).add(sku)
    n = len(baskets)
    need = max(2, 0.001 * n)
    counts = Counter()
    for items in baskets.values():
        s = sorted(items)
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] += 1
    expected = {c: v for c, v in counts.items() if v >= need}
    got = {tuple(r["items"]): r["orders"] for r in plans.frequent_sku_sets(spark, sf_dir()).collect()}
    assert got == expected


def test_sale_detail_endpoint_is_consistent(spark):
    row = plans.sale_detail_endpoint(spark, sf_dir()).collect()[0]
    page = plans.sale_page(spark, sf_dir()).collect()
    assert row["total"] == (page[0]["total"] if page else 0)
    assert len(row["page"]) == len(page)
    assert [r["name"] for r in row["age_share"]] == ["<20", "20-29", ">=30"]
