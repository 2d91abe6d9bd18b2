"""Order jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from shoplytics.plans import orders as plans
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = [
    (plans.gmv_total, plans.GMV_TOTAL_SQL),
    (plans.gmv_hourly, plans.GMV_HOURLY_SQL),
    (plans.new_buyers_daily, plans.NEW_BUYERS_DAILY_SQL),
    (plans.repeat_purchase_rate, plans.REPEAT_PURCHASE_RATE_SQL),
    (plans.buyer_lifetime_value, plans.BUYER_LIFETIME_VALUE_SQL),
    (plans.province_gmv_daily, plans.PROVINCE_GMV_DAILY_SQL),
    (plans.payment_mix_daily, plans.PAYMENT_MIX_DAILY_SQL),
    (plans.order_current_state, plans.ORDER_CURRENT_STATE_SQL),
    (plans.order_status_history, plans.ORDER_STATUS_HISTORY_SQL),
    (plans.net_gmv_daily, plans.NET_GMV_DAILY_SQL),
    (plans.order_reject_quarantine, plans.ORDER_REJECT_QUARANTINE_SQL),
    (plans.cdc_change_audit, plans.CDC_CHANGE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    df = job(spark, sf_dir())
    expected = duck.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
    assert len(expected) > 0
