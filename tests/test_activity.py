"""Activity jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from shoplytics.plans import activity as plans
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = [
    (plans.dau_total, plans.DAU_TOTAL_SQL),
    (plans.dau_hourly, plans.DAU_HOURLY_SQL),
    (plans.dau_dedup_counts, plans.DAU_DEDUP_COUNTS_SQL),
    (plans.new_devices, plans.NEW_DEVICES_SQL),
    (plans.new_users, plans.NEW_USERS_SQL),
    (plans.launch_count, plans.LAUNCH_COUNT_SQL),
    (plans.dau_cumulative, plans.DAU_CUMULATIVE_SQL),
    (plans.hourly_active, plans.HOURLY_ACTIVE_SQL),
    (plans.day_over_day, plans.DAY_OVER_DAY_SQL),
    (plans.dau_by_dimension, plans.DAU_BY_DIMENSION_SQL),
    (plans.retention_cohort, plans.RETENTION_COHORT_SQL),
    (plans.rolling_active_devices, plans.ROLLING_ACTIVE_DEVICES_SQL),
    (plans.channel_acquisition, plans.CHANNEL_ACQUISITION_SQL),
    (plans.active_users_by_profile, plans.ACTIVE_USERS_BY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    df = job(spark, sf_dir())
    expected = duck.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
    assert len(expected) > 0


def test_approx_daily_active_within_five_percent(spark, duck):
    from shoplytics.plans.logs_sql import STARTUPS_CTE

    got = {r["log_date"]: r["approx_dau"] for r in plans.approx_daily_active(spark, sf_dir()).collect()}
    exact = dict(duck.execute(f"WITH {STARTUPS_CTE} SELECT log_date, count(DISTINCT mid) FROM startups GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
