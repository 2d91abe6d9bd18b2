"""Event jobs against independent DuckDB SQL and brute-force checks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shoplytics.plans import events as plans
from shoplytics.plans.logs_sql import DISTINCT_EVENTS_CTE, EVENTS_CTE, STARTUPS_CTE
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = [
    (plans.event_mix_daily, plans.EVENT_MIX_DAILY_SQL),
    (plans.item_engagement_daily, plans.ITEM_ENGAGEMENT_DAILY_SQL),
    (plans.page_transitions, plans.PAGE_TRANSITIONS_SQL),
    (plans.coupon_claim_stats, plans.COUPON_CLAIM_STATS_SQL),
    (plans.device_account_fanout, plans.DEVICE_ACCOUNT_FANOUT_SQL),
    (plans.device_sessions, plans.DEVICE_SESSIONS_SQL),
    (plans.session_daily_stats, plans.SESSION_DAILY_STATS_SQL),
    (plans.coupon_alerts, plans.COUPON_ALERTS_SQL),
    (plans.coupon_alerts_by_account, plans.COUPON_ALERTS_BY_ACCOUNT_SQL),
    (plans.alert_summary_daily, plans.ALERT_SUMMARY_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    df = job(spark, sf_dir())
    expected = duck.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
    assert len(expected) > 0


def test_heavy_hitters_bounds(spark, duck):
    rows = duck.execute(
        f"WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE} SELECT itemid, count(*) FROM devents WHERE itemid IS NOT NULL GROUP BY 1"
    ).fetchall()
    truth = dict(rows)
    n = sum(truth.values())
    got = {r["itemid"]: r["est_count"] for r in plans.approx_item_heavy_hitters(spark, sf_dir()).collect()}
    for item, c in truth.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - truth[item]) <= 0.001 * n


def _components_brute_force(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = defaultdict(list)
    for uid, mid in links:
        by_device[mid].append(uid)
        find(uid)
    for uids in by_device.values():
        for u in uids[1:]:
            a, b = find(uids[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for u in parent:
        members[find(u)].add(u)
    devices = defaultdict(set)
    for uid, mid in links:
        devices[find(uid)].add(mid)
    return {u: (min(members[find(u)]), len(members[find(u)]), len(devices[find(u)])) for u in parent}


def test_account_components_brute_force(spark, duck):
    links = duck.execute(
        f"WITH {EVENTS_CTE}, {STARTUPS_CTE} SELECT DISTINCT uid, mid FROM events WHERE uid IS NOT NULL "
        "UNION SELECT DISTINCT uid, mid FROM startups WHERE uid IS NOT NULL"
    ).fetchall()
    expected = _components_brute_force(links)
    got = {r["uid"]: (r["component"], r["accounts"], r["devices"]) for r in plans.account_device_components(spark, sf_dir()).collect()}
    assert got == expected


def test_page_rank_solves_the_equation(spark, duck):
    rows = duck.execute(
        f"WITH {EVENTS_CTE}, {DISTINCT_EVENTS_CTE} SELECT pgid, npgid, count(*) FROM devents "
        "WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL"
    ).fetchall()
    pages = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    out_w = defaultdict(int)
    for a, _, w in rows:
        out_w[a] += w
    n = len(pages)
    rank = {p: 1.0 / n for p in pages}
    for _ in range(1000):
        dm = sum(rank[p] for p in pages if out_w[p] == 0)
        new = {p: 0.15 / n + 0.85 * dm / n for p in pages}
        for a, b, w in rows:
            new[b] += 0.85 * rank[a] * w / out_w[a]
        rank = new
    got = {r["page"]: r["rank"] for r in plans.page_rank(spark, sf_dir()).collect()}
    assert set(got) == set(pages)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in pages:
        assert abs(got[p] - rank[p]) < 1e-9
