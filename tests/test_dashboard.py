"""The dashboard's tables: equal to SQL over all input, whenever and in whatever order it arrives."""

from __future__ import annotations

import json

from shoplytics.plans import dashboard as board
from shoplytics.sources.tables import TOPIC_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def test_equals_sql_and_one_day_reads_one_partition(spark, duck, scratch_dir):
    got = board.dashboard_from_tables(spark, sf_dir(), scratch_dir)
    expected = duck.execute(board.DASHBOARD_FROM_TABLES_SQL).fetchall()
    assert_same_rows(got.collect(), expected, got.columns)
    again = board.dashboard_from_tables(spark, sf_dir(), scratch_dir, "2026-05-10")
    assert_same_rows(again.collect(), [r for r in expected if str(r[0]) == "2026-05-10"], got.columns)
    scans = again._jdf.queryExecution().executedPlan().toString().split("FileScan parquet")[1:]
    assert scans and all("= 2026-05-10)" in s.split("PartitionFilters: [")[1].split("]")[0] for s in scans)


def test_a_late_start_up_moves_a_device_to_its_earlier_day(spark, scratch_dir):
    """Made-up start-ups: the device was first read on the 7th, then on the 5th, then earlier that day."""
    seventh, hour = 1_778_112_000_000, 3_600_000
    source = f"{scratch_dir}/src"
    # Each time: per date the hours of the device's rows and of those that count as new.
    steps = [
        (seventh + hour, {("2026-05-07", "01"): (1, 1)}),
        (seventh - 46 * hour, {("2026-05-07", "01"): (1, 0), ("2026-05-05", "02"): (1, 1)}),
        (seventh - 47 * hour, {("2026-05-07", "01"): (1, 0), ("2026-05-05", "01"): (1, 1)}),
    ]
    for i, (ts, expected) in enumerate(steps):
        row = (0, i, None, json.dumps({"type": "startup", "mid": "mid_1", "ts": ts}))
        spark.createDataFrame([row], TOPIC_SCHEMA).write.parquet(f"{source}/part{i}")
        board.update_dashboard(spark, f"{scratch_dir}/none", f"{scratch_dir}/job", startup_source=f"{source}/part*")
        rows = board.dashboard(spark, f"{scratch_dir}/job").filter("hour IS NOT NULL AND dau + new_devices > 0").collect()
        assert {(str(r.report_date), r.hour): (r.dau, r.new_devices) for r in rows} == expected
