"""Keyed merges: what a batch writes, and that a batch may stop anywhere and run again."""

from __future__ import annotations

import glob
import os

import pytest

from shoplytics.sinks import tables
from shoplytics.sinks.tables import upsert

SCHEMA = "k int, v int, day string"


def _files(path):
    return {f for f in glob.glob(f"{path}/day=*/*.parquet")}


def _merge(spark, path, folder, rows, **more):
    upsert(spark.createDataFrame(rows, SCHEMA), path, ["k"], "day", folder, ["v"], "max", **more)
    return sorted(map(tuple, spark.read.parquet(path).select("k", "v", "day").collect()))


def test_new_keys_leave_stored_files_alone(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    _merge(spark, path, f"{scratch_dir}/0", [(1, 1, "a"), (2, 1, "b")])
    before = _files(path)
    assert _merge(spark, path, f"{scratch_dir}/1", [(3, 1, "a"), (1, 0, "a")]) == [(1, 1, "a"), (2, 1, "b"), (3, 1, "a")]
    assert before < _files(path)
    # A changed row rewrites its old and its new partition, not others.
    others = {f for f in _files(path) if "day=b" in f}
    assert _merge(spark, path, f"{scratch_dir}/2", [(1, 5, "c"), (4, 1, "d")]) == [(1, 5, "c"), (2, 1, "b"), (3, 1, "a"), (4, 1, "d")]
    assert others <= _files(path)


def test_many_small_files_become_few(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for i in range(6):
        found = _merge(spark, path, f"{scratch_dir}/{i}", [(i, 1, "a")], most_files=3)
        assert found == [(k, 1, "a") for k in range(i + 1)]
        assert len(_files(path)) <= 3


@pytest.mark.parametrize("step", ["_merge_files", "_write_partitions", "_number_of_files"])
def test_a_batch_that_stopped_runs_again(spark, scratch_dir, monkeypatch, step):
    path = f"{scratch_dir}/table"
    _merge(spark, path, f"{scratch_dir}/0", [(1, 1, "a"), (2, 1, "b")])
    rows = [(1, 5, "a"), (3, 1, "b"), (4, 1, "c")]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, step, stop)
        with pytest.raises(RuntimeError):
            _merge(spark, path, f"{scratch_dir}/1", rows)
    expected = [(1, 5, "a"), (2, 1, "b"), (3, 1, "b"), (4, 1, "c")]
    assert _merge(spark, path, f"{scratch_dir}/1", rows, most_files=1) == expected
    assert _merge(spark, path, f"{scratch_dir}/1", rows, most_files=1) == expected
    assert os.path.exists(f"{scratch_dir}/1/changes")
