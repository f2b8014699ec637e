"""Whole-run restart behaviour, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest

from airq.plans import legacy, live
from helpers import scale_dir


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(live, "level0_hourly_means"), (legacy, "level0_hourly_legacy"),
                                         (legacy, "level1_hourly_means"), (legacy, "level2_calibrated_hourly")])
def test_hourly_tables_dont_sort_readings(spark, module, name):
    # Upwards from each scan, nothing is sorted before readings are aggregated and exchanged,
    # or cut down to each sensor's first ones by a join.
    reduced = True
    for line in reversed(_plan(getattr(module, name)(spark, scale_dir("sf0.001"))).splitlines()):
        node = line.strip(" :+-*()0123456789").split(" ")[0]
        reduced = not node.startswith("FileScan") and (reduced or "Exchange" in node or "Join" in node)
        assert reduced or not node.startswith("Sort")


def test_scans_prune_columns_and_push_filters(spark):
    df = live.slice_readings(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cloud_device_id)" in plan or "IsNotNull(cloud_device_id)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "mcpm2x5" in line]
    assert scan and "mcpm1x0" not in scan[0] and "voc_mgm3" not in scan[0]


def test_hourly_windows_are_partitioned(spark):
    df = live.reading_gaps(spark, scale_dir("sf0.001"))
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("serial" in line for line in windows)
