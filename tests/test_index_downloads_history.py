"""Index values, missing download ranges and listing history on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airq.functions.air_index import PM10_BREAKPOINTS, PM2_5_BREAKPOINTS, air_index
from airq.operators.downloads import missing_ranges
from airq.operators.listing_history import device_history, keep_snapshots, read_snapshots

SNAPSHOT = ("snapshot_at timestamp, account string, doc_pos long, account_id string, device_id string, "
            "metadata struct<friendlyName: string, longitude: double, latitude: double>")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 5, n, tzinfo=dt.timezone.utc)


def test_index_follows_the_breakpoints(spark):
    cases = [(35.49, 100.0, 32.0), (9.0, 50.0, None), (9.1, 51.0, None), (-3.0, 0.0, 0.0), (None, None, None),
             (325.4, 500.0, None), (425.4, 699.0, None), (154.9, None, 100.0), (604.0, None, 500.0),
             (1e30, None, None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, x double").orderBy("i")
    rows = df.select("x", air_index("x", PM2_5_BREAKPOINTS, 1).alias("fine"),
                     air_index("x", PM10_BREAKPOINTS, 0).alias("coarse")).collect()
    for row, (_, fine, coarse) in zip(rows, cases):
        assert fine is None or row["fine"] == fine
        assert coarse is None or row["coarse"] == coarse
    assert rows[4]["fine"] is None and rows[4]["coarse"] is None
    assert rows[9]["fine"] > 1e29


def test_missing_ranges_are_as_long_as_possible(spark):
    readings = spark.createDataFrame(
        [("a", day(2)), ("a", day(2)), ("a", day(5)), ("b", day(1)), ("b", day(8)), ("c", None), ("x", day(3))],
        "device_id string, ts timestamp")
    # "late" was set up after the period, "d" within it.
    docs = spark.createDataFrame([("a", day(1)), ("a", day(3)), ("b", day(8)), ("c", day(1)), ("d", day(7)),
                                  ("late", day(9))], "device_id string, created_at timestamp")
    got = {(r["device_id"], r["start"], r["end"], r["days"]) for r in missing_ranges(readings, docs).select(
        "device_id", F.dayofmonth("range_start").alias("start"), F.dayofmonth("range_end").alias("end"), "days").collect()}
    assert got == {("a", 1, 2, 1), ("a", 3, 5, 2), ("a", 6, 9, 3), ("c", 1, 9, 8), ("d", 7, 9, 2)}


def test_history_marks_changes_and_keeps_snapshots(spark, tmp_path):
    def doc(n, account, pos, owner, name, lat):
        return day(n), account, pos, owner, "dev", (name, 1.0, lat)

    listings = spark.createDataFrame(
        [doc(1, "m", 1, "o1", "Hall", None), doc(1, "m", 1, "o1", "Hall", None), doc(1, "z", 0, "o2", "Other", 5.0),
         doc(2, "m", 4, "o1", "hall", None), doc(4, "m", 4, "o1", "hall", 2.0), doc(5, "m", 4, "o1", "hall", 2.0),
         doc(6, "b", 9, "o2", "hall", 2.0)], SNAPSHOT)
    path = str(tmp_path / "kept")
    keep_snapshots(listings, path)
    keep_snapshots(listings.where(F.dayofmonth("snapshot_at") == 2), path)
    kept = read_snapshots(spark, path, listings)
    assert kept.count() == 6
    got = [tuple(r) for r in device_history(kept).orderBy("snapshot_at").select(
        F.dayofmonth("snapshot_at"), "account", "renamed", "moved", "owner_changed", F.dayofmonth("since")).collect()]
    assert got == [(1, "m", False, False, False, 1), (2, "m", True, False, False, 2), (4, "m", False, True, False, 4),
                   (5, "m", False, False, False, 4), (6, "b", False, False, True, 6)]
