"""The stored hourly table: merges equal a full computation and read only the days they touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airq.operators.hourly import hourly_means
from airq.plans.common import level0_timed
from airq.plans.hourly_store import hourly_table, merge_batch, stored_hours, stored_readings
from airq.session import scratch_path
from helpers import scale_dir
from frames import assert_same_rows


def _same(spark, path, readings):
    want = hourly_means(readings)
    assert_same_rows(hourly_table(spark, path).select(*want.columns).toPandas(), want.toPandas())


def test_merges_equal_the_full_table_in_any_order(spark):
    readings = level0_timed(spark, scale_dir("odd"))
    early = F.col("fetched_at") < F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    path = scratch_path(spark, "hourly-store")
    merge_batch(readings.where(~early), "late", path)
    _same(spark, path, readings.where(~early))
    merge_batch(readings.where(early), "early", path)
    _same(spark, path, readings)
    merge_batch(readings.where(early), "early", path)
    _same(spark, path, readings)


def test_a_merge_reads_only_its_days_and_drops_hours_that_fail(spark):
    hour = dt.datetime(2024, 3, 1, 5)
    base = level0_timed(spark, scale_dir("sf0.001")).limit(1)

    def rows(day: int, minutes: list[float]):
        times = spark.createDataFrame([(hour + dt.timedelta(days=day, minutes=m), i)
                                       for i, m in enumerate(minutes)], "ts timestamp, source_pos long")
        return base.drop("ts", "source_pos").crossJoin(times).select(*base.columns)

    path = scratch_path(spark, "hourly-store")
    merge_batch(rows(0, [0, 15, 30, 45]).unionByName(rows(1, [0, 15, 30, 45])), "first", path)
    assert hourly_table(spark, path).count() == 2
    before = set(stored_hours(spark, path, {"day=2024-03-01"}).inputFiles())
    # Two close readings make a gap of one minute the most frequent: 7 readings cover 7 minutes.
    merge_batch(rows(1, [1, 2, 3]), "second", path)
    assert [r.hour for r in hourly_table(spark, path).collect()] == [hour]
    assert set(stored_hours(spark, path, {"day=2024-03-01"}).inputFiles()) == before
    files = stored_readings(spark, path, {"day=2024-03-02"}, base.withColumn("day", F.to_date("ts")).schema)
    assert files.inputFiles() and all("day=2024-03-02" in f for f in files.inputFiles())


def test_an_empty_batch_changes_nothing(spark):
    path = scratch_path(spark, "hourly-store")
    merge_batch(level0_timed(spark, scale_dir("sf0.001")).where("false"), "none", path)
    assert hourly_table(spark, path).count() == 0


def test_the_store_keeps_only_columns_that_hours_and_labels_need(spark):
    readings = level0_timed(spark, scale_dir("sf0.001")).limit(5)
    path = scratch_path(spark, "hourly-store")
    merge_batch(readings, "only", path)
    stored = spark.read.parquet(f"{path}/readings/batch=only/*")
    assert stored.count() == readings.count()
    assert {"pm2_5", "ts", "account_id"} <= set(stored.columns)
    assert not {"co2_ppm", "model", "fetched_at"} & set(stored.columns)
