"""Products over dense city networks, and over live and legacy readings together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.operators import hourly, quality
from airq.operators.episodes import pollution_episodes as find_episodes
from airq.operators.level0 import level0_readings, merge_raw, timed
from airq.operators.listing_history import as_listed, device_history
from airq.operators.neighbours import neighbour_check as check_neighbours
from airq.operators.network_calibration import calibrate_network
from airq.operators.sensor_history import sensor_history as join_histories
from airq.plans.live import level0_hourly_means
from airq.session import scratch_path
from airq.sources.exports import export_readings, spread_exports
from airq.sources.sinks import read_current, write_table
from airq.sources.tables import read_table

PLACED = ["serial", "hour", "latitude", "longitude", "is_public", "pm2_5"]


def outdoor_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly values of the networks' outdoor sensors, by place."""
    readings = timed(level0_readings(merge_raw(read_table(spark, root, "network_telemetry"))))
    return hourly.hourly_means_by_site(readings).where(
        "not is_indoor and latitude is not null and longitude is not null and pm2_5 is not null")


def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Sensor hours against the median of their neighbours, to find sensors that read wrong."""
    return check_neighbours(outdoor_hours(spark, root).select(*PLACED))


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When and where high PM2.5 passed through a city, and how strong it was."""
    return find_episodes(outdoor_hours(spark, root).select(*PLACED))


def network_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM2.5 of every outdoor sensor, calibrated by the networks' reference monitors."""
    path = scratch_path(spark, "outdoor-hours")
    # Learning and applying both read the hourly values.
    outdoor_hours(spark, root).select(*PLACED, "rh").write.parquet(path)
    return calibrate_network(spark.read.parquet(path), read_table(spark, root, "network_reference")).drop("rh")


def hourly_means_as_listed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM2.5 with the name, owner and place its device was listed under at that time."""
    hours = level0_hourly_means(spark, root).select("serial", "hour", "device_id", "pm2_5")
    return as_listed(hours, device_history(read_table(spark, root, "listing_snapshots")))


def sensor_history(spark: SparkSession, root: str) -> DataFrame:
    """Write one hourly history per sensor from legacy exports and live payloads."""
    l0 = level0_readings(merge_raw(*[read_table(spark, root, t) for t in ("telemetry", "network_telemetry")]))
    live = quality.level1_live(l0, hourly.device_cadence(timed(l0)))
    files = [read_table(spark, root, t).select("file_name", "content") for t in ("export_files", "status_exports")]
    legacy = quality.level1_readings(export_readings(spread_exports(files[0].unionByName(files[1]))))
    path = scratch_path(spark, "sensor-history")
    write_table(join_histories(live, legacy), path)
    return read_current(spark, path)
