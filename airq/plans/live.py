"""Products over live telemetry: Level 0, hourly means, gaps, cadence, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.air_index import PM10_BREAKPOINTS, PM2_5_BREAKPOINTS, air_index
from airq.functions.timefns import shift_time, utc_literal
from airq.operators import approx, hourly, level0 as L0, quality, reports, sampling
from airq.operators.clusters import colocated_clusters
from airq.operators.downloads import missing_ranges
from airq.operators.exposure import place_hourly
from airq.operators.forecast import hour_ahead
from airq.operators.geo import nearest_place
from airq.plans.common import level0, level0_timed, telemetry
from airq.session import scratch_path
from airq.sources.sinks import overwrite_partitions
from airq.sources.small_files import is_new_local, write_small_partitions
from airq.sources.tables import read_table


def merge_raw_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payload row in one raw table, bound by column name."""
    return L0.merge_raw(telemetry(spark, root))


def level0_readings(spark: SparkSession, root: str) -> DataFrame:
    """The typed Level 0 table of the landed telemetry; no row removed."""
    return level0(spark, root)


def level0_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings whose serial or timestamp does not parse, with the reason."""
    return L0.quarantine(telemetry(spark, root))


# Channels of the prototype request, plus one channel some models lack.
PROTOTYPE_CHANNELS = ["location", "is_indoor", "mcpm1x0", "ncpm1x0", "tpsize",
                      "temperature", "rh", "so2_ppb"]


def telemetry_channel_selection(spark: SparkSession, root: str) -> DataFrame:
    """Readings projected onto the prototype's channel request."""
    return L0.select_channels(telemetry(spark, root), PROTOTYPE_CHANNELS)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the same sensor's previous reading, for every timed reading."""
    return hourly.reading_gaps(level0_timed(spark, root))


def infer_device_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's reporting cadence: its most frequent gap, with counts and share."""
    return hourly.device_cadence(level0_timed(spark, root))


def hourly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor-hour: readings, modal gap, covered minutes and the 45-minute rule."""
    return hourly.hourly_coverage(level0_timed(spark, root))


def completeness_rule_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The hour-scope and device-cadence rules side by side per sensor-hour."""
    return hourly.completeness_rules(level0_timed(spark, root))


def level0_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the 14 live measures over hours at least 75 % complete."""
    return hourly.hourly_means(level0_timed(spark, root))


def hourly_aqi_from_means(spark: SparkSession, root: str) -> DataFrame:
    """Index values of the hourly means, beside the averages of the index that devices report."""
    return level0_hourly_means(spark, root).select(
        "serial", "hour", "pm2_5", "pm10",
        air_index("pm2_5", PM2_5_BREAKPOINTS, 1).alias("pm2_5_index"),
        air_index("pm10", PM10_BREAKPOINTS, 0).alias("pm10_index"), "pm2_5_aqi", "pm10_aqi")


def hourly_means_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means split by reported position and flags within complete hours."""
    return hourly.hourly_means_by_site(level0_timed(spark, root))


def first_reading_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: time and metadata of its first reading, and its positions."""
    return hourly.first_reading_metadata(level0_timed(spark, root))


# Offset of the local-time hourly report.
LOCAL_OFFSET = dt.timedelta(hours=5, minutes=30)
SHORT_HOURLY = ["serial", "hour", "pm2_5", "pm10", "temperature", "rh", "device_id"]


def local_time_hourly_means(spark: SparkSession, root: str,
                            offset: dt.timedelta = LOCAL_OFFSET) -> DataFrame:
    """Level 0 hourly means on a clock shifted by a fixed offset before hours form."""
    shifted = level0_timed(spark, root).withColumn("ts", shift_time("ts", offset))
    return hourly.hourly_means(shifted).select(*SHORT_HOURLY)


def deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per (serial, ts), keeping the first copy, with the copy count."""
    return reports.deduplicate(level0_timed(spark, root))


# Download request of the slice product: registry devices, one week from April.
SLICE_START = dt.datetime(2024, 4, 1)
SLICE_AGE_DAYS = 7


def slice_by_devices(l0: DataFrame, devices: DataFrame, start: dt.datetime | None = None,
                     end: dt.datetime | None = None, age_days: float | None = None) -> DataFrame:
    """Readings of a device set inside the UTC range ``[start, end)``.

    With ``age_days`` the range runs forward from ``start``, or back from
    ``end`` when only ``end`` is given.
    """
    if end is None:
        end = start + dt.timedelta(days=age_days or 0)
    elif start is None:
        start = end - dt.timedelta(days=age_days or 0)
    rng = (F.col("ts") >= utc_literal(start)) & (F.col("ts") < utc_literal(end))
    return l0.where(F.col("ts").isNotNull() & rng).join(devices, "device_id", "left_semi")


def slice_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of registered devices in the download window (one week from April 1)."""
    devices = read_table(spark, root, "registry").select(F.col("cloud_device_id").alias("device_id"))
    out = slice_by_devices(level0(spark, root), devices, SLICE_START, age_days=SLICE_AGE_DAYS)
    return out.select("source_file", "source_pos", "device_id", "serial", "ts", "pm2_5")


def missing_download_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of days for which no reading of a listed device has landed."""
    return missing_ranges(level0(spark, root), read_table(spark, root, "device_docs"))


def registered_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of registered devices, labelled with short name and owner."""
    reg = read_table(spark, root, "registry").select(
        F.col("cloud_device_id").alias("device_id"), "short_name", "dev_email")
    return level0(spark, root).join(reg, "device_id").select(
        "source_file", "source_pos", "device_id", "serial", "ts", "pm2_5",
        "short_name", "dev_email")


def level1_readings_live(spark: SparkSession, root: str) -> DataFrame:
    """Live Level 1: mass capped by each sensor's inferred cadence."""
    l0 = level0(spark, root)
    cadence = hourly.device_cadence(L0.timed(l0))
    return quality.level1_live(l0, cadence)


def time_ordered_readings(spark: SparkSession, root: str) -> DataFrame:
    """Level 0 readings ranked by (ts with NULLs last, source_file, source_pos)."""
    # Copies tie on all three keys; a last key unique per input row lets the
    # range partitioner split a large group of copies over several tasks.
    l0 = level0(spark, root).select("ts", "source_file", "source_pos", "serial", "pm2_5",
                                    F.monotonically_increasing_id().alias("_copy"))
    ranked = reports.global_rank(
        l0, [F.col("ts").asc_nulls_last(), F.col("source_file"), F.col("source_pos"), F.col("_copy")])
    return ranked.drop("_copy")


def daily_means_from_complete_hours(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 and PM10 per sensor from its complete hours."""
    return reports.daily_from_hourly(level0_hourly_means(spark, root))


def diurnal_pm25_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean complete-hour PM2.5 by hour of day per sensor."""
    from airq.functions.stats import exact_count, exact_sum, mean_of, round_half_even
    h = level0_hourly_means(spark, root)
    g = h.groupBy("serial", F.hour("hour").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        exact_sum("pm2_5").alias("s"), exact_count("pm2_5").alias("c"))
    return g.select("serial", "hour_of_day", "n_days",
                    round_half_even(mean_of("s", "c"), 2).alias("pm2_5"))


def indoor_outdoor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean complete-hour PM2.5 split by the indoor flag."""
    from airq.functions.stats import exact_count, exact_sum, mean_of, round_half_even
    h = level0_hourly_means(spark, root)
    g = h.groupBy(F.to_date("hour").alias("day"), "is_indoor").agg(
        F.count_distinct("serial").cast("long").alias("n_devices"),
        F.count(F.lit(1)).cast("long").alias("n_hours"),
        exact_sum("pm2_5").alias("s"), exact_count("pm2_5").alias("c"))
    return g.select("day", "is_indoor", "n_devices", "n_hours",
                    round_half_even(mean_of("s", "c"), 2).alias("pm2_5"))


def country_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly PM2.5 and PM10 per registry country and hour."""
    from airq.functions.stats import exact_count, exact_sum, mean_of, round_half_even
    h = level0_hourly_means(spark, root)
    reg = read_table(spark, root, "registry").select(
        F.col("cloud_device_id").alias("device_id"), "country")
    g = h.join(reg, "device_id").groupBy("country", "hour").agg(
        F.count_distinct("serial").cast("long").alias("n_devices"),
        exact_sum("pm2_5").alias("s25"), exact_count("pm2_5").alias("c25"),
        exact_sum("pm10").alias("s10"), exact_count("pm10").alias("c10"),
        F.max("pm2_5").alias("max_pm2_5"))
    return g.select("country", "hour", "n_devices",
                    round_half_even(mean_of("s25", "c25"), 2).alias("pm2_5"),
                    round_half_even(mean_of("s10", "c10"), 2).alias("pm10"),
                    "max_pm2_5")


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per owner account: sensors, readings, complete hours and span."""
    t = level0_timed(spark, root)
    return reports.account_activity(t, hourly.hourly_means(t))


def device_uptime_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: span, readings, hours with data and complete hours."""
    return reports.device_uptime(level0_timed(spark, root))


def duplicate_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Per payload: exact repeated rows and readings other payloads also hold."""
    return reports.duplicate_report(telemetry(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per payload: arrival delay, late readings and out-of-order readings."""
    return reports.late_arrivals(level0(spark, root))


def model_channel_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings carrying a value, per model and channel."""
    return reports.channel_completeness(telemetry(spark, root))


def device_moves(spark: SparkSession, root: str) -> DataFrame:
    """Sensors seen at two or more positions, with the span at each."""
    return reports.device_moves(level0_timed(spark, root))


def approx_pm25_quantiles_device_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate PM2.5 median, 90th and 99th percentile per sensor and day."""
    return approx.device_day_quantiles(level0_timed(spark, root))


def approx_fleet_hourly_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fleet PM2.5 median and 95th percentile per clock hour."""
    l0 = level0(spark, root).where(F.col("ts").isNotNull())
    return approx.fleet_hourly_percentiles(l0)


def approx_devices_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reporting sensors and exact readings per country and day."""
    return approx.devices_per_country_day(level0_timed(spark, root),
                                          read_table(spark, root, "registry"))


def stratified_reading_sample(spark: SparkSession, root: str,
                              fraction: float = sampling.DEFAULT_FRACTION,
                              seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """About one percent of every sensor's readings, reproducibly drawn."""
    l0 = level0(spark, root).where(F.col("serial").isNotNull())
    return sampling.bernoulli_sample(
        l0.select("source_file", "source_pos", "serial", "ts", "pm2_5"), fraction, seed)


def nearest_place_for_readings(spark: SparkSession, root: str) -> DataFrame:
    """Nearest gazetteer place for every distinct reading position, with its rows."""
    raw = telemetry(spark, root).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = raw.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).cast("long").alias("n_readings"))
    places = nearest_place(counts, read_table(spark, root, "gazetteer"))
    return places.join(counts, ["latitude", "longitude"]).select(
        "latitude", "longitude", "place_id", "country", "country_code", "n_readings")


def colocated_device_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of sensors whose first positions lie within 0.05 degrees."""
    first = hourly.first_reading_metadata(level0_timed(spark, root))
    return colocated_clusters(first)


def place_hourly_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM2.5 at every place with outdoor sensors in reach, nearer ones counting more."""
    outdoor = level0_hourly_means(spark, root).where(~F.col("is_indoor"))
    return place_hourly(outdoor, read_table(spark, root, "gazetteer"))


def pm25_hour_ahead_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's hourly PM2.5 as forecast before the hour, beside the value before it."""
    path = scratch_path(spark, "hourly")
    # Fitting reads the hourly table several times.
    level0_hourly_means(spark, root).select("serial", "hour", "pm2_5").write.parquet(path)
    return hour_ahead(spark.read.parquet(path))


def per_device_extract_rows(l0: DataFrame) -> DataFrame:
    """Level 0 readings with the ``day`` key extracts are partitioned by."""
    return l0.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))


def write_per_device_extracts(l0: DataFrame, path: str) -> str:
    """Write one extract per (device, UTC day), replacing only the days written.

    Rows are clustered by (device, day) before the write, so an extract has few files;
    a very large one is split. Partitions not present in ``l0`` are left as they were.
    """
    keys = ["device_id", "day"]
    rows = per_device_extract_rows(l0).hint("rebalance", *keys)
    # The first write holds the whole history: devices x days small files.
    write = write_small_partitions if is_new_local(l0.sparkSession, path) else overwrite_partitions
    return write(rows, path, keys)


def read_extract_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per written extract: rows and time span, read back from the folder."""
    # Declared types: an id such as 0012 is text, not a number.
    return (spark.read.schema("ts timestamp, device_id string, day date").parquet(path)
            .groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def per_device_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the extracts below the shared folder and summarise what was written."""
    path = scratch_path(spark, "extracts")
    write_per_device_extracts(level0(spark, root), path)
    return read_extract_summary(spark, path)
