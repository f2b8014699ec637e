"""Products over legacy CSV exports: parsing, Level 0/1/2 hourly, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.timefns import date_parts, format_export_timestamp
from airq.operators import calibration as C, hourly, quality, registry as R
from airq.plans.common import legacy_readings, level0_timed
from airq.session import scratch_path
from airq.sources import exports as X
from airq.sources.tables import read_table


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed legacy export files, one row per file."""
    return read_table(spark, root, "export_files")


def ingest_legacy_exports(spark: SparkSession, root: str) -> DataFrame:
    """Canonical typed readings of every export, with file metadata and cadence."""
    return legacy_readings(spark, root)


def export_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One row of device metadata per export file, from its preamble."""
    return X.export_metadata(export_files(spark, root))


def export_header_names(spark: SparkSession, root: str) -> DataFrame:
    """Each export's name and unit header cells collapsed into display names."""
    return X.export_header_names(export_files(spark, root))


def export_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: readings, timed readings, cadence, span, bad cells, line ends."""
    return X.export_file_summary(export_files(spark, root))


# File-name prefix of the model whose exports are selected.
MODEL_PREFIX = "7340"


def select_exports_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Export files whose name starts with ``prefix`` (case-sensitive)."""
    return files.where(F.startswith(F.col("file_name"), F.lit(prefix)))


def exports_by_model_prefix(spark: SparkSession, root: str, prefix: str = MODEL_PREFIX) -> DataFrame:
    """Export files of one model prefix, with serial and date range from the name."""
    names = select_exports_by_prefix(export_files(spark, root).select("file_name"), prefix)
    parts = X.parse_export_file_name("file_name")
    return names.select("file_name", *[v.alias(k) for k, v in parts.items()])


def level0_hourly_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Legacy Level 0 hourly table under the file-cadence rule."""
    return hourly.legacy_hourly_means(legacy_readings(spark, root))


def level1_readings(spark: SparkSession, root: str) -> DataFrame:
    """Legacy Level 1: status masks and cadence caps, every reading kept."""
    return quality.level1_readings(legacy_readings(spark, root))


def level1_hourly_from(l1: DataFrame) -> DataFrame:
    """Level 1 hourly: rows without PM1.0 dropped whole, then the legacy rule."""
    return hourly.legacy_hourly_means(l1.where(F.col("pm1_0").isNotNull()))


def level1_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Legacy Level 1 hourly table from readings that keep PM1.0."""
    return level1_hourly_from(quality.level1_readings(legacy_readings(spark, root)))


def level2_calibrated_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Level 2: Level 1 hourly rows with site calibration applied to PM2.5."""
    return C.level2_hourly(level1_hourly_means(spark, root), read_table(spark, root, "calibration"))


def calibration_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Level 1 hourly sites without coefficients or with more than one set."""
    return C.calibration_coverage(level1_hourly_means(spark, root),
                                  read_table(spark, root, "calibration"))


def decode_status_flags(spark: SparkSession, root: str) -> DataFrame:
    """Case-error and PM-error flags of every legacy reading."""
    return quality.decode_status_flags(legacy_readings(spark, root))


def quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-sensor counts of status errors, capped values and missing PM2.5."""
    return quality.quality_flag_summary(legacy_readings(spark, root))


def reading_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded date parts and export-format time of every timed legacy reading."""
    r = legacy_readings(spark, root).where(F.col("ts").isNotNull())
    parts = date_parts("ts")
    return r.select("file_name", "source_pos", *[v.alias(k) for k, v in parts.items()],
                    format_export_timestamp("ts").alias("ts_text"))


def resolve_export_country(spark: SparkSession, root: str) -> DataFrame:
    """Country per export serial: from the serial lookup, else geocoded.

    Geocoded pairs are appended to a copy of the lookup in the shared folder.
    """
    folder = scratch_path(spark, "export-countries")
    lookup = read_table(spark, root, "serial_country")
    lookup.write.parquet(f"{folder}/serial_country")
    meta = X.export_metadata(export_files(spark, root))
    (R.resolve_export_country(meta, lookup, read_table(spark, root, "gazetteer"))
     .write.parquet(f"{folder}/resolved"))
    resolved = spark.read.parquet(f"{folder}/resolved")
    R.extend_serial_lookup(resolved, f"{folder}/serial_country")
    return resolved


def write_legacy_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write one self-describing export per sensor from live Level 0 readings.

    The exports land in a fresh folder below the shared folder; the result is
    read back from the written files with the legacy parser, so it shows what
    the files hold: each file's name, serial and reading count.
    """
    path = scratch_path(spark, "exports")
    names = read_table(spark, root, "registry").select(
        F.col("cloud_device_id").alias("device_id"), "friendly_name")
    X.write_exports(level0_timed(spark, root), names, path)
    meta = X.export_metadata(X.read_export_files(spark, path))
    return meta.select("file_name", "serial", "n_readings")


# Calibrated hours a day needs before its daily mean is reported (75 % of 24).
MIN_DAILY_HOURS = 18


def daily_calibrated_means(spark: SparkSession, root: str,
                           min_hours: int = MIN_DAILY_HOURS) -> DataFrame:
    """Daily calibrated PM2.5 per site and sensor from Level 2 hourly values.

    A day is reported when at least ``min_hours`` of its hours carry a
    calibrated value; the mean is unweighted over those hours and rounded as
    the hourly tables. A site with two coefficient sets reports each set as
    its own line, keyed by slope and intercept.
    """
    from airq.functions.stats import exact_count, exact_sum, mean_of, round_half_even
    l2 = level2_calibrated_hourly(spark, root).where(F.col("pm2_5_calibrated").isNotNull())
    g = l2.groupBy("site_name", "serial", "slope", "intercept", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        exact_sum("pm2_5_calibrated").alias("s"), exact_count("pm2_5_calibrated").alias("c"))
    return g.where(F.col("hours") >= F.lit(min_hours)).select(
        "site_name", "serial", "slope", "intercept", "day", "hours",
        round_half_even(mean_of("s", "c"), 2).alias("pm2_5_calibrated"))
