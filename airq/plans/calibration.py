"""Calibration against collocated reference monitors, and PM-fault flagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.operators import calibration as C, faults, hourly, registry as R
from airq.plans.common import legacy_readings, level0, level0_timed
from airq.session import scratch_path
from airq.sources.tables import read_table

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def device_site_names(docs: DataFrame) -> DataFrame:
    """Per device: its first listing's friendly name, trimmed, as the site name."""
    first = R.first_listing(docs.select("device_id", "account", "doc_pos", "metadata"))
    return first.select("device_id",
                        F.regexp_replace("metadata.friendlyName", _EDGE_SPACE, "").alias("site_name"))


def pair_with_reference(hourly_rows: DataFrame, sites: DataFrame, colocation: DataFrame) -> DataFrame:
    """Sensor hourly PM2.5 next to the reference value of the same site and hour."""
    h = hourly_rows.join(sites, "device_id").select("site_name", "serial", "hour", "pm2_5")
    ref = colocation.select("site_name", "hour", "pm2_5_ref")
    return (h.join(ref, ["site_name", "hour"])
            .where(F.col("pm2_5").isNotNull() & F.col("pm2_5_ref").isNotNull())
            .select("site_name", "serial", "hour", "pm2_5", "pm2_5_ref",
                    (F.col("pm2_5") - F.col("pm2_5_ref")).alias("diff")))


def _pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    h = hourly.hourly_means(level0_timed(spark, root))
    sites = device_site_names(read_table(spark, root, "device_docs"))
    pairs = pair_with_reference(h, sites, read_table(spark, root, "colocation"))
    return h, sites, pairs


def sensor_vs_reference_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Sensor complete-hour PM2.5 next to the reference monitor at the same site and hour."""
    return _pairs(spark, root)[2]


def fit_site_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope and intercept per collocated site, from the sensor/reference pairs.

    Sites with a fitted line are also written as a calibration table to the shared folder.
    """
    folder = scratch_path(spark, "site-calibration")
    C.fit_site_calibration(_pairs(spark, root)[2]).write.parquet(f"{folder}/fitted")
    fitted = spark.read.parquet(f"{folder}/fitted")
    C.write_calibration_table(fitted, f"{folder}/calibration")
    return fitted


def apply_fitted(hourly_rows: DataFrame, sites: DataFrame, fitted: DataFrame) -> DataFrame:
    """Calibrated hourly PM2.5 for devices at sites with a fitted line."""
    coef = fitted.where(F.col("slope").isNotNull()).select("site_name", "slope", "intercept")
    h = hourly_rows.join(sites, "device_id").join(coef, "site_name")
    return h.select("site_name", "serial", "hour", "pm2_5",
                    C.calibrated().alias("pm2_5_calibrated"))


def level2_with_fitted_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Live complete-hour PM2.5 calibrated with freshly fitted site coefficients."""
    h, sites, pairs = _pairs(spark, root)
    return apply_fitted(h, sites, C.fit_site_calibration(pairs))


def pm_fault_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Live readings scored by a model trained on legacy PM-error labels."""
    return faults.pm_fault_flags(legacy_readings(spark, root), level0(spark, root))
