"""Shared inputs of the named products: each reads a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.operators.level0 import level0_readings, timed
from airq.sources.exports import export_readings
from airq.sources.tables import read_table


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The landed telemetry table, with its declared schema."""
    return read_table(spark, root, "telemetry")


def level0(spark: SparkSession, root: str) -> DataFrame:
    """Level 0 readings of the landed telemetry, every row kept."""
    return level0_readings(telemetry(spark, root))


def level0_timed(spark: SparkSession, root: str) -> DataFrame:
    """Level 0 readings with a serial and a timestamp."""
    return timed(level0(spark, root))


def legacy_readings(spark: SparkSession, root: str) -> DataFrame:
    """Parsed legacy export readings (the legacy Level 0 table)."""
    return export_readings(read_table(spark, root, "export_files"))
