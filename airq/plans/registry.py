"""Products over device listings and the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.operators import registry as R
from airq.operators.listing_history import device_history, keep_snapshots, read_snapshots
from airq.session import scratch_path
from airq.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_docs")


def device_projection(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per listed document, nested metadata flattened."""
    return R.project_devices(_docs(spark, root))


def registry_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Registered devices whose current listing differs in name, flag or owner."""
    return R.registry_drift(read_table(spark, root, "registry"), _docs(spark, root))


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Keep all listing snapshots, dated, and show each device's renames, moves and owners."""
    listings = read_table(spark, root, "listing_snapshots")
    path = keep_snapshots(listings, scratch_path(spark, "listing-history"))
    return device_history(read_snapshots(spark, path, listings))


def shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices listed under several accounts, the registering owner, disagreements."""
    return R.shared_devices(_docs(spark, root))


def registry_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Registered devices and accounts per country and indoor flag."""
    return R.registry_country_summary(read_table(spark, root, "registry"))
