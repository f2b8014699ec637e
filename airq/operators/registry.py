"""Device listings and the insert-only device registry.

The registry keeps one row per device id and never changes a row once
written: renames, moves and owner changes do not reach it. A listed device
that is not registered is added once, from its listing with the lowest
(account, doc_pos); later copies, shared listings and repeats are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq import schema as S
from airq.functions.parsing import parse_serial

LISTING_ORDER = ("account", "doc_pos")


def project_devices(docs: DataFrame) -> DataFrame:
    """One typed row per listed document, nested metadata flattened."""
    return docs.select(
        "account", "doc_pos", "account_id", "device_id", "model",
        parse_serial("serial").alias("serial"),
        F.col("metadata.friendlyName").alias("friendly_name"),
        F.col("metadata.is_public").alias("is_public"),
        F.col("metadata.is_indoor").alias("is_indoor"),
        F.col("metadata.longitude").alias("longitude"),
        F.col("metadata.latitude").alias("latitude"),
    )


def first_listing(docs: DataFrame) -> DataFrame:
    """Per device id, its listing with the lowest (account, doc_pos)."""
    cols = [c for c in docs.columns if c != "device_id"]
    return (docs.groupBy("device_id")
            .agg(F.min_by(F.struct(*cols), F.struct(*LISTING_ORDER)).alias("d"))
            .select("device_id", "d.*"))


def registry_drift(registry: DataFrame, docs: DataFrame) -> DataFrame:
    """Registered devices whose first current listing differs in name, flag or owner."""
    listed = first_listing(docs.select("device_id", "account", "doc_pos", "metadata"))
    df = registry.join(listed.withColumnRenamed("device_id", "cloud_device_id"), "cloud_device_id")
    name_changed = ~F.col("friendly_name").eqNullSafe(F.col("metadata.friendlyName"))
    indoor_changed = ~F.col("is_indoor").eqNullSafe(F.col("metadata.is_indoor"))
    owner_changed = ~F.col("dev_email").eqNullSafe(F.col("account"))
    out = df.select(
        "cloud_device_id",
        F.col("friendly_name").alias("registry_name"),
        F.col("metadata.friendlyName").alias("listed_name"),
        F.col("is_indoor").alias("registry_indoor"),
        F.col("metadata.is_indoor").alias("listed_indoor"),
        F.col("dev_email").alias("registry_owner"),
        F.col("account").alias("listed_owner"),
        name_changed.alias("name_changed"),
        indoor_changed.alias("indoor_changed"),
        owner_changed.alias("owner_changed"))
    return out.where(F.col("name_changed") | F.col("indoor_changed") | F.col("owner_changed"))


def shared_devices(docs: DataFrame) -> DataFrame:
    """Devices listed under two or more accounts, the registering owner, disagreements."""
    lat, lon = F.col("metadata.latitude"), F.col("metadata.longitude")
    coords = F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("la"), lon.alias("lo")))
    g = docs.groupBy("device_id").agg(
        F.count_distinct("account").alias("n_accounts"),
        F.sort_array(F.collect_set("account")).alias("accounts"),
        F.min_by("account", F.struct(*LISTING_ORDER)).alias("owner"),
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("metadata.friendlyName").alias("n_names"),
        F.count_distinct(coords).alias("n_coords"),
    )
    return g.where(F.col("n_accounts") >= 2).select(
        "device_id", F.col("n_accounts").cast("long"), "accounts", "owner",
        F.col("n_listings").cast("long"),
        (F.col("n_names") > 1).alias("names_differ"),
        (F.col("n_coords") > 1).alias("coords_differ"))


def registry_country_summary(registry: DataFrame) -> DataFrame:
    """Registered devices and owner accounts per country and indoor flag."""
    return (registry.groupBy("country", "is_indoor")
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.count_distinct("cloud_account_id").alias("accounts")))


def new_lookup_pairs(resolved: DataFrame, lookup: DataFrame) -> DataFrame:
    """Geocoded (serial_number, country) pairs the serial lookup does not hold yet."""
    geo = (resolved.where((F.col("source") == "geocoded") & F.col("country").isNotNull())
           .select("serial_number", "country").distinct())
    return geo.join(lookup.select("serial_number").distinct(), "serial_number", "left_anti")


def extend_serial_lookup(resolved: DataFrame, lookup_path: str) -> int:
    """Append newly geocoded pairs to the serial lookup table at ``lookup_path``.

    Pairs already present (by serial) are not appended again, so a rerun adds
    nothing. Returns the number of pairs appended.
    """
    spark = resolved.sparkSession
    lookup = spark.read.parquet(lookup_path)
    new = new_lookup_pairs(resolved, lookup)
    rows = new.count()
    if rows:
        new.select(*lookup.columns).write.mode("append").parquet(lookup_path)
    return rows
