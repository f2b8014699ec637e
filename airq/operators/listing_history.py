"""Dated listings: every document kept, and what changed between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.sources.sinks import overwrite_partitions


def keep_snapshots(listings: DataFrame, path: str) -> str:
    """Write every listed document below ``path``, one partition per snapshot.

    A snapshot that lands again replaces itself; the others stay as they are.
    """
    documents = listings.dropDuplicates(["snapshot_at", "account", "doc_pos"])
    return overwrite_partitions(documents.hint("rebalance", "snapshot_at"), path, ["snapshot_at"])


def read_snapshots(spark: SparkSession, path: str, listings: DataFrame) -> DataFrame:
    """The documents kept below ``path``, with the schema of ``listings``."""
    return spark.read.schema(listings.schema).parquet(path)


def device_history(listings: DataFrame) -> DataFrame:
    """One row per snapshot and listed device, with what changed since its previous row.

    The row comes from the device's first document by account and position, as registration
    picks it. ``since`` is when the device was first listed or last changed.
    """
    picked = F.min_by(F.struct("account", "account_id", F.col("metadata.friendlyName").alias("friendly_name"),
                               "metadata.latitude", "metadata.longitude"), F.struct("account", "doc_pos"))
    rows = (listings.groupBy("snapshot_at", "device_id").agg(picked.alias("d"))
            .select("snapshot_at", "device_id", "d.*"))
    by_time = Window.partitionBy("device_id").orderBy("snapshot_at")
    known = F.lag(F.lit(True)).over(by_time).isNotNull()

    def changed(*columns: str) -> Column:
        same = F.lit(True)
        for c in columns:
            same = same & F.lag(c).over(by_time).eqNullSafe(F.col(c))
        return known & ~same

    marked = rows.select("*", changed("friendly_name").alias("renamed"),
                         changed("latitude", "longitude").alias("moved"),
                         changed("account_id").alias("owner_changed"), known.alias("known"))
    news = F.when(~F.col("known") | F.col("renamed") | F.col("moved") | F.col("owner_changed"), F.col("snapshot_at"))
    return marked.withColumn("since", F.max(news).over(by_time)).drop("known")


def as_listed(hours: DataFrame, history: DataFrame) -> DataFrame:
    """Each sensor hour with the account, name and place its device was listed under at the time.

    The listing is the device's latest one in ``history`` at or before the hour; a later one
    never counts. Both are read in the order of time, once per device, so an hour is never
    paired with more than one listing.
    """
    listed = ["listed_at", "account_id", "friendly_name", "latitude", "longitude"]
    news = history.withColumn("listed_at", F.col("snapshot_at")).select(
        "device_id", F.col("snapshot_at").alias("at"), F.struct(*listed).alias("listing"))
    rows = hours.select("device_id", F.col("hour").alias("at"), F.struct(*hours.columns).alias("row"))
    # A listing taken at the start of an hour comes before it.
    known = Window.partitionBy("device_id").orderBy("at", F.col("row").isNotNull())
    return (news.unionByName(rows, allowMissingColumns=True)
            .withColumn("listing", F.last("listing", ignorenulls=True).over(
                known.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where("row is not null").select("row.*", *["listing." + c for c in listed]))
