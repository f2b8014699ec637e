"""An hourly table that grows by landed batches and reads only the days each of them touches.

Below the table's folder lie

* ``readings/batch=<name>``: the readings of every batch, by day, with the columns that hours
  and labels are made of;
* ``first``: each sensor's first reading so far, which labels all of its hours;
* ``hours``: sensor hours by day. A merge writes the days it touched as a new version, and
  a day is read from the newest version that holds it.

Versions count once they are complete and nothing is deleted, so a merge that was stopped
is simply run again. A batch is known by its name: merging it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import schema as S
from airq.functions.timefns import hour_start
from airq.operators.hourly import first_reading, hourly_groups, rounded_means
from airq.sources.sinks import (committed_versions, current_version_path, list_names, read_current,
                                write_table)

FIRST_ORDER = ["ts", "source_file", "source_pos"]
HOURS_SCHEMA = ("serial bigint, hour timestamp, " + ", ".join(f"{m} double" for m in S.LIVE_HOURLY_MEASURES)
                + ", complete boolean, version string, day date")


def _days(spark: SparkSession, folder: str) -> set[str]:
    return {name for name in list_names(spark, folder) if name.startswith("day=")}


def _read_days(spark: SparkSession, base: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*folders)


def stored_readings(spark: SparkSession, path: str, days: set[str], schema) -> DataFrame:
    """Readings of all batches on some days (``day=<date>``); other days aren't listed or read."""
    base = f"{path}/readings"
    folders = []
    for batch in list_names(spark, base):
        current = current_version_path(spark, f"{base}/{batch}")
        if current:
            folders += [f"{current}/{day}" for day in sorted(_days(spark, current) & days)]
    return _read_days(spark, base, folders, schema)


def stored_hours(spark: SparkSession, path: str, days: set[str] | None = None) -> DataFrame:
    """Sensor hours of some days, or of all; those that failed the hour rule have ``complete`` false."""
    base = f"{path}/hours"
    newest = {}
    for version in committed_versions(spark, base):
        newest.update({day: f"{base}/{version}/{day}" for day in _days(spark, f"{base}/{version}")})
    return _read_days(spark, base, [f for day, f in sorted(newest.items()) if days is None or day in days],
                      HOURS_SCHEMA)


def merge_batch(batch: DataFrame, name: str, path: str) -> None:
    """Merge a batch of Level 0 readings with serial and time into the hourly table at ``path``.

    Every sensor hour with a reading in the batch is computed again from all readings of that
    hour; hours that no longer pass the hour rule are marked, and the others stay.
    """
    spark = batch.sparkSession
    landed = f"{path}/readings/batch={name}"
    columns = ["serial", *dict.fromkeys([*FIRST_ORDER, *S.LIVE_METADATA])]
    dated = batch.select(*dict.fromkeys([*columns, *S.LIVE_HOURLY_MEASURES])).withColumn("day", F.to_date("ts"))
    if current_version_path(spark, landed) is None:
        write_table(dated.hint("rebalance", "day"), landed, partition_by=["day"])
    days = _days(spark, current_version_path(spark, landed))
    if not days:
        return
    batch = read_current(spark, landed, schema=dated.schema)

    seen = batch.select(*columns)
    if current_version_path(spark, f"{path}/first"):
        seen = seen.unionByName(read_current(spark, f"{path}/first", schema=seen.schema))
    write_table(first_reading(seen, columns[1:]), f"{path}/first")

    touched = batch.select("serial", hour_start("ts").alias("hour")).distinct()
    readings = stored_readings(spark, path, days, dated.schema).withColumn("hour", hour_start("ts"))
    groups = hourly_groups(readings.join(touched, ["serial", "hour"], "left_semi"), S.LIVE_HOURLY_MEASURES)
    again = groups.select("serial", "hour", *rounded_means(S.LIVE_HOURLY_MEASURES), "complete")
    others = stored_hours(spark, path, days).join(touched, ["serial", "hour"], "left_anti")
    hours = again.unionByName(others.select(*again.columns)).withColumn("day", F.to_date("hour"))
    write_table(hours.hint("rebalance", "day"), f"{path}/hours", partition_by=["day"])


def hourly_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's complete hours with the metadata of each sensor's first reading."""
    kept = stored_hours(spark, path).where("complete").drop("complete", "version", "day")
    if not current_version_path(spark, f"{path}/first"):
        return kept
    first = read_current(spark, f"{path}/first").select("serial", *S.LIVE_METADATA)
    return kept.join(first, "serial", "left")
