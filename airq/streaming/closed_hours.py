"""Hourly means as a stream that writes each hour once, after nothing more can change it.

A reading counts if it lands within the lateness bound of its hour. The event-time watermark
follows the landing times less that bound, so Spark keeps an hour's partial aggregate in the
state store until its bound has passed, appends its row to the output and forgets it. State
holds the hours still open, not the history, and the checkpoint carries it over restarts.

Files have to land in the order of their ``fetched_at``. While no payload lands, no time
passes for the stream; :func:`land_tick` tells it how late it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import schema as S
from airq.functions.timefns import hour_start, utc_literal
from airq.operators.hourly import hourly_groups, rounded_means
from airq.operators.level0 import level0_readings, timed
from airq.operators.reports import LATENESS_BOUND, is_late

MEASURES = ["pm2_5", "pm10", "temperature", "rh"]
METADATA = ["device_id", "latitude", "longitude"]
# A watermark as far back as this never closes an hour by itself.
_NEVER = "1000000 hours"
_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def _open_hours(stream: DataFrame, bound: dt.timedelta) -> DataFrame:
    """Admitted readings with their hour, under a watermark that follows the landing times."""
    readings = (timed(level0_readings(stream)).where(~is_late("ts", "fetched_at", bound))
                .withColumn("hour", hour_start("ts")).withWatermark("hour", _NEVER))
    # An hour is closed once its start is at or before this time. A landing right at the
    # bound still counts, hence the millisecond.
    millis = (bound + dt.timedelta(hours=1)) // dt.timedelta(milliseconds=1) + 1
    clock = stream.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in readings.schema if f.name != "hour"],
                          F.timestamp_add("MILLISECOND", F.lit(-millis), F.col("fetched_at")).alias("hour"))
    # Clock rows only move the watermark. The condition names the hour so that it isn't
    # applied before the watermark has seen them.
    return (readings.unionByName(clock.withWatermark("hour", "0 seconds"))
            .where(F.col("serial").isNotNull() | F.col("hour").isNull()))


def write_closed_hours(stream: DataFrame, out: str, checkpoint: str,
                       bound: dt.timedelta = LATENESS_BOUND) -> None:
    """Take in everything landed so far: append hours that have closed below ``out/hours``
    and readings that came too late below ``out/late``."""
    spark = stream.sparkSession
    hours = hourly_groups(_open_hours(stream, bound), MEASURES, first_cols=METADATA).select(
        "serial", "hour", "complete", *rounded_means(MEASURES), "first")
    late = (timed(level0_readings(stream)).where(is_late("ts", "fetched_at", bound))
            .select("source_file", "source_pos", "serial", "ts", "fetched_at"))
    # Of both watermarks the later one counts, that of the clock.
    before = spark.conf.get(_POLICY)
    spark.conf.set(_POLICY, "max")
    try:
        queries = [rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/{name}")
                   .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
                   for name, rows in (("hours", hours), ("late", late))]
        for query in queries:
            query.awaitTermination()
    finally:
        spark.conf.set(_POLICY, before)


def closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """Means of the complete hours written so far, with the metadata of each sensor's first reading.

    All readings of earlier hours are in when an hour closes, so neither changes later.
    """
    hours = spark.read.parquet(f"{out}/hours")
    first = hours.groupBy("serial").agg(F.min("first").alias("f"))
    return (hours.where("complete").join(first, "serial")
            .select("serial", "hour", *MEASURES, *[F.col(f"f.m.{c}").alias(c) for c in METADATA]))


def land_tick(spark: SparkSession, landing: str, at: dt.datetime) -> None:
    """Land a file without readings that says it is ``at`` now, so that open hours can close."""
    fields = [utc_literal(at).alias(f.name) if f.name == "fetched_at" else F.lit(None).cast(f.dataType).alias(f.name)
              for f in S.TELEMETRY_SCHEMA]
    spark.range(1).select(*fields).coalesce(1).write.mode("append").parquet(landing)
