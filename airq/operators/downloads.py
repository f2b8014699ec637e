"""What is still to be downloaded for the listed devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.functions.timefns import day_of


def missing_ranges(l0: DataFrame, docs: DataFrame) -> DataFrame:
    """Half-open ranges of UTC days without any reading, per listed device.

    The period runs from the first to the last day of all readings; a device's part of it
    starts on the day it was set up. Only days with readings are compared, each with the one
    before it, so the work grows with them and not with the length of the gaps.
    """
    days = (l0.where(F.col("ts").isNotNull()).select("device_id", day_of("ts").alias("day")).distinct())
    first, last = (days.agg(f("day")).scalar() for f in (F.min, F.max))
    devices = (docs.groupBy("device_id").agg(day_of(F.min("created_at")).alias("set_up"))
               .select("device_id", F.greatest("set_up", first).alias("start"), last.alias("last"))
               .where("start <= last"))
    reported = days.join(devices, "device_id").where("day >= start").select("device_id", "day")
    # The days around a device's period close its first and last range.
    around = devices.select("device_id", F.explode(F.array(F.date_sub("start", 1), F.date_add("last", 1))).alias("day"))
    before = F.lag("day").over(Window.partitionBy("device_id").orderBy("day"))
    return (reported.unionByName(around).withColumn("before", before)
            .withColumn("days", F.date_diff("day", "before").cast("long") - 1).where("days > 0")
            .select("device_id", F.date_add("before", 1).cast("timestamp").alias("range_start"),
                    F.col("day").cast("timestamp").alias("range_end"), "days"))
