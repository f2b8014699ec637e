"""One hourly history per sensor from legacy exports and live payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airq import schema as S
from airq.functions.timefns import hour_start
from airq.operators.hourly import hourly_groups, rounded_means


def _one_per_second(readings: DataFrame, file: str, live: int) -> DataFrame:
    """The first copy of each sensor's reading at a time, by file and position."""
    return (readings.groupBy("serial", "ts")
            .agg(F.min_by(F.struct(*S.MASS), F.struct(file, "source_pos")).alias("m"))
            .select("serial", "ts", "m.*", F.lit(live).alias("live")))


def sensor_history(live: DataFrame, legacy: DataFrame) -> DataFrame:
    """Hourly mass means over both generations of Level 1 readings, under the hour rule.

    A minute for which a sensor has a live reading drops its legacy ones, as they are the same
    measurement. Legacy readings without a serial number carry 0 and take no part.
    """
    live = _one_per_second(live.where("serial is not null and ts is not null"), "source_file", 1)
    legacy = _one_per_second(legacy.where("serial <> 0 and ts is not null"), "file_name", 0)
    # One exchange by sensor and hour serves both the minutes and the hours.
    both = live.unionByName(legacy).withColumn("hour", hour_start("ts")).repartition("serial", "hour")
    minute = Window.partitionBy("serial", "hour", F.minute("ts"))
    kept = both.withColumn("_live", F.max("live").over(minute)).where("live = _live")
    kept = kept.withColumn("live", F.when(F.col("live") == 1, F.lit(1.0)))
    groups = hourly_groups(kept, [*S.MASS, "live"]).where("complete")
    n_live = F.col("c_live").cast("long")
    return groups.select("serial", "hour", n_live.alias("n_live"), (F.col("n") - n_live).alias("n_legacy"),
                         *rounded_means(S.MASS))
