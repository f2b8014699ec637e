"""Estimated PM2.5 at places, from the sensors within reach of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH_DEG = 1.0
# Sensors nearer than this count as if they stood this far away.
NEAREST_DEG = 0.001


def places_in_reach(points: DataFrame, places: DataFrame, reach: float = REACH_DEG) -> DataFrame:
    """Every pair of a distinct point and a place at most ``reach`` degrees apart.

    ``points`` has ``latitude`` and ``longitude``. Both sides meet on grid cells as wide as
    the reach: a point is entered in its own cell and the eight around it, a place in its own
    only, so each pair is found once. Returns ``latitude``, ``longitude``, ``place_id`` and
    ``distance_deg`` (plane distance).
    """
    def cell(column: str):
        return F.floor(F.col(column) / F.lit(reach))

    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    entered = (points.select("latitude", "longitude").distinct()
               .withColumn("_dy", around).withColumn("_dx", around)
               .withColumn("_y", cell("latitude") + F.col("_dy"))
               .withColumn("_x", cell("longitude") + F.col("_dx")))
    own = places.select("place_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                        cell("latitude").alias("_y"), cell("longitude").alias("_x"))
    distance = F.sqrt(F.pow(F.col("latitude") - F.col("_lat"), 2) + F.pow(F.col("longitude") - F.col("_lon"), 2))
    return (entered.join(own, ["_y", "_x"]).withColumn("distance_deg", distance)
            .where(F.col("distance_deg") <= reach)
            .select("latitude", "longitude", "place_id", "distance_deg"))


def place_hourly(hourly: DataFrame, places: DataFrame, measure: str = "pm2_5",
                 reach: float = REACH_DEG) -> DataFrame:
    """Per place and hour, the mean of the values in reach, weighted by 1 / distance squared.

    ``hourly`` has one row per sensor and hour with its position; rows without a position or
    a value take no part. Sensors at one position are summed up before they meet the places,
    and which positions a place can reach is found once, not for every hour.
    """
    values = hourly.where(F.col(measure).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    spots = values.groupBy("hour", "latitude", "longitude").agg(
        F.count("*").alias("n"), F.sum(measure).alias("total"), F.min(measure).alias("low"),
        F.max(measure).alias("high"))
    pairs = places_in_reach(values, places, reach)
    weight = 1 / F.pow(F.greatest("distance_deg", F.lit(NEAREST_DEG)), 2)
    found = (spots.join(pairs.withColumn("weight", weight), ["latitude", "longitude"])
             .groupBy("place_id", "hour").agg(
                 F.sum("n").alias("n_sensors"), F.min("distance_deg").alias("nearest_deg"),
                 F.sum(F.col("weight") * F.col("total")).alias("weighted"),
                 F.sum(F.col("weight") * F.col("n")).alias("weights"),
                 F.min("low").alias("low"), F.max("high").alias("high")))
    # A mean lies between its values; the bounds only take off the error of floating point.
    mean = F.greatest("low", F.least("high", F.col("weighted") / F.col("weights")))
    return (found.join(places.select("place_id", "city", "country"), "place_id")
            .select("place_id", "hour", "city", "country", "n_sensors", "nearest_deg", mean.alias(measure)))
