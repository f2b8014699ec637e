"""Sensor hours set against those of sensors nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH_DEG = 0.05
MIN_NEIGHBOURS = 3
# Values this close to a limit count as equal to it.
TOLERANCE = 1e-6


def neighbour_check(hours: DataFrame, reach: float = REACH_DEG, at_least: int = MIN_NEIGHBOURS) -> DataFrame:
    """Each sensor hour with enough neighbours, their median PM2.5, and whether it is suspect.

    ``hours`` has non-null ``serial``, ``hour``, ``latitude``, ``longitude`` and ``pm2_5``. Neighbours
    are rows of other sensors in the same hour within ``reach`` degrees. A value over twice or
    under half of their median is suspect. All columns of ``hours`` stay.

    A row enters its own grid cell and the eight around it, where it is a neighbour only. One
    grouping then brings together what a cell's rows can reach in an hour, so no pairs of rows
    are ever shuffled; a group holds the sensors that stand within some kilometres.
    """
    width = reach * 1.001  # wider than the reach, so that rounding can't put a neighbour two cells away
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    entered = (hours.select(F.struct(*hours.columns).alias("row"), "serial", "hour", "latitude", "longitude", "pm2_5")
               .withColumn("_dy", around).withColumn("_dx", around)
               .withColumn("_y", F.floor(F.col("latitude") / width) + F.col("_dy"))
               .withColumn("_x", F.floor(F.col("longitude") / width) + F.col("_dx")))
    own = (F.col("_dy") == 0) & (F.col("_dx") == 0)
    cells = entered.groupBy("hour", "_y", "_x").agg(
        F.collect_list(F.when(own, F.col("row"))).alias("rows"),
        F.collect_list(F.struct("serial", "latitude", "longitude", "pm2_5")).alias("others"))

    def values_near(row):
        near = F.filter("others", lambda o: (o["serial"] != row["serial"]) & (
            F.sqrt(F.pow(o["latitude"] - row["latitude"], 2) + F.pow(o["longitude"] - row["longitude"], 2)) <= reach))
        return F.struct(row.alias("row"), F.array_sort(F.transform(near, lambda o: o["pm2_5"])).alias("near"))

    judged = (cells.where(F.size("rows") > 0).select(F.explode(F.transform("rows", values_near)).alias("j"))
              .select("j.row.*", F.col("j.near").alias("_near"), F.size("j.near").cast("long").alias("n_neighbours"))
              .where(F.col("n_neighbours") >= at_least))
    lower = F.expr("_near[int((n_neighbours - 1) div 2)]")
    upper = F.expr("_near[int(n_neighbours div 2)]")
    median = F.col("neighbour_pm2_5")
    suspect = (F.col("pm2_5") > 2 * median + TOLERANCE) | (F.col("pm2_5") < median / 2 - TOLERANCE)
    return (judged.withColumn("neighbour_pm2_5", (lower + upper) / 2)
            .withColumn("suspect", suspect).drop("_near"))
