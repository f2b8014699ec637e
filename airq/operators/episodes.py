"""Pollution episodes: high PM2.5 followed from sensor to sensor and hour to hour."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators.components import connected_components
from airq.session import scratch_path

HIGH_PM2_5 = 35.4
REACH_DEG = 0.05
FIRST = ["hour", "serial", "latitude", "longitude"]


def cell_links(cells: DataFrame, reach: float) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of cells that hold places in reach of each other,
    in the same hour or the next."""
    # Half of the cells around suffice in the same hour, as links have no direction.
    steps = [(h, y, x) for h in (0, 1) for y in range(-2, 3) for x in range(-2, 3) if h or (y, x) > (0, 0)]
    moves = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(y).alias("y"), F.lit(x).alias("x")) for h, y, x in steps])
    reached = (cells.select(F.col("node").alias("a"), F.col("places").alias("_from"), "hour", "_y", "_x",
                            F.explode(moves).alias("m"))
               .select("a", "_from", F.timestamp_add("HOUR", F.col("m.h"), F.col("hour")).alias("hour"),
                       (F.col("_y") + F.col("m.y")).alias("_y"), (F.col("_x") + F.col("m.x")).alias("_x")))
    near = F.exists("_from", lambda p: F.exists("places", lambda q: F.sqrt(
        F.pow(p["latitude"] - q["latitude"], 2) + F.pow(p["longitude"] - q["longitude"], 2)) <= reach))
    # Stored cells look small enough to broadcast, but take many times their stored size in every task.
    ends = cells.select("hour", "_y", "_x", F.col("node").alias("b"), "places").hint("shuffle_hash")
    return reached.join(ends, ["hour", "_y", "_x"]).where(near).select("a", "b")


def pollution_episodes(hours: DataFrame, high: float = HIGH_PM2_5, reach: float = REACH_DEG) -> DataFrame:
    """One row per episode: start, first sensor and its place, end, sensors, rows and peak.

    Two sensor hours over ``high`` are linked when they are at most an hour and ``reach``
    degrees apart; an episode is all that such links connect.

    The rows of one hour in a grid cell whose diagonal is under the reach are all linked, so
    they are one node, named by its first row. Links are sought between cells of neighbouring
    hours, and a single pair of places in reach settles a pair of cells: neither the nodes nor
    the links grow with the number of sensors that stand close together.
    """
    spark = hours.sparkSession
    width = reach / math.sqrt(2) * (1 - 1e-9)
    rows = (hours.where(F.col("pm2_5") > high)
            .withColumn("_y", F.floor(F.col("latitude") / width)).withColumn("_x", F.floor(F.col("longitude") / width)))
    path = scratch_path(spark, "episode-cells")
    (rows.groupBy("hour", "_y", "_x")
     .agg(F.min(F.struct(*FIRST)).alias("node"), F.max("hour").alias("last"),
          F.collect_set(F.struct("latitude", "longitude")).alias("places"),
          F.collect_set("serial").alias("serials"), F.count("*").alias("n"), F.max("pm2_5").alias("peak"))
     .write.parquet(path))
    cells = spark.read.parquet(path)

    episodes = connected_components(cell_links(cells, reach), cells)

    found = cells.hint("merge").join(episodes, "node")
    sensors = (found.select("component", F.explode("serials").alias("serial"))
               .groupBy("component").agg(F.count_distinct("serial").alias("n_sensors")))
    return (found.groupBy("component")
            .agg(F.max("last").alias("end_hour"), F.sum("n").alias("n_rows"), F.max("peak").alias("peak_pm2_5"))
            .join(sensors, "component")
            .select(F.col("component.hour").alias("start_hour"), "component.serial", "component.latitude",
                    "component.longitude", "end_hour", "n_sensors", "n_rows", "peak_pm2_5"))
