"""Colocated sensors: connected components of sensors standing close together.

Two sensors are linked when the plane distance between their first positions
is at most ``radius`` degrees; clusters are the connected components.

Positions are bucketed into cells whose diagonal is just under the radius, so
all sensors inside one cell are linked to each other and the cell can stand
for them as a single node. Links are then needed only between distinct
positions of nearby cells (an equi-join on the cell key over a 5 x 5 block),
never between all pairs of sensors at one place. Components of the cell graph
come from star contractions that run until nothing changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators.components import connected_components

DEFAULT_RADIUS = 0.05


def _cells(df: DataFrame, width: float) -> DataFrame:
    return df.withColumn("ci", F.floor(F.col("latitude") / F.lit(width)).cast("long")) \
             .withColumn("cj", F.floor(F.col("longitude") / F.lit(width)).cast("long"))


def colocated_clusters(first_positions: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per serial with a known first position: cluster id (smallest serial) and size."""
    pts = first_positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
                         .select("serial", "latitude", "longitude")
    # Cell diagonal strictly under the radius: members of a cell are all linked.
    width = radius / math.sqrt(2.0) * (1.0 - 1e-9)
    pts = _cells(pts, width)
    cell_nodes = (pts.groupBy("ci", "cj").agg(F.min("serial").alias("node")))
    positions = pts.select("ci", "cj", "latitude", "longitude").distinct() \
                   .join(cell_nodes, ["ci", "cj"])
    reach = int(math.ceil(radius / width))
    offs = F.array(*[F.lit(i) for i in range(-reach, reach + 1)])
    probe = positions.select(
        F.col("node").alias("a"), F.col("latitude").alias("la"), F.col("longitude").alias("lo"),
        F.explode(offs).alias("di"), "ci", "cj").select(
        "a", "la", "lo", (F.col("ci") + F.col("di")).alias("ci"),
        F.explode(F.transform(offs, lambda d: F.col("cj") + d)).alias("cj"))
    target = positions.select(F.col("node").alias("b"), F.col("latitude").alias("lb"),
                              F.col("longitude").alias("lob"), "ci", "cj")
    near = (probe.join(target, ["ci", "cj"])
            .where((F.col("a") < F.col("b"))
                   & (F.sqrt((F.col("la") - F.col("lb")) ** 2 + (F.col("lo") - F.col("lob")) ** 2)
                      <= F.lit(radius)))
            .select("a", "b").distinct())
    comp = connected_components(near, cell_nodes.select("node"))
    members = pts.join(cell_nodes, ["ci", "cj"]).join(comp, "node")
    sizes = members.groupBy("component").agg(F.min("serial").alias("cluster_id"),
                                             F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "component").select(
        "serial", F.col("cluster_id").cast("long"), F.col("cluster_size").cast("long"))
