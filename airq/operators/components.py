"""Connected components of an undirected graph by alternating star contractions.

Each round points every node's larger neighbours at the smallest node around
(large star), then every node and its smaller neighbours at their smallest (small
star). Chains shrink geometrically, and the loop ends only when a round changes
nothing; every edge then leads from a node to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_edges(edges: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` to one row ``node``, ``component`` per linked node that
    isn't the smallest of its component; ``component`` is that smallest node."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, _state(edges)
    while now != before:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every row of ``nodes``."""
    return (nodes.select("node").distinct().join(component_edges(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
