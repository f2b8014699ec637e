"""Assign rows to shards by a hierarchical weighted hash tree.

The cluster is a tree of regions, racks and shards. A row descends it level by
level; at each node every child draws a number from the row's key, scaled by the
child's weight, and the smallest draw wins. A child's draw depends on nothing but
the key, its name and its weight, so a change of weights moves rows only into or
out of the subtree whose weight changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of weight 1, filled rack by rack and region by region."""
    return [Shard(s // (racks_per_region * shards_per_rack), s // shards_per_rack, s)
            for s in range(shards)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own.

    Only the new region's draw is new, so rows move into the new shard and nowhere
    else.
    """
    return [*tree, Shard(max(x.region for x in tree) + 1, max(x.rack for x in tree) + 1,
                         max(x.shard for x in tree) + 1, weight)]


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in
    proportion to the weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11)
    return -F.log((bits.cast("double") + 0.5) / float(1 << 53)) / weight


def _descend(key: Column, tree: Sequence[Shard], levels: Sequence[str]) -> Column:
    level, *below = levels
    children: dict[int, list[Shard]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            children.setdefault(getattr(leaf, level), []).append(leaf)
    if len(children) == 1:
        won = F.lit(next(iter(children)))
    else:
        won = F.array_min(F.array(*[
            F.struct(_draw(key, level, node, sum(x.weight for x in leaves)).alias("draw"),
                     F.lit(node).alias("node"))
            for node, leaves in sorted(children.items())]))["node"]
    if not below:
        return won
    return reduce(lambda case, node: case.when(won == node, _descend(key, children[node], below)),
                  sorted(children), F).cast("int")


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of a key; a null key has a shard like any other value."""
    return _descend(key, tree, ("region", "rack", "shard"))


def assign_shards(rows: DataFrame, key: str, text: str, tree: Sequence[Shard]) -> DataFrame:
    """Place every row in a shard and number the rows of each shard from 0.

    Returns the key column, ``size`` (bytes of the text plus 1; a null text has
    none), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 within the shard) and
    ``grown_shard``, the row's place once :func:`with_new_shard` has grown the tree.
    Rows with equal keys share a shard, repeated rows keep a slot each, and other
    columns of the input are left out. An empty input gives an empty result.

    Slots come from two small steps, so that no task holds a whole shard: rows are
    numbered within their input split, and each split starts where the splits before
    it end. Splits are not stable if a task runs again, so the narrow table is
    checkpointed first.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    placed = rows.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), with_new_shard(tree)).alias("grown_shard"),
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()
    earlier = Window.partitionBy("shard").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_split").agg(F.count("*").alias("_rows"))
              .select("shard", "_split",
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_split").orderBy("_row")
    return (placed.withColumn("_nth", F.row_number().over(within) - 1)
            .join(starts, ["shard", "_split"])
            .select(key, "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_nth")).alias("slot"), "grown_shard"))
