"""Reproducible Bernoulli sampling of readings for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.operators.copies import expand_copies

DEFAULT_FRACTION = 0.01
DEFAULT_SEED = 20240101

_HASH_RANGE = 1 << 53


def bernoulli_sample(df: DataFrame, fraction: float = DEFAULT_FRACTION,
                     seed: int = DEFAULT_SEED,
                     identity: tuple[str, ...] = ("source_file", "source_pos")) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed, the row's identity and, for exact repeats, the number
    of the copy. So the same seed picks the same rows however the input is split into
    partitions or tasks, every sensor is represented in proportion to its rows, and a
    large group of copies keeps its share. Copies are counted before the shuffle.
    """
    rows = expand_copies(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity], F.col("copy"))
    u = F.pmod(h, F.lit(_HASH_RANGE)).cast("double") / F.lit(float(_HASH_RANGE))
    return rows.where(u < F.lit(fraction)).drop("copy")
