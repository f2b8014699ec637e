"""Approximate fleet statistics from mergeable sketches.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary that
returns actual input values, rank error ``1 / accuracy``); distinct sensor
counts use HyperLogLog sketches, which stay exact-by-list for small groups.
Both are partial aggregates, so busy groups are merged from per-task sketches
rather than shipped whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.functions.timefns import day_of, hour_start

# Rank error 1/10,000, well inside a 1 % tolerance.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): about 0.8 % relative standard error.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Aggregate: estimated distinct count from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def quantiles(col: str, probs: tuple[float, ...], accuracy: int = QUANTILE_ACCURACY):
    """Aggregate: approximate quantiles, each an actual value of the group."""
    return F.percentile_approx(F.col(col), list(probs), accuracy)


def device_day_quantiles(readings: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per (serial, UTC day): exact count and approximate quantiles of PM2.5."""
    df = readings.where(F.col("pm2_5").isNotNull())
    g = df.groupBy("serial", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), quantiles("pm2_5", probs).alias("q"))
    names = ["p" + str(round(p * 100)) for p in probs]
    return g.select("serial", "day", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def fleet_hourly_percentiles(readings: DataFrame, probs=(0.5, 0.95)) -> DataFrame:
    """Per clock hour over every reading: count, approximate sensors and quantiles."""
    df = readings.where(F.col("ts").isNotNull() & F.col("pm2_5").isNotNull())
    g = df.groupBy(hour_start("ts").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        approx_distinct("device_id").alias("n_devices"),
        quantiles("pm2_5", probs).alias("q"))
    names = ["p" + str(round(p * 100)) for p in probs]
    return g.select("hour", "n", "n_devices", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def devices_per_country_day(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (registry country, UTC day): approximate sensors and exact readings."""
    reg = registry.select(F.col("cloud_device_id").alias("device_id"), "country")
    df = readings.join(reg, "device_id")
    return df.groupBy("country", day_of("ts").alias("day")).agg(
        approx_distinct("serial").alias("n_devices"),
        F.count(F.lit(1)).cast("long").alias("n_readings"))
