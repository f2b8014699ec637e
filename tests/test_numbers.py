"""Exact means of any size, and numbers read from text."""

from __future__ import annotations

from pyspark.sql import functions as F

from airq.functions.parsing import parse_number, trim_space
from airq.functions.stats import exact_count, exact_sum, mean_of, merged_sum


def _mean(df):
    return df.agg(exact_sum("x").alias("s"), exact_count("x").alias("c")).select(mean_of("s", "c")).first()[0]


def test_means_hold_for_large_values_and_large_sums(spark):
    values = spark.createDataFrame([(1.0,), (1e11,), (None,), (float("nan"),)], "x double")
    assert _mean(values) == (1 + 1e11) / 2
    assert _mean(spark.range(2_000_000).select(F.lit(50_000.0).alias("x"))) == 50_000.0
    assert _mean(spark.createDataFrame([(0.5,), (0.65,), (-0.25,)], "x double")) == 0.9 / 3
    assert _mean(values.where("x is null")) is None


def test_sums_of_groups_add_up(spark):
    df = spark.range(1000).selectExpr("id % 7 as k", "id / 8 - 20 as x")
    parts = df.groupBy("k").agg(exact_sum("x").alias("s"), exact_count("x").alias("c"))
    assert parts.agg(merged_sum("s").alias("s"), F.sum("c").alias("c")).select(mean_of("s", "c")).first()[0] == _mean(df)
    twice = df.agg(exact_sum("x", F.lit(2)).alias("s"), exact_count("x").alias("c"))
    assert twice.select(mean_of("s", "c")).first()[0] == 2 * _mean(df)


def test_only_decimal_numbers_are_numbers(spark):
    # Deliberately damaged cells, made up for the test.
    cells = ["5d", "7F", "0x1p3", "NaN", "", "1 2", None, "Infinity", "\t1.5 ", "-.5", "2.", "1e3"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").orderBy("i")
    assert [r[0] for r in df.select(parse_number("c")).collect()] == [None] * 8 + [1.5, -0.5, 2.0, 1000.0]
    assert df.where("i = 8").select(trim_space("c")).first()[0] == "1.5"
