"""Forecast of each sensor's next hourly value from its own earlier ones.

The forecast is linear in a sensor's last value, its means over the last hours and days and
the time of day, fitted by least squares. Values go through the inverse hyperbolic sine,
which is close to a logarithm but takes zero and negative values too, so that a few extreme
hours don't decide the fit.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARN_SHARE = 0.8
# Rows before the forecast hour that each mean covers; None for all.
SPANS = {"mean_3": 3, "mean_6": 6, "mean_24": 24, "mean_all": None}
FEATURES = ["last", *SPANS, "day_sine", "day_cosine"]


def known_before(hourly: DataFrame, measure: str) -> DataFrame:
    """Hourly rows with ``previous``, the sensor's value before, and :data:`FEATURES`.

    Only rows of earlier hours enter a row's features. A sensor's first row has none.
    """
    by_hour = Window.partitionBy("serial").orderBy("hour")
    value = F.asinh(measure)
    means = {name: F.avg(value).over(by_hour.rowsBetween(Window.unboundedPreceding if n is None else -n, -1))
             for name, n in SPANS.items()}
    angle = F.hour("hour") * (math.pi / 12)
    return hourly.withColumns({"previous": F.lag(measure).over(by_hour), "last": F.lag(value).over(by_hour), **means,
                               "day_sine": F.sin(angle), "day_cosine": F.cos(angle)})


def fit(rows: DataFrame, measure: str) -> Column:
    """The forecast as an expression over :data:`FEATURES`, learned from ``rows``.

    Without rows to learn from it is the last value.
    """
    if rows.isEmpty():
        return F.sinh("last")
    learned = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.select(*FEATURES, F.asinh(measure).alias("label")))
    model = LinearRegression(regParam=0.001).fit(learned)
    # Sums over many rows differ in their last digits with the partitioning; these are cut off.
    total = F.lit(round(model.intercept, 6))
    for name, weight in zip(FEATURES, model.coefficients):
        total = total + F.col(name) * round(float(weight), 6)
    return F.sinh(total)


def hour_ahead(hourly: DataFrame, measure: str = "pm2_5", share: float = LEARN_SHARE) -> DataFrame:
    """Forecasts for the hours after the first ``share`` of all rows, which are learned from.

    Returns ``serial``, ``hour``, the value, the sensor's value before it and the forecast.
    Rows without a value take no part, and a sensor's first row has no forecast.
    """
    rows = known_before(hourly.where(F.col(measure).isNotNull()).select("serial", "hour", measure), measure)
    # The earliest hour with that share of the rows at or before it.
    cutoff = rows.agg(F.expr(f"percentile_disc({share}) within group (order by unix_seconds(hour))")).first()[0]
    after = F.unix_seconds("hour") > F.lit(cutoff)
    known = rows.where(F.col("previous").isNotNull())
    forecast = fit(known.where(~after), measure)
    return known.where(after).select("serial", "hour", measure, F.col("previous").alias(f"previous_{measure}"),
                                     forecast.alias(f"forecast_{measure}"))
