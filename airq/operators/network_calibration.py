"""Calibration of a whole network by its few reference monitors.

Optical sensors read too high, and more so in humid air. What share of a reading is real is
learned as a line over humidity, from all pairs of a monitor and a sensor beside it. A sensor
that itself stands beside a monitor is calibrated by the other monitors only, so its estimates
can be judged by that monitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BESIDE_DEG = 0.002
# Pairs outside these shares come from faulty sensors or from air too clean to tell, and don't teach.
SHARES = (0.1, 3.0)
MIN_PM2_5 = 2.0
SUMS = ["n", "h", "hh", "s", "hs"]


def _beside(places: DataFrame, monitors: DataFrame, reach: float) -> DataFrame:
    """Pairs of a distinct place and a monitor at most ``reach`` degrees apart."""
    width = reach * 1.001
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    entered = (monitors.select("monitor_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).distinct()
               .withColumn("_dy", around).withColumn("_dx", around)
               .select("monitor_id", "_lat", "_lon", (F.floor(F.col("_lat") / width) + F.col("_dy")).alias("_y"),
                       (F.floor(F.col("_lon") / width) + F.col("_dx")).alias("_x")))
    own = (places.select("latitude", "longitude").distinct()
           .withColumn("_y", F.floor(F.col("latitude") / width)).withColumn("_x", F.floor(F.col("longitude") / width)))
    apart = F.sqrt(F.pow(F.col("latitude") - F.col("_lat"), 2) + F.pow(F.col("longitude") - F.col("_lon"), 2))
    return own.join(entered, ["_y", "_x"]).where(apart <= reach).select("latitude", "longitude", "monitor_id").distinct()


def _exact(value: Column) -> Column:
    return F.sum(value.cast("decimal(18,12)"))


def calibrate_network(hours: DataFrame, reference: DataFrame, reach: float = BESIDE_DEG) -> DataFrame:
    """``hours`` with ``calibrated_pm2_5``.

    ``hours`` has ``hour``, ``latitude``, ``longitude``, ``pm2_5`` and ``rh`` (may be null);
    ``reference`` has ``monitor_id``, ``hour``, ``latitude``, ``longitude`` and ``pm2_5_ref``.
    Repeated reference rows count once. Without anything to learn from, readings stay as they are.

    The sums that a line needs are kept per monitor as exact decimals. Those of the monitors
    beside a place are taken off the total, which leaves no trace of them.
    """
    reference = reference.select("monitor_id", "hour", "latitude", "longitude", "pm2_5_ref").distinct()
    beside = _beside(hours, reference, reach)
    values = reference.where("pm2_5_ref is not null and not isnan(pm2_5_ref)").select("monitor_id", "hour", "pm2_5_ref")
    share, humid = F.col("pm2_5_ref") / F.col("pm2_5"), F.col("rh") / 100
    pairs = (hours.where((F.col("pm2_5") >= MIN_PM2_5) & F.col("rh").between(0, 100))
             .join(beside, ["latitude", "longitude"]).join(values, ["monitor_id", "hour"])
             .select("monitor_id", share.alias("s"), humid.alias("h")).where(F.col("s").between(*SHARES)))
    taught = pairs.groupBy("monitor_id").agg(
        _exact(F.lit(1)).alias("n"), _exact(F.col("h")).alias("h"), _exact(F.col("h") * F.col("h")).alias("hh"),
        _exact(F.col("s")).alias("s"), _exact(F.col("h") * F.col("s")).alias("hs"))
    total = taught.agg(F.struct(*[F.sum(c).alias(c) for c in SUMS]))
    own = beside.join(taught, "monitor_id").groupBy("latitude", "longitude").agg(*[F.sum(c).alias("o_" + c) for c in SUMS])

    known = hours.join(own, ["latitude", "longitude"], "left").withColumn("_all", total.scalar())
    left = {c: (F.coalesce("_all." + c, F.lit(0)) - F.coalesce("o_" + c, F.lit(0))).cast("double") for c in SUMS}
    known = known.withColumns({"_" + c: v for c, v in left.items()})
    spread = F.col("_n") * F.col("_hh") - F.col("_h") * F.col("_h")
    slope = F.when(spread > 1e-6 * F.col("_n") * F.col("_n"),
                   (F.col("_n") * F.col("_hs") - F.col("_h") * F.col("_s")) / spread).otherwise(0.0)
    mean_humid, mean_share = F.col("_h") / F.col("_n"), F.col("_s") / F.col("_n")
    at = F.when(F.col("rh").between(0, 100), humid).otherwise(mean_humid)
    real = F.greatest(F.lit(SHARES[0]), F.least(F.lit(SHARES[1]), mean_share + slope * (at - mean_humid)))
    return known.select(*hours.columns, F.when(F.col("_n") > 0, F.col("pm2_5") * real)
                        .otherwise(F.col("pm2_5")).alias("calibrated_pm2_5"))
