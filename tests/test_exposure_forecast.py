"""Exposure at places against brute force, and forecasts that know nothing of later hours."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from airq.operators.exposure import place_hourly
from airq.operators.forecast import hour_ahead

START = dt.datetime(2024, 1, 1)


def test_places_take_all_sensors_in_reach(spark):
    draw = random.Random(3)
    # Many sensors around the meridian and the equator, some at one place or on a place, and
    # one exactly in reach.
    spots = [(draw.uniform(-2, 2), draw.uniform(-2, 2)) for _ in range(60)] + [(0.5, 0.5)] * 4 + [(1.0, 3.0)]
    places = [(n, f"c{n}", "x", draw.uniform(-2, 2), draw.uniform(-2, 2)) for n in range(25)]
    places += [(100, "a", "x", 0.5, 0.5), (101, "b", "x", 0.5, 0.5), (102, "far", "x", 1.0, 4.0), (103, "none", "x", 60.0, 9.0)]
    values = [(s, START + dt.timedelta(hours=h), lat, lon, draw.uniform(-1, 90))
              for s, (lat, lon) in enumerate(spots) for h in (0, 1) if (s + h) % 5]
    rows = values + [(900, START, None, 0.5, 5.0), (901, START, 0.5, 0.5, None)]
    hourly = spark.createDataFrame(rows, "serial long, hour timestamp, latitude double, longitude double, pm2_5 double")
    gazetteer = spark.createDataFrame(places, "place_id long, city string, country string, latitude double, longitude double")
    got = {(r["place_id"], r["hour"]): r for r in place_hourly(hourly, gazetteer).collect()}
    want = {}
    for place, _, _, y, x in places:
        for hour in {v[1] for v in values}:
            near = [(math.hypot(lat - y, lon - x), v) for _, h, lat, lon, v in values if h == hour]
            near = [(d, v) for d, v in near if d <= 1]
            if near:
                weights = [1 / max(d, 0.001) ** 2 for d, _ in near]
                want[place, hour] = (len(near), min(near)[0], sum(w * v for w, (_, v) in zip(weights, near)) / sum(weights))
    assert got.keys() == want.keys() and {p for p, _ in want} >= {100, 101, 102}
    for key, (n, nearest, mean) in want.items():
        assert got[key]["n_sensors"] == n and math.isclose(got[key]["nearest_deg"], nearest, abs_tol=1e-12)
        assert math.isclose(got[key]["pm2_5"], mean, rel_tol=1e-9)


def _series(spark, change_from=None):
    """Made-up sensors around levels of their own, with spikes; later values can be changed."""
    draw = random.Random(8)
    rows = []
    for serial in range(6):
        for h in range(200):
            value = 10 + 5 * serial + draw.gauss(0, 2) + (500 if draw.random() < 0.03 else 0)
            if draw.random() < 0.1:
                continue
            if change_from is not None and h >= change_from:
                value = 9_999.0 - value
            rows.append((serial, START + dt.timedelta(hours=h), value))
    rows += [(50, START + dt.timedelta(hours=199), 5.0), (51, START, None)]
    return spark.createDataFrame(rows, "serial long, hour timestamp, pm2_5 double")


def test_forecasts_beat_the_last_value_and_know_nothing_later(spark):
    hourly = _series(spark)
    found = hour_ahead(hourly).toPandas()
    error = (found["forecast_pm2_5"] - found["pm2_5"]).abs().mean()
    assert error < 0.8 * (found["previous_pm2_5"] - found["pm2_5"]).abs().mean()
    rows = hourly.where("pm2_5 is not null").orderBy("hour").toPandas()
    cutoff = rows["hour"].iloc[math.ceil(0.8 * len(rows)) - 1]
    assert len(found) == (rows["hour"] > cutoff).sum() - 1 and 50 not in set(found["serial"])
    changed = hour_ahead(_series(spark, change_from=185)).toPandas()
    both = found.merge(changed, on=["serial", "hour"])
    early = both[both["hour"] <= START + dt.timedelta(hours=185)]
    assert len(both) == len(found) and len(early) > 50
    assert (early["forecast_pm2_5_x"] == early["forecast_pm2_5_y"]).all()


def test_little_to_learn_from(spark):
    hourly = _series(spark)
    assert hour_ahead(hourly.limit(0)).count() == 0
    two = hourly.where((F.col("serial") == 0) & (F.col("hour") < F.lit(START + dt.timedelta(hours=3))))
    found = hour_ahead(two.unionByName(hourly.where("serial = 50"))).collect()
    assert all(r["forecast_pm2_5"] is not None for r in found)
