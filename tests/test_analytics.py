"""Approximate statistics, sampling, clusters and fault flagging against exact versions."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airq.operators import clusters, faults
from airq.plans import live
from airq.plans.common import level0_timed
from airq.sources.tables import read_table
from helpers import scale_dir

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    lo = s.index(v) + 1
    hi = n - s[::-1].index(v)
    return lo <= target + slack and hi >= target - slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_day_quantiles_within_rank_error(spark, folder):
    root = scale_dir(folder)
    got = live.approx_pm25_quantiles_device_day(spark, root).toPandas()
    l0 = level0_timed(spark, root).where(F.col("pm2_5").isNotNull()).select(
        "serial", F.to_date("ts").alias("day"), "pm2_5").toPandas()
    groups = {k: g["pm2_5"].tolist() for k, g in l0.groupby(["serial", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.serial, r.day)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fleet_hourly_percentiles_and_distinct_devices(spark, folder):
    root = scale_dir(folder)
    got = live.approx_fleet_hourly_percentiles(spark, root).toPandas()
    l0 = live.level0_readings(spark, root).where(F.col("ts").isNotNull() & F.col("pm2_5").isNotNull()) \
        .select(F.date_trunc("hour", "ts").alias("hour"), "device_id", "pm2_5").toPandas()
    groups = {k: g for k, g in l0.groupby("hour")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        g = groups[r.hour]
        exact = g["device_id"].nunique()
        assert r.n == len(g)
        assert abs(r.n_devices - exact) <= max(0.05 * exact, 0) + (0 if exact < 10 else 1)
        assert _rank_ok(g["pm2_5"].tolist(), r.p50, 0.5) and _rank_ok(g["pm2_5"].tolist(), r.p95, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_devices_per_country_day(spark, folder):
    root = scale_dir(folder)
    got = live.approx_devices_per_country_day(spark, root).toPandas()
    reg = read_table(spark, root, "registry").select(F.col("cloud_device_id").alias("device_id"), "country")
    exact = (level0_timed(spark, root).join(reg, "device_id")
             .groupBy("country", F.to_date("ts").alias("day"))
             .agg(F.count_distinct("serial").alias("d"), F.count(F.lit(1)).alias("n"))).toPandas()
    m = got.merge(exact, on=["country", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["n_readings"] == m["n"]).all()
    small = m[m["d"] < 10]
    assert (small["n_devices"] == small["d"]).all()
    big = m[m["d"] >= 10]
    assert ((big["n_devices"] >= (big["d"] * 0.95).apply(math.floor))
            & (big["n_devices"] <= (big["d"] * 1.05).apply(math.ceil))).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_proportional_and_reproducible(spark, folder):
    root = scale_dir(folder)
    got = live.stratified_reading_sample(spark, root).toPandas()
    again = live.stratified_reading_sample(spark, root).toPandas()
    key = ["source_file", "source_pos"]
    assert got.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    l0 = live.level0_readings(spark, root).where(F.col("serial").isNotNull())
    n = l0.groupBy("serial").count().toPandas().set_index("serial")["count"]
    k = got.groupby("serial").size().reindex(n.index, fill_value=0)
    assert ((k - 0.01 * n).abs() <= 4 * (0.0099 * n).pow(0.5) + 1).all()
    src = l0.select("source_file", "source_pos").toPandas().value_counts()
    picked = got[key].value_counts()
    assert (picked <= src.reindex(picked.index)).all()


def _brute_components(points: pd.DataFrame, radius: float) -> dict[int, int]:
    serials = points["serial"].tolist()
    parent = {s: s for s in serials}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    rows = points.to_dict("records")
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if math.hypot(a["latitude"] - b["latitude"], a["longitude"] - b["longitude"]) <= radius:
                ra, rb = find(a["serial"]), find(b["serial"])
                parent[max(ra, rb)] = min(ra, rb)
    return {s: find(s) for s in serials}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_colocated_clusters_match_brute_force(spark, folder):
    root = scale_dir(folder)
    got = live.colocated_device_clusters(spark, root).toPandas()
    first = live.first_reading_metadata(spark, root).toPandas().dropna(subset=["latitude", "longitude"])
    want = _brute_components(first, 0.05)
    assert sorted(got["serial"]) == sorted(want)
    sizes = pd.Series(want).value_counts()
    for r in got.itertuples():
        assert r.cluster_id == want[r.serial] and r.cluster_size == sizes[want[r.serial]]


def test_clusters_chain_and_pile_up(spark):
    rng = random.Random(3)
    rows = [(i, 10.0 + 0.04 * i, 20.0) for i in range(6)]
    rows += [(100 + i, -5.0, -5.0) for i in range(40)]
    rows += [(200 + i, 30.0 + rng.uniform(-0.2, 0.2), 40.0 + rng.uniform(-0.2, 0.2)) for i in range(60)]
    rows += [(999, 10.0, 20.0501)]
    df = spark.createDataFrame(rows, "serial long, latitude double, longitude double")
    got = clusters.colocated_clusters(df).toPandas()
    want = _brute_components(pd.DataFrame(rows, columns=["serial", "latitude", "longitude"]), 0.05)
    for r in got.itertuples():
        assert r.cluster_id == want[r.serial]
    assert got.set_index("serial").loc[0, "cluster_size"] == 6
    assert got.set_index("serial").loc[100, "cluster_size"] == 40


def test_fault_model_learns_a_learnable_fault_and_scores_every_reading(spark):
    rng = random.Random(11)
    rows = []
    for f in range(40):
        for i in range(60):
            fault = rng.random() < 0.2
            base = rng.uniform(2, 30)
            pm25 = base * (12.0 if fault else 1.0)
            nc25 = base * 3.0
            rows.append((f"f{f}.csv", i, 16 if fault else 0, base * 0.7, pm25, base * 1.1, base * 1.3,
                         nc25 * 0.8, nc25 * 0.9, nc25, nc25 * 1.1, nc25 * 1.2, 1.0, 20.0, 50.0))
    cols = ("file_name string, source_pos long, status int, pm1_0 double, pm2_5 double, pm4_0 double, "
            "pm10 double, nc0_5 double, nc1_0 double, nc2_5 double, nc4_0 double, nc10 double, "
            "particle_size double, temperature double, rh double")
    legacy = spark.createDataFrame(rows, cols)
    train, hold = faults.split_by_file(faults.labelled_legacy(legacy))
    model = faults.train_fault_model(train)
    metrics = faults.holdout_metrics(model, hold)
    assert metrics["n"] > 0 and metrics["balanced_accuracy"] > 0.9 and metrics["auc"] > 0.95
    live_rows = legacy.select(F.col("file_name").alias("source_file"), "source_pos",
                              F.lit(1).cast("long").alias("serial"),
                              F.current_timestamp().alias("ts"), *[c for c in legacy.columns[3:]])
    scored = faults.score_live(model, live_rows)
    assert scored.count() == live_rows.count()
    assert scored.where((F.col("p_fault") < 0) | (F.col("p_fault") > 1)).count() == 0
