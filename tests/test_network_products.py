"""Network products against reference SQL, brute force and held-out monitors."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from airq.operators.episodes import cell_links, pollution_episodes
from airq.operators.listing_history import as_listed
from airq.operators.neighbours import neighbour_check
from airq.operators.network_calibration import calibrate_network
from airq.plans import network, network_sql
from helpers import scale_dir
from frames import assert_same_rows

START = dt.datetime(2024, 1, 1)
PLACED = "serial long, hour timestamp, latitude double, longitude double, is_public boolean, pm2_5 double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["neighbour_check", "hourly_means_as_listed", "sensor_history"])
def test_matches_reference_sql(spark, duck_cache, folder, name):
    root = scale_dir(folder)
    got = getattr(network, name)(spark, root).toPandas()
    assert len(got)
    assert_same_rows(got, duck_cache(root).sql(getattr(network_sql, name.upper())).df())


def test_the_median_of_neighbours_and_its_limits(spark):
    near = [(n, START, 0.0, 0.001 * n, True, v) for n, v in enumerate([30.0, 10.0, 12.0, 16.0, 90.0, 28.0, 7.0])]
    first = neighbour_check(spark.createDataFrame(near[:5], PLACED)).where("serial = 0").first()
    assert (first["n_neighbours"], first["neighbour_pm2_5"], first["suspect"]) == (4, 14.0, True)
    # Exactly double or half isn't suspect; a sensor's own rows elsewhere aren't its neighbours.
    three = [(n, START, 0.0, 0.0, True, 14.0) for n in (20, 21, 22)]
    edge = three + [(5, START, 0.0, 0.05, True, 28.0), (6, START, 0.0, -0.05, True, 7.0), (6, START, 0.0, -0.0501, True, 1.0)]
    got = {(r["serial"], r["longitude"]): r["suspect"] for r in neighbour_check(spark.createDataFrame(edge, PLACED)).collect()}
    assert got == {(20, 0.0): False, (21, 0.0): False, (22, 0.0): False, (5, 0.05): False, (6, -0.05): False}


def _components(rows):
    """Episodes by comparing every pair of rows."""
    owner = list(range(len(rows)))

    def root(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if abs(a[1] - b[1]) <= dt.timedelta(hours=1) and math.sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) <= 0.05:
                owner[root(i)] = root(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row)
    return {(*min((r[1], r[0], r[2], r[3]) for r in g), max(r[1] for r in g), len({r[0] for r in g}), len(g),
             max(r[5] for r in g)) for g in groups.values()}


def test_episodes_equal_brute_force(spark):
    draw = random.Random(5)
    places = [(draw.uniform(-0.3, 0.3), draw.uniform(-0.3, 0.3)) for _ in range(40)] + [(0.1, 0.1)] * 3
    rows = [(s, START + dt.timedelta(hours=h), y, x, True, draw.choice([10.0, 20.0, 35.4, 36.0, 80.0]))
            for s, (y, x) in enumerate(places) for h in range(30) if draw.random() < 0.5]
    rows += [(99, START + dt.timedelta(hours=h), 5 + 0.05 * h, 5.0, False, 50.0) for h in range(60)]  # a moving chain
    got = pollution_episodes(spark.createDataFrame(rows, PLACED))
    want = _components([r for r in rows if r[5] > 35.4])
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want) > 10
    assert pollution_episodes(spark.createDataFrame([], PLACED)).count() == 0


def test_episodes_of_the_tables_equal_brute_force(spark):
    root = scale_dir("odd")
    rows = [tuple(r) for r in network.outdoor_hours(spark, root).select(*network.PLACED).where("pm2_5 > 35.4").collect()]
    assert {tuple(r) for r in network.pollution_episodes(spark, root).collect()} == _components(rows)


def test_cells_are_not_sent_whole_to_every_task(spark, tmp_path):
    place = "named_struct('latitude', 0.01D * id, 'longitude', 0D)"
    (spark.range(4).selectExpr("id AS node", "timestamp'2024-01-01' AS hour", "id AS _y", "0L AS _x",
                               f"array({place}) AS places").write.parquet(str(tmp_path / "cells")))
    links = cell_links(spark.read.parquet(str(tmp_path / "cells")), 0.015)
    assert {tuple(r) for r in links.collect()} == {(0, 1), (1, 2), (2, 3)}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_calibration_is_closer_to_monitors_it_did_not_learn_from(spark, folder):
    root = scale_dir(folder)
    got = network.network_calibration(spark, root).toPandas()
    reference = (spark.read.parquet(f"{root}/network_reference.parquet").where("pm2_5_ref is not null")
                 .dropDuplicates().toPandas())
    pairs = got.merge(reference, on="hour", suffixes=("", "_m"))
    pairs = pairs[((pairs.latitude - pairs.latitude_m) ** 2 + (pairs.longitude - pairs.longitude_m) ** 2) ** 0.5 <= 0.002]
    before = (pairs.pm2_5 - pairs.pm2_5_ref).abs().median()
    after = (pairs.calibrated_pm2_5 - pairs.pm2_5_ref).abs().median()
    assert got.calibrated_pm2_5.notna().all() and len(pairs) > 100
    assert after <= 0.7 * before


def test_a_monitor_never_teaches_the_sensor_beside_it(spark):
    draw = random.Random(2)
    hours, monitors = [], []
    for m in range(3):
        for h in range(50):
            at, rh, real = START + dt.timedelta(hours=h), draw.uniform(20, 90), draw.uniform(5, 40)
            hours.append((m, at, float(m), 0.001, real * (1 + rh / 100), None if h == 7 else rh))
            monitors.append((m, at, float(m), 0.0, real if h % 9 else None))
    hours.append((9, START, 50.0, 50.0, 12.0, 50.0))
    schema = "serial long, hour timestamp, latitude double, longitude double, pm2_5 double, rh double"
    told = "monitor_id long, hour timestamp, latitude double, longitude double, pm2_5_ref double"
    hours = spark.createDataFrame(hours, schema)

    def estimates(rows):
        out = calibrate_network(hours, spark.createDataFrame(rows, told)).collect()
        assert len(out) == 151
        return {(r["serial"], r["hour"]): r["calibrated_pm2_5"] for r in out}

    plain = estimates(monitors + monitors[:40])
    assert plain == estimates(monitors)
    changed = estimates([(m, at, y, x, v and v * 0.77 + 1 / 3 if m == 1 else v) for m, at, y, x, v in monitors])
    assert all((changed[k] == plain[k]) == (k[0] == 1) for k in plain)
    alone = estimates([r for r in monitors if r[0] == 1])
    assert all(alone[r["serial"], r["hour"]] == r["pm2_5"] for r in hours.where("serial = 1").collect())
    assert estimates([(1, START, 1.0, 0.0, None)]) == {(r["serial"], r["hour"]): r["pm2_5"] for r in hours.collect()}


def test_hours_keep_the_listing_of_their_time(spark):
    day = dt.timedelta(days=1)
    history = spark.createDataFrame(
        [(START, "a", "x", "old", 1.0, 2.0), (START + 2 * day, "a", "y", None, None, 3.0)],
        "snapshot_at timestamp, device_id string, account_id string, friendly_name string, latitude double, longitude double")
    times = [START - day, START, START + day, START + 2 * day, START + 9 * day]
    hours = spark.createDataFrame([(1, t, "a", 5.0) for t in times] + [(2, START, "b", None)],
                                  "serial long, hour timestamp, device_id string, pm2_5 double")
    got = {(r["serial"], r["hour"]): (r["listed_at"], r["friendly_name"], r["longitude"]) for r in as_listed(hours, history).collect()}
    none, old, new = (None, None, None), (START, "old", 2.0), (START + 2 * day, None, 3.0)
    assert got == dict(zip([(1, t) for t in times] + [(2, START)], [none, old, old, new, new, none]))
