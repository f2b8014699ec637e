"""Worked cases of the quality rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airq.functions import  round_half_even
from airq.operators import hourly
from airq.schema import DEVICE_DOC_SCHEMA, GAZETTEER_SCHEMA, REGISTRY_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _live_rows(spark, minutes, serial=81430000001):
    rows = [(serial, T0 + dt.timedelta(minutes=m), "f", i, 10.0) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "serial long, ts timestamp, source_file string, source_pos long, pm2_5 double")


def _legacy_rows(spark, minutes, cadence, serial=81430000001):
    rows = [("f.csv", i, serial, T0 + dt.timedelta(minutes=m), float(i), cadence, "site", None, 1.0, 2.0, False)
            for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "file_name string, source_pos long, serial long, ts timestamp, "
                                     "pm2_5 double, cadence_min double, site_name string, country string, "
                                     "latitude double, longitude double, is_indoor boolean")
    for c in ["pm1_0", "pm4_0", "pm10", "nc0_5", "nc1_0", "nc2_5", "nc4_0", "nc10", "particle_size",
              "temperature", "rh"]:
        df = df.withColumn(c, F.lit(1.0))
    return df


COMPLETENESS = [
    ([0, 15, 30, 45], 15.0, True, True),
    ([0, 15, 30], 15.0, True, True),
    ([0, 15], 15.0, False, False),
    (list(range(45)), 1.0, True, True),
    (list(range(44)), 1.0, False, False),
    ([0, 30], 1.0, True, False),
    ([0], 15.0, False, False),
    ([0, 10, 40], 10.0, False, False),
    ([0, 0, 15, 15, 30, 30], 15.0, False, True),
]


@pytest.mark.parametrize("minutes,cadence,hour_keep,file_keep", COMPLETENESS)
def test_completeness_rules(spark, minutes, cadence, hour_keep, file_keep):
    cov = hourly.hourly_coverage(_live_rows(spark, minutes)).collect()
    assert len(cov) == 1 and cov[0]["complete"] is hour_keep
    legacy = hourly.legacy_hourly_means(_legacy_rows(spark, minutes, cadence)).collect()
    assert (len(legacy) == 1) is file_keep


def test_modal_gap_ties_go_to_the_smaller_gap(spark):
    row = hourly.hourly_coverage(_live_rows(spark, [0, 10, 40])).first()
    assert row["modal_gap_min"] == 10.0 and row["covered_min"] == 30.0 and row["complete"] is False


def test_repeats_give_zero_gaps(spark):
    row = hourly.hourly_coverage(_live_rows(spark, [0, 0, 15, 15, 30, 30])).first()
    assert row["modal_gap_min"] == 0.0 and row["n"] == 6


NAMES = [
    ("Site 2", "US", False, "us_site_2_False", "us_site_2"),
    ("University of Dhaka (Roof)", "BD", False, "bd_u__dhaka_ro__False", "bd_u_dhaka_roof"),
    ("Airport: Gate-1", "NP", True, "np_apt_gate_1_True", "np_apt:_gate_1"),
    ("Main Airport", "NP", True, "np_main_airport_True", "np_main_apt"),
    ("Indus School Campus", "IN", True, "in_indus__True", "indus"),
]


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (0.575, 0.57), (1.015, 1.01), (2.675, 2.68)])
def test_rounding_half_even_on_the_double(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_half_even("x", 2).alias("r")).first()["r"] == expected


def _doc(account, pos, device, name, lat=10.0, lon=20.0):
    """A made-up listing document (accounts, devices and names are invented)."""
    return (account, pos, "acc", device, "8143", "81430000001",
            (name, True, False, lon, lat), "active", T0, T0)


def test_hourly_metadata_comes_from_the_first_reading(spark):
    first = [(1, T0, "f", 0, 1.0, 5.0)]
    later = [(1, T0 + dt.timedelta(hours=2, minutes=15 * i), "f", i + 1, 2.0, 5.0) for i in range(4)]
    df = spark.createDataFrame(first + later, "serial long, ts timestamp, source_file string, "
                                              "source_pos long, latitude double, pm2_5 double")
    out = hourly.hourly_means(df, ["pm2_5"], ["latitude"]).collect()
    assert len(out) == 1 and out[0]["latitude"] == 1.0


@pytest.mark.parametrize("text,expected", [
    ("73400000001", 73400000001), (" 73400000001 ", 73400000001), ("\t12\n", 12), ("+5", 5),
    ("n/a", None), ("", None), (None, None), ("1.0", None), ("12a", None),
    ("99999999999999999999", None)])
def test_serial_text(spark, text, expected):
    from airq.functions import parse_serial
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_serial("s").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01 00:00:05", dt.datetime(2024, 1, 1, 0, 0, 5)),
    ("2024-01-01T00:00:05Z", dt.datetime(2024, 1, 1, 0, 0, 5)),
    ("2024-02-30 00:00:00", None), ("NaT", None), ("", None), (None, None),
    ("2024-01-01 00:00", None), ("2024-01-01T00:00:05", None)])
def test_live_timestamp_text(spark, text, expected):
    from airq.functions import parse_live_timestamp
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_live_timestamp("s").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text,expected", [
    ("1/2/2024 3:04", dt.datetime(2024, 1, 2, 3, 4)), ("01/02/2024 03:04", dt.datetime(2024, 1, 2, 3, 4)),
    (" 12/31/2024 23:59 ", dt.datetime(2024, 12, 31, 23, 59)), ("13/01/2024 00:00", None), ("ERR", None)])
def test_legacy_timestamp_text(spark, text, expected):
    from airq.functions import parse_legacy_timestamp
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_legacy_timestamp("s").alias("v")).first()["v"] == expected


def test_nan_becomes_null_and_numbers_parse(spark):
    from airq.functions import nan_to_null, parse_number
    df = spark.createDataFrame([(float("nan"), " 7 "), (1.5, "ERR"), (None, "NaN")], "x double, t string")
    rows = df.select(nan_to_null("x").alias("a"), parse_number("t").alias("b")).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(None, 7.0), (1.5, None), (None, None)]
