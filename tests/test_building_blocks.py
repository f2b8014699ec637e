"""Generic building blocks: flattening, keep-first, lookup extension, slicing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airq.operators.level0 import flatten, level0_readings
from airq.operators.registry import extend_serial_lookup
from airq.plans.live import slice_by_devices
from airq.sources.exports import export_metadata
from airq.sources.tables import read_table
from helpers import scale_dir


def test_flatten_names_nested_fields_by_path(spark):
    docs = read_table(spark, scale_dir("sf0.001"), "device_docs")
    flat = flatten(docs)
    assert "metadata_friendlyName" in flat.columns and "metadata" not in flat.columns
    assert flat.count() == docs.count()
    a = flat.select("account", "doc_pos", "metadata_latitude").orderBy("account", "doc_pos").collect()
    b = docs.select("account", "doc_pos", "metadata.latitude").orderBy("account", "doc_pos").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_slice_by_age_back_from_an_explicit_end(spark):
    l0 = level0_readings(read_table(spark, scale_dir("sf0.01"), "telemetry"))
    devices = l0.select("device_id").distinct()
    end = dt.datetime(2024, 4, 8)
    back = slice_by_devices(l0, devices, end=end, age_days=7)
    forward = slice_by_devices(l0, devices, start=dt.datetime(2024, 4, 1), age_days=7)
    assert back.count() == forward.count() > 0
    assert back.where((F.col("ts") < F.lit(dt.datetime(2024, 4, 1))) | (F.col("ts") >= F.lit(end))).count() == 0
