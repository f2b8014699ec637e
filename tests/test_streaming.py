"""Stream products equal their batch counterparts; reruns and replays add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from airq.operators.level0 import level0_readings, timed
from airq.session import partitions_for
from airq.sources.exports import export_readings
from airq.sources.tables import read_table

ROOT = "sf0.01"


def _land_telemetry(spark, root, landing, files=8):
    tel = read_table(spark, root, "telemetry")
    tel.repartition(files, F.to_date("fetched_at")).write.parquet(landing)


def test_files_and_tasks_grow_with_rows_up_to_what_is_dealt_without_memory():
    assert [partitions_for(n, 10, 24) for n in (0, 240, 241, 1999, 2001, 10**9)] == [24, 24, 25, 200, 200, 200]
