"""A dominant sensor and a large group of identical copies give exact results."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from airq.operators import copies, hourly, sampling
from frames import assert_same_rows

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _rows():
    rows = []
    # A dominant sensor: one reading every 10 s for three hours, from two payloads.
    for i in range(3 * 360):
        rows.append((7, T0 + dt.timedelta(seconds=10 * i), f"hot_{i // 500}", i % 500, float(i % 97)))
    # A group of identical copies as large as a third of all rows.
    copies = len(rows) // 2
    rows += [(7, T0 + dt.timedelta(minutes=30), "dup", 0, 1.5)] * copies
    # A few ordinary sensors, one with an out-of-order block.
    for s in (1, 2):
        for i in range(20):
            minute = (19 - i) if (s == 2 and i < 5) else 5 * i
            rows.append((s, T0 + dt.timedelta(minutes=minute), f"p{s}", i, float(i)))
    return rows


SCHEMA = "serial long, ts timestamp, source_file string, source_pos long, pm2_5 double"


def _brute_gaps(df: pd.DataFrame) -> pd.DataFrame:
    df = df.sort_values(["serial", "ts", "source_file", "source_pos"], kind="mergesort").copy()
    prev = df.groupby("serial")["ts"].shift()
    df["gap_s"] = (df["ts"] - prev).dt.total_seconds().astype("Int64")
    return df[["serial", "ts", "source_file", "source_pos", "gap_s"]]


def test_gaps_with_copy_groups_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_TASK", 7)
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = hourly.reading_gaps(df).toPandas()
    want = _brute_gaps(pd.DataFrame(rows, columns=["serial", "ts", "source_file", "source_pos", "pm2_5"]))
    assert_same_rows(got, want.reset_index(drop=True))


def test_a_copy_group_keeps_its_share_of_a_sample(spark):
    df = spark.sql("select 1L as serial, 'dup' as source_file, 0L as source_pos from range(30000)")
    kept = sampling.bernoulli_sample(df, 0.1, seed=3).count()
    assert abs(kept - 3000) < 4 * (30000 * 0.1 * 0.9) ** 0.5
    assert kept == sampling.bernoulli_sample(df.repartition(5), 0.1, seed=3).count()
