"""Paths of the test tables and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["telemetry", "device_docs", "registry", "export_files", "gazetteer",
          "calibration", "serial_country", "colocation", "listing_snapshots",
          "network_telemetry", "network_reference", "status_exports"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
