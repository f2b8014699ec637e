"""Reference SQL (DuckDB dialect) for the whole run: each output table's row count."""

from airq.plans import legacy_sql, live_sql, registry_sql

_TABLES = [
    ("registry", registry_sql.REFRESH_DEVICE_REGISTRY),
    ("merged_raw", "SELECT * FROM telemetry"),
    ("level0", live_sql.LEVEL0_READINGS),
    ("level0_hourly", live_sql.LEVEL0_HOURLY_MEANS),
    ("level1_live", live_sql.LEVEL1_READINGS_LIVE),
    ("legacy_level0", legacy_sql.INGEST_LEGACY_EXPORTS),
    ("legacy_level0_hourly", legacy_sql.LEVEL0_HOURLY_LEGACY),
    ("level1", legacy_sql.LEVEL1_READINGS),
    ("level1_hourly", legacy_sql.LEVEL1_HOURLY_MEANS),
    ("level2_hourly", legacy_sql.LEVEL2_CALIBRATED_HOURLY),
]

RUN_ALL_LEVELS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in _TABLES)
