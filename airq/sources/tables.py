"""Landed tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from airq import schema as S

# Declared schemas of the tables the products read; Parquet scans still prune
# columns and push filters, the declaration only pins names and types.
DECLARED = {
    "telemetry": S.TELEMETRY_SCHEMA,
    "device_docs": S.DEVICE_DOC_SCHEMA,
    "registry": S.REGISTRY_SCHEMA,
    "export_files": S.EXPORT_FILE_SCHEMA,
    "gazetteer": S.GAZETTEER_SCHEMA,
}


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """``<root>/<name>.parquet`` when it exists, else ``<root>/<name>``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if spark is not None:
        from airq.sources.sinks import path_exists
        return candidate if path_exists(spark, candidate) else f"{root}/{name}"
    if os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read one landed table by name from a folder of tables.

    All reading times are UTC, and clock hours and calendar days are formed in
    the session time zone, so the session is pinned to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name, spark))


def file_base_name(path: Column) -> Column:
    """Decoded last part of a file path as Spark reports it (a URI).

    Spark percent-encodes paths (a space is ``%20``) but leaves ``+`` as is,
    so ``+`` is protected before decoding.
    """
    encoded = F.regexp_extract(path, r"([^/]+)$", 1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def landed_before(reader: DataFrameReader, pattern: str | None, before: str | None) -> DataFrameReader:
    """Limit a reader to file names like ``pattern`` and files that landed before a UTC time."""
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if before:
        reader = reader.option("modifiedBefore", before).option("timeZone", "UTC")
    return reader
