"""Merged raw telemetry and the typed Level 0 readings built from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq import schema as S
from airq.functions.parsing import (nan_to_null, parse_live_timestamp,
                                    parse_serial)

TELEMETRY_COLUMNS = [f.name for f in S.TELEMETRY_SCHEMA.fields]

LEVEL0_COLUMNS = (
    ["source_file", "source_pos", "fetched_at", "account_id", "device_id", "model",
     "serial", "ts", "is_indoor", "is_public", "latitude", "longitude"]
    + S.MASS + S.AQI + S.COUNT + S.SIZE + S.MET + S.EXTRA
)


def conform_raw(df: DataFrame) -> DataFrame:
    """Bind a payload's columns to the telemetry layout by name.

    Absent columns come back as typed NULLs and extra ones are dropped; values
    are left exactly as landed (text stays text, NaN stays NaN).
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in S.TELEMETRY_SCHEMA.fields])


def merge_raw(*parts: DataFrame) -> DataFrame:
    """UNION ALL of landed payload tables by column name; every row is kept."""
    conformed = [conform_raw(p) for p in parts]
    return reduce(lambda a, b: a.unionByName(b), conformed)


def level0_readings(raw: DataFrame) -> DataFrame:
    """Type merged raw readings into the canonical Level 0 table.

    Serials become 64-bit integers and time text UTC timestamps (NULL when they
    do not parse); channels get canonical names and NaN becomes NULL. No row is
    removed.
    """
    renamed = {live: canon for live, canon in S.LIVE_CHANNEL_NAMES.items()}
    return raw.select(
        "source_file", "source_pos", "fetched_at",
        F.col("cloud_account_id").alias("account_id"),
        F.col("cloud_device_id").alias("device_id"),
        "model",
        parse_serial("serial").alias("serial"),
        parse_live_timestamp("timestamp").alias("ts"),
        "is_indoor", "is_public",
        nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
        *[nan_to_null(live).alias(canon) for live, canon in renamed.items()],
    ).select(*LEVEL0_COLUMNS)


def timed(l0: DataFrame) -> DataFrame:
    """Level 0 readings that have both a serial and a timestamp."""
    return l0.where(F.col("serial").isNotNull() & F.col("ts").isNotNull())


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw readings whose serial or timestamp does not parse, with the reason."""
    bad_serial = parse_serial("serial").isNull()
    bad_ts = parse_live_timestamp("timestamp").isNull()
    reason = (F.when(bad_serial & bad_ts, F.lit("both"))
              .when(bad_serial, F.lit("serial"))
              .otherwise(F.lit("timestamp")))
    return raw.where(bad_serial | bad_ts).select(
        "source_file", "source_pos",
        F.col("cloud_device_id").alias("device_id"),
        F.col("serial").alias("raw_serial"),
        F.col("timestamp").alias("raw_timestamp"),
        reason.alias("reason"),
    )


def select_channels(raw: DataFrame, channels: list[str]) -> DataFrame:
    """Project readings onto a requested channel list.

    ``location`` stands for latitude and longitude; a channel the data lacks
    comes back as a typed NULL. Values are unchanged.
    """
    types = {f.name: f.dataType for f in S.TELEMETRY_SCHEMA.fields}
    present = set(raw.columns)
    cols = []
    for ch in channels:
        names = ["latitude", "longitude"] if ch == "location" else [ch]
        for n in names:
            cols.append(F.col(n) if n in present
                        else F.lit(None).cast(types.get(n, "double")).alias(n))
    return raw.select("source_file", "source_pos", "cloud_device_id", "timestamp", *cols)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become path-named columns in one projection.

    ``metadata.friendlyName`` becomes ``metadata<sep>friendlyName``; arrays and
    maps are kept as values.
    """
    from pyspark.sql import types as T

    def walk(dtype, path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from walk(f.dataType, path + [f.name])
        else:
            yield path

    cols = []
    for f in df.schema.fields:
        for path in walk(f.dataType, [f.name]):
            ref = F.col(path[0])
            for part in path[1:]:
                ref = ref.getField(part)
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)
