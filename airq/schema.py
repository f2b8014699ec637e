"""Declared schemas and column groups.

Input schemas are declared, never inferred, and both source dialects (live JSON
payloads and legacy CSV exports) map onto one canonical reading schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Live telemetry channel names as they arrive in payloads, mapped to the
# canonical Level 0 names.
LIVE_CHANNEL_NAMES = {
    "mcpm1x0": "pm1_0",
    "mcpm2x5": "pm2_5",
    "mcpm4x0": "pm4_0",
    "mcpm10": "pm10",
    "mcpm2x5_aqi": "pm2_5_aqi",
    "mcpm10_aqi": "pm10_aqi",
    "ncpm0x5": "nc0_5",
    "ncpm1x0": "nc1_0",
    "ncpm2x5": "nc2_5",
    "ncpm4x0": "nc4_0",
    "ncpm10": "nc10",
    "tpsize": "particle_size",
    "temperature": "temperature",
    "rh": "rh",
    "co2_ppm": "co2_ppm",
    "co_ppm": "co_ppm",
    "baro_inhg": "baro_inhg",
    "o3_ppb": "o3_ppb",
    "no2_ppb": "no2_ppb",
    "so2_ppb": "so2_ppb",
    "ch2o_ppb": "ch2o_ppb",
    "voc_mgm3": "voc_mgm3",
}

# The 22 measure channels of a live payload, in payload order.
LIVE_MEASURES = list(LIVE_CHANNEL_NAMES)

# Canonical column groups.
MASS = ["pm1_0", "pm2_5", "pm4_0", "pm10"]
COUNT = ["nc0_5", "nc1_0", "nc2_5", "nc4_0", "nc10"]
SIZE = ["particle_size"]
MET = ["temperature", "rh"]
AQI = ["pm2_5_aqi", "pm10_aqi"]
EXTRA = ["co2_ppm", "co_ppm", "baro_inhg", "o3_ppb", "no2_ppb", "so2_ppb",
         "ch2o_ppb", "voc_mgm3"]

# Measures averaged by the live hourly product (14) and the legacy one (12).
LIVE_HOURLY_MEASURES = MASS + COUNT + SIZE + MET + AQI
LEGACY_MEASURES = MASS + COUNT + SIZE + MET

# Metadata a serial's hourly rows inherit from its first reading.
LIVE_METADATA = ["account_id", "device_id", "is_indoor", "is_public",
                 "latitude", "longitude"]
LEGACY_METADATA = ["country", "site_name", "latitude", "longitude", "is_indoor"]

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("cloud_account_id", T.StringType()),
        T.StructField("cloud_device_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("serial", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("is_indoor", T.BooleanType()),
        T.StructField("is_public", T.BooleanType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in LIVE_MEASURES]
)

# One element of a landed JSON payload: the telemetry columns without the
# landing provenance.
PAYLOAD_ELEMENT_SCHEMA = T.StructType(
    [f for f in TELEMETRY_SCHEMA.fields
     if f.name not in ("source_file", "source_pos", "fetched_at")])

DEVICE_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("friendlyName", T.StringType()),
        T.StructField("is_public", T.BooleanType()),
        T.StructField("is_indoor", T.BooleanType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

DEVICE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("doc_pos", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("serial", T.StringType()),
        T.StructField("metadata", DEVICE_METADATA_SCHEMA),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# One element of a landed device listing (the account comes from the file).
LISTING_ELEMENT_SCHEMA = T.StructType(
    [f for f in DEVICE_DOC_SCHEMA.fields if f.name not in ("account", "doc_pos")])

REGISTRY_COLUMNS = ["cloud_device_id", "cloud_account_id", "serial_number",
                    "city", "country", "friendly_name", "short_name",
                    "dev_email", "is_indoor"]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("cloud_device_id", T.StringType()),
        T.StructField("cloud_account_id", T.StringType()),
        T.StructField("serial_number", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("friendly_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("dev_email", T.StringType()),
        T.StructField("is_indoor", T.BooleanType()),
    ]
)

EXPORT_FILE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()),
     T.StructField("content", T.StringType())])

# Body columns of a legacy export, by header name, and their canonical names.
EXPORT_BODY_COLUMNS = {
    "PM1.0": "pm1_0",
    "PM2.5": "pm2_5",
    "PM4.0": "pm4_0",
    "PM10": "pm10",
    "PM0.5 NC": "nc0_5",
    "PM1.0 NC": "nc1_0",
    "PM2.5 NC": "nc2_5",
    "PM4.0 NC": "nc4_0",
    "PM10 NC": "nc10",
    "Typical Particle Size": "particle_size",
    "Temperature": "temperature",
    "Relative Humidity": "rh",
}
# The fourteen header names a legacy export is expected to carry, in order.
EXPORT_HEADER_NAMES = ["Timestamp"] + list(EXPORT_BODY_COLUMNS) + ["Device Status"]
# Unit row written under those names.
EXPORT_UNITS = ["UTC", "ug/m3", "ug/m3", "ug/m3", "ug/m3", "#/cm3", "#/cm3",
                "#/cm3", "#/cm3", "#/cm3", "um", "Celsius", "%", ""]
# Preamble keys of a legacy export, in file order.
EXPORT_PREAMBLE_KEYS = ["device_id", "model", "serial", "friendlyName",
                        "is_indoor", "latitude", "longitude"]

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
