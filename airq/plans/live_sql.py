"""Reference SQL (DuckDB dialect) for the live telemetry products.

Each constant states, over the landed tables registered as views under their
own names, what the product of the same name in :mod:`airq.plans.live`
returns. The tests run both and compare. Timestamps are returned as UTC
wall-clock values without a zone, as Spark returns them with a UTC session.
"""

_MEASURES = {
    "mcpm1x0": "pm1_0", "mcpm2x5": "pm2_5", "mcpm4x0": "pm4_0", "mcpm10": "pm10",
    "mcpm2x5_aqi": "pm2_5_aqi", "mcpm10_aqi": "pm10_aqi",
    "ncpm0x5": "nc0_5", "ncpm1x0": "nc1_0", "ncpm2x5": "nc2_5", "ncpm4x0": "nc4_0",
    "ncpm10": "nc10", "tpsize": "particle_size", "temperature": "temperature", "rh": "rh",
    "co2_ppm": "co2_ppm", "co_ppm": "co_ppm", "baro_inhg": "baro_inhg", "o3_ppb": "o3_ppb",
    "no2_ppb": "no2_ppb", "so2_ppb": "so2_ppb", "ch2o_ppb": "ch2o_ppb", "voc_mgm3": "voc_mgm3",
}
_HOURLY14 = ["pm1_0", "pm2_5", "pm4_0", "pm10", "nc0_5", "nc1_0", "nc2_5", "nc4_0", "nc10",
             "particle_size", "temperature", "rh", "pm2_5_aqi", "pm10_aqi"]


def _nonan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _mean(c: str, places: int = 2) -> str:
    scale = 10 ** places
    return (f"round_even(sum(CAST({c} AS DECIMAL(30,10)))::DOUBLE / count({c}) * {scale}, 0)"
            f" / {scale}")


SERIAL_SQL = "TRY_CAST(trim(serial) AS BIGINT)"
TS_SQL = ("COALESCE(TRY_STRPTIME(\"timestamp\", '%Y-%m-%d %H:%M:%S'), "
          "TRY_STRPTIME(\"timestamp\", '%Y-%m-%dT%H:%M:%SZ'))")

LEVEL0_CTE = f"""
level0 AS (
  SELECT source_file, source_pos, timezone('UTC', fetched_at) AS fetched_at,
         cloud_account_id AS account_id, cloud_device_id AS device_id, model,
         {SERIAL_SQL} AS serial, {TS_SQL} AS ts,
         is_indoor, is_public,
         {_nonan('latitude')} AS latitude, {_nonan('longitude')} AS longitude,
         {', '.join(f'{_nonan(k)} AS {v}' for k, v in _MEASURES.items())}
  FROM telemetry
),
timed AS (
  SELECT *, date_trunc('hour', ts) AS hour FROM level0
  WHERE serial IS NOT NULL AND ts IS NOT NULL
)"""

# Per (serial, hour): n, modal in-hour gap (ties to the smaller), coverage.
COVERAGE_CTE = """
in_hour AS (
  SELECT serial, hour,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY serial, hour ORDER BY ts))) / 1000000 AS gap
  FROM timed
),
gap_counts AS (
  SELECT serial, hour, gap, count(*) AS c FROM in_hour WHERE gap IS NOT NULL GROUP BY ALL
),
modal AS (
  SELECT serial, hour, gap / 60.0 AS modal_gap_min FROM (
    SELECT *, row_number() OVER (PARTITION BY serial, hour ORDER BY c DESC, gap ASC) AS rn
    FROM gap_counts) WHERE rn = 1
),
coverage AS (
  SELECT g.serial, g.hour, g.n, m.modal_gap_min, g.n * m.modal_gap_min AS covered_min,
         coalesce(g.n * m.modal_gap_min >= 45, false) AS complete
  FROM (SELECT serial, hour, count(*) AS n FROM timed GROUP BY ALL) g
  LEFT JOIN modal m USING (serial, hour)
)"""

FIRST_META_CTE = """
first_meta AS (
  SELECT serial, ts AS first_ts, account_id, device_id, is_indoor, is_public, latitude, longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY serial ORDER BY ts, source_file, source_pos) AS rn
        FROM timed) WHERE rn = 1
)"""

HOURLY_CTE = f"""
hourly AS (
  SELECT t.serial, t.hour, {', '.join(f'{_mean(m)} AS {m}' for m in _HOURLY14)}
  FROM timed t JOIN coverage c USING (serial, hour)
  WHERE c.complete
  GROUP BY t.serial, t.hour
),
hourly_means AS (
  SELECT h.*, f.account_id, f.device_id, f.is_indoor, f.is_public, f.latitude, f.longitude
  FROM hourly h LEFT JOIN first_meta f USING (serial)
)"""

# Per serial: modal gap over its whole ordered series, gap counts and share.
CADENCE_CTE = """
series_gaps AS (
  SELECT serial,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY serial ORDER BY ts, source_file, source_pos)))
           / 1000000 AS gap_s
  FROM timed
),
serial_gap_counts AS (
  SELECT serial, gap_s, count(*) AS c FROM series_gaps WHERE gap_s IS NOT NULL GROUP BY ALL
),
serial_modal AS (
  SELECT serial, gap_s, c FROM (
    SELECT *, row_number() OVER (PARTITION BY serial ORDER BY c DESC, gap_s ASC) AS rn
    FROM serial_gap_counts) WHERE rn = 1
),
cadence AS (
  SELECT r.serial, m.gap_s / 60.0 AS cadence_min, r.n_readings,
         coalesce(g.n_gaps, 0) AS n_gaps, m.c / g.n_gaps AS share
  FROM (SELECT serial, count(*) AS n_readings FROM timed GROUP BY ALL) r
  LEFT JOIN (SELECT serial, sum(c) AS n_gaps FROM serial_gap_counts GROUP BY ALL) g USING (serial)
  LEFT JOIN serial_modal m USING (serial)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


LEVEL0_READINGS = _with(LEVEL0_CTE) + "\nSELECT * FROM level0"

LEVEL0_QUARANTINE = f"""
SELECT source_file, source_pos, cloud_device_id AS device_id, serial AS raw_serial,
       "timestamp" AS raw_timestamp,
       CASE WHEN {SERIAL_SQL} IS NULL AND {TS_SQL} IS NULL THEN 'both'
            WHEN {SERIAL_SQL} IS NULL THEN 'serial' ELSE 'timestamp' END AS reason
FROM telemetry
WHERE {SERIAL_SQL} IS NULL OR {TS_SQL} IS NULL"""

MERGE_RAW_TELEMETRY = "SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM telemetry"

TELEMETRY_CHANNEL_SELECTION = """
SELECT source_file, source_pos, cloud_device_id, "timestamp", latitude, longitude, is_indoor,
       mcpm1x0, ncpm1x0, tpsize, temperature, rh, so2_ppb
FROM telemetry"""

READING_GAPS = _with(LEVEL0_CTE) + """
SELECT serial, ts, source_file, source_pos,
       (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY serial ORDER BY ts, source_file, source_pos)))
         // 1000000 AS gap_s
FROM timed"""

INFER_DEVICE_CADENCE = _with(LEVEL0_CTE, CADENCE_CTE) + "\nSELECT * FROM cadence"

HOURLY_COVERAGE = _with(LEVEL0_CTE, COVERAGE_CTE) + "\nSELECT * FROM coverage"

COMPLETENESS_RULE_COMPARISON = _with(LEVEL0_CTE, COVERAGE_CTE, CADENCE_CTE) + """
SELECT c.serial, c.hour, c.n, c.complete AS hour_rule,
       coalesce(c.n * d.cadence_min >= 45, false) AS cadence_rule,
       c.complete <> coalesce(c.n * d.cadence_min >= 45, false) AS disagree
FROM coverage c LEFT JOIN cadence d USING (serial)"""

LEVEL0_HOURLY_MEANS = (_with(LEVEL0_CTE, COVERAGE_CTE, FIRST_META_CTE, HOURLY_CTE)
                       + "\nSELECT * FROM hourly_means")

HOURLY_MEANS_BY_SITE = _with(LEVEL0_CTE, COVERAGE_CTE) + f"""
SELECT t.serial, t.hour, t.latitude, t.longitude, t.is_indoor, t.is_public, count(*) AS n,
       {_mean('pm2_5')} AS pm2_5, {_mean('pm10')} AS pm10,
       {_mean('temperature')} AS temperature, {_mean('rh')} AS rh
FROM timed t JOIN coverage c USING (serial, hour)
WHERE c.complete
GROUP BY t.serial, t.hour, t.latitude, t.longitude, t.is_indoor, t.is_public"""

FIRST_READING_METADATA = _with(LEVEL0_CTE, FIRST_META_CTE) + """
SELECT f.*, p.n_positions FROM first_meta f JOIN (
  SELECT serial, count(DISTINCT (latitude, longitude)) FILTER (
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS n_positions
  FROM timed GROUP BY ALL) p USING (serial)"""

LOCAL_TIME_HOURLY_MEANS = (
    _with(LEVEL0_CTE.replace(f"{TS_SQL} AS ts", f"{TS_SQL} + INTERVAL 330 MINUTE AS ts"),
          COVERAGE_CTE, FIRST_META_CTE, HOURLY_CTE)
    + "\nSELECT serial, hour, pm2_5, pm10, temperature, rh, device_id FROM hourly_means")

DEDUPLICATE_READINGS = _with(LEVEL0_CTE) + """
SELECT serial, ts, k.f AS source_file, k.p AS source_pos, k.pm AS pm2_5, k.t AS temperature, n_copies
FROM (SELECT serial, ts,
             arg_min({'f': source_file, 'p': source_pos, 'pm': pm2_5, 't': temperature},
                     (source_file, source_pos)) AS k,
             count(*) AS n_copies
      FROM timed GROUP BY serial, ts)"""

SLICE_READINGS = _with(LEVEL0_CTE) + """
SELECT source_file, source_pos, device_id, serial, ts, pm2_5 FROM level0
WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2024-04-01 00:00:00' AND ts < TIMESTAMP '2024-04-08 00:00:00'
  AND device_id IN (SELECT cloud_device_id FROM registry)"""

REGISTERED_READINGS = _with(LEVEL0_CTE) + """
SELECT l.source_file, l.source_pos, l.device_id, l.serial, l.ts, l.pm2_5, r.short_name, r.dev_email
FROM level0 l JOIN registry r ON l.device_id = r.cloud_device_id"""

LEVEL1_READINGS_LIVE = _with(LEVEL0_CTE, CADENCE_CTE) + """,
capped AS (
  SELECT l.*, d.cadence_min,
         CASE WHEN d.cadence_min >= 10 THEN 1000 WHEN d.cadence_min >= 5 THEN 2000
              WHEN d.cadence_min >= 1 THEN 5000 END AS cap
  FROM level0 l LEFT JOIN cadence d USING (serial)
)
SELECT source_file, source_pos, serial, ts, cadence_min,
       CASE WHEN pm1_0 > cap THEN cap ELSE pm1_0 END AS pm1_0,
       CASE WHEN pm2_5 > cap THEN cap ELSE pm2_5 END AS pm2_5,
       CASE WHEN pm4_0 > cap THEN cap ELSE pm4_0 END AS pm4_0,
       CASE WHEN pm10 > cap THEN cap ELSE pm10 END AS pm10
FROM capped"""

TIME_ORDERED_READINGS = _with(LEVEL0_CTE) + """
SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, source_file, source_pos) AS rank,
       ts, source_file, source_pos, serial, pm2_5
FROM level0 ORDER BY rank"""

_HM = _with(LEVEL0_CTE, COVERAGE_CTE, FIRST_META_CTE, HOURLY_CTE)

DAILY_MEANS_FROM_COMPLETE_HOURS = _HM + f"""
SELECT serial, CAST(hour AS DATE) AS day, count(*) AS hours,
       {_mean('pm2_5')} AS pm2_5, {_mean('pm10')} AS pm10
FROM hourly_means GROUP BY ALL"""

DIURNAL_PM25_PROFILE = _HM + f"""
SELECT serial, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(*) AS n_days, {_mean('pm2_5')} AS pm2_5
FROM hourly_means GROUP BY ALL"""

INDOOR_OUTDOOR_DAILY = _HM + f"""
SELECT CAST(hour AS DATE) AS day, is_indoor, count(DISTINCT serial) AS n_devices, count(*) AS n_hours,
       {_mean('pm2_5')} AS pm2_5
FROM hourly_means GROUP BY ALL"""

COUNTRY_HOURLY_MEANS = _HM + f"""
SELECT r.country, h.hour, count(DISTINCT h.serial) AS n_devices,
       {_mean('h.pm2_5')} AS pm2_5, {_mean('h.pm10')} AS pm10, max(h.pm2_5) AS max_pm2_5
FROM hourly_means h JOIN registry r ON h.device_id = r.cloud_device_id
GROUP BY r.country, h.hour"""

ACCOUNT_ACTIVITY_SUMMARY = _HM + """
SELECT a.account_id, a.n_devices, a.n_readings, coalesce(h.n, 0) AS n_complete_hours,
       a.first_ts, a.last_ts
FROM (SELECT account_id, count(DISTINCT serial) AS n_devices, count(*) AS n_readings,
             min(ts) AS first_ts, max(ts) AS last_ts FROM timed GROUP BY ALL) a
LEFT JOIN (SELECT account_id, count(*) AS n FROM hourly_means GROUP BY ALL) h USING (account_id)"""

DEVICE_UPTIME_REPORT = _with(LEVEL0_CTE, COVERAGE_CTE) + """
SELECT s.serial, s.first_ts, s.last_ts, s.n_readings, c.n_hours, c.n_complete,
       c.n_complete / c.n_hours AS complete_share
FROM (SELECT serial, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings
      FROM timed GROUP BY ALL) s
JOIN (SELECT serial, count(*) AS n_hours, count(*) FILTER (WHERE complete) AS n_complete
      FROM coverage GROUP BY ALL) c USING (serial)"""

DUPLICATE_READING_REPORT = f"""
WITH d AS (
  SELECT source_file, count(*) AS n_rows, count(DISTINCT t) AS n_distinct
  FROM (SELECT source_file, telemetry AS t FROM telemetry) GROUP BY ALL
),
k AS (
  SELECT source_file, {SERIAL_SQL} AS serial, {TS_SQL} AS ts FROM telemetry
),
multi AS (
  SELECT serial, ts FROM k WHERE serial IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT source_file) > 1
),
o AS (
  SELECT k.source_file, count(*) AS n_overlap FROM k JOIN multi USING (serial, ts) GROUP BY ALL
)
SELECT d.source_file, d.n_rows, d.n_rows - d.n_distinct AS n_repeats, coalesce(o.n_overlap, 0) AS n_overlap
FROM d LEFT JOIN o USING (source_file)"""

LATE_ARRIVAL_REPORT = _with(LEVEL0_CTE) + """
SELECT source_file, count(*) AS n_timed,
       max((epoch_us(fetched_at) - epoch_us(ts)) / 3.6e9) AS max_delay_h,
       count(*) FILTER (WHERE fetched_at > date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 4 DAY) AS n_late,
       count(*) FILTER (WHERE ts < prev_ts) AS n_out_of_order
FROM (SELECT *, lag(ts) OVER (PARTITION BY source_file ORDER BY source_pos) AS prev_ts FROM level0)
WHERE ts IS NOT NULL
GROUP BY source_file"""

MODEL_CHANNEL_COMPLETENESS = "\nUNION ALL\n".join(
    f"SELECT model, '{c}' AS channel, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS n_present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) / count(*) AS share "
    f"FROM telemetry GROUP BY model" for c in _MEASURES)

DEVICE_MOVES = _with(LEVEL0_CTE) + """
SELECT * FROM (
  SELECT serial, latitude, longitude, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) OVER (PARTITION BY serial) AS n_positions
  FROM timed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY serial, latitude, longitude)
WHERE n_positions >= 2"""

NEAREST_PLACE_FOR_READINGS = """
WITH p AS (
  SELECT latitude, longitude, count(*) AS n_readings FROM telemetry
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
)
SELECT p.latitude, p.longitude,
       arg_min(g.place_id, ((p.latitude - g.latitude) ** 2 + (p.longitude - g.longitude) ** 2, g.place_id)) AS place_id,
       arg_min(g.country, ((p.latitude - g.latitude) ** 2 + (p.longitude - g.longitude) ** 2, g.place_id)) AS country,
       arg_min(g.country_code, ((p.latitude - g.latitude) ** 2 + (p.longitude - g.longitude) ** 2, g.place_id)) AS country_code,
       any_value(p.n_readings) AS n_readings
FROM p, gazetteer g GROUP BY p.latitude, p.longitude"""

PER_DEVICE_EXTRACTS = _with(LEVEL0_CTE) + """
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM level0 WHERE ts IS NOT NULL GROUP BY ALL"""

ORACLES = {
    "level0_readings": LEVEL0_READINGS,
    "level0_quarantine": LEVEL0_QUARANTINE,
    "merge_raw_telemetry": MERGE_RAW_TELEMETRY,
    "telemetry_channel_selection": TELEMETRY_CHANNEL_SELECTION,
    "reading_gaps": READING_GAPS,
    "infer_device_cadence": INFER_DEVICE_CADENCE,
    "hourly_coverage": HOURLY_COVERAGE,
    "completeness_rule_comparison": COMPLETENESS_RULE_COMPARISON,
    "level0_hourly_means": LEVEL0_HOURLY_MEANS,
    "hourly_means_by_site": HOURLY_MEANS_BY_SITE,
    "first_reading_metadata": FIRST_READING_METADATA,
    "local_time_hourly_means": LOCAL_TIME_HOURLY_MEANS,
    "deduplicate_readings": DEDUPLICATE_READINGS,
    "slice_readings": SLICE_READINGS,
    "registered_readings": REGISTERED_READINGS,
    "level1_readings_live": LEVEL1_READINGS_LIVE,
    "time_ordered_readings": TIME_ORDERED_READINGS,
    "daily_means_from_complete_hours": DAILY_MEANS_FROM_COMPLETE_HOURS,
    "diurnal_pm25_profile": DIURNAL_PM25_PROFILE,
    "indoor_outdoor_daily": INDOOR_OUTDOOR_DAILY,
    "country_hourly_means": COUNTRY_HOURLY_MEANS,
    "account_activity_summary": ACCOUNT_ACTIVITY_SUMMARY,
    "device_uptime_report": DEVICE_UPTIME_REPORT,
    "duplicate_reading_report": DUPLICATE_READING_REPORT,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "model_channel_completeness": MODEL_CHANNEL_COMPLETENESS,
    "device_moves": DEVICE_MOVES,
    "nearest_place_for_readings": NEAREST_PLACE_FOR_READINGS,
    "per_device_extracts": PER_DEVICE_EXTRACTS,
}

# The listing of written legacy exports: one file per serial over its timed readings.
WRITE_LEGACY_EXPORTS = _with(LEVEL0_CTE) + """
SELECT CAST(serial AS VARCHAR) || '_' || strftime(min(ts), '%Y-%m-%d') || '_'
         || strftime(max(ts), '%Y-%m-%d') || '.csv' AS file_name,
       serial, count(*) AS n_readings
FROM timed GROUP BY serial"""

# The weight of a value falls with the square of its distance, from a thousandth of a degree on.
PLACE_HOURLY_PM25 = f"""
WITH pairs AS (
  SELECT g.place_id, h.hour, g.city, g.country, h.pm2_5,
         sqrt((h.latitude - g.latitude) ^ 2 + (h.longitude - g.longitude) ^ 2) AS d
  FROM ({LEVEL0_HOURLY_MEANS}) h, gazetteer g
  WHERE NOT h.is_indoor AND h.pm2_5 IS NOT NULL)
SELECT place_id, hour, city, country, count(*) AS n_sensors, min(d) AS nearest_deg,
       sum(pm2_5 / greatest(d, 0.001) ^ 2) / sum(1 / greatest(d, 0.001) ^ 2) AS pm2_5
FROM pairs WHERE d <= 1 GROUP BY ALL"""
