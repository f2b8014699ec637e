"""Reference SQL (DuckDB dialect) for the legacy export products.

The export text is split into lines and cells with list functions, body cells
are bound by header name, and per-file cadence comes from a window over the
file's timed readings, which is the plain statement of what
:mod:`airq.sources.exports` computes inside each file's row.
"""

_BODY = {
    "PM1.0": "pm1_0", "PM2.5": "pm2_5", "PM4.0": "pm4_0", "PM10": "pm10",
    "PM0.5 NC": "nc0_5", "PM1.0 NC": "nc1_0", "PM2.5 NC": "nc2_5", "PM4.0 NC": "nc4_0",
    "PM10 NC": "nc10", "Typical Particle Size": "particle_size", "Temperature": "temperature",
    "Relative Humidity": "rh",
}
_KNOWN = ["Timestamp"] + list(_BODY) + ["Device Status"]
_MASS = ["pm1_0", "pm2_5", "pm4_0", "pm10"]
_COUNT = ["nc0_5", "nc1_0", "nc2_5", "nc4_0", "nc10"]
_LEGACY12 = _MASS + _COUNT + ["particle_size", "temperature", "rh"]


def _pre(key: str) -> str:
    hit = f"list_filter(lines[1:7], lambda l: split_part(l, ',', 1) = '{key}')[1]"
    return f"CASE WHEN instr({hit}, ',') > 0 THEN substr({hit}, instr({hit}, ',') + 1) END"


def _num(cell: str) -> str:
    v = f"TRY_CAST(trim({cell}) AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


def _cell(name: str) -> str:
    return f"string_split(line, ',')[list_position(names, '{name}')]"


def _mean(c: str, places: int) -> str:
    scale = 10 ** places
    return (f"round_even(sum(CAST({c} AS DECIMAL(30,10)))::DOUBLE / count({c}) * {scale}, 0)"
            f" / {scale}")


FILES_CTE = f"""
files AS (
  SELECT file_name, content,
         string_split(regexp_replace(regexp_replace(content, '\\r$', ''), '\\r\\n', chr(10), 'g'), chr(10))
           AS lines
  FROM export_files
),
parsed AS (
  SELECT file_name, content, lines,
         {_pre('device_id')} AS pre_device_id, {_pre('model')} AS pre_model,
         {_pre('serial')} AS pre_serial, {_pre('friendlyName')} AS pre_name,
         {_pre('is_indoor')} AS pre_indoor, {_pre('latitude')} AS pre_lat,
         {_pre('longitude')} AS pre_lon,
         list_transform(string_split(coalesce(lines[9], ''), ','), lambda x: trim(x)) AS names,
         list_transform(string_split(coalesce(lines[10], ''), ','), lambda x: trim(x)) AS units,
         list_filter(lines[11:], lambda l: l <> '') AS readings
  FROM files
)"""

READINGS_CTE = f"""
lines_x AS (
  SELECT p.*, unnest(readings) AS line, unnest(generate_series(0, len(readings) - 1)) AS source_pos
  FROM parsed p
),
raw_readings AS (
  SELECT file_name, source_pos::BIGINT AS source_pos,
         coalesce(TRY_CAST(trim(pre_serial) AS BIGINT), 0) AS serial,
         pre_device_id AS device_id, pre_model AS model, pre_name AS site_name,
         NULL::VARCHAR AS country,
         CASE pre_indoor WHEN 'True' THEN true WHEN 'False' THEN false END AS is_indoor,
         {_num('pre_lat')} AS latitude, {_num('pre_lon')} AS longitude,
         TRY_STRPTIME(trim({_cell('Timestamp')}), '%m/%d/%Y %H:%M') AS ts,
         {', '.join(f"{_num(_cell(h))} AS {c}" for h, c in _BODY.items())},
         CASE WHEN regexp_full_match(trim({_cell('Device Status')}), '[+-]?[0-9]+')
              THEN TRY_CAST(trim({_cell('Device Status')}) AS INTEGER) END AS status
  FROM lines_x
),
file_gaps AS (
  SELECT file_name,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY file_name ORDER BY ts))) / 1000000 AS gap
  FROM raw_readings WHERE ts IS NOT NULL
),
file_cadence AS (
  SELECT file_name, gap / 60.0 AS cadence_min FROM (
    SELECT file_name, gap, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, gap) AS rn
    FROM file_gaps WHERE gap IS NOT NULL GROUP BY file_name, gap) WHERE rn = 1
),
legacy AS (
  SELECT r.*, c.cadence_min FROM raw_readings r LEFT JOIN file_cadence c USING (file_name)
)"""

LEVEL1_CTE = f"""
flags AS (
  SELECT *, coalesce((status & 8) <> 0, false) AS case_error,
         coalesce((status & 16) <> 0, false) AS pm_error,
         CASE WHEN cadence_min >= 10 THEN 1000 WHEN cadence_min >= 5 THEN 2000
              WHEN cadence_min >= 1 THEN 5000 END AS cap
  FROM legacy
),
level1 AS (
  SELECT file_name, source_pos, serial, site_name, country, is_indoor, latitude, longitude, ts,
         {', '.join(f"CASE WHEN pm_error THEN NULL WHEN {c} > cap THEN cap ELSE {c} END AS {c}" for c in _MASS)},
         {', '.join(f"CASE WHEN pm_error THEN NULL ELSE {c} END AS {c}" for c in _COUNT)},
         CASE WHEN pm_error THEN NULL ELSE particle_size END AS particle_size,
         CASE WHEN case_error THEN NULL ELSE temperature END AS temperature,
         CASE WHEN case_error THEN NULL ELSE rh END AS rh,
         status, cadence_min
  FROM flags
)"""


def _legacy_hourly(source: str, name: str) -> str:
    one = set(_COUNT + ["temperature", "rh"])
    means = ", ".join(f"{_mean(c, 1 if c in one else 2)} AS {c}" for c in _LEGACY12)
    return f"""
{name}_t AS (SELECT *, date_trunc('hour', ts) AS hour FROM {source} WHERE ts IS NOT NULL),
{name}_ec AS (SELECT *, count(*) OVER (PARTITION BY serial, hour) AS entry_count FROM {name}_t),
{name}_meta AS (
  SELECT serial, country, site_name, latitude, longitude, is_indoor FROM (
    SELECT *, row_number() OVER (PARTITION BY serial ORDER BY ts, file_name, source_pos) AS rn
    FROM {name}_t) WHERE rn = 1
),
{name} AS (
  SELECT h.*, m.country, m.site_name, m.latitude, m.longitude, m.is_indoor FROM (
    SELECT serial, hour, {means}, {_mean('cadence_min', 1)} AS cadence_min,
           avg(entry_count)::DOUBLE AS entry_count,
           NULL::DOUBLE AS pm2_5_cf, NULL::DOUBLE AS pm10_cf
    FROM {name}_ec WHERE entry_count * cadence_min >= 45
    GROUP BY serial, hour) h
  LEFT JOIN {name}_meta m USING (serial)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_LEGACY_COLS = ("file_name, source_pos, serial, device_id, model, site_name, country, is_indoor, "
                "latitude, longitude, ts, " + ", ".join(_LEGACY12) + ", status, cadence_min")

INGEST_LEGACY_EXPORTS = _with(FILES_CTE, READINGS_CTE) + f"\nSELECT {_LEGACY_COLS} FROM legacy"

EXPORT_METADATA = _with(FILES_CTE) + f"""
SELECT file_name, pre_device_id AS device_id, pre_model AS model,
       TRY_CAST(trim(pre_serial) AS BIGINT) AS serial, pre_name AS friendly_name,
       CASE pre_indoor WHEN 'True' THEN true WHEN 'False' THEN false END AS is_indoor,
       {_num('pre_lat')} AS latitude, {_num('pre_lon')} AS longitude,
       len(readings)::BIGINT AS n_readings
FROM parsed"""

EXPORT_HEADER_NAMES = _with(FILES_CTE) + """
SELECT file_name, position::INTEGER AS position, name, unit,
       CASE WHEN unit = '' THEN name ELSE name || ' (' || unit || ')' END AS display_name
FROM (
  SELECT file_name, unnest(names) AS name, unnest(generate_series(0, len(names) - 1)) AS position,
         units FROM parsed)
CROSS JOIN LATERAL (SELECT coalesce(units[position + 1], '') AS unit)"""

EXPORTS_BY_MODEL_PREFIX = """
SELECT file_name,
       TRY_CAST(regexp_extract(file_name, '^([^_]*)_([^_]*)_([^_.]*)', 1) AS BIGINT) AS serial,
       TRY_CAST(regexp_extract(file_name, '^([^_]*)_([^_]*)_([^_.]*)', 2) AS DATE) AS start_day,
       TRY_CAST(regexp_extract(file_name, '^([^_]*)_([^_]*)_([^_.]*)', 3) AS DATE) AS end_day
FROM export_files WHERE starts_with(file_name, '7340')"""

_BAD = " + ".join(
    f"CASE WHEN trim(coalesce({_cell(h)}, '')) <> '' AND TRY_CAST(trim({_cell(h)}) AS DOUBLE) IS NULL "
    f"THEN 1 ELSE 0 END" for h in _BODY)

EXPORT_FILE_SUMMARY = _with(FILES_CTE, READINGS_CTE) + f""",
cells AS (
  SELECT file_name, sum({_BAD}) AS n_bad FROM lines_x GROUP BY ALL
)
SELECT p.file_name, len(p.readings)::BIGINT AS n_readings,
       (SELECT count(*) FROM legacy l WHERE l.file_name = p.file_name AND l.ts IS NOT NULL) AS n_timed,
       c.cadence_min,
       (SELECT min(ts) FROM legacy l WHERE l.file_name = p.file_name) AS first_ts,
       (SELECT max(ts) FROM legacy l WHERE l.file_name = p.file_name) AS last_ts,
       coalesce(b.n_bad, 0)::BIGINT AS n_bad_cells,
       contains(p.content, chr(13) || chr(10)) AS crlf,
       list_filter(p.names, lambda n: NOT list_contains({_KNOWN!r}, n)) AS extra_columns
FROM parsed p LEFT JOIN file_cadence c USING (file_name) LEFT JOIN cells b USING (file_name)"""

LEVEL0_HOURLY_LEGACY = _with(FILES_CTE, READINGS_CTE, _legacy_hourly("legacy", "hourly0")) + \
    "\nSELECT * FROM hourly0"

_L1_COLS = ("file_name, source_pos, serial, site_name, country, is_indoor, latitude, longitude, ts, "
            + ", ".join(_LEGACY12) + ", status, cadence_min")

LEVEL1_READINGS = _with(FILES_CTE, READINGS_CTE, LEVEL1_CTE) + f"\nSELECT {_L1_COLS} FROM level1"

_L1H = _with(FILES_CTE, READINGS_CTE, LEVEL1_CTE,
             "\nlevel1_kept AS (SELECT * FROM level1 WHERE pm1_0 IS NOT NULL)",
             _legacy_hourly("level1_kept", "hourly1"))

LEVEL1_HOURLY_MEANS = _L1H + "\nSELECT * FROM hourly1"

LEVEL2_CALIBRATED_HOURLY = _L1H + """
SELECT h.site_name, h.serial, h.hour, h.pm2_5, h.pm10, c.slope, c.intercept,
       h.pm2_5 * c.slope + c.intercept AS pm2_5_calibrated
FROM hourly1 h JOIN calibration c ON h.site_name = c.site_name"""

CALIBRATION_COVERAGE = _L1H + """
SELECT s.site_name, s.hourly_rows, coalesce(c.n, 0) AS n_coefficients,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n = 1 THEN 'single' ELSE 'multiple' END
         AS coverage
FROM (SELECT site_name, count(*) AS hourly_rows FROM hourly1 WHERE site_name IS NOT NULL GROUP BY ALL) s
LEFT JOIN (SELECT site_name, count(*) AS n FROM calibration GROUP BY ALL) c USING (site_name)"""

DECODE_STATUS_FLAGS = _with(FILES_CTE, READINGS_CTE) + """
SELECT file_name, source_pos, status, coalesce((status & 8) <> 0, false) AS case_error,
       coalesce((status & 16) <> 0, false) AS pm_error
FROM legacy"""

QUALITY_FLAG_SUMMARY = _with(FILES_CTE, READINGS_CTE, LEVEL1_CTE) + """
SELECT serial, CAST(ts AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE case_error) AS n_case_error,
       count(*) FILTER (WHERE pm_error) AS n_pm_error,
       count(*) FILTER (WHERE NOT pm_error AND (pm1_0 > cap OR pm2_5 > cap OR pm4_0 > cap OR pm10 > cap))
         AS n_capped,
       count(*) FILTER (WHERE pm2_5 IS NULL) AS n_null_pm2_5
FROM flags WHERE ts IS NOT NULL GROUP BY ALL"""

READING_DATE_PARTS = _with(FILES_CTE, READINGS_CTE) + """
SELECT file_name, source_pos, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
       strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour, strftime(ts, '%m/%d/%Y %H:%M') AS ts_text
FROM legacy WHERE ts IS NOT NULL"""

RESOLVE_EXPORT_COUNTRY = _with(FILES_CTE) + f""",
per_serial AS (
  SELECT TRY_CAST(trim(pre_serial) AS BIGINT) AS serial_number,
         arg_min({_num('pre_lat')}, file_name) AS lat, arg_min({_num('pre_lon')}, file_name) AS lon
  FROM parsed WHERE TRY_CAST(trim(pre_serial) AS BIGINT) IS NOT NULL GROUP BY 1
),
lookup AS (SELECT serial_number, min(country) AS country FROM serial_country GROUP BY ALL),
geo AS (
  SELECT s.serial_number,
         arg_min(g.country, ((s.lat - g.latitude) ** 2 + (s.lon - g.longitude) ** 2, g.place_id)) AS country
  FROM per_serial s, gazetteer g WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL GROUP BY 1
)
SELECT s.serial_number, coalesce(l.country, g.country) AS country,
       CASE WHEN l.country IS NOT NULL THEN 'lookup' ELSE 'geocoded' END AS source
FROM per_serial s LEFT JOIN lookup l USING (serial_number) LEFT JOIN geo g USING (serial_number)"""

DAILY_CALIBRATED_MEANS = _L1H + """,
l2 AS (
  SELECT h.site_name, h.serial, c.slope, c.intercept, h.hour,
         h.pm2_5 * c.slope + c.intercept AS pm2_5_calibrated
  FROM hourly1 h JOIN calibration c ON h.site_name = c.site_name
)
SELECT site_name, serial, slope, intercept, CAST(hour AS DATE) AS day, count(*) AS hours,
       round_even(sum(CAST(pm2_5_calibrated AS DECIMAL(30,10)))::DOUBLE / count(*) * 100, 0) / 100
         AS pm2_5_calibrated
FROM l2 WHERE pm2_5_calibrated IS NOT NULL
GROUP BY ALL HAVING count(*) >= 18"""

ORACLES = {
    "ingest_legacy_exports": INGEST_LEGACY_EXPORTS,
    "export_metadata": EXPORT_METADATA,
    "export_header_names": EXPORT_HEADER_NAMES,
    "exports_by_model_prefix": EXPORTS_BY_MODEL_PREFIX,
    "export_file_summary": EXPORT_FILE_SUMMARY,
    "level0_hourly_legacy": LEVEL0_HOURLY_LEGACY,
    "level1_readings": LEVEL1_READINGS,
    "level1_hourly_means": LEVEL1_HOURLY_MEANS,
    "level2_calibrated_hourly": LEVEL2_CALIBRATED_HOURLY,
    "calibration_coverage": CALIBRATION_COVERAGE,
    "decode_status_flags": DECODE_STATUS_FLAGS,
    "quality_flag_summary": QUALITY_FLAG_SUMMARY,
    "reading_date_parts": READING_DATE_PARTS,
    "resolve_export_country": RESOLVE_EXPORT_COUNTRY,
    "daily_calibrated_means": DAILY_CALIBRATED_MEANS,
}
