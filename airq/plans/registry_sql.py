"""Reference SQL (DuckDB dialect) for the listing and registry products.

Nearest places are found by brute force over every gazetteer row, the plain
statement of the rule the grid join in :mod:`airq.operators.geo` answers.
"""

from airq.functions.names import SHORT_NAME_REPLACEMENTS, SLUG_REPLACEMENTS

SERIAL_SQL = "TRY_CAST(trim(serial) AS BIGINT)"

PROJECTION_CTE = f"""
proj AS (
  SELECT account, doc_pos, account_id, device_id, model, {SERIAL_SQL} AS serial,
         metadata.friendlyName AS friendly_name, metadata.is_public AS is_public,
         metadata.is_indoor AS is_indoor, metadata.longitude AS longitude,
         metadata.latitude AS latitude
  FROM device_docs
)"""

NEAREST_CTE = """
points AS (
  SELECT DISTINCT latitude, longitude FROM proj WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
nearest AS (
  SELECT p.latitude, p.longitude,
         arg_min({'id': g.place_id, 'city': g.city, 'country': g.country, 'cc': g.country_code,
                  'd2': (p.latitude - g.latitude) ** 2 + (p.longitude - g.longitude) ** 2},
                 ((p.latitude - g.latitude) ** 2 + (p.longitude - g.longitude) ** 2, g.place_id)) AS b
  FROM points p, gazetteer g GROUP BY p.latitude, p.longitude
),
geocoded AS (
  SELECT proj.*, n.b.city AS city, n.b.country AS country, n.b.cc AS country_code
  FROM proj LEFT JOIN nearest n USING (latitude, longitude)
)"""


def _short_name_sql(name: str, cc: str, indoor: str) -> str:
    s = f"lower({name})"
    for old, new in SHORT_NAME_REPLACEMENTS:
        s = f"replace({s}, '{old}', '{new}')"
    return (f"lower({cc}) || '_' || {s} || '_' || "
            f"CASE WHEN {indoor} THEN 'True' WHEN NOT {indoor} THEN 'False' END")


def _slug_sql(name: str, cc: str) -> str:
    s = f"regexp_replace(lower({name}), '[.,''() /-]+', '_', 'g')"
    for old, new in SLUG_REPLACEMENTS:
        s = f"regexp_replace({s}, '{old}', '{new}', 'gi')"
    s = f"regexp_replace(regexp_replace({s}, '^_+|_+$', '', 'g'), '_+', '_', 'g')"
    return (f"CASE WHEN {name} IS NULL OR {cc} IS NULL THEN NULL "
            f"WHEN starts_with(lower({s}), lower({cc})) THEN {s} "
            f"ELSE lower({cc}) || '_' || {s} END")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DEVICE_PROJECTION = _with(PROJECTION_CTE) + "\nSELECT * FROM proj"

REVERSE_GEOCODE_DEVICES = _with(PROJECTION_CTE, NEAREST_CTE) + """
SELECT latitude, longitude, b.id AS place_id, b.city AS city, b.country AS country,
       b.cc AS country_code, sqrt(b.d2) AS distance_deg
FROM nearest"""

DEVICE_SHORT_NAMES = _with(PROJECTION_CTE, NEAREST_CTE) + f"""
SELECT account, doc_pos, device_id, country_code,
       {_short_name_sql('friendly_name', 'country_code', 'is_indoor')} AS short_name
FROM geocoded"""

STATION_SLUGS = _with(PROJECTION_CTE, NEAREST_CTE) + f"""
SELECT account, doc_pos, device_id, {_slug_sql('friendly_name', 'country_code')} AS station_slug
FROM geocoded"""

REFRESH_DEVICE_REGISTRY = _with(PROJECTION_CTE, NEAREST_CTE) + f""",
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY account, doc_pos) AS rn
                 FROM geocoded) WHERE rn = 1
)
SELECT cloud_device_id, cloud_account_id, serial_number, city, country, friendly_name, short_name,
       dev_email, is_indoor FROM registry
UNION ALL
SELECT device_id, account_id, serial, city, country, friendly_name,
       {_short_name_sql('friendly_name', 'country_code', 'is_indoor')}, account, is_indoor
FROM firsts WHERE device_id NOT IN (SELECT cloud_device_id FROM registry)"""

REGISTRY_DRIFT_REPORT = """
WITH listed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY account, doc_pos) AS rn
                 FROM device_docs) WHERE rn = 1
),
d AS (
  SELECT r.cloud_device_id, r.friendly_name AS registry_name, l.metadata.friendlyName AS listed_name,
         r.is_indoor AS registry_indoor, l.metadata.is_indoor AS listed_indoor,
         r.dev_email AS registry_owner, l.account AS listed_owner,
         r.friendly_name IS DISTINCT FROM l.metadata.friendlyName AS name_changed,
         r.is_indoor IS DISTINCT FROM l.metadata.is_indoor AS indoor_changed,
         r.dev_email IS DISTINCT FROM l.account AS owner_changed
  FROM registry r JOIN listed l ON r.cloud_device_id = l.device_id
)
SELECT * FROM d WHERE name_changed OR indoor_changed OR owner_changed"""

SHARED_DEVICES = """
SELECT device_id, count(DISTINCT account) AS n_accounts, list_sort(list_distinct(list(account))) AS accounts,
       arg_min(account, (account, doc_pos)) AS owner, count(*) AS n_listings,
       count(DISTINCT metadata.friendlyName) > 1 AS names_differ,
       count(DISTINCT CASE WHEN metadata.latitude IS NOT NULL AND metadata.longitude IS NOT NULL
                           THEN (metadata.latitude, metadata.longitude) END) > 1 AS coords_differ
FROM device_docs GROUP BY device_id HAVING count(DISTINCT account) >= 2"""

REGISTRY_COUNTRY_SUMMARY = """
SELECT country, is_indoor, count(*) AS devices, count(DISTINCT cloud_account_id) AS accounts
FROM registry GROUP BY ALL"""

ORACLES = {
    "device_projection": DEVICE_PROJECTION,
    "reverse_geocode_devices": REVERSE_GEOCODE_DEVICES,
    "device_short_names": DEVICE_SHORT_NAMES,
    "station_slugs": STATION_SLUGS,
    "refresh_device_registry": REFRESH_DEVICE_REGISTRY,
    "registry_drift_report": REGISTRY_DRIFT_REPORT,
    "shared_devices": SHARED_DEVICES,
    "registry_country_summary": REGISTRY_COUNTRY_SUMMARY,
}
