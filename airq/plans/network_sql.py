"""Reference SQL (DuckDB dialect) for the products of :mod:`airq.plans.network`."""

from airq.plans.legacy_sql import LEVEL1_READINGS
from airq.plans.live_sql import (COVERAGE_CTE, HOURLY_MEANS_BY_SITE, LEVEL0_HOURLY_MEANS, LEVEL1_READINGS_LIVE,
                                 _mean)

_OUTDOOR = f"""outdoor AS (
  SELECT serial, hour, latitude, longitude, is_public, pm2_5, rh
  FROM ({HOURLY_MEANS_BY_SITE.replace("FROM telemetry", "FROM network_telemetry")})
  WHERE NOT is_indoor AND latitude IS NOT NULL AND longitude IS NOT NULL AND pm2_5 IS NOT NULL
)"""

NEIGHBOUR_CHECK = f"""WITH {_OUTDOOR},
judged AS (
  SELECT a.serial, a.hour, a.latitude, a.longitude, a.is_public, a.pm2_5,
         count(*) AS n_neighbours, median(b.pm2_5) AS neighbour_pm2_5
  FROM outdoor a JOIN outdoor b ON a.hour = b.hour AND a.serial <> b.serial
   AND sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2) <= 0.05
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, pm2_5 > 2 * neighbour_pm2_5 + 0.000001 OR pm2_5 < neighbour_pm2_5 / 2 - 0.000001 AS suspect
FROM judged"""

HOURLY_MEANS_AS_LISTED = f"""WITH hours AS ({LEVEL0_HOURLY_MEANS}),
listed AS (
  SELECT timezone('UTC', snapshot_at) AS listed_at, device_id,
         arg_min({{'account_id': account_id, 'friendly_name': metadata.friendlyName,
                  'latitude': metadata.latitude, 'longitude': metadata.longitude}}, (account, doc_pos)) AS d
  FROM listing_snapshots GROUP BY ALL
)
SELECT h.serial, h.hour, h.device_id, h.pm2_5, l.listed_at, l.d.account_id AS account_id,
       l.d.friendly_name AS friendly_name, l.d.latitude AS latitude, l.d.longitude AS longitude
FROM hours h ASOF LEFT JOIN listed l ON h.device_id = l.device_id AND h.hour >= l.listed_at"""

_ALL_LIVE = "FROM (SELECT * FROM telemetry UNION ALL BY NAME SELECT * FROM network_telemetry)"
_ALL_EXPORTS = ("FROM (SELECT file_name, content FROM export_files "
                "UNION ALL SELECT file_name, content FROM status_exports)")
_MASS = ["pm1_0", "pm2_5", "pm4_0", "pm10"]
_VALUES = "{" + ", ".join(f"'{m}': {m}" for m in _MASS) + "}"

SENSOR_HISTORY = f"""WITH live AS (
  SELECT serial, ts, 1 AS live, arg_min({_VALUES}, (source_file, source_pos)) AS v
  FROM ({LEVEL1_READINGS_LIVE.replace("FROM telemetry", _ALL_LIVE)})
  WHERE serial IS NOT NULL AND ts IS NOT NULL GROUP BY serial, ts
),
legacy AS (
  SELECT serial, ts, 0 AS live, arg_min({_VALUES}, (file_name, source_pos)) AS v
  FROM ({LEVEL1_READINGS.replace("FROM export_files", _ALL_EXPORTS)})
  WHERE serial <> 0 AND ts IS NOT NULL GROUP BY serial, ts
),
timed AS (
  SELECT serial, ts, live, date_trunc('hour', ts) AS hour, v.* FROM (
    SELECT * FROM live UNION ALL
    SELECT * FROM legacy g WHERE NOT EXISTS (
      SELECT 1 FROM live l WHERE l.serial = g.serial AND date_trunc('minute', l.ts) = date_trunc('minute', g.ts)))
),{COVERAGE_CTE}
SELECT t.serial, t.hour, count(*) FILTER (WHERE live = 1) AS n_live, count(*) FILTER (WHERE live = 0) AS n_legacy,
       {', '.join(f'{_mean(m)} AS {m}' for m in _MASS)}
FROM timed t JOIN coverage c USING (serial, hour) WHERE c.complete GROUP BY t.serial, t.hour"""
