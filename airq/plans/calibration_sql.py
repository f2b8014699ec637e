"""Reference SQL (DuckDB dialect) for the collocation and calibration products."""

from airq.plans.live_sql import (COVERAGE_CTE, FIRST_META_CTE, HOURLY_CTE,
                                 LEVEL0_CTE)

SITES_CTE = """
sites AS (
  SELECT device_id, regexp_replace(metadata.friendlyName, '^\\s+|\\s+$', '', 'g') AS site_name
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY account, doc_pos) AS rn
        FROM device_docs) WHERE rn = 1
),
pairs AS (
  SELECT s.site_name, h.serial, h.hour, h.pm2_5, c.pm2_5_ref, h.pm2_5 - c.pm2_5_ref AS diff
  FROM hourly_means h JOIN sites s USING (device_id)
  JOIN (SELECT site_name, timezone('UTC', hour) AS hour, pm2_5_ref FROM colocation) c
    ON c.site_name = s.site_name AND c.hour = h.hour
  WHERE h.pm2_5 IS NOT NULL AND c.pm2_5_ref IS NOT NULL
),
fit AS (
  SELECT site_name, count(*) AS n_pairs,
         CASE WHEN count(*) >= 3 AND max(pm2_5) > min(pm2_5) THEN regr_slope(pm2_5_ref, pm2_5) END AS slope,
         CASE WHEN count(*) >= 3 AND max(pm2_5) > min(pm2_5) THEN regr_intercept(pm2_5_ref, pm2_5) END
           AS intercept,
         CASE WHEN count(*) >= 3 AND max(pm2_5) > min(pm2_5) AND max(pm2_5_ref) > min(pm2_5_ref)
              THEN regr_r2(pm2_5_ref, pm2_5) END AS r2
  FROM pairs GROUP BY site_name
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = _with(LEVEL0_CTE, COVERAGE_CTE, FIRST_META_CTE, HOURLY_CTE, SITES_CTE)

SENSOR_VS_REFERENCE_HOURLY = _BASE + "\nSELECT * FROM pairs"

FIT_SITE_CALIBRATION = _BASE + "\nSELECT * FROM fit"

LEVEL2_WITH_FITTED_CALIBRATION = _BASE + """
SELECT s.site_name, h.serial, h.hour, h.pm2_5, h.pm2_5 * f.slope + f.intercept AS pm2_5_calibrated
FROM hourly_means h JOIN sites s USING (device_id) JOIN fit f ON f.site_name = s.site_name
WHERE f.slope IS NOT NULL"""

ORACLES = {
    "sensor_vs_reference_hourly": SENSOR_VS_REFERENCE_HOURLY,
    "fit_site_calibration": FIT_SITE_CALIBRATION,
    "level2_with_fitted_calibration": LEVEL2_WITH_FITTED_CALIBRATION,
}
