"""Collocation pairs, fitted calibration and its application against reference SQL."""

from __future__ import annotations

import pytest

from airq.plans import calibration, calibration_sql
from helpers import scale_dir
from frames import assert_same_rows

# sf0.1 is the scale where sensor and reference hours overlap.
FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(calibration_sql.ORACLES))
def test_matches_reference_sql(spark, duck_cache, folder, name):
    root = scale_dir(folder)
    got = getattr(calibration, name)(spark, root).toPandas()
    want = duck_cache(root).sql(calibration_sql.ORACLES[name]).df()
    assert len(want) or folder != "sf0.1"
    assert_same_rows(got, want, tol=1e-7)
