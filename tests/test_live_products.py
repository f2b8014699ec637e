"""Live telemetry products against their reference SQL, on two table sets."""

from __future__ import annotations

import pytest

from airq.plans import live
from airq.plans.live_sql import ORACLES
from helpers import scale_dir
from frames import assert_same_rows

FOLDERS = ["sf0.01", "odd"]
ORDERED = {"time_ordered_readings"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, duck_cache, folder, name):
    root = scale_dir(folder)
    got = getattr(live, name)(spark, root).toPandas()
    want = duck_cache(root).sql(ORACLES[name]).df()
    assert_same_rows(got, want, ordered=name in ORDERED)
