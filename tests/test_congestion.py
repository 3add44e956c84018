"""Jams, peak hours and regime drift agree with their reference SQL."""

from __future__ import annotations

import pytest

from roadlens.plans import congestion
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["congestion_episodes", "peak_hour_report", "regime_drift_report"])
def test_congestion_matches_sql(spark, data_root, name, which):
    root = f"{data_root}/{which}"
    df = getattr(congestion, name)(spark, root)
    assert df.count() > 0
    assert_same_rows(df, duck(root), getattr(congestion, f"{name.upper()}_SQL"))
