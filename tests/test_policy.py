"""The policy study, its exports, and the reliability reports."""

from __future__ import annotations

import pytest

from roadlens.operators.ranking import group_percentiles
from roadlens.plans import reliability
from tests.oracle import assert_same_rows, duck


def test_group_percentiles_take_places_without_interpolation(spark):
    rows = [("a", float(v)) for v in range(1, 21)] + [("b", 7.0)] * 9 + [("b", 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    for pieces in (1, 5):
        got = {r["k"]: (r["rows"], r["half"], r["most"]) for r in group_percentiles(df, ["k"], "v", {"half": (1, 2), "most": (95, 100)}, pieces).collect()}
        assert got == {"a": (20, 10.0, 19.0), "b": (10, 7.0, 7.0), None: (1, 3.0, 3.0)}
    assert group_percentiles(df.limit(0), ["k"], "v", {"half": (1, 2)}).count() == 0
