"""Reusable indicator operators on a small hand-worked table built here.

Six made-up readings in three buckets on two days: a Saturday midnight
bucket with three vehicles (two in accidents), a Monday midnight bucket with
one, and a Monday 19:45 bucket with two (one accident).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators import profiles
from roadlens.operators.ranking import rank_threshold

SAT = dt.datetime(2024, 6, 1, 0, 0)
MON = dt.datetime(2024, 6, 3, 0, 0)
EVE = dt.datetime(2024, 6, 3, 19, 45)
ROWS = [
    (1, SAT, "car", 60.0, 0),
    (2, SAT, "truck", 75.0, 1),
    (3, SAT, "suv", 70.0, 1),
    (4, MON, "truck", 30.0, 0),
    (5, EVE, "18_wheeler", 20.0, 0),
    (6, EVE, "service_vans", 50.0, 1),
]


@pytest.fixture()
def table(spark):
    df = spark.createDataFrame(ROWS, "reading_id long, bucket timestamp_ntz, vehicle_type string, velocity double, accident int")
    return df.withColumn("segment_id", F.lit(1)).withColumn("travel_time", F.lit(300.0) / F.col("velocity"))


def test_rates(table):
    row = profiles.exploration_indicators(profiles.bucket_indicators(table)).first()
    assert row["accident_rate"] == pytest.approx(66_666.666667)
    assert row["speeding_pct"] == pytest.approx(33.333333)
    per_row = profiles.accident_rate(profiles.count_if(F.col("accident") == 1), F.count("*"))
    assert table.agg(per_row).first()[0] == pytest.approx(100_000.0)


def test_weighted_mean_speed(table):
    stats = profiles.bucket_indicators(table, ["segment_id", "bucket"])
    row = profiles.exploration_indicators(stats).first()
    assert row["implied_minutes"] == pytest.approx(5.901639, rel=1e-6)
    assert table.agg(F.avg("travel_time")).first()[0] == pytest.approx(7.380952, rel=1e-6)


def test_volume_distribution_weightings(table):
    slot0 = lambda df: df.where(F.col("slot") == 0).first()
    row = slot0(profiles.volume_distribution(table, ["segment_id"]))
    assert (row["mean_volume"], row["stddev_volume"]) == (pytest.approx(2.5), pytest.approx(1.0))
    row = slot0(profiles.volume_distribution(table, ["segment_id"], weighting="bucket"))
    assert (row["mean_volume"], row["stddev_volume"]) == (pytest.approx(2.0), pytest.approx(1.414214, rel=1e-6))


def test_threshold_on_hand_worked_rows(table):
    assert rank_threshold(table, "travel_time", 0.2)[0] == pytest.approx(4.285714, rel=1e-6)
