"""History indicators agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from roadlens.plans import history
from tests.oracle import assert_same_rows, duck

CASES = [
    ("accident_details", history.ACCIDENT_DETAILS_SQL),
    ("accident_hour_histogram", history.ACCIDENT_HOUR_HISTOGRAM_SQL),
    ("bucket_stats", history.BUCKET_STATS_SQL),
    ("congestion_factor", history.CONGESTION_FACTOR_SQL),
    ("event_time_bucket", history.EVENT_TIME_BUCKET_SQL),
    ("history_exploration_indicators", history.HISTORY_EXPLORATION_INDICATORS_SQL),
    ("late_arrival_report", history.LATE_ARRIVAL_REPORT_SQL),
    ("segment_daily_kpis", history.SEGMENT_DAILY_KPIS_SQL),
    ("speeding_rate_by_slot", history.SPEEDING_RATE_BY_SLOT_SQL),
    ("time_parts", history.TIME_PARTS_SQL),
    ("tag_periods", history.TAG_PERIODS_SQL),
    ("period_speed_profile", history.PERIOD_SPEED_PROFILE_SQL),
    ("speed_band_risk", history.SPEED_BAND_RISK_SQL),
    ("vehicle_type_encoding_by_bucket", history.VEHICLE_TYPE_ENCODING_BY_BUCKET_SQL),
    ("time_of_day_summary", history.TIME_OF_DAY_SUMMARY_SQL),
    ("volume_distribution", history.VOLUME_DISTRIBUTION_SQL),
    ("weekday_slot_profile", history.WEEKDAY_SLOT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_history_matches_sql(spark, data_root, name, sql, which):
    root = f"{data_root}/{which}"
    df = getattr(history, name)(spark, root)
    assert_same_rows(df, duck(root), sql)
