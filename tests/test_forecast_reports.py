"""Stored-forecast reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from roadlens.plans import forecast_reports as fr
from tests.oracle import assert_same_rows, duck

CASES = [
    (fr.typed_forecast_read, fr.TYPED_FORECAST_READ_SQL),
    (fr.cluster_summary, fr.CLUSTER_SUMMARY_SQL),
    (fr.cluster_slot_share, fr.CLUSTER_SLOT_SHARE_SQL),
    (fr.slow_cluster_log_stats, fr.SLOW_CLUSTER_LOG_STATS_SQL),
    (fr.scenario_scorecard, fr.SCENARIO_SCORECARD_SQL),
    (fr.scenario_baseline_comparison, fr.SCENARIO_BASELINE_COMPARISON_SQL),
    (fr.forecast_expected_accidents, fr.FORECAST_EXPECTED_ACCIDENTS_SQL),
    (fr.forecast_vs_history_volume, fr.FORECAST_VS_HISTORY_VOLUME_SQL),
    (fr.profile_lookup, fr.PROFILE_LOOKUP_SQL),
    (fr.forecast_summary_export, fr.FORECAST_SUMMARY_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(job(spark, root), duck(root), sql)


def test_silhouette_matches_brute_force(spark, sf0001):
    assert_same_rows(fr.silhouette_score(spark, sf0001), duck(sf0001), fr.SILHOUETTE_SCORE_SQL, rel=1e-7)


def test_shares_sum_to_one(spark, sf001):
    df = fr.cluster_slot_share(spark, sf001)
    sums = df.groupBy("scenario", "segment_id", "slot").sum("cluster_percentages").collect()
    assert all(abs(r[3] - 1.0) < 1e-12 for r in sums)


def test_unparsed_times_are_counted(spark, odd):
    typed = fr.typed_forecast_read(spark, odd).count()
    missing = fr.unparsed_forecast_times(spark, odd)
    total = spark.read.parquet(f"{odd}/forecast_rows.parquet").count()
    assert typed + missing == total
