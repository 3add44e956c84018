"""Plan properties of the jobs: no Python evaluation, no cartesian or
nested-loop joins, and no window that gathers all rows into one task."""

from __future__ import annotations

import pytest

from roadlens.plans import catalog, forecast_reports, forecasting, history, incidents, modeling, quality

JOBS = [
    history.accident_details,
    history.accident_hour_histogram,
    history.bucket_stats,
    history.congestion_factor,
    history.history_exploration_indicators,
    history.period_speed_profile,
    history.speed_band_risk,
    history.time_of_day_summary,
    history.vehicle_type_encoding_by_bucket,
    history.volume_distribution,
    history.weekday_slot_profile,
    catalog.shards_by_day,
    catalog.shard_completeness_report,
    quality.reading_quality_quarantine,
    incidents.incident_slowdown_report,
    incidents.incident_recovery_profile,
    forecast_reports.cluster_slot_share,
    forecast_reports.silhouette_score,
    forecast_reports.scenario_scorecard,
    forecast_reports.profile_lookup,
    modeling.travel_time_percent_rank,
    modeling.threshold_split,
    modeling.velocity_predict,
    modeling.history_regime_profile,
    forecasting.sample_volume,
    forecasting.sample_cluster,
    forecasting.sample_travel_time,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PASS_THROUGH = ("Sort ", "AQEShuffleRead", "ShuffleQueryStage", "InputAdapter", "WholeStageCodegen", "*(")


def _operator(line: str) -> str:
    return line.strip().lstrip(":").strip().lstrip("+-").strip()


def single_task_windows(plan: str) -> list[str]:
    """Windows fed by a single-partition exchange."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for parent in reversed(lines[:i]):
            if len(parent) - len(parent.lstrip(" :+-")) >= depth:
                continue
            op = _operator(parent)
            depth = len(parent) - len(parent.lstrip(" :+-"))
            if op.startswith(PASS_THROUGH):
                continue
            if op.startswith("Window"):
                found.append(op)
            break
    return found


def test_detector_finds_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.write.format("noop").mode("overwrite").save()
    assert single_task_windows(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_properties(spark, sf0001, job):
    df = job(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    assert not single_task_windows(plan)
