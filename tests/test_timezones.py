"""Zone-less times: results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from roadlens.plans import forecasting, history, incidents

JOBS = [history.event_time_bucket, history.bucket_stats, history.tag_periods, incidents.incident_impact, forecasting.forecast_calendar]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(job(spark, sf0001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(job(spark, sf0001).collect())
        spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        lh = sorted(job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny == lh
