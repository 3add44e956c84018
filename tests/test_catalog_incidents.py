"""Catalog, quality and incident jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from roadlens.operators import quality as rules
from roadlens.plans import catalog, incidents, quality
from roadlens.plans.common import readings
from tests.oracle import assert_same_rows, duck

CASES = [
    (catalog.shard_catalog_listing, catalog.SHARD_CATALOG_LISTING_SQL),
    (catalog.shards_by_day, catalog.SHARDS_BY_DAY_SQL),
    (catalog.shard_completeness_report, catalog.SHARD_COMPLETENESS_REPORT_SQL),
    (quality.reading_quality_quarantine, quality.READING_QUALITY_QUARANTINE_SQL),
    (incidents.incident_impact, incidents.INCIDENT_IMPACT_SQL),
    (incidents.incident_slowdown_report, incidents.INCIDENT_SLOWDOWN_REPORT_SQL),
    (incidents.incident_recovery_profile, incidents.INCIDENT_RECOVERY_PROFILE_SQL),
    (incidents.incident_delay_cost, incidents.INCIDENT_DELAY_COST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(job(spark, root), duck(root), sql)


def test_listing_is_time_ordered(spark, sf0001):
    rows = catalog.shard_catalog_listing(spark, sf0001).collect()
    times = [r["shard_time"] for r in rows]
    assert times == sorted(times)
    assert [r["table_name"] for r in rows] == sorted(r["table_name"] for r in rows)


def test_split_readings_writes_both_sides(spark, sf0001, tmp_path):
    bad, good = quality.split_readings(spark, sf0001, str(tmp_path / "q"), str(tmp_path / "ok"))
    bad_ids = {r["reading_id"] for r in bad.select("reading_id").collect()}
    good_ids = {r["reading_id"] for r in good.select("reading_id").collect()}
    assert bad_ids and good_ids and not (bad_ids & good_ids)


def test_incident_delays_add_up(spark, sf001):
    """The delay of a bucket is counted once, however many incidents affect it."""
    got = incidents.incident_delay_cost(spark, sf001).agg({"delay_minutes": "sum"}).first()[0]
    once = f"WITH {incidents._DELAY_CTE} SELECT sum(travel_time - normal) FROM d"
    assert got == pytest.approx(duck(sf001).sql(once).fetchall()[0][0])


def test_readings_are_told_apart_before_copies_are_dropped(spark, sf0001):
    """Only readings that break a rule are shuffled to find their copies."""
    broken = readings(spark, sf0001, ["segment_id", "shard_name", "passed_at", "vehicle_type", "velocity", "accident"], rules.breaks_rule())
    assert rules.quarantine(broken).select("reading_id").distinct().count() == broken.count() > 0
