"""The report of lane closures: equal to SQL, whichever feed runs ahead and
wherever the stream is stopped."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from roadlens.plans import streams
from roadlens.sources.tables import INCIDENTS, SENSOR_READINGS
from roadlens.streaming import closures
from tests.oracle import assert_same_rows, duck

T0 = dt.datetime(2024, 6, 3, 6, 0)


def _minutes(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def _feeds():
    """Made-up feeds of 20 hours, in order of arrival: late, repeated and
    timeless readings, overlapping closures, one without traffic, one without
    a duration and repeated incidents."""
    draw = random.Random(3)
    readings = []
    for i in range(900):
        at, delay = draw.uniform(0, 1200), draw.choice([0.3, 0.3, 0.3, 50, 119, 121, 400])
        passed = None if i % 50 == 0 else _minutes(at)
        readings.append((i, draw.choice([7, 7, 8]), "s", passed, _minutes(at + delay), "car", draw.choice([None, 0.0, 40.0, 61.5]), 0, None))
    readings += readings[100:160]
    incidents = [
        (j, draw.choice([7, 8]) if j else 9, _minutes(j * 58 + 5), j % 3, None if j == 4 else draw.choice([30, 90, 150, 0]), None, "patrol", None) for j in range(21)
    ]
    incidents += incidents[2:9]
    return sorted(incidents, key=lambda r: r[2]), sorted(readings, key=lambda r: r[4])


def _write(spark, folder, rows, schema, part, parts=4):
    size = -(-len(rows) // parts)
    spark.createDataFrame(rows[part * size : (part + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", ["iiiirrrr", "rrrriiii", "irirriir"])
def test_report_ignores_which_feed_runs_ahead(spark, tmp_path, order):
    incidents, readings = _feeds()
    paths = {"i": str(tmp_path / "incidents.parquet"), "r": str(tmp_path / "sensor_readings.parquet")}
    for path in paths.values():
        os.mkdir(path)
    out, sizes, reported = str(tmp_path / "out"), [], []
    for step, feed in enumerate(order):
        rows, schema = (incidents, INCIDENTS) if feed == "i" else (readings, SENSOR_READINGS)
        _write(spark, paths[feed], rows, schema, order[:step].count(feed))
        report = closures.closure_report(spark, paths["i"], paths["r"], out, str(tmp_path / "checkpoint"))
        reported.append(report.count())
        sizes.append(closures._state(spark, out, step)[1].count())
    assert reported == sorted(reported) and 0 < reported[-1] < 20
    assert sizes[-1] < 300
    whole = report.unionByName(closures.unfinished_closures(spark, out))
    con = duck(str(tmp_path))
    for table, path in (("incidents", paths["i"]), ("sensor_readings", paths["r"])):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_same_rows(whole, con, streams.STREAM_CLOSURE_REPORT_SQL)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_report_matches_sql(spark, data_root, which):
    root = os.path.join(data_root, which)
    assert_same_rows(streams.stream_closure_report(spark, root), duck(root), streams.STREAM_CLOSURE_REPORT_SQL)
