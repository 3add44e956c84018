"""Time-grid and measure expressions against plain Python on generated
rows, including malformed shard names and odd times."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions import timecols
from roadlens.functions.measures import travel_time

TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=60))
def test_floor_slot_weekday_match_python(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select(
        "t",
        timecols.floor_to_bucket("t").alias("b"),
        timecols.slot_of("t").alias("s"),
        timecols.weekday_flag("t").alias("w"),
        timecols.is_grid_time("t").alias("g"),
    ).collect()
    for r in rows:
        t = r["t"]
        floor = t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
        assert r["b"] == floor
        assert r["s"] == t.hour * 4 + t.minute // 15
        assert r["w"] == (t.weekday() < 5)
        assert r["g"] == (t == floor)


@settings(max_examples=5, deadline=None)
@given(st.lists(TIMES.map(lambda t: t.replace(second=0, microsecond=0)), min_size=1, max_size=40))
def test_shard_names_round_trip(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select("t", timecols.shard_name_of("t").alias("n")).select("t", "n", timecols.shard_time("n").alias("back")).collect()
    for r in rows:
        assert r["n"] == "dt_" + r["t"].strftime("%Y_%m_%d_%H_%M_%S")
        assert r["back"] == r["t"]


def test_malformed_names_and_times_give_null(spark):
    names = ["dt_2024_02_30_00_00_00", "dt_2024_06_15_12_00_00_copy", "DT_2024_06_15_12_00_00", "dt_2024_06_15_12_14_60", "dt_2024_6_15_12_00_00", None, "x"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert all(r[0] is None for r in df.select(timecols.shard_time("n")).collect())
    texts = ["2024-07-11T18:15:00.000Z", "2024-07-11 18:15:00", "2024-07-11T18:15:00", "2024-07-11 18:15:60", "2024-07-11T18:15:00.100Z", "2024/07/11 18:15:00", "2024-13-01 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(timecols.parse_forecast_time("s")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 7, 11, 18, 15)
    assert got[2:] == [None] * 6


def test_travel_time_needs_positive_velocity(spark):
    df = spark.createDataFrame([(60.0,), (0.0,), (-1.0,), (None,), (255.0,)], "v double")
    got = [r[0] for r in df.select(travel_time("v")).collect()]
    assert got[0] == 5.0 and got[1] is None and got[2] is None and got[3] is None
    assert abs(got[4] - 300 / 255) < 1e-12
