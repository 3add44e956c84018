"""Summaries in one pass, and regimes that are never empty."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.operators.models import silhouette_by_group
from roadlens.operators.moments import merge_moments, moments
from roadlens.operators.profiles import eight_stats
from roadlens.operators.regimes import fit_regimes, nearest_centre
from roadlens.plans.forecast_reports import bucket_parts, export_summaries, read_summary


def test_merged_statistics_equal_those_of_all_rows(spark):
    near = F.when(F.col("id") % 7 == 0, None).otherwise(1e6 + F.rand(3))
    rows = spark.range(2000).select((F.col("id") % 5).alias("k"), (F.col("id") % 40).alias("part"), near.alias("velocity"), F.rand(4).alias("travel_time"))
    one = spark.range(1).select(F.lit(9).cast("long").alias("k"), F.lit(0).cast("long").alias("part"), F.lit(1.0).alias("velocity"), F.lit(None).cast("double").alias("travel_time"))
    rows = rows.union(one).cache()
    parts = rows.groupBy("k", "part").agg(*moments("velocity"), *moments("travel_time"))
    got = {r["k"]: r for r in merge_moments(parts, ["k"], {"velocity": "vel", "travel_time": "time"}).collect()}
    want = {r["k"]: r for r in rows.groupBy("k").agg(*eight_stats()).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert [got[key][c] for c in row.__fields__[1:]] == [v if v is None else pytest.approx(v, rel=1e-9) for v in row[1:]]


@pytest.fixture
def forecast(spark):
    time = F.timestamp_add("MINUTE", F.col("id") % 8 * 15, F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
    name = F.when(F.col("id") % 3 == 0, "a/b=c").otherwise("plain")
    return spark.range(600).select(
        name.alias("scenario"), (F.col("id") % 2).alias("segment_id"), time.alias("bucket"), (F.col("id") % 8).cast("int").alias("slot"),
        F.when(F.col("id") % 11 > 0, (F.col("id") % 3).cast("int")).alias("cluster_num"), (F.col("id") % 80).cast("double").alias("velocity"),
        F.lit(5.0).alias("travel_time"), (F.col("id") % 50 == 1).cast("int").alias("accident"),
    )


def test_an_export_reads_the_forecast_once(spark, forecast, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    paths = export_summaries(forecast.mapInArrow(count, forecast.schema), str(tmp_path))
    assert seen.value == 600
    counts = {r["scenario"]: r["n"] for r in read_summary(spark, paths["cluster_frequencies"], "cluster_frequencies").groupBy("scenario").agg(F.sum("frequency").alias("n")).collect()}
    assert counts == {r["scenario"]: r["count"] for r in forecast.where("cluster_num is not null").groupBy("scenario").count().collect()}
    accidents = read_summary(spark, paths["accidents_details"], "accidents_details")
    columns = ["scenario", "segment_id", "velocity", "cluster_num"]
    assert sorted(map(str, accidents.select(columns).collect())) == sorted(map(str, forecast.where("accident = 1").select(columns).collect()))
    # A later forecast without accidents leaves none of the earlier ones behind.
    export_summaries(forecast.withColumn("accident", F.lit(0)), str(tmp_path))
    assert read_summary(spark, paths["accidents_details"], "accidents_details").count() == 0


@pytest.mark.parametrize("low, high, distinct", [(64, 70, 30), (1, 3, 3), (90, 200, 500), (60, 61, 2)])
def test_no_regime_is_empty(spark, low, high, distinct):
    speed = low + (high - low) * (F.col("id") % distinct) / (distinct - 1)
    found = set()
    for pieces in (1, 7):
        df = spark.range(3000).repartition(pieces).select(speed.alias("velocity")).withColumn("travel_time", 300 / F.col("velocity"))
        centres = fit_regimes(df)
        found.add(tuple(round(v, 6) for c in centres for v in c))
        own = df.groupBy(nearest_centre(centres).alias("c")).agg(F.avg("velocity").alias("v")).collect()
        assert len(own) == min(3, distinct)
        assert all(r["v"] == pytest.approx(centres[r["c"]][0], rel=1e-3) for r in own)
    assert len(found) == 1


def test_a_forecast_is_added_up_without_sorting_its_vehicles(spark, forecast, capsys):
    bucket_parts(forecast).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan


def test_silhouettes_are_compiled(spark, forecast, capsys):
    rows = forecast.where("cluster_num is not null")
    scored = silhouette_by_group(rows, ["scenario"])
    scored.explain()
    assert "lambda" not in capsys.readouterr().out
    assert {r["scenario"]: r["rows"] for r in scored.collect()} == {r["scenario"]: r["count"] for r in rows.groupBy("scenario").count().collect()}
