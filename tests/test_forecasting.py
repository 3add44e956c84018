"""Forecast jobs: exact where the result is fixed, statistical bounds and
repeatability where it is drawn."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import sampling
from roadlens.plans import forecasting as fc
from roadlens.plans.common import forecasts
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [(fc.apply_scenarios, fc.APPLY_SCENARIOS_SQL), (fc.forecast_calendar, fc.FORECAST_CALENDAR_SQL)])
def test_matches_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), duck(sf0001), sql)


def _pooled(values):
    n = len(values)
    mean = sum(values) / n
    var = sum((v - mean) ** 2 for v in values) / (n - 1)
    return n, mean, var


def test_sample_volume_bounds_and_repeatability(spark, sf001):
    a = fc.sample_volume(spark, sf001)
    got = {(r["segment_id"], r["bucket"]): r["volume"] for r in a.collect()}
    assert all(isinstance(v, int) and v >= 0 for v in got.values())
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        again = {(r["segment_id"], r["bucket"]): r["volume"] for r in fc.sample_volume(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == again
    prof = fc.history_volume_profile(spark, sf001)
    cells = a.withColumn("slot", (F.hour("bucket") * 4 + F.floor(F.minute("bucket") / 15)).cast("int")).join(
        prof, ["segment_id", "slot"], "left"
    )
    exact = cells.where(F.col("stddev_volume").isNull() | F.col("mean_volume").isNull()).collect()
    for r in exact:
        want = 0 if r["mean_volume"] is None else math.floor(r["mean_volume"])
        assert r["volume"] == want


def test_volume_draw_moments(spark):
    segs = spark.range(40).withColumnRenamed("id", "segment_id")
    cells = sampling.forecast_cells(segs, days=3)
    prof = cells.select("segment_id", "slot").distinct().select(
        "segment_id", "slot", (F.col("slot") % 7 * 4 + 6.0).alias("mean_volume"), (F.col("slot") % 3 + 1.5).alias("stddev_volume")
    )
    rows = sampling.sample_volume(cells, prof, seed=7).join(prof, ["segment_id", "slot"]).collect()
    assert all(r["volume"] >= 0 for r in rows)
    z = [(r["volume"] + 0.5 - r["mean_volume"]) / r["stddev_volume"] for r in rows if r["mean_volume"] >= 3 * r["stddev_volume"]]
    n, mean, var = _pooled(z)
    assert n > 1000
    assert abs(mean) <= 5 / math.sqrt(n)
    assert abs(var - 1) <= 0.1 + 5 * math.sqrt(2 / n)


def test_sample_cluster_respects_shares(spark, sf001):
    drawn = fc.sample_cluster(spark, sf001)
    cdf = fc.regime_cdf_from_history(spark, sf001).collect()
    allowed = {}
    for r in cdf:
        bounds = r["_bounds"]
        allowed[(r["segment_id"], r["slot"])] = {b["c"] for i, b in enumerate(bounds) if b["hi"] > (bounds[i - 1]["hi"] if i else 0.0)}
    for r in drawn.collect():
        key = (r["segment_id"], r["slot"])
        if key not in allowed:
            assert r["drawn_cluster"] is None
        else:
            assert r["drawn_cluster"] in allowed[key]


def test_drawn_regimes_keep_their_shares(spark):
    shares = spark.createDataFrame([(1, 0, 0, 0.2), (1, 0, 1, 0.5), (1, 0, 2, 0.3), (1, 1, 1, 1.0)], "segment_id long, slot int, cluster_num int, share double")
    rows = spark.range(4000).select("id", F.lit(1).cast("long").alias("segment_id"), (F.col("id") % 2).cast("int").alias("slot"))
    drawn = sampling.sample_cluster(rows, sampling.cumulative_shares(shares), 5, ["id"])
    found = {(r["slot"], r["drawn_cluster"]): r["count"] / 2000 for r in drawn.groupBy("slot", "drawn_cluster").count().collect()}
    assert set(found) == {(0, 0), (0, 1), (0, 2), (1, 1)}
    for regime, share in enumerate((0.2, 0.5, 0.3)):
        assert abs(found[0, regime] - share) < 5 * math.sqrt(share * (1 - share) / 2000)


def test_sample_travel_time_moments(spark, sf001):
    rows = forecasts(spark, sf001)
    prof = fc._baseline_profile(rows)
    drawn = fc.sample_travel_time(spark, sf001).join(rows.select("scenario", "forecast_day", "id", "segment_id", "slot", "cluster_num"), list(fc.FORECAST_KEY))
    data = drawn.join(prof, ["segment_id", "slot", "cluster_num"]).where(F.col("_s") > 0).collect()
    z = [(r["drawn_time"] - r["_m"] * r["multiplier"]) / r["_s"] for r in data]
    n, mean, var = _pooled(z)
    assert abs(mean) <= 5 / math.sqrt(n)
    assert abs(var - 1) <= 5 * math.sqrt(2 / n)


def test_sample_slow_travel_time_moments(spark, sf001):
    data = fc.sample_slow_travel_time(spark, sf001).where(F.col("drawn_time").isNotNull()).collect()
    z = [(math.log(math.log(r["drawn_time"])) - r["mu"]) / r["sigma"] for r in data]
    n, mean, var = _pooled(z)
    assert abs(mean) <= 5 / math.sqrt(n)
    assert abs(var - 1) <= 5 * math.sqrt(2 / n)


def test_sample_accident_counts(spark, sf001):
    df = fc.sample_accident(spark, sf001)
    for grp in [df.groupBy().agg, df.groupBy("scenario").agg]:
        for r in grp(F.sum("drawn_accident").alias("k"), F.sum("probability").alias("p"), F.sum(F.col("probability") * (1 - F.col("probability"))).alias("v")).collect():
            assert abs(r["k"] - r["p"]) <= 5 * math.sqrt(r["v"]) + 1


def test_expand_rows_ids_are_gapless(spark):
    vols = spark.createDataFrame(
        [(1, "2024-07-01", "2024-07-01 00:00:00", 3), (1, "2024-07-01", "2024-07-01 00:15:00", 0), (1, "2024-07-01", "2024-07-01 00:30:00", 5), (2, "2024-07-01", "2024-07-01 00:00:00", 2)],
        "segment_id long, forecast_day string, bucket string, volume long",
    ).select("segment_id", F.to_date("forecast_day").alias("forecast_day"), F.col("bucket").cast("timestamp_ntz").alias("bucket"), "volume")
    rows = sampling.expand_vehicle_rows(vols, chunk=2).collect()
    by_seg = {}
    for r in rows:
        by_seg.setdefault(r["segment_id"], []).append(r["id"])
    assert sorted(by_seg[1]) == list(range(1, 9))
    assert sorted(by_seg[2]) == [1, 2]
    assert {r["count"] for r in rows if r["segment_id"] == 1} == {3, 5}


def test_scenario_forecast_end_to_end(spark, sf0001):
    out = fc.scenario_forecast(spark, sf0001)
    scen = {r["scenario"] for r in out.select("scenario").distinct().collect()}
    assert scen == {r["scenario"] for r in spark.read.parquet(f"{sf0001}/policy_scenarios.parquet").collect()}
    per = out.groupBy("scenario", "segment_id", "forecast_day").agg(F.count("*").alias("n"), F.max("id").alias("mx"), F.min("id").alias("mn"))
    assert per.where((F.col("n") != F.col("mx")) | (F.col("mn") != 1)).count() == 0
    counts = {r["scenario"]: r["count"] for r in out.groupBy("scenario").count().collect()}
    assert len(set(counts.values())) == 1


def test_forecast_summaries_are_consistent(spark, sf001):
    from roadlens.plans.forecast_reports import summary_results
    from roadlens.functions.timecols import slot_of

    out = fc.scenario_forecast(spark, sf001).withColumnRenamed("datetime", "bucket").withColumn("slot", slot_of("bucket"))
    res = summary_results(out)
    sizes = {(r["scenario"], r["cluster_num"]): r["n"] for r in res["cluster_summary"].groupBy("scenario", "cluster_num").agg(F.sum("count").alias("n")).collect()}
    freqs = {(r["scenario"], r["cluster_num"]): r["n"] for r in res["cluster_frequencies"].groupBy("scenario", "cluster_num").agg(F.sum("frequency").alias("n")).collect()}
    assert sizes == freqs
    totals = {r["scenario"]: r["n"] for r in out.groupBy("scenario").agg(F.count("*").alias("n")).collect()}
    volumes = {r["scenario"]: r["n"] for r in res["volume_distribution"].groupBy("scenario").agg(F.sum("count").alias("n")).collect()}
    assert totals == volumes
    assert out.where(F.col("cluster_num").isNull()).count() == 0
    # Regimes are numbered by ascending speed, so with the rules unchanged
    # their mean travel times fall with the regime number.
    times = out.where(F.col("scenario") == "no_solution").groupBy("cluster_num").agg(F.avg("travel_time").alias("t")).collect()
    ordered = [r["t"] for r in sorted(times, key=lambda r: r["cluster_num"])]
    assert ordered == sorted(ordered, reverse=True)


def test_no_task_expands_much_more_vehicles_than_others(spark):
    cells = sampling.forecast_cells(spark.range(3).withColumnRenamed("id", "segment_id"), days=2)
    volumes = cells.select("segment_id", "forecast_day", "bucket", F.lit(20).cast("long").alias("volume"))
    total = 3 * 2 * 96 * 20
    assert sampling.expansion_tasks(volumes) == 8
    tasks = sampling.expansion_tasks(volumes, each=500)
    assert tasks == -(-total // 500)
    rows = sampling.expand_vehicle_rows(volumes, tasks=tasks)
    sizes = [r["count"] for r in rows.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()]
    assert sum(sizes) == total and max(sizes) <= 1000


def test_fitting_the_history_writes_its_readings_once(spark, sf0001, tmp_path):
    from roadlens.plans.modeling import fit_history_models

    fit_history_models(spark, sf0001, str(tmp_path))
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").select("reading_id").distinct().count()
    tables = [spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()]
    assert sum("velocity" in t.columns and t.count() >= readings * 0.9 for t in tables) == 1
