"""How far travel times and volume forecasts can be relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import MINUTES_PER_SEGMENT_MPH, SLOTS_PER_DAY
from roadlens.functions.timecols import bucket_at_slot, is_grid_time, slot_of
from roadlens.operators import profiles
from roadlens.operators.models import risk_probability
from roadlens.operators.ranking import group_auc, group_percentiles
from roadlens.operators.rules import tag_periods
from roadlens.plans.common import materialize, readings
from roadlens.plans.history import _PERIODS_VALUES
from roadlens.plans.modeling import _USABLE_CTE, fit_risk_model, usable
from roadlens.sources.tables import read_table

#: The week that forecasts are tested on, and the start of the history.
TEST_START, TEST_DAYS, TRAINING_START = "2024-06-24 00:00:00", 7, "2024-06-01 00:00:00"


def travel_time_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Typical and near-worst travel times per segment and traffic period,
    against the mean (``buffer_index``) and the speed limit
    (``planning_index``): how much time a driver should allow."""
    keys = ["segment_id", "day_type", "period"]
    rows = tag_periods(usable(spark, root).where(F.col("bucket").isNotNull())).select(*keys, "travel_time")
    times = group_percentiles(materialize(rows, "period_times"), keys, "travel_time", {"median_time": (1, 2), "p95_time": (95, 100)})
    limits = read_table(spark, root, "road_segments").select("segment_id", (F.lit(MINUTES_PER_SEGMENT_MPH) / F.col("speed_limit_mph")).alias("limit_time"))
    return times.join(limits, "segment_id", "left").select(
        *keys,
        F.col("rows").alias("readings"),
        F.col("mean").alias("mean_time"),
        "median_time",
        "p95_time",
        ((F.col("p95_time") - F.col("mean")) / F.col("mean")).alias("buffer_index"),
        "limit_time",
        (F.col("p95_time") / F.col("limit_time")).alias("planning_index"),
    )


TRAVEL_TIME_RELIABILITY_SQL = f"""
WITH {_USABLE_CTE}, {_PERIODS_VALUES},
b AS (SELECT segment_id, travel_time, CASE WHEN isodow(bucket) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
             hour(bucket) * 60 + minute(bucket) AS m FROM uf WHERE bucket IS NOT NULL),
t AS (SELECT b.segment_id, b.day_type, p.period, b.travel_time FROM b LEFT JOIN periods p ON p.day_type = b.day_type AND b.m BETWEEN p.lo AND p.hi),
o AS (SELECT *, row_number() OVER (PARTITION BY segment_id, day_type, period ORDER BY travel_time) AS k,
             count(*) OVER (PARTITION BY segment_id, day_type, period) AS n FROM t),
g AS (SELECT segment_id, day_type, period, count(*) AS readings, avg(travel_time) AS mean_time,
             min(travel_time) FILTER (WHERE k = (n + 1) // 2) AS median_time,
             min(travel_time) FILTER (WHERE k = (95 * n + 99) // 100) AS p95_time FROM o GROUP BY ALL)
SELECT g.*, (p95_time - mean_time) / mean_time AS buffer_index, 300.0 / speed_limit_mph AS limit_time,
       p95_time / (300.0 / speed_limit_mph) AS planning_index
FROM g LEFT JOIN road_segments s ON s.segment_id = g.segment_id
"""


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the last week of June from the weeks before it, and report each
    segment's error beside that of repeating the week before."""
    start = F.lit(TEST_START).cast("timestamp_ntz")
    r = readings(spark, root, ["segment_id", "shard_name"]).where(is_grid_time("bucket"))
    volumes = materialize(profiles.bucket_volume(r), "bucket_volumes")
    past = volumes.where((F.col("bucket") >= F.lit(TRAINING_START).cast("timestamp_ntz")) & (F.col("bucket") < start))
    v = F.col("volume").cast("double")
    # The mean volume that a reading meets, as forecasts draw from.
    profile = past.groupBy("segment_id", slot_of("bucket").alias("slot")).agg((F.sum(v * v) / F.sum(v)).alias("forecast"))
    week_later = volumes.select("segment_id", F.timestamp_add("DAY", F.lit(7), F.col("bucket")).alias("bucket"), F.col("volume").alias("naive"))
    buckets = F.explode(F.sequence(F.lit(0), F.lit(TEST_DAYS * SLOTS_PER_DAY - 1)))
    grid = read_table(spark, root, "road_segments").select("segment_id").distinct().select("segment_id", buckets.alias("k"))
    grid = grid.select("segment_id", bucket_at_slot(TEST_START, "k").alias("bucket")).withColumn("slot", slot_of("bucket"))
    tested = (
        grid.join(volumes, ["segment_id", "bucket"], "left")
        .join(week_later, ["segment_id", "bucket"], "left")
        .join(profile, ["segment_id", "slot"], "left")
        .fillna(0, ["volume", "naive", "forecast"])
    )
    error = F.col("forecast") - F.col("volume")
    return tested.groupBy("segment_id").agg(
        F.sum("volume").alias("actual_vehicles"),
        F.sum("forecast").alias("forecast_vehicles"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("naive") - F.col("volume"))).alias("naive_mae"),
    )


FORECAST_BACKTEST_SQL = """
WITH r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket FROM sensor_readings
           WHERE regexp_full_match(shard_name, 'dt_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}')),
v AS (SELECT segment_id, bucket, count(*) AS v FROM r WHERE minute(bucket) % 15 = 0 AND second(bucket) = 0 GROUP BY ALL),
p AS (SELECT segment_id, bucket::TIME AS at, sum(v * v) / sum(v) AS f FROM v
      WHERE bucket >= TIMESTAMP '2024-06-01' AND bucket < TIMESTAMP '2024-06-24' GROUP BY ALL),
g AS (SELECT DISTINCT segment_id, TIMESTAMP '2024-06-24' + to_minutes(15 * k) AS bucket FROM road_segments CROSS JOIN range(672) i(k)),
t AS (SELECT g.segment_id, coalesce(v.v, 0) AS a, coalesce(w.v, 0) AS n, coalesce(p.f, 0) AS f FROM g
      LEFT JOIN v ON v.segment_id = g.segment_id AND v.bucket = g.bucket
      LEFT JOIN v w ON w.segment_id = g.segment_id AND w.bucket = g.bucket - INTERVAL 7 DAY
      LEFT JOIN p ON p.segment_id = g.segment_id AND p.at = g.bucket::TIME)
SELECT segment_id, sum(a)::BIGINT AS actual_vehicles, sum(f) AS forecast_vehicles, avg(abs(f - a)) AS mae,
       sqrt(avg((f - a) * (f - a))) AS rmse, avg(abs(n - a))::DOUBLE AS naive_mae
FROM t GROUP BY segment_id
"""


def accident_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the accident-risk model on the weeks before the last of June and
    report per segment how well it foresaw that week's accidents, beside a
    risk that is the same for every reading.

    Raises ``ValueError`` when the earlier weeks hold only one kind of reading.
    """
    start = F.lit(TEST_START).cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(TEST_DAYS), start)
    r = usable(spark, root, ["accident"]).where(F.col("accident").isin(0, 1) & is_grid_time("bucket"))
    r = r.where((F.col("bucket") >= F.lit(TRAINING_START).cast("timestamp_ntz")) & (F.col("bucket") < end))
    r = materialize(r.select("segment_id", "bucket", "velocity", "interval_cos", "interval_sin", "accident"), "risk_readings")
    train = r.where(F.col("bucket") < start)
    share = train.agg(F.avg("accident")).first()[0]
    if not share or share == 1:
        raise ValueError("the accident-risk model needs training readings with and without accidents")
    model = fit_risk_model(train, max_iter=200, tol=1e-12)
    tested = r.where(F.col("bucket") >= start).select("segment_id", "accident", risk_probability(model=model).alias("p"))
    tested = materialize(tested, "risk_scores")
    loss = lambda p: -F.log(F.when(F.col("accident") == 1, p).otherwise(F.lit(1.0) - p))
    scores = tested.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("accident").alias("accidents"),
        F.sum("p").alias("expected_accidents"),
        F.avg(loss(F.col("p"))).alias("log_loss"),
        F.avg(loss(F.lit(share))).alias("naive_log_loss"),
    )
    auc = group_auc(tested, ["segment_id"], "p", "accident")
    return scores.join(auc, "segment_id")
