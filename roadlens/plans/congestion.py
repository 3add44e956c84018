"""Jams, peak hours and the drift of the congested regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import BUCKET_MINUTES, SLOTS_PER_DAY
from roadlens.functions.timecols import is_grid_time, slot_of
from roadlens.operators.regimes import assign_regimes
from roadlens.plans.common import materialize, readings
from roadlens.plans.modeling import _REGIME_CTE, _USABLE_CTE, usable
from roadlens.sources.tables import read_table


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Usable readings in a bucket, with their regime; written once, since the
    ranking of the regimes and the report both read them."""
    rows = usable(spark, root).select("segment_id", "bucket", "velocity", "travel_time")
    return assign_regimes(materialize(rows, "bucket_readings")).where(F.col("bucket").isNotNull())


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every traffic jam: each unbroken run of buckets in which most readings
    of a segment are congested, with its start, end, vehicles and speeds."""
    buckets = (
        _labelled(spark, root)
        .where(is_grid_time("bucket"))
        .groupBy("segment_id", "bucket")
        .agg(F.count("*").alias("n"), F.count(F.when(F.col("cluster_num") == 0, 1)).alias("slow"), F.sum("velocity").alias("speed"))
        .where(2 * F.col("slow") > F.col("n"))
    )
    # Buckets that follow each other keep the same distance to their place in the list.
    place = F.row_number().over(Window.partitionBy("segment_id").orderBy("bucket"))
    number = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("bucket")) / BUCKET_MINUTES
    runs = buckets.withColumn("run", number.cast("long") - place)
    return runs.groupBy("segment_id", "run").agg(
        F.min("bucket").alias("started_at"),
        F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES), F.max("bucket")).alias("ended_at"),
        F.count("*").alias("buckets"),
        F.sum("n").alias("vehicles"),
        (F.sum("speed") / F.sum("n")).alias("mean_velocity"),
        F.min(F.col("speed") / F.col("n")).alias("lowest_velocity"),
    ).drop("run")


CONGESTION_EPISODES_SQL = f"""
WITH {_USABLE_CTE}, {_REGIME_CTE},
b AS (SELECT segment_id, bucket, count(*) AS n, sum(velocity) AS speed FROM reg
      WHERE minute(bucket) % 15 = 0 AND second(bucket) = 0
      GROUP BY ALL HAVING 2 * count(*) FILTER (WHERE cluster_num = 0) > count(*)),
s AS (SELECT *, CASE WHEN lag(bucket) OVER w = bucket - INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS fresh FROM b WINDOW w AS (PARTITION BY segment_id ORDER BY bucket)),
e AS (SELECT *, sum(fresh) OVER (PARTITION BY segment_id ORDER BY bucket) AS episode FROM s)
SELECT segment_id, min(bucket) AS started_at, max(bucket) + INTERVAL 15 MINUTE AS ended_at, count(*) AS buckets, sum(n)::BIGINT AS vehicles,
       sum(speed) / sum(n) AS mean_velocity, min(speed / n) AS lowest_velocity
FROM e GROUP BY segment_id, episode
"""


def regime_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How the congested regime's share and travel time move from week to week
    on each segment, beside the segment's pooled figures: a profile that has
    gone stale shows as weeks far from it."""
    slow = F.col("cluster_num") == 0
    day = F.to_date("bucket")
    days = (
        _labelled(spark, root)
        .groupBy("segment_id", day.alias("day"))
        .agg(F.count("*").alias("n"), F.count(F.when(slow, 1)).alias("slow"), F.sum(F.when(slow, F.col("travel_time"))).alias("slow_time"))
    )
    monday = F.date_sub("day", F.weekday("day"))
    weeks = days.groupBy("segment_id", monday.alias("week")).agg(
        F.count("*").alias("days"), F.sum("n").alias("readings"), F.sum("slow").alias("slow"), F.sum("slow_time").alias("slow_time")
    )
    segment, order = Window.partitionBy("segment_id"), Window.partitionBy("segment_id").orderBy("week")
    share, time = F.col("slow") / F.col("readings"), F.try_divide("slow_time", "slow")
    follows = F.lag("week").over(order) == F.date_sub("week", 7)
    change = lambda c: F.when(follows, F.col(c) - F.lag(c).over(order))
    return weeks.withColumns({"congested_share": share, "congested_time": time}).select(
        "segment_id",
        "week",
        "days",
        "readings",
        "congested_share",
        "congested_time",
        change("congested_share").alias("share_change"),
        change("congested_time").alias("time_change"),
        (F.sum("slow").over(segment) / F.sum("readings").over(segment)).alias("profile_share"),
        F.try_divide(F.sum("slow_time").over(segment), F.sum("slow").over(segment)).alias("profile_time"),
    )


REGIME_DRIFT_REPORT_SQL = f"""
WITH {_USABLE_CTE}, {_REGIME_CTE},
x AS (SELECT *, date_trunc('week', bucket)::DATE AS week FROM reg WHERE bucket IS NOT NULL),
w AS (SELECT segment_id, week, count(DISTINCT bucket::DATE) AS days, count(*) AS readings,
             count(*) FILTER (WHERE cluster_num = 0) / count(*) AS congested_share,
             avg(travel_time) FILTER (WHERE cluster_num = 0) AS congested_time FROM x GROUP BY ALL),
p AS (SELECT segment_id, count(*) FILTER (WHERE cluster_num = 0) / count(*) AS profile_share,
             avg(travel_time) FILTER (WHERE cluster_num = 0) AS profile_time FROM x GROUP BY ALL)
SELECT w.*, w.congested_share - b.congested_share AS share_change, w.congested_time - b.congested_time AS time_change, profile_share, profile_time
FROM w LEFT JOIN w b ON b.segment_id = w.segment_id AND b.week = w.week - 7 JOIN p ON p.segment_id = w.segment_id
"""


def peak_hour_report(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's busiest hour of every day, how evenly traffic fills it
    and how close it comes to the segment's capacity.

    An hour is any four buckets in a row within the day; of equal ones the
    earliest counts.  Each bucket is copied to the at most four hours it lies in,
    after readings have been summed to buckets.
    """
    moving = F.when(F.col("velocity") > 0, F.col("velocity"))
    buckets = (
        readings(spark, root, ["segment_id", "shard_name", "velocity"])
        .where(is_grid_time("bucket"))
        .groupBy("segment_id", "bucket")
        .agg(F.count("*").alias("n"), F.sum(moving).alias("speed"), F.count(moving).alias("moving"))
    )
    slot, last = slot_of("bucket"), SLOTS_PER_DAY - 4
    first = F.explode(F.sequence(F.greatest(slot - 3, F.lit(0)), F.least(slot, F.lit(last))))
    hours = buckets.withColumn("first", first).groupBy("segment_id", F.to_date("bucket").alias("day"), "first").agg(
        F.sum("n").alias("vehicles"), F.max("n").alias("fullest"), F.sum("speed").alias("speed"), F.sum("moving").alias("moving")
    )
    # Every fourth hour together cover the day once.
    whole = F.sum(F.when(F.col("first") % 4 == 0, F.col("vehicles")))
    peak = F.max_by(F.struct("first", "vehicles", "fullest", "speed", "moving"), F.struct(F.col("vehicles"), -F.col("first")))
    days = hours.groupBy("segment_id", "day").agg(peak.alias("peak"), whole.alias("readings")).select("segment_id", "day", "peak.*", "readings")
    capacity = read_table(spark, root, "road_segments").select("segment_id", "capacity_per_bucket")
    return days.join(capacity, "segment_id", "left").select(
        "segment_id",
        "day",
        F.timestamp_add("MINUTE", F.col("first") * BUCKET_MINUTES, F.col("day").cast("timestamp_ntz")).alias("peak_start"),
        F.col("vehicles").alias("peak_vehicles"),
        (F.col("vehicles") / F.col("readings")).alias("day_share"),
        (F.col("vehicles") / (4 * F.col("fullest"))).alias("peak_hour_factor"),
        F.try_divide("vehicles", 4 * F.col("capacity_per_bucket")).alias("capacity_use"),
        F.try_divide("speed", "moving").alias("mean_velocity"),
    )


PEAK_HOUR_REPORT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket, velocity FROM sensor_readings),
t AS (SELECT *, bucket::DATE AS day, hour(bucket) * 4 + minute(bucket) // 15 AS slot FROM r WHERE minute(bucket) % 15 = 0 AND second(bucket) = 0),
b AS (SELECT segment_id, day, slot, count(*) AS n FROM t GROUP BY ALL),
h AS (SELECT segment_id, day, s.first, sum(n) AS vehicles, max(n) AS fullest FROM b, range(93) s(first) WHERE slot BETWEEN s.first AND s.first + 3 GROUP BY ALL),
p AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY segment_id, day ORDER BY vehicles DESC, first) = 1)
SELECT p.segment_id, p.day, p.day + to_minutes(15 * p.first::INT) AS peak_start, p.vehicles::BIGINT AS peak_vehicles, p.vehicles / count(*) AS day_share,
       p.vehicles / (4 * p.fullest) AS peak_hour_factor, p.vehicles / nullif(4 * g.capacity_per_bucket, 0) AS capacity_use,
       avg(velocity) FILTER (WHERE velocity > 0 AND slot BETWEEN p.first AND p.first + 3) AS mean_velocity
FROM p JOIN t USING (segment_id, day) LEFT JOIN road_segments g ON g.segment_id = p.segment_id
GROUP BY p.segment_id, p.day, p.first, p.vehicles, p.fullest, g.capacity_per_bucket
"""
