"""Incident jobs: which buckets lane closures affect, and how traffic
responds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.measures import travel_time
from roadlens.functions.timecols import is_grid_time, slot_of, weekday_flag
from roadlens.operators.rules import incident_impact as impact
from roadlens.operators.rules import incident_steps
from roadlens.plans.common import readings
from roadlens.sources.tables import read_table


def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """Buckets following each incident with the capacity factor its closures
    impose, the worst where incidents overlap."""
    return impact(read_table(spark, root, "incidents"))


_IMPACT_CTE = """
i AS (SELECT DISTINCT incident_id, segment_id, reported_at, lanes_open, duration_minutes FROM incidents
      WHERE lanes_open IS NOT NULL AND duration_minutes IS NOT NULL),
e AS (SELECT i.incident_id, i.segment_id,
             time_bucket(INTERVAL 15 MINUTE, i.reported_at) + to_minutes(15 * s.k) AS bucket,
             CASE WHEN lanes_open = 0 THEN 0.25 / 3 ELSE lanes_open / 3.0 END AS factor
      FROM i, LATERAL (SELECT unnest(range(1, (duration_minutes // 15) + 1)) AS k) s),
impact AS (SELECT segment_id, bucket, min(factor) AS capacity_factor, count(DISTINCT incident_id) AS incidents
           FROM e GROUP BY ALL)
"""

INCIDENT_IMPACT_SQL = f"WITH {_IMPACT_CTE} SELECT * FROM impact"


def incident_slowdown_report(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and capacity factor (1 for unaffected buckets): buckets,
    readings, mean speed and mean volume.  Readings are aggregated to
    buckets before the affected-bucket table is joined."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity"], F.col("velocity") > 0)
    per_bucket = r.groupBy("segment_id", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("velocity").alias("sv"))
    affected = impact(read_table(spark, root, "incidents")).select("segment_id", "bucket", "capacity_factor")
    tagged = per_bucket.join(affected, ["segment_id", "bucket"], "left").withColumn(
        "capacity_factor", F.coalesce("capacity_factor", F.lit(1.0))
    )
    out = tagged.groupBy("segment_id", "capacity_factor").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("n").alias("readings"), (F.sum("sv") / F.sum("n")).alias("mean_velocity")
    )
    return out.select(
        "segment_id",
        "capacity_factor",
        "buckets",
        F.col("readings").cast("long"),
        "mean_velocity",
        (F.col("readings") / F.col("buckets")).alias("mean_volume"),
    )


INCIDENT_SLOWDOWN_REPORT_SQL = f"""
WITH {_IMPACT_CTE},
r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket, velocity
      FROM sensor_readings),
t AS (SELECT r.*, coalesce(impact.capacity_factor, 1.0) AS capacity_factor
      FROM r LEFT JOIN impact USING (segment_id, bucket) WHERE r.velocity > 0)
SELECT segment_id, capacity_factor, count(DISTINCT bucket) AS buckets, count(*) AS readings,
       avg(velocity) AS mean_velocity, count(*) / count(DISTINCT bucket) AS mean_volume
FROM t GROUP BY ALL
"""


def incident_recovery_profile(spark: SparkSession, root: str) -> DataFrame:
    """How traffic recovers during a lane closure: per lanes left open and
    step (1 = the first bucket after the one the incident was reported in),
    the incidents reaching that step, the readings in their buckets, and
    mean speed and volume.  Readings are aggregated to buckets before the
    join with the expanded incident steps."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity"], F.col("velocity") > 0)
    per_bucket = r.groupBy("segment_id", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("velocity").alias("sv"))
    steps = incident_steps(read_table(spark, root, "incidents"))
    joined = steps.join(per_bucket, ["segment_id", "bucket"], "left")
    out = joined.groupBy("lanes_open", "step").agg(
        F.count_distinct("incident_id").alias("incidents"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
        (F.sum("sv") / F.sum("n")).alias("mean_velocity"),
    )
    return out.select(
        F.col("lanes_open").cast("int"),
        F.col("step").cast("int"),
        "incidents",
        F.col("readings").cast("long"),
        "mean_velocity",
        (F.col("readings") / F.col("incidents")).alias("mean_volume"),
    )


INCIDENT_RECOVERY_PROFILE_SQL = """
WITH i AS (SELECT DISTINCT incident_id, segment_id, reported_at, lanes_open, duration_minutes FROM incidents
           WHERE lanes_open IS NOT NULL AND duration_minutes IS NOT NULL),
s AS (SELECT i.incident_id, i.segment_id, i.lanes_open, k.step,
             time_bucket(INTERVAL 15 MINUTE, i.reported_at) + to_minutes(15 * k.step) AS bucket
      FROM i, LATERAL (SELECT unnest(range(1, (duration_minutes // 15) + 1)) AS step) k),
r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket, velocity
      FROM sensor_readings WHERE velocity > 0),
b AS (SELECT segment_id, bucket, count(*) AS n, sum(velocity) AS sv FROM r GROUP BY ALL)
SELECT s.lanes_open::INT AS lanes_open, s.step::INT AS step, count(DISTINCT s.incident_id) AS incidents,
       coalesce(sum(b.n), 0)::BIGINT AS readings, sum(b.sv) / sum(b.n) AS mean_velocity,
       coalesce(sum(b.n), 0) / count(DISTINCT s.incident_id) AS mean_volume
FROM s LEFT JOIN b USING (segment_id, bucket)
GROUP BY ALL
"""


def incident_delay_cost(spark: SparkSession, root: str) -> DataFrame:
    """What each incident cost drivers: the vehicles in the buckets it affects
    and the minutes they lost against normal traffic.

    Normal is the segment's mean travel time in the same slot on the same kind
    of day, over buckets that no incident affects; ``uncompared`` vehicles have
    none.  Incidents that affect one bucket share its delay, so that all delays
    add up to the delay of all affected vehicles.  Readings are summed to
    buckets before anything is joined.
    """
    incidents = read_table(spark, root, "incidents")
    timed = readings(spark, root, ["segment_id", "shard_name", "velocity"], F.col("velocity") > 0).where(is_grid_time("bucket"))
    per_bucket = timed.groupBy("segment_id", "bucket").agg(F.count("*").alias("n"), F.sum(travel_time("velocity")).alias("minutes"))
    affected = impact(incidents).select("segment_id", "bucket", F.col("incidents").alias("sharing"))
    alike = Window.partitionBy("segment_id", slot_of("bucket"), weekday_flag("bucket"))
    free = lambda c: F.sum(F.when(F.col("sharing").isNull(), F.col(c))).over(alike)
    normal = per_bucket.join(affected, ["segment_id", "bucket"], "left").withColumn("normal", free("minutes") / free("n"))
    caught = normal.where("sharing is not null").select(
        "segment_id", "bucket", "n", F.when(F.col("normal").isNull(), F.col("n")).alias("unknown"), ((F.col("minutes") - F.col("n") * F.col("normal")) / F.col("sharing")).alias("delay")
    )
    costs = incident_steps(incidents).join(caught, ["segment_id", "bucket"]).groupBy("incident_id").agg(F.sum("n").alias("n"), F.sum("unknown").alias("unknown"), F.sum("delay").alias("delay"))
    once = incidents.where("lanes_open is not null and duration_minutes is not null").select("incident_id", "segment_id", "reported_at").dropDuplicates(["incident_id"])
    return once.join(costs, "incident_id", "left").select(
        "incident_id",
        "segment_id",
        "reported_at",
        F.coalesce("n", F.lit(0)).cast("long").alias("vehicles"),
        F.coalesce("unknown", F.lit(0)).cast("long").alias("uncompared"),
        F.coalesce("delay", F.lit(0.0)).alias("delay_minutes"),
    )


_DELAY_CTE = f"""{_IMPACT_CTE},
r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket, 300 / velocity AS travel_time
      FROM sensor_readings WHERE velocity > 0),
t AS (SELECT r.*, impact.incidents AS sharing, bucket::TIME AS clock, isodow(bucket) < 6 AS weekday
      FROM r LEFT JOIN impact USING (segment_id, bucket) WHERE minute(bucket) % 15 = 0 AND second(bucket) = 0),
p AS (SELECT segment_id, clock, weekday, avg(travel_time) AS normal FROM t WHERE sharing IS NULL GROUP BY ALL),
d AS (SELECT t.*, normal FROM t LEFT JOIN p USING (segment_id, clock, weekday) WHERE sharing IS NOT NULL)
"""

INCIDENT_DELAY_COST_SQL = f"""
WITH {_DELAY_CTE}
SELECT i.incident_id, i.segment_id, i.reported_at, count(d.reading_id) AS vehicles,
       count(d.reading_id) FILTER (WHERE normal IS NULL) AS uncompared, coalesce(sum((travel_time - normal) / sharing), 0) AS delay_minutes
FROM i LEFT JOIN e ON e.incident_id = i.incident_id LEFT JOIN d ON d.segment_id = e.segment_id AND d.bucket = e.bucket
GROUP BY ALL
"""
