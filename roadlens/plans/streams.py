"""Streaming jobs run over a folder's readings table: the table is read as a
stream source (one file or a folder of arriving files), processed to the
end, and the sink's contents returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.common import is_dir, work_dir
from roadlens.sources.tables import read_table, table_path
from roadlens.streaming import closures, feeds


def _source(spark: SparkSession, root: str, table: str = "sensor_readings") -> tuple[str, str | None]:
    """A folder of arriving files is the stream source itself; a single file
    is read from its folder with a file-name filter."""
    path = table_path(root, table)
    if is_dir(spark, path):
        return path, None
    return root, f"{table}.parquet"


def stream_observation_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Readings ingested as a stream into the day-partitioned observation
    table, retransmissions dropped."""
    base = work_dir(spark, "stream_ingest")
    source, glob = _source(spark, root)
    return feeds.ingest_observations(spark, source, f"{base}/table", f"{base}/checkpoint", glob)


STREAM_OBSERVATION_INGEST_SQL = """
SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S')::DATE AS day,
       try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS datetime,
       lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type, velocity,
       CASE WHEN velocity > 0 THEN 300.0 / velocity END AS travel_time, accident
FROM sensor_readings
"""


def stream_accident_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each accident reading emitted once as it arrives, with its segment's
    road name."""
    base = work_dir(spark, "stream_accidents")
    source, glob = _source(spark, root)
    segments = read_table(spark, root, "road_segments")
    return feeds.accident_feed(spark, source, segments, f"{base}/feed", f"{base}/checkpoint", glob)


STREAM_ACCIDENT_FEED_SQL = """
SELECT DISTINCT r.reading_id, r.segment_id, s.road_name, try_strptime(r.shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket,
       r.passed_at, r.received_at, lower(regexp_replace(r.vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type, r.velocity
FROM sensor_readings r LEFT JOIN road_segments s USING (segment_id)
WHERE r.accident = 1
"""


def stream_bucket_stats(spark: SparkSession, root: str, lateness_minutes: int = 120) -> DataFrame:
    """Per-segment, per-bucket statistics maintained from the readings
    stream, dropping readings that arrive too late."""
    base = work_dir(spark, "stream_bucket_stats")
    source, glob = _source(spark, root)
    return feeds.bucket_stats_stream(spark, source, f"{base}/out", f"{base}/checkpoint", lateness_minutes, glob)


STREAM_BUCKET_STATS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket,
                  received_at, velocity, accident FROM sensor_readings)
SELECT segment_id, bucket, count(*) AS volume, count(*) FILTER (WHERE velocity >= 70) AS speeders,
       count(*) FILTER (WHERE accident = 1) AS accidents, avg(velocity) AS mean_velocity
FROM r WHERE NOT coalesce(received_at > bucket + INTERVAL 135 MINUTE, false)
GROUP BY ALL
"""


def stream_closure_report(spark: SparkSession, root: str, lateness_minutes: int = 120) -> DataFrame:
    """Vehicles that passed during each lane closure and their mean speed, from
    the incidents and readings streams; closures that outlast both streams are
    reported with what was seen."""
    base = work_dir(spark, "stream_closures")
    incidents, incidents_filter = _source(spark, root, "incidents")
    source, glob = _source(spark, root)
    report = closures.closure_report(
        spark, incidents, source, f"{base}/out", f"{base}/checkpoint", lateness_minutes, incidents_filter=incidents_filter, readings_filter=glob
    )
    return report.unionByName(closures.unfinished_closures(spark, f"{base}/out"))


STREAM_CLOSURE_REPORT_SQL = """
WITH i AS (SELECT DISTINCT incident_id, segment_id, reported_at, reported_at + to_minutes(duration_minutes) AS ended_at, lanes_open
           FROM incidents WHERE duration_minutes IS NOT NULL),
r AS (SELECT DISTINCT reading_id, segment_id, passed_at, velocity FROM sensor_readings WHERE received_at <= passed_at + INTERVAL 2 HOUR)
SELECT i.*, count(r.reading_id) AS vehicles, avg(r.velocity) FILTER (r.velocity > 0) AS mean_velocity
FROM i LEFT JOIN r ON r.segment_id = i.segment_id AND r.passed_at >= i.reported_at AND r.passed_at < i.ended_at
GROUP BY ALL
"""
