"""Reading validation job: quarantine readings that break a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import quality
from roadlens.plans.common import readings, work_dir

_COLUMNS = ["segment_id", "shard_name", "passed_at", "vehicle_type", "velocity", "accident"]


def split_readings(spark: SparkSession, root: str, quarantine_path: str, clean_path: str) -> tuple[DataFrame, DataFrame]:
    """Write quarantined ``(reading, reason)`` rows and rule-abiding readings
    to their own Parquet tables; return both, read back.

    Copies break the same rules, so readings are told apart before copies are
    dropped, and each side only shuffles its own."""
    broken = quality.breaks_rule()
    quality.quarantine(readings(spark, root, _COLUMNS, broken).drop("bucket")).write.mode("overwrite").parquet(quarantine_path)
    readings(spark, root, [*_COLUMNS, "received_at", "diagnostic"], ~broken).drop("bucket").write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(quarantine_path), spark.read.parquet(clean_path)


def reading_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every reading that breaks a rule, once per reason it breaks.  The
    quarantine and the rule-abiding readings are written to their own
    tables; the quarantine is returned as read back."""
    base = work_dir(spark, "reading_quality")
    bad, _ = split_readings(spark, root, f"{base}/quarantine", f"{base}/passing")
    return bad


READING_QUALITY_QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT reading_id, segment_id, shard_name, passed_at, vehicle_type, velocity, accident FROM sensor_readings),
c AS (SELECT *, lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vt,
             CASE WHEN regexp_full_match(shard_name, 'dt_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}')
                  THEN try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') END AS st
      FROM r),
reasons AS (
  SELECT reading_id, 'bad_velocity' AS reason, segment_id, shard_name FROM c
   WHERE velocity IS NULL OR velocity <= 0 OR velocity > 200
  UNION ALL
  SELECT reading_id, 'bad_vehicle_type', segment_id, shard_name FROM c
   WHERE vt IS NULL OR vt NOT IN ('car', 'suv', 'truck', '18_wheeler', 'service_vans')
  UNION ALL
  SELECT reading_id, 'bad_accident', segment_id, shard_name FROM c WHERE accident IS NULL OR accident NOT IN (0, 1)
  UNION ALL
  SELECT reading_id, 'bad_time', segment_id, shard_name FROM c
   WHERE passed_at IS NULL OR st IS NULL OR passed_at < st OR passed_at >= st + INTERVAL 15 MINUTE)
SELECT * FROM reasons
"""
