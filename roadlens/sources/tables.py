"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids inference, fixes column types across
files, and lets Spark prune unread columns at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("shard_name", T.StringType()),
        T.StructField("passed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("accident", T.IntegerType()),
        T.StructField("diagnostic", T.StringType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("lanes_open", T.IntegerType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("cleared_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

FORECAST_ROWS = T.StructType(
    [
        T.StructField("scenario", T.StringType()),
        T.StructField("forecast_day", T.DateType()),
        T.StructField("id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("cluster_num", T.StringType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("travel_time", T.DoubleType()),
        T.StructField("accident", T.IntegerType()),
    ]
)

ROAD_SEGMENTS = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("speed_limit_mph", T.IntegerType()),
        T.StructField("capacity_per_bucket", T.IntegerType()),
        T.StructField("length_miles", T.DoubleType()),
    ]
)

POLICY_SCENARIOS = T.StructType(
    [
        T.StructField("scenario", T.StringType()),
        T.StructField("multiplier", T.DoubleType()),
        T.StructField("slot_from", T.IntegerType()),
        T.StructField("slot_to", T.IntegerType()),
        T.StructField("clusters", T.ArrayType(T.IntegerType())),
        T.StructField("description", T.StringType()),
    ]
)

SHARD_TABLES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "incidents": INCIDENTS,
    "forecast_rows": FORECAST_ROWS,
    "road_segments": ROAD_SEGMENTS,
    "policy_scenarios": POLICY_SCENARIOS,
    "shard_tables": SHARD_TABLES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a
    folder of part files) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
