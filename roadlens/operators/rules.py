"""Rule tables applied to observations: traffic periods, speed bands,
incident lane closures, scenario multipliers and bucket capacity.

Small fixed rules (periods, bands) compile into ``CASE`` expressions, so
tagging a row costs no join at all.  Rule tables that come from data
(incidents, scenarios) are expanded with ``explode`` into equi-join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.config import (
    BAND_RATE_UNIT,
    BUCKET_MINUTES,
    FULL_CLOSURE_LANES,
    LANES,
    SLOTS_PER_DAY,
    SPEED_BANDS,
    TRAFFIC_PERIODS,
    REGIMES,
)
from roadlens.functions.timecols import floor_to_bucket, weekday_flag


def _minutes(clock: str) -> int:
    h, m = clock.split(":")
    return int(h) * 60 + int(m)


def day_type(ts: Column | str) -> Column:
    return F.when(weekday_flag(ts), F.lit("weekday")).otherwise(F.lit("weekend"))


def tag_periods(df: DataFrame, ts: str = "bucket", periods: Sequence[tuple] = TRAFFIC_PERIODS) -> DataFrame:
    """Add ``day_type`` and the traffic ``period`` whose inclusive clock
    range holds the time (to the minute), with its ``speed_factor`` and
    ``vehicles_per_minute``; no match gives nulls."""
    t = F.col(ts)
    minute = F.hour(t) * 60 + F.minute(t)
    dtype = day_type(t)
    name = factor = rate = None
    for kind, period, lo, hi, speed_factor, per_minute in periods:
        cond = (dtype == kind) & minute.between(_minutes(lo), _minutes(hi))
        if name is None:
            name, factor, rate = (F.when(cond, F.lit(period)), F.when(cond, F.lit(float(speed_factor))), F.when(cond, F.lit(int(per_minute))))
        else:
            name, factor, rate = (name.when(cond, F.lit(period)), factor.when(cond, F.lit(float(speed_factor))), rate.when(cond, F.lit(int(per_minute))))
    return df.withColumns(
        {
            "day_type": F.when(t.isNotNull(), dtype),
            "period": name,
            "speed_factor": factor.cast("double"),
            "vehicles_per_minute": rate.cast("int"),
        }
    )


def speed_band(velocity: str = "velocity", bands: Sequence[tuple] = SPEED_BANDS) -> Column:
    """Band number whose ``(lo, hi]`` range holds the velocity."""
    v = F.col(velocity)
    expr = None
    for band, lo, hi, _ in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v > F.lit(float(lo)))
        if hi is not None:
            cond = cond & (v <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.cast("int")


def band_table(spark: SparkSession, bands: Sequence[tuple] = SPEED_BANDS) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("band", T.IntegerType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
            T.StructField("rate_per_200k", T.DoubleType()),
        ]
    )
    rows = [(b, None if lo is None else float(lo), None if hi is None else float(hi), float(r)) for b, lo, hi, r in bands]
    return spark.createDataFrame(rows, schema)


def speed_band_risk(df: DataFrame, bands: Sequence[tuple] = SPEED_BANDS) -> DataFrame:
    """Per speed band (all of them, empty ones with zeros): readings,
    accidents, and the accidents the band's reference rate expects."""
    counts = (
        df.withColumn("band", speed_band("velocity", bands))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("accident") == 1, 1)).alias("accidents"))
    )
    table = band_table(df.sparkSession, bands)
    return (
        table.join(counts, "band", "left")
        .withColumns(
            {
                "readings": F.coalesce("readings", F.lit(0)).cast("long"),
                "accidents": F.coalesce("accidents", F.lit(0)).cast("long"),
            }
        )
        .withColumn("expected_accidents", F.col("readings") * F.col("rate_per_200k") / F.lit(BAND_RATE_UNIT))
        .select("band", "lo", "hi", "rate_per_200k", "readings", "accidents", "expected_accidents")
    )


def closure_factor(lanes_open: Column | str) -> Column:
    """Capacity left by a closure: ``lanes_open / 3``, or ``0.25 / 3`` when
    every lane is closed."""
    lanes = F.col(lanes_open) if isinstance(lanes_open, str) else lanes_open
    return F.when(lanes == 0, F.lit(FULL_CLOSURE_LANES / LANES)).otherwise(lanes.cast("double") / F.lit(float(LANES)))


def incident_steps(incidents: DataFrame) -> DataFrame:
    """One row per incident and affected bucket: ``incident_id, segment_id,
    lanes_open, step, bucket``, where step 1 is the bucket after the one
    the incident was reported in.  Incidents are taken once per id, with
    known lanes and duration."""
    once = incidents.select("incident_id", "segment_id", "reported_at", "lanes_open", "duration_minutes").dropDuplicates(
        ["incident_id"]
    )
    valid = once.where(F.col("lanes_open").isNotNull() & F.col("duration_minutes").isNotNull()).withColumn(
        "_steps", F.floor(F.col("duration_minutes") / BUCKET_MINUTES).cast("int")
    )
    return (
        valid.where(F.col("_steps") >= 1)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("_steps"))))
        .withColumn("bucket", F.timestamp_add("MINUTE", F.col("step") * BUCKET_MINUTES, floor_to_bucket("reported_at")))
        .select("incident_id", "segment_id", "lanes_open", "step", "bucket")
    )


def incident_impact(incidents: DataFrame) -> DataFrame:
    """One row per ``(segment_id, bucket)`` affected by an incident: the
    smallest capacity factor among the incidents affecting it and their
    number.

    An incident affects the ``floor(duration / 15)`` buckets that follow the
    bucket it was reported in, across midnight if need be.  The interval is
    expanded with ``explode(sequence)`` (at most duration / 15 rows per
    incident) and merged with a partial aggregate.
    """
    expanded = incident_steps(incidents).withColumn("_factor", closure_factor("lanes_open"))
    return expanded.groupBy("segment_id", "bucket").agg(
        F.min("_factor").alias("capacity_factor"), F.count_distinct("incident_id").alias("incidents")
    )


def scenario_multipliers(scenarios: DataFrame, slots: int = SLOTS_PER_DAY, regimes: int = REGIMES) -> DataFrame:
    """One row per ``(scenario, slot, cluster_num)``: the scenario's travel-time
    multiplier where its rule covers both the slot (inclusive range) and the
    regime, otherwise 1.0.  An empty regime list covers nothing."""
    grid = (
        scenarios.select("scenario", "multiplier", "slot_from", "slot_to", "clusters")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
        .withColumn("cluster_num", F.explode(F.sequence(F.lit(0), F.lit(regimes - 1))))
    )
    covered = F.coalesce(F.array_contains("clusters", F.col("cluster_num")), F.lit(False)) & F.col("slot").between(
        F.col("slot_from"), F.col("slot_to")
    )
    return grid.select(
        "scenario",
        F.col("slot").cast("int"),
        F.col("cluster_num").cast("int"),
        F.when(covered, F.col("multiplier")).otherwise(F.lit(1.0)).alias("multiplier"),
    )


def congestion(volumes: DataFrame, segments: DataFrame) -> DataFrame:
    """Bucket volumes with the segment's capacity and the crowding factor
    ``capacity / volume`` when volume exceeds capacity, otherwise 1; null
    capacity and factor for a segment missing from ``segments``."""
    caps = segments.select("segment_id", F.col("capacity_per_bucket").alias("capacity"))
    joined = volumes.join(caps, "segment_id", "left")
    factor = (
        F.when(F.col("capacity").isNull(), F.lit(None).cast("double"))
        .when(F.col("volume") > F.col("capacity"), F.col("capacity") / F.col("volume"))
        .otherwise(F.lit(1.0))
    )
    return joined.withColumn("congestion_factor", factor)
