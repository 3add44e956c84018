"""Validating raw readings.

Each rule yields a reason code; a reading breaking several rules yields
every reason.  Rule-abiding readings pass on; the rest go to a quarantine
table for inspection.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import BUCKET_MINUTES, MAX_PLAUSIBLE_MPH, VEHICLE_TYPES
from roadlens.functions.text import clean_vehicle_type
from roadlens.functions.timecols import shard_time


def reading_rules() -> list[tuple[str, Column]]:
    """``(reason, broken)`` pairs; ``broken`` is never null."""
    v = F.col("velocity")
    t = clean_vehicle_type("vehicle_type")
    st = shard_time("shard_name")
    end = F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES), st)
    passed = F.col("passed_at")
    return [
        ("bad_velocity", v.isNull() | (v <= 0) | (v > MAX_PLAUSIBLE_MPH)),
        ("bad_vehicle_type", t.isNull() | ~t.isin(*VEHICLE_TYPES)),
        ("bad_accident", F.col("accident").isNull() | ~F.col("accident").isin(0, 1)),
        ("bad_time", passed.isNull() | st.isNull() | (passed < st) | (passed >= end)),
    ]


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``, the array of broken rules (empty when none)."""
    checks = [F.when(F.coalesce(broken, F.lit(True)), F.lit(reason)) for reason, broken in reading_rules()]
    return df.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def breaks_rule() -> Column:
    """Whether a reading breaks any rule."""
    return reduce(or_, [F.coalesce(broken, F.lit(True)) for _, broken in reading_rules()])


def quarantine(df: DataFrame) -> DataFrame:
    """One row per ``(reading_id, reason)`` broken."""
    return with_reasons(df).select(
        "reading_id", F.explode("reasons").alias("reason"), "segment_id", "shard_name"
    )
