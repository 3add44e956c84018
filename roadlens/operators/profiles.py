"""Aggregates over readings and forecasts: bucket statistics, time-of-day
profiles, volume distributions and regime summaries.

All are ``groupBy().agg()`` plans, so Spark aggregates partially on the map
side before shuffling on the grouping keys; a hot segment or bucket only
costs one partial row per task.  Windows appear only over already-aggregated
tables whose groups are bounded (three regimes per slot, thirty days per
slot).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import MINUTES_PER_SEGMENT_MPH, SEGMENT_MILES, SPEEDER_MPH, VEHICLE_MILES_UNIT
from roadlens.functions.timecols import cyclic_cos, cyclic_sin, slot_of


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def eight_stats(velocity: str = "velocity", time: str = "travel_time") -> list[Column]:
    """Mean, sample deviation, minimum and maximum of velocity and of travel
    time, over non-null values; the deviation is null for one value."""
    v, t = F.col(velocity), F.col(time)
    return [
        F.avg(v).alias("mean_vel"),
        F.stddev_samp(v).alias("stddev_vel"),
        F.min(v).alias("min_vel"),
        F.max(v).alias("max_vel"),
        F.avg(t).alias("mean_time"),
        F.stddev_samp(t).alias("stddev_time"),
        F.min(t).alias("min_time"),
        F.max(t).alias("max_time"),
    ]


def bucket_volume(df: DataFrame, keys: Sequence[str] = ("segment_id", "bucket"), name: str = "volume") -> DataFrame:
    """Rows per bucket."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def bucket_indicators(df: DataFrame, keys: Sequence[str] = ("segment_id", "bucket")) -> DataFrame:
    """Per bucket: volume, speeders (velocity >= 70), accidents and the mean
    of non-null velocity."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("volume"),
        count_if(F.col("velocity") >= SPEEDER_MPH).alias("speeders"),
        count_if(F.col("accident") == 1).alias("accidents"),
        F.avg("velocity").alias("mean_velocity"),
    )


def time_of_day_summary(df: DataFrame, keys: Sequence[str] = ("segment_id", "slot", "vehicle_type")) -> DataFrame:
    """Per key: row count and the eight velocity and travel-time statistics."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), *eight_stats())


def volume_distribution(
    df: DataFrame, keys: Sequence[str] = ("segment_id",), ts: str = "bucket", weighting: str = "row"
) -> DataFrame:
    """Per ``keys`` and slot: the distribution of bucket volume.

    With ``weighting="row"`` (the profile forecasts draw from) it is the
    volume seen by a reading: each reading carries ``v``, its bucket's
    volume, so a bucket weighs by its own volume, ``mean = sum(v^2) /
    sum(v)``, and the sample deviation is taken over readings.  With
    ``weighting="bucket"`` every observed bucket weighs the same.

    Works on the bucket-volume table (one row per bucket).
    """
    return volume_profile(bucket_volume(df, [*keys, ts], "v").withColumn("slot", slot_of(ts)), keys, weighting)


def volume_profile(buckets: DataFrame, keys: Sequence[str] = ("segment_id",), weighting: str = "row") -> DataFrame:
    """:func:`volume_distribution` of buckets whose volumes ``v`` are known.  The
    mean is found first, so that the deviation does not suffer cancellation."""
    keys = list(keys)
    if weighting == "bucket":
        out = buckets.groupBy(*keys, "slot").agg(
            F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean_volume"), F.stddev_samp("v").alias("stddev_volume")
        )
        return out.select(
            *keys,
            "slot",
            cyclic_cos("slot").alias("interval_cos"),
            cyclic_sin("slot").alias("interval_sin"),
            "count",
            "mean_volume",
            "stddev_volume",
        )
    if weighting != "row":
        raise ValueError(f"weighting must be 'row' or 'bucket', not {weighting!r}")
    v = F.col("v").cast("double")
    of_slot = Window.partitionBy(*keys, "slot")
    spread = (
        buckets.withColumn("_mean", F.sum(v * v).over(of_slot) / F.sum(v).over(of_slot))
        .groupBy(*keys, "slot")
        .agg(
            F.sum("v").alias("count"),
            F.first("_mean").alias("mean_volume"),
            F.sum(v * (v - F.col("_mean")) * (v - F.col("_mean"))).alias("_ss"),
        )
    )
    return spread.select(
        *keys,
        "slot",
        cyclic_cos("slot").alias("interval_cos"),
        cyclic_sin("slot").alias("interval_sin"),
        F.col("count").cast("long").alias("count"),
        "mean_volume",
        F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("stddev_volume"),
    )


def regime_summary(df: DataFrame, keys: Sequence[str] = ("scenario", "segment_id", "cluster_num")) -> DataFrame:
    """Per regime: size, speeders and the eight statistics."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        count_if(F.col("velocity") >= SPEEDER_MPH).alias("speeders_count"),
        *eight_stats(),
    )


def regime_slot_shares(
    df: DataFrame,
    group: Sequence[str] = ("scenario", "segment_id", "slot"),
    regime: str = "cluster_num",
    share_name: str = "cluster_percentages",
) -> DataFrame:
    """Per group and regime: rows, travel-time mean and sample deviation, the
    group's total rows and the regime's share of them (shares of a group sum
    to 1).  The window runs over the aggregated table, at most one row per
    regime in each group."""
    group = list(group)
    counts = df.groupBy(*group, regime).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("travel_time").alias("mean_cluster_time"),
        F.stddev_samp("travel_time").alias("stddev_cluster_time"),
    )
    total = F.sum("count").over(Window.partitionBy(*group))
    return counts.withColumn("sum_counts", total).withColumn(
        share_name, F.col("count") / F.col("sum_counts")
    )


def log_time_stats(df: DataFrame, keys: Sequence[str] = ("scenario",)) -> DataFrame:
    """Rows, mean and sample deviation of ``ln(travel_time)`` over rows with a
    positive travel time."""
    return (
        df.where(F.col("travel_time") > 0)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.log("travel_time")).alias("mean_log_time"),
            F.stddev_samp(F.log("travel_time")).alias("stddev_log_time"),
        )
    )


def accident_rate(accidents: Column | str, vehicles: Column | str) -> Column:
    """Accidents per million vehicle-miles."""
    accidents, vehicles = (F.col(c) if isinstance(c, str) else c for c in (accidents, vehicles))
    return accidents / (vehicles * F.lit(SEGMENT_MILES) / F.lit(VEHICLE_MILES_UNIT))


def exploration_indicators(buckets: DataFrame, keys: Sequence[str] = ("segment_id",)) -> DataFrame:
    """Per ``keys``, from the indicators of each bucket: accident rate
    (counting buckets with an accident), percentage of speeders, the mean of
    bucket mean speeds weighted by volume (buckets without one skipped), and
    the travel time that speed implies."""
    speed, volume = F.col("mean_velocity"), F.col("volume")
    out = buckets.groupBy(*keys).agg(
        F.sum("volume").cast("long").alias("vehicles"),
        F.sum("speeders").cast("long").alias("speeders"),
        F.sum("accidents").cast("long").alias("accident_rows"),
        F.count(F.when((F.col("accidents") > 0) & F.col("bucket").isNotNull(), 1)).alias("accident_buckets"),
        (F.sum(speed * volume) / F.sum(F.when(speed.isNotNull(), volume))).alias("mean_velocity"),
    )
    return out.select(
        *keys,
        "vehicles",
        "speeders",
        "accident_rows",
        "accident_buckets",
        accident_rate("accident_buckets", "vehicles").alias("accident_rate"),
        (F.lit(100.0) * F.col("speeders") / F.col("vehicles")).alias("speeding_pct"),
        "mean_velocity",
        F.try_divide(F.lit(MINUTES_PER_SEGMENT_MPH), F.col("mean_velocity")).alias("implied_minutes"),
    )
