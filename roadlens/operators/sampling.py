"""Scenario forecasting: turning learned profiles into projected vehicles.

Every draw is keyed (see :mod:`roadlens.functions.draws`), so a forecast is
repeatable for a seed and does not change with partitioning or task retries.
Vehicles are generated once per segment and bucket and shared by all
scenarios, which then differ only by their rules (common random numbers make
scenario comparisons less noisy).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import (
    FORECAST_DAYS,
    FORECAST_START,
    SLOTS_PER_DAY,
    SLOW_CALIBRATION,
)
from roadlens.functions.draws import keyed_normal, keyed_uniform
from roadlens.functions.timecols import bucket_at_slot, weekday_flag

# Volume draws are redrawn while negative.  Each attempt fails with chance
# below 1/2 when the mean is not negative.  The first FIRST_ATTEMPTS draws
# are one short-circuit expression; the rare cells where all fail are
# resolved by exploding the remaining attempts, up to VOLUME_ATTEMPTS in all,
# which leaves a chance below 2^-64 that a cell finds none (it then gets 0).
FIRST_ATTEMPTS = 4
VOLUME_ATTEMPTS = 64
# Vehicles per generated chunk when expanding bucket volumes into rows, so a
# very busy bucket is spread over many tasks.
EXPANSION_CHUNK = 1 << 16
# Vehicles that one task expands, about.  Writing a forecast sorts a task's rows
# by folder, so a task that grew with the forecast would spill to disk.
VEHICLES_PER_TASK = 200_000


def forecast_cells(segments: DataFrame, start: str = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """One row per ``(segment_id, bucket)`` of the horizon, with its day,
    slot and weekday flag; generated by ``explode(sequence)``."""
    idx = F.explode(F.sequence(F.lit(0), F.lit(days * SLOTS_PER_DAY - 1))).alias("_i")
    cells = segments.select("segment_id", idx).withColumn("bucket", bucket_at_slot(start, "_i"))
    return cells.select(
        "segment_id",
        F.to_date("bucket").alias("forecast_day"),
        (F.col("_i") % SLOTS_PER_DAY).cast("int").alias("slot"),
        "bucket",
        weekday_flag("bucket").alias("weekday"),
    )


def scenario_names(scenarios: DataFrame) -> list[str]:
    """Names from a policy rule table, the list that every row is copied for."""
    return sorted(r["scenario"] for r in scenarios.select("scenario").distinct().collect())


def fan_out_scenarios(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One copy of every row per scenario name."""
    return df.withColumn("scenario", F.explode(F.array(*[F.lit(n) for n in names])))


def forecast_calendar(scenarios: DataFrame, segments: DataFrame, start: str = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """Every scenario, segment, day and slot of the horizon."""
    cells = forecast_cells(segments, start, days)
    return fan_out_scenarios(cells, scenario_names(scenarios)).select(
        "scenario", "segment_id", "forecast_day", "slot", "bucket", "weekday"
    )


def _trunc_nonneg(x: Column) -> Column:
    """Truncate toward zero; values in (-1, 0) give 0."""
    return F.when(x < 0, F.lit(0)).otherwise(F.floor(x)).cast("long")


def sample_volume(cells: DataFrame, profile: DataFrame, seed: int, keys: Sequence[str] = ("segment_id", "bucket")) -> DataFrame:
    """Draw each cell's vehicle count from its slot's volume profile
    (``mean_volume``, ``stddev_volume`` per ``segment_id, slot``).

    A normal draw truncated toward zero, redrawn while negative: the first
    of a fixed sequence of keyed draws above -1.  A null deviation gives
    ``floor(mean)``; a cell without a profile gets 0.
    """
    prof = profile.select("segment_id", "slot", F.col("mean_volume").alias("_m"), F.col("stddev_volume").alias("_s"))
    joined = cells.join(prof, ["segment_id", "slot"], "left")
    key_cols = [F.col(k) for k in keys]

    def draw(attempt: Column) -> Column:
        return F.col("_m") + F.col("_s") * keyed_normal(seed, "volume", *key_cols, attempt)

    first = F.coalesce(*[F.when(draw(F.lit(i)) > F.lit(-1.0), draw(F.lit(i))) for i in range(FIRST_ATTEMPTS)])
    fixed = F.when(F.col("_m").isNull(), F.lit(0)).when(F.col("_s").isNull() | (F.col("_s") == 0), _trunc_nonneg(F.col("_m")))
    staged = joined.withColumn("_fixed", fixed).withColumn("_x", F.when(F.col("_fixed").isNull(), first))
    settled = staged.where(F.col("_fixed").isNotNull() | F.col("_x").isNotNull()).withColumn(
        "volume", F.coalesce(F.col("_fixed"), _trunc_nonneg(F.col("_x")))
    )
    cell_cols = [c for c in staged.columns if c not in ("_fixed", "_x")]
    pending = staged.where(F.col("_fixed").isNull() & F.col("_x").isNull()).select(*cell_cols)
    tries = pending.withColumn("_try", F.explode(F.sequence(F.lit(FIRST_ATTEMPTS), F.lit(VOLUME_ATTEMPTS - 1)))).withColumn(
        "_x", draw(F.col("_try"))
    )
    ok = F.col("_x") > F.lit(-1.0)
    resolved = tries.groupBy(*cell_cols).agg(F.min_by(F.when(ok, F.col("_x")), F.when(ok, F.col("_try"))).alias("_x")).withColumn(
        "volume", F.coalesce(_trunc_nonneg(F.col("_x")), F.lit(0))
    )
    out_cols = [*cell_cols, "volume"]
    return settled.select(*out_cols).unionByName(resolved.select(*out_cols)).withColumn(
        "volume", F.col("volume").cast("long")
    ).drop("_m", "_s")


def expansion_tasks(volumes: DataFrame, each: int = VEHICLES_PER_TASK) -> int:
    """Number of tasks for :func:`expand_vehicle_rows` that each get about
    ``each`` vehicles, and at least the session's number of shuffle partitions."""
    vehicles = volumes.agg(F.sum("volume")).first()[0] or 0
    return max(int(volumes.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-vehicles // each))


def expand_vehicle_rows(
    volumes: DataFrame, chunk: int = EXPANSION_CHUNK, extra: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """One row per vehicle from per-bucket counts (``segment_id,
    forecast_day, bucket, volume``).

    ``id`` numbers each ``(segment_id, forecast_day)``'s vehicles 1, 2, ...
    in bucket order: the running volume of earlier buckets (a window over at
    most 96 buckets) plus the position.  Buckets are cut into chunks of
    ``chunk`` vehicles and the chunks range-partitioned by time before
    expansion, so a bucket holding a large share of all vehicles is expanded
    by many tasks, and each task covers few days (few output folders when
    the rows are written per day).  ``tasks`` is their number (default: the
    session's shuffle partitions).
    """
    extra = list(extra)
    day = Window.partitionBy("segment_id", "forecast_day").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = volumes.where(F.col("volume") > 0).withColumn("_before", F.coalesce(F.sum("volume").over(day), F.lit(0)))
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("volume") - 1) / F.lit(chunk)).cast("long")))
    )
    n = tasks or int(volumes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartitionByRange(n, "forecast_day", "bucket", "segment_id", "_chunk")
    lo = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    hi = F.least((F.col("_chunk") + F.lit(1)) * F.lit(chunk), F.col("volume"))
    rows = spread.withColumn("_pos", F.explode(F.sequence(lo, hi)))
    return rows.select(
        "segment_id",
        "forecast_day",
        (F.col("_before") + F.col("_pos")).cast("long").alias("id"),
        "bucket",
        F.col("volume").alias("count"),
        *extra,
    )


def cumulative_shares(shares: DataFrame, group: Sequence[str] = ("segment_id", "slot"), share: str = "share") -> DataFrame:
    """Per group, its regimes' cumulative share bounds as an ordered array of
    ``(cluster, hi)``; the last bound is exactly 1 so every draw lands."""
    group = list(group)
    w = Window.partitionBy(*group).orderBy("cluster_num")
    last = Window.partitionBy(*group)
    bounded = shares.withColumn("_hi", F.sum(share).over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_hi", F.when(F.col("cluster_num") == F.max("cluster_num").over(last), F.lit(1.0)).otherwise(F.col("_hi"))
    )
    return bounded.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col("cluster_num").alias("c"), F.col("_hi").alias("hi")))).alias("_bounds")
    )


def sample_cluster(
    rows: DataFrame,
    bounds: DataFrame,
    seed: int,
    keys: Sequence[str],
    group: Sequence[str] = ("segment_id", "slot"),
    name: str = "drawn_cluster",
    fallback: Column | None = None,
    regimes: int | None = None,
) -> DataFrame:
    """Draw each row's regime from its group's shares: the first regime whose
    cumulative bound exceeds a keyed uniform.  A row whose group has no
    profile uses ``fallback`` bounds (a column of the same shape) when
    given, else gets null; a regime with share 0 is never drawn.  If the most
    regimes that any group has are known (``regimes``), Spark compiles the
    comparisons with the bounds."""
    u = keyed_uniform(seed, "regime", *keys)
    joined = rows.join(bounds, list(group), "left").withColumn("_u", u)
    if fallback is not None:
        joined = joined.withColumn("_bounds", F.coalesce(F.col("_bounds"), fallback))
    if regimes:
        bound = [F.get("_bounds", F.lit(i)) for i in range(regimes)]
        pick = F.coalesce(*[F.when(F.col("_u") < b["hi"], b["c"]) for b in bound])
    else:
        pick = F.filter("_bounds", lambda b: F.col("_u") < b["hi"])[0]["c"]
    return joined.withColumn(name, pick.cast("int")).drop("_bounds", "_u")


def draw_travel_time(mean: Column, stddev: Column, multiplier: Column, z: Column) -> Column:
    """Normal and fast regimes: ``mean x k + stddev x z``; the spread is not
    scaled and a null deviation gives ``mean x k``; negative draws are kept."""
    return mean * multiplier + F.coalesce(stddev, F.lit(0.0)) * z


def slow_time_parameters(m: float, s: float, multiplier: Column) -> tuple[Column, Column]:
    """``mu = ln(m k - 0.032)`` and ``sigma = s / (m k) + 0.032``, null where
    ``m k <= 0.032``."""
    mk = F.lit(float(m)) * multiplier
    ok = mk > F.lit(SLOW_CALIBRATION)
    mu = F.when(ok, F.log(mk - F.lit(SLOW_CALIBRATION)))
    sigma = F.when(ok, F.lit(float(s)) / mk + F.lit(SLOW_CALIBRATION))
    return mu, sigma


def draw_slow_travel_time(mu: Column, sigma: Column, z: Column) -> Column:
    """Congested regime: ``exp(exp(mu + sigma z))``."""
    return F.exp(F.exp(mu + sigma * z))


def draw_accident(probability: Column, u: Column) -> Column:
    """Bernoulli draw: 1 with the given probability."""
    return (u < probability).cast("int")
