"""Scenario forecasting jobs.

A forecast projects every vehicle of the horizon (31 days from 1 July 2024)
under each policy scenario: bucket volumes are drawn from the history's
volume profile, expanded into vehicles, given a regime from the history's
regime shares and a travel time from the regime's profile scaled by the
scenario's multiplier; velocity comes from the two-segment velocity model
and the accident flag from the accident-risk model.  All of it is one
Spark plan: rules and profiles are small tables joined by equality keys,
and draws are keyed so the forecast is repeatable for a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import BASELINE_SCENARIO, FORECAST_DAYS, FORECAST_SEED, FORECAST_START
from roadlens.functions.draws import keyed_normal, keyed_uniform
from roadlens.functions.measures import root4
from roadlens.functions.timecols import cyclic_cos, cyclic_sin, weekday_flag
from roadlens.operators import profiles, sampling
from roadlens.operators.models import risk_probability, two_segment_root, predicted_velocity
from roadlens.operators.regimes import assign_regimes
from roadlens.operators.rules import scenario_multipliers
from roadlens.plans.common import forecasts, readings, work_dir
from roadlens.plans.modeling import fit_history_models, usable
from roadlens.sources.tables import read_table

FORECAST_KEY = ("scenario", "forecast_day", "id")


def apply_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """The travel-time multiplier every scenario applies to each slot and
    regime (1.0 where its rule does not apply)."""
    return scenario_multipliers(read_table(spark, root, "policy_scenarios"))


APPLY_SCENARIOS_SQL = """
SELECT p.scenario, s.slot::INT AS slot, c.cluster_num::INT AS cluster_num,
       CASE WHEN list_contains(p.clusters, c.cluster_num::INT) AND s.slot BETWEEN p.slot_from AND p.slot_to
            THEN p.multiplier ELSE 1.0 END AS multiplier
FROM policy_scenarios p CROSS JOIN range(96) s(slot) CROSS JOIN range(3) c(cluster_num)
"""


def forecast_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every scenario, segment, day and 15-minute slot of the horizon, with
    its bucket time and weekday flag."""
    return sampling.forecast_calendar(read_table(spark, root, "policy_scenarios"), read_table(spark, root, "road_segments"))


FORECAST_CALENDAR_SQL = """
SELECT p.scenario, s.segment_id, (TIMESTAMP '2024-07-01' + to_minutes(15 * i.k))::DATE AS forecast_day,
       (i.k % 96)::INT AS slot, TIMESTAMP '2024-07-01' + to_minutes(15 * i.k) AS bucket,
       isodow(TIMESTAMP '2024-07-01' + to_minutes(15 * i.k)) <= 5 AS weekday
FROM policy_scenarios p CROSS JOIN road_segments s CROSS JOIN range(31 * 96) i(k)
"""


def history_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root, ["segment_id", "shard_name"])
    return profiles.volume_distribution(r.where(F.col("bucket").isNotNull()), ["segment_id"])


def sample_volume(spark: SparkSession, root: str, seed: int = FORECAST_SEED) -> DataFrame:
    """Each known segment's vehicle count for every bucket of the horizon,
    drawn from the history volume profile of its slot."""
    cells = sampling.forecast_cells(read_table(spark, root, "road_segments"))
    drawn = sampling.sample_volume(cells, history_volume_profile(spark, root), seed)
    return drawn.select("segment_id", "bucket", "volume")


def regime_cdf_from_history(spark: SparkSession, root: str) -> DataFrame:
    labelled = assign_regimes(usable(spark, root))
    shares = profiles.regime_slot_shares(labelled, ["segment_id", "slot"], share_name="share")
    return sampling.cumulative_shares(shares, ["segment_id", "slot"])


def sample_cluster(spark: SparkSession, root: str, seed: int = FORECAST_SEED) -> DataFrame:
    """Each stored forecast vehicle's regime drawn from the history regime
    shares of its segment and slot (null without a profile); the draw is
    keyed by segment, day and id, not by scenario."""
    rows = forecasts(spark, root)
    drawn = sampling.sample_cluster(rows, regime_cdf_from_history(spark, root), seed, ["segment_id", "forecast_day", "id"])
    return drawn.select("scenario", "forecast_day", "id", "segment_id", "slot", "drawn_cluster")


def _baseline_profile(rows: DataFrame, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    return profiles.regime_slot_shares(
        rows.where((F.col("scenario") == baseline) & F.col("cluster_num").isNotNull()), ["segment_id", "slot"], share_name="share"
    ).select("segment_id", "slot", "cluster_num", F.col("mean_cluster_time").alias("_m"), F.col("stddev_cluster_time").alias("_s"))


def _multipliers(spark: SparkSession, root: str) -> DataFrame:
    return scenario_multipliers(read_table(spark, root, "policy_scenarios"))


def _with_multiplier(rows: DataFrame, mult: DataFrame) -> DataFrame:
    return rows.join(mult, ["scenario", "slot", "cluster_num"], "left").withColumn(
        "multiplier", F.coalesce("multiplier", F.lit(1.0))
    )


def sample_travel_time(spark: SparkSession, root: str, seed: int = FORECAST_SEED) -> DataFrame:
    """Travel times for normal and fast regimes drawn from the baseline regime
    profile, scaled by each scenario's multiplier (the spread is not)."""
    rows = forecasts(spark, root)
    prof = _baseline_profile(rows)
    picked = rows.where(F.col("cluster_num").isin(1, 2)).join(prof, ["segment_id", "slot", "cluster_num"], "inner")
    picked = _with_multiplier(picked, _multipliers(spark, root))
    z = keyed_normal(seed, "travel_time", *[F.col(k) for k in FORECAST_KEY])
    return picked.select(
        "scenario",
        "forecast_day",
        "id",
        "multiplier",
        sampling.draw_travel_time(F.col("_m"), F.col("_s"), F.col("multiplier"), z).alias("drawn_time"),
    )


def slow_log_parameters(rows: DataFrame, baseline: str = BASELINE_SCENARIO) -> tuple[float | None, float | None]:
    stats = profiles.log_time_stats(
        rows.where((F.col("scenario") == baseline) & (F.col("cluster_num") == 0)), ["scenario"]
    ).first()
    if stats is None:
        return None, None
    return stats["mean_log_time"], stats["stddev_log_time"]


def sample_slow_travel_time(spark: SparkSession, root: str, seed: int = FORECAST_SEED) -> DataFrame:
    """Congested-regime travel times from the doubly logarithmic model whose
    parameters come from the baseline's congested rows, scaled by each
    scenario's multiplier."""
    rows = forecasts(spark, root)
    m, s = slow_log_parameters(rows)
    picked = _with_multiplier(rows.where(F.col("cluster_num") == 0), _multipliers(spark, root))
    if m is None:
        mu = sigma = F.lit(None).cast("double")
    else:
        mu, sigma = sampling.slow_time_parameters(m, s or 0.0, F.col("multiplier"))
        sigma = F.lit(None).cast("double") if s is None else sigma
    z = keyed_normal(seed, "slow_time", *[F.col(k) for k in FORECAST_KEY])
    return picked.select(
        "scenario", "forecast_day", "id", mu.alias("mu"), sigma.alias("sigma"), sampling.draw_slow_travel_time(mu, sigma, z).alias("drawn_time")
    )


def sample_accident(spark: SparkSession, root: str, seed: int = FORECAST_SEED) -> DataFrame:
    """Each stored forecast vehicle's accident flag drawn from its scored
    accident probability."""
    rows = forecasts(spark, root).where(F.col("velocity").isNotNull())
    rows = rows.withColumns({"interval_cos": cyclic_cos("slot"), "interval_sin": cyclic_sin("slot")})
    p = risk_probability()
    u = keyed_uniform(seed, "accident", *[F.col(k) for k in FORECAST_KEY])
    return rows.withColumn("probability", p).select(
        "scenario", "forecast_day", "id", "probability", sampling.draw_accident(F.col("probability"), u).alias("drawn_accident")
    )


def project_forecast(
    spark: SparkSession,
    root: str,
    params: dict,
    scenarios: DataFrame,
    seed: int = FORECAST_SEED,
    start: str = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """The forecast plan: one row per projected vehicle and scenario, with
    ``scenario, forecast_day, id, segment_id, datetime, cluster_num,
    velocity, travel_time, accident``.

    ``params`` holds fitted models and the folder of history profiles (see
    :func:`roadlens.plans.modeling.fit_history_models`).  Vehicles, their
    regimes and their random draws are scenario-free; the scenario fan-out
    happens last, so scenarios differ only by their rules.
    """
    out = params["out_root"]
    volume_profile = spark.read.parquet(f"{out}/volume_profile")
    regime_profile = spark.read.parquet(f"{out}/regime_profile")
    cells = sampling.forecast_cells(volume_profile.select("segment_id").distinct(), start, days)
    volumes = sampling.sample_volume(cells, volume_profile, seed)
    vehicles = sampling.expand_vehicle_rows(volumes, tasks=sampling.expansion_tasks(volumes)).withColumn("slot", (F.hour("bucket") * 4 + F.floor(F.minute("bucket") / 15)).cast("int"))
    # Regime shares and travel-time profiles come from the segment's slot; a
    # segment-slot with no usable history falls back to the slot pooled over
    # all segments, then to the whole history (three regimes, inlined).
    by_slot = spark.read.parquet(f"{out}/regime_profile_by_slot")
    overall = params["overall_regimes"]
    cdf = sampling.cumulative_shares(regime_profile, ["segment_id", "slot"])
    cdf_slot = sampling.cumulative_shares(by_slot, ["slot"]).withColumnRenamed("_bounds", "_slot_bounds")
    running, overall_bounds = 0.0, []
    for i, (c, share, _, _) in enumerate(overall):
        running += share
        overall_bounds.append(F.struct(F.lit(int(c)).alias("c"), F.lit(1.0 if i == len(overall) - 1 else running).alias("hi")))
    vehicles = vehicles.join(cdf_slot, ["slot"], "left")
    fallback = F.coalesce(F.col("_slot_bounds"), F.array(*overall_bounds)) if overall_bounds else F.col("_slot_bounds")
    vehicles = sampling.sample_cluster(
        vehicles, cdf, seed, ["segment_id", "forecast_day", "id"], name="cluster_num", fallback=fallback, regimes=len(overall)
    ).drop("_slot_bounds")
    key = [F.col("segment_id"), F.col("forecast_day"), F.col("id")]
    vehicles = vehicles.withColumns(
        {
            "_z": keyed_normal(seed, "travel_time", *key),
            "_u": keyed_uniform(seed, "accident", *key),
            "weekday": weekday_flag("bucket").cast("int"),
            "interval_cos": cyclic_cos("slot"),
            "interval_sin": cyclic_sin("slot"),
        }
    )
    time_profile = regime_profile.select(
        "segment_id", "slot", "cluster_num", F.col("mean_cluster_time").alias("_m"), F.col("stddev_cluster_time").alias("_s")
    )
    slot_profile = by_slot.select(
        "slot", "cluster_num", F.col("mean_cluster_time").alias("_ms"), F.col("stddev_cluster_time").alias("_ss")
    )
    overall_m = {int(c): m for c, _, m, _ in overall}
    overall_s = {int(c): sd for c, _, _, sd in overall}

    def by_regime(values: dict) -> F.Column:
        expr = F.lit(None).cast("double")
        for c, v in values.items():
            expr = F.when(F.col("cluster_num") == c, F.lit(v).cast("double")).otherwise(expr)
        return expr

    vehicles = (
        vehicles.join(time_profile, ["segment_id", "slot", "cluster_num"], "left")
        .join(slot_profile, ["slot", "cluster_num"], "left")
        .withColumn("_use_segment", F.col("_m").isNotNull())
        .withColumn("_m", F.coalesce("_m", "_ms", by_regime(overall_m)))
        .withColumn("_s", F.when(F.col("_use_segment"), F.col("_s")).otherwise(F.coalesce("_ss", by_regime(overall_s))))
        .drop("_ms", "_ss", "_use_segment")
    )
    # Each vehicle looks up the multipliers of all scenarios at once.
    rule = F.struct("scenario", F.coalesce("multiplier", F.lit(1.0)).alias("multiplier"))
    rules = scenario_multipliers(scenarios).groupBy("slot", "cluster_num").agg(F.collect_list(rule).alias("_rules"))
    unchanged = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(1.0).alias("multiplier")) for n in sampling.scenario_names(scenarios)])
    rows = vehicles.join(F.broadcast(rules), ["slot", "cluster_num"], "left").select(*vehicles.columns, F.inline(F.coalesce("_rules", unchanged)))

    m, s = params.get("slow_log_mean"), params.get("slow_log_stddev")
    if m is None or s is None:
        slow = F.lit(None).cast("double")
    else:
        mu, sigma = sampling.slow_time_parameters(m, s if s is not None else 0.0, F.col("multiplier"))
        slow = sampling.draw_slow_travel_time(mu, sigma, F.col("_z"))
    normal = sampling.draw_travel_time(F.col("_m"), F.col("_s"), F.col("multiplier"), F.col("_z"))
    rows = rows.withColumn("travel_time", F.when(F.col("cluster_num") == 0, slow).otherwise(normal))
    rows = rows.withColumn("root4_travel_time", F.when(F.col("travel_time") > 0, root4("travel_time")))
    _, root_ = two_segment_root(params["threshold"], params["primary"], params["secondary"])
    rows = rows.withColumn("velocity", predicted_velocity(root_))
    rows = rows.withColumn("accident", sampling.draw_accident(risk_probability(model=params["risk"]), F.col("_u")))
    return rows.select(
        "scenario",
        "forecast_day",
        "id",
        "segment_id",
        F.col("bucket").alias("datetime"),
        "cluster_num",
        "velocity",
        "travel_time",
        F.coalesce("accident", F.lit(0)).alias("accident"),
    )


def write_forecast(forecast: DataFrame, path: str) -> None:
    """Write one folder per scenario and day; dynamic partition overwrite
    replaces exactly the (scenario, day) folders being written.  Ids rise by one
    from row to row, so they are stored as differences."""
    (
        forecast.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scenario", "forecast_day")
        .options(**{"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary#id": "false"})
        .parquet(path)
    )


def scenario_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit the history models, project every vehicle of the next 31 days under
    each policy scenario, write it per scenario and day, and return it as
    read back."""
    base = work_dir(spark, "scenario_forecast")
    params = fit_history_models(spark, root, f"{base}/models")
    forecast = project_forecast(spark, root, params, read_table(spark, root, "policy_scenarios"))
    write_forecast(forecast, f"{base}/forecast")
    return spark.read.parquet(f"{base}/forecast")
