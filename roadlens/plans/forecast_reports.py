"""Reports over stored scenario forecasts.

Forecast rows are read once per ``(scenario, forecast_day, id)``, their time
parsed from either stored format and their regime read as an integer.
Every aggregate groups by ``scenario`` first, so one plan scores all
scenarios; each scenario is scored on its own rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import (
    BASELINE_SCENARIO,
    FORECAST_DAYS,
    HISTORY_DAYS,
    HISTORY_START,
    SPEEDER_MPH,
)
from roadlens.functions.timecols import cyclic_cos, cyclic_sin, slot_of
from roadlens.operators import profiles
from roadlens.operators.models import risk_probability, silhouette_by_group
from roadlens.operators.moments import merge_moments, moments
from roadlens.plans.common import forecasts, materialize, readings, work_dir
from roadlens.sources.files import json_summary_scan, json_summary_sink
from roadlens.sources.forecasts import parse_forecasts, unparsed_time_count
from roadlens.sources.tables import read_table

LOG = logging.getLogger(__name__)

# Reference SQL (DuckDB): stored rows once per key, typed.
_FORECAST_CTE = """
f0 AS (SELECT DISTINCT * FROM forecast_rows),
f AS (SELECT scenario, forecast_day, id, segment_id,
             CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{3}Z)?')
                  THEN try_strptime(replace(datetime[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS bucket,
             CASE WHEN regexp_full_match(trim(cluster_num), '[+-]?[0-9]+') THEN TRY_CAST(trim(cluster_num) AS INTEGER) END AS cluster_num,
             velocity, travel_time, accident
      FROM f0),
fs AS (SELECT *, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot FROM f)
"""


def typed_forecast_read(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast rows, repeats kept, with the time parsed from either
    format and the regime as an integer; rows whose time does not parse are
    left out, and their number is logged (see
    :func:`unparsed_forecast_times`)."""
    raw = read_table(spark, root, "forecast_rows")
    skipped = unparsed_time_count(raw)
    if skipped:
        LOG.warning("%d stored forecast rows have a time that does not parse; they are left out", skipped)
    return parse_forecasts(raw).where(F.col("bucket").isNotNull())


def unparsed_forecast_times(spark: SparkSession, root: str) -> int:
    """How many stored forecast rows have a time that does not parse."""
    return unparsed_time_count(read_table(spark, root, "forecast_rows"))


TYPED_FORECAST_READ_SQL = """
SELECT scenario, forecast_day, id, segment_id,
       try_strptime(replace(datetime[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS bucket,
       CASE WHEN regexp_full_match(trim(cluster_num), '[+-]?[0-9]+') THEN TRY_CAST(trim(cluster_num) AS INTEGER) END AS cluster_num,
       velocity, travel_time, accident
FROM forecast_rows
WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{3}Z)?')
  AND try_strptime(replace(datetime[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def _with_regime(spark: SparkSession, root: str) -> DataFrame:
    return forecasts(spark, root).where(F.col("cluster_num").isNotNull())


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario, segment and regime: size, speeders and the speed and
    travel-time statistics."""
    return profiles.regime_summary(_with_regime(spark, root), ["scenario", "segment_id", "cluster_num"])


_EIGHT = """avg(velocity) AS mean_vel, stddev_samp(velocity) AS stddev_vel, min(velocity) AS min_vel, max(velocity) AS max_vel,
       avg(travel_time) AS mean_time, stddev_samp(travel_time) AS stddev_time, min(travel_time) AS min_time, max(travel_time) AS max_time"""

CLUSTER_SUMMARY_SQL = f"""
WITH {_FORECAST_CTE}
SELECT scenario, segment_id, cluster_num, count(*) AS count, count(*) FILTER (WHERE velocity >= 70) AS speeders_count,
       {_EIGHT}
FROM fs WHERE cluster_num IS NOT NULL GROUP BY ALL
"""


def cluster_slot_share(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario, segment and slot: each regime's share of vehicles and its
    travel-time mean and deviation, the regime profile of a forecast."""
    out = profiles.regime_slot_shares(_with_regime(spark, root), ["scenario", "segment_id", "slot"])
    return out.select(
        "scenario", "segment_id", "slot", "cluster_num", "count", "mean_cluster_time", "stddev_cluster_time", "sum_counts", "cluster_percentages"
    )


CLUSTER_SLOT_SHARE_SQL = f"""
WITH {_FORECAST_CTE},
c AS (SELECT scenario, segment_id, slot, cluster_num, count(*) AS count, avg(travel_time) AS mean_cluster_time,
             stddev_samp(travel_time) AS stddev_cluster_time
      FROM fs WHERE cluster_num IS NOT NULL GROUP BY ALL)
SELECT *, sum(count) OVER (PARTITION BY scenario, segment_id, slot)::BIGINT AS sum_counts,
       count / sum(count) OVER (PARTITION BY scenario, segment_id, slot) AS cluster_percentages
FROM c
"""


def slow_cluster_log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: mean and deviation of log travel time in the congested
    regime, the parameters of congested travel-time draws."""
    f = _with_regime(spark, root).where(F.col("cluster_num") == 0)
    return profiles.log_time_stats(f, ["scenario"])


SLOW_CLUSTER_LOG_STATS_SQL = f"""
WITH {_FORECAST_CTE}
SELECT scenario, count(*) AS rows, avg(ln(travel_time)) AS mean_log_time, stddev_samp(ln(travel_time)) AS stddev_log_time
FROM fs WHERE cluster_num = 0 AND travel_time > 0 GROUP BY ALL
"""


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of each scenario's regime labelling on (velocity,
    travel time) under squared Euclidean distance."""
    f = _with_regime(spark, root).where(F.col("velocity").isNotNull() & F.col("travel_time").isNotNull())
    return silhouette_by_group(f, ["scenario"])


SILHOUETTE_SCORE_SQL = f"""
WITH {_FORECAST_CTE},
p AS (SELECT scenario, forecast_day, id, cluster_num AS c, velocity AS x, travel_time AS y
      FROM fs WHERE cluster_num IS NOT NULL AND velocity IS NOT NULL AND travel_time IS NOT NULL),
sizes AS (SELECT scenario, c, count(*) AS n FROM p GROUP BY ALL),
d AS (SELECT a.scenario, a.forecast_day, a.id, a.c AS ca, b.c AS cb,
             sum((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS total
      FROM p a JOIN p b ON a.scenario = b.scenario AND NOT (a.forecast_day = b.forecast_day AND a.id = b.id)
      GROUP BY ALL),
m AS (SELECT d.scenario, d.forecast_day, d.id, d.ca, d.cb,
             d.total / CASE WHEN d.ca = d.cb THEN s.n - 1 ELSE s.n END AS mean_d
      FROM d JOIN sizes s ON s.scenario = d.scenario AND s.c = d.cb),
ab AS (SELECT p.scenario, p.forecast_day, p.id, p.c,
              max(m.mean_d) FILTER (WHERE m.cb = p.c) AS a, min(m.mean_d) FILTER (WHERE m.cb <> p.c) AS b
       FROM p LEFT JOIN m ON m.scenario = p.scenario AND m.forecast_day = p.forecast_day AND m.id = p.id
       GROUP BY ALL),
s AS (SELECT ab.scenario, ab.c,
             CASE WHEN sz.n = 1 THEN 0.0 WHEN ab.a = ab.b THEN 0.0 ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
      FROM ab JOIN sizes sz ON sz.scenario = ab.scenario AND sz.c = ab.c)
SELECT scenario, count(*) AS rows, CASE WHEN count(DISTINCT c) > 1 THEN avg(s) END AS silhouette
FROM s GROUP BY scenario
"""


def scores(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Accidents per million vehicle-miles, speeding share and the row-weighted
    mean of regime mean travel times, for each group of stored forecast rows."""
    per_regime = _with_regime(spark, root).groupBy(*keys, "cluster_num").agg(
        F.count(F.lit(1)).alias("n"),
        profiles.count_if(F.col("velocity") >= SPEEDER_MPH).alias("sp"),
        profiles.count_if(F.col("accident") == 1).alias("acc"),
        F.avg("travel_time").alias("m"),
    )
    out = per_regime.groupBy(*keys).agg(
        F.sum("n").alias("vehicles"),
        F.sum("sp").alias("speeders"),
        F.sum("acc").alias("accidents"),
        (F.sum(F.col("m") * F.col("n")) / F.sum(F.when(F.col("m").isNotNull(), F.col("n")))).alias("mean_minutes"),
    )
    return out.select(
        *keys,
        F.col("vehicles").cast("long"),
        F.col("speeders").cast("long"),
        F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
        profiles.accident_rate("accidents", "vehicles").alias("accident_rate"),
        (F.lit(100.0) * F.col("speeders") / F.col("vehicles")).alias("speeding_pct"),
        "mean_minutes",
    )


def scenario_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: accidents per million vehicle-miles, speeding share and
    the row-weighted mean of regime mean travel times."""
    return scores(spark, root, ["scenario"])


SCENARIO_SCORECARD_SQL = f"""
WITH {_FORECAST_CTE},
c AS (SELECT scenario, cluster_num, count(*) AS n, count(*) FILTER (WHERE velocity >= 70) AS sp,
             count(*) FILTER (WHERE accident = 1) AS acc, avg(travel_time) AS m
      FROM fs WHERE cluster_num IS NOT NULL GROUP BY ALL)
SELECT scenario, sum(n)::BIGINT AS vehicles, sum(sp)::BIGINT AS speeders, sum(acc)::BIGINT AS accidents,
       sum(acc) / (sum(n) * 5 / 1000000.0) AS accident_rate, 100.0 * sum(sp) / sum(n) AS speeding_pct,
       sum(m * n) / sum(n) FILTER (WHERE m IS NOT NULL) AS mean_minutes
FROM c GROUP BY scenario
"""


def scenario_baseline_comparison(spark: SparkSession, root: str, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    """Each scenario's regime centres and one-deviation bounds for velocity
    and travel time, beside the baseline scenario's for the same regime."""
    stats = (
        _with_regime(spark, root)
        .groupBy("scenario", "cluster_num")
        .agg(
            F.avg("velocity").alias("mv"),
            F.stddev_samp("velocity").alias("sv"),
            F.avg("travel_time").alias("mt"),
            F.stddev_samp("travel_time").alias("st"),
        )
        .select(
            "scenario",
            "cluster_num",
            F.col("mv").alias("mean_vel"),
            (F.col("mv") - F.col("sv")).alias("low_vel"),
            (F.col("mv") + F.col("sv")).alias("high_vel"),
            F.col("mt").alias("mean_time"),
            (F.col("mt") - F.col("st")).alias("low_time"),
            (F.col("mt") + F.col("st")).alias("high_time"),
        )
    )
    base = stats.where(F.col("scenario") == baseline).select(
        "cluster_num", *[F.col(c).alias(f"base_{c}") for c in ("mean_vel", "low_vel", "high_vel", "mean_time", "low_time", "high_time")]
    )
    return stats.where(F.col("scenario") != baseline).join(base, "cluster_num", "left").select(
        "scenario",
        "cluster_num",
        "mean_vel",
        "low_vel",
        "high_vel",
        "mean_time",
        "low_time",
        "high_time",
        "base_mean_vel",
        "base_low_vel",
        "base_high_vel",
        "base_mean_time",
        "base_low_time",
        "base_high_time",
    )


SCENARIO_BASELINE_COMPARISON_SQL = f"""
WITH {_FORECAST_CTE},
s AS (SELECT scenario, cluster_num, avg(velocity) AS mean_vel, avg(velocity) - stddev_samp(velocity) AS low_vel,
             avg(velocity) + stddev_samp(velocity) AS high_vel, avg(travel_time) AS mean_time,
             avg(travel_time) - stddev_samp(travel_time) AS low_time, avg(travel_time) + stddev_samp(travel_time) AS high_time
      FROM fs WHERE cluster_num IS NOT NULL GROUP BY ALL)
SELECT s.*, b.mean_vel AS base_mean_vel, b.low_vel AS base_low_vel, b.high_vel AS base_high_vel,
       b.mean_time AS base_mean_time, b.low_time AS base_low_time, b.high_time AS base_high_time
FROM s LEFT JOIN s b ON b.scenario = 'no_solution' AND b.cluster_num = s.cluster_num
WHERE s.scenario <> 'no_solution'
"""


def forecast_expected_accidents(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: stored forecast accidents beside the accidents the given
    risk model expects from the forecast speeds."""
    f = forecasts(spark, root).where(F.col("velocity").isNotNull())
    f = f.withColumns({"interval_cos": cyclic_cos("slot"), "interval_sin": cyclic_sin("slot")}).withColumn(
        "p", risk_probability()
    )
    out = f.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("rows"),
        profiles.count_if(F.col("accident") == 1).alias("stored_accidents"),
        F.sum("p").alias("expected_accidents"),
    )
    return out.withColumn(
        "expected_rate", profiles.accident_rate("expected_accidents", "rows")
    )


FORECAST_EXPECTED_ACCIDENTS_SQL = f"""
WITH {_FORECAST_CTE},
p AS (SELECT scenario, accident,
             1 / (1 + exp(-(-5 + 0.02 * velocity + 0.1 * cos(2 * pi() * slot / 96) - 0.1 * sin(2 * pi() * slot / 96)))) AS p
      FROM fs WHERE velocity IS NOT NULL)
SELECT scenario, count(*) AS rows, count(*) FILTER (WHERE accident = 1) AS stored_accidents,
       sum(p) AS expected_accidents, sum(p) / (count(*) * 5 / 1000000.0) AS expected_rate
FROM p GROUP BY scenario
"""


def forecast_vs_history_volume(spark: SparkSession, root: str, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    """Per known segment and slot: the history's mean bucket volume over the
    30 June days beside the unchanged-policy forecast's over its 31 days, and
    their ratio."""
    r = readings(spark, root, ["segment_id", "shard_name"])
    start = F.lit(HISTORY_START).cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(HISTORY_DAYS), start)
    hist = (
        r.where((F.col("bucket") >= start) & (F.col("bucket") < end))
        .groupBy("segment_id", slot_of("bucket").alias("slot"))
        .agg((F.count(F.lit(1)) / F.lit(float(HISTORY_DAYS))).alias("history_mean_volume"))
    )
    fc = (
        forecasts(spark, root)
        .where(F.col("scenario") == baseline)
        .groupBy("segment_id", "slot")
        .agg((F.count(F.lit(1)) / F.lit(float(FORECAST_DAYS))).alias("forecast_mean_volume"))
    )
    grid = read_table(spark, root, "road_segments").select("segment_id", F.explode(F.sequence(F.lit(0), F.lit(95))).alias("slot"))
    out = grid.join(hist, ["segment_id", "slot"], "left").join(fc, ["segment_id", "slot"], "left")
    h = F.coalesce("history_mean_volume", F.lit(0.0))
    fv = F.coalesce("forecast_mean_volume", F.lit(0.0))
    return out.select(
        "segment_id",
        F.col("slot").cast("int"),
        h.alias("history_mean_volume"),
        fv.alias("forecast_mean_volume"),
        F.when(h > 0, fv / h).alias("ratio"),
    )


FORECAST_VS_HISTORY_VOLUME_SQL = f"""
WITH {_FORECAST_CTE},
r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket FROM sensor_readings),
h AS (SELECT segment_id, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot, count(*) / 30.0 AS hv
      FROM r WHERE bucket >= TIMESTAMP '2024-06-01' AND bucket < TIMESTAMP '2024-07-01' GROUP BY ALL),
fv AS (SELECT segment_id, slot, count(*) / 31.0 AS fv FROM fs WHERE scenario = 'no_solution' GROUP BY ALL)
SELECT s.segment_id, g.slot::INT AS slot, coalesce(h.hv, 0.0) AS history_mean_volume, coalesce(fv.fv, 0.0) AS forecast_mean_volume,
       CASE WHEN coalesce(h.hv, 0) > 0 THEN coalesce(fv.fv, 0.0) / h.hv END AS ratio
FROM road_segments s CROSS JOIN range(96) g(slot)
LEFT JOIN h ON h.segment_id = s.segment_id AND h.slot = g.slot
LEFT JOIN fv ON fv.segment_id = s.segment_id AND fv.slot = g.slot
"""


def profile_lookup(spark: SparkSession, root: str, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    """Every forecast row with the history volume profile of its segment and
    slot and the baseline regime profile of its segment, slot and regime
    (null where no profile row exists).  Both profiles are aggregates with
    one row per segment and slot (and regime), joined on equality keys."""
    r = readings(spark, root, ["segment_id", "shard_name"])
    volume = profiles.volume_distribution(r.where(F.col("bucket").isNotNull()), ["segment_id"]).select(
        "segment_id", "slot", "mean_volume", "stddev_volume"
    )
    rows = _with_regime(spark, root)
    regime = profiles.regime_slot_shares(
        rows.where(F.col("scenario") == baseline), ["segment_id", "slot"], share_name="share"
    ).select("segment_id", "slot", "cluster_num", "share", "mean_cluster_time", "stddev_cluster_time")
    out = rows.join(volume, ["segment_id", "slot"], "left").join(regime, ["segment_id", "slot", "cluster_num"], "left")
    return out.select(
        "scenario",
        "forecast_day",
        "id",
        "segment_id",
        "slot",
        "cluster_num",
        "mean_volume",
        "stddev_volume",
        "share",
        "mean_cluster_time",
        "stddev_cluster_time",
    )


PROFILE_LOOKUP_SQL = f"""
WITH {_FORECAST_CTE},
r AS (SELECT DISTINCT reading_id, segment_id, try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') AS bucket FROM sensor_readings),
rv AS (SELECT segment_id, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot,
              count(*) OVER (PARTITION BY segment_id, bucket) AS v FROM r WHERE bucket IS NOT NULL),
vol AS (SELECT segment_id, slot, avg(v) AS mean_volume, stddev_samp(v) AS stddev_volume FROM rv GROUP BY ALL),
rc AS (SELECT segment_id, slot, cluster_num, count(*) AS n, avg(travel_time) AS mean_cluster_time,
              stddev_samp(travel_time) AS stddev_cluster_time
       FROM fs WHERE scenario = 'no_solution' AND cluster_num IS NOT NULL GROUP BY ALL),
reg AS (SELECT *, n / sum(n) OVER (PARTITION BY segment_id, slot) AS share FROM rc)
SELECT fs.scenario, fs.forecast_day, fs.id, fs.segment_id, fs.slot, fs.cluster_num, vol.mean_volume, vol.stddev_volume,
       reg.share, reg.mean_cluster_time, reg.stddev_cluster_time
FROM fs
LEFT JOIN vol ON vol.segment_id = fs.segment_id AND vol.slot = fs.slot
LEFT JOIN reg ON reg.segment_id = fs.segment_id AND reg.slot = fs.slot AND reg.cluster_num = fs.cluster_num
WHERE fs.cluster_num IS NOT NULL
"""


SUMMARY_SCHEMAS = {
    "time_distribution": "segment_id bigint, interval_index int, cluster_num int, count bigint, mean_vel double, stddev_vel double, "
    "min_vel double, max_vel double, mean_time double, stddev_time double, min_time double, max_time double",
    "cluster_summary": "segment_id bigint, cluster_num int, count bigint, speeders_count bigint, mean_vel double, stddev_vel double, "
    "min_vel double, max_vel double, mean_time double, stddev_time double, min_time double, max_time double",
    "cluster_frequencies": "segment_id bigint, cluster_num int, interval_index int, frequency bigint",
    "accidents_details": "segment_id bigint, datetime timestamp_ntz, velocity double, cluster_num int",
    "volume_distribution": "segment_id bigint, slot int, interval_cos double, interval_sin double, count bigint, "
    "mean_volume double, stddev_volume double",
}


def bucket_parts(f: DataFrame) -> DataFrame:
    """The finest table of a forecast: per scenario, segment, bucket and regime
    the mergeable statistics of its vehicles, those with both velocity and
    travel time apart from others.  The few vehicles in accidents are parts of
    their own for each ``accident_velocity``.  Lists of them would make Spark sort
    all rows; so it only adds them up."""
    both = F.col("velocity").isNotNull() & F.col("travel_time").isNotNull()
    accident = F.coalesce(F.col("accident") == 1, F.lit(False))
    keys = [both.alias("complete"), accident.alias("accident"), F.when(accident, F.col("velocity")).alias("accident_velocity")]
    return f.groupBy("scenario", "segment_id", "bucket", "slot", "cluster_num", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        profiles.count_if(F.col("velocity") >= SPEEDER_MPH).alias("speeders"),
        *moments("velocity"),
        *moments("travel_time"),
    )


def summary_results(f: DataFrame) -> dict[str, DataFrame]:
    """The five published result sets of a forecast, each keyed by scenario.

    The forecast is read once, into its :func:`bucket_parts`; all result sets
    are merged from these."""
    return merged_results(materialize(bucket_parts(f), "bucket_parts"))


def merged_results(parts: DataFrame) -> dict[str, DataFrame]:
    """The :func:`summary_results` of a forecast from its :func:`bucket_parts`."""
    regimes = parts.where(F.col("cluster_num").isNotNull()).withColumnRenamed("slot", "interval_index")
    both, rows = {"velocity": "vel", "travel_time": "time"}, F.sum("n").alias("count")
    return {
        "time_distribution": merge_moments(regimes.where("complete"), ["scenario", "segment_id", "interval_index", "cluster_num"], both, rows),
        "cluster_summary": merge_moments(regimes, ["scenario", "segment_id", "cluster_num"], both, rows, F.sum("speeders").alias("speeders_count")),
        "cluster_frequencies": regimes.groupBy("scenario", "segment_id", "cluster_num", "interval_index").agg(F.sum("n").alias("frequency")),
        "accidents_details": parts.where("accident")
        .withColumn("_each", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("scenario", "segment_id", F.col("bucket").alias("datetime"), F.col("accident_velocity").alias("velocity"), "cluster_num"),
        "volume_distribution": profiles.volume_profile(
            parts.where(F.col("bucket").isNotNull()).groupBy("scenario", "segment_id", "bucket", "slot").agg(F.sum("n").alias("v")), ["scenario", "segment_id"]
        ),
    }


def export_summaries(f: DataFrame, out_root: str) -> dict[str, str]:
    """Write each result set as JSON Lines partitioned by scenario.  Dynamic
    partition overwrite replaces exactly the scenarios present in ``f``, as a
    whole, and leaves other scenarios' results alone."""
    return json_summary_sink(summary_results(f), out_root)


def read_summary(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read every part file of one written result set with its schema."""
    return json_summary_scan(spark, path, SUMMARY_SCHEMAS[name] + ", scenario string")


def forecast_summary_export(spark: SparkSession, root: str) -> DataFrame:
    """Summarise stored forecasts per scenario, segment, slot and regime, and
    write the five result sets per scenario; returns the per-slot summary as
    read back from its written files."""
    f = forecasts(spark, root)
    paths = export_summaries(f, work_dir(spark, "forecast_summaries"))
    return read_summary(spark, paths["time_distribution"], "time_distribution").select(
        "scenario", "segment_id", "interval_index", "cluster_num", "count", "mean_vel", "stddev_vel", "min_vel", "max_vel",
        "mean_time", "stddev_time", "min_time", "max_time",
    )


FORECAST_SUMMARY_EXPORT_SQL = f"""
WITH {_FORECAST_CTE}
SELECT scenario, segment_id, slot AS interval_index, cluster_num, count(*) AS count, {_EIGHT}
FROM fs WHERE cluster_num IS NOT NULL AND velocity IS NOT NULL AND travel_time IS NOT NULL GROUP BY ALL
"""
