"""Indicators over the history of sensor readings.

Each job reads readings once per ``reading_id`` (retransmissions removed),
takes the bucket from the shard the reading was stored in, and aggregates
with a single ``groupBy`` per output grain.  Where a result needs a dense
grid (every segment and hour, every segment and catalog bucket), the grid is
generated with ``explode(sequence)`` and joined on an equality key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.config import SPEEDER_MPH
from roadlens.functions.measures import travel_time
from roadlens.functions.text import clean_vehicle_type
from roadlens.functions.timecols import floor_to_bucket, shard_time, slot_of
from roadlens.operators import profiles
from roadlens.operators.rules import congestion, speed_band_risk as band_risk, tag_periods as tag
from roadlens.plans.common import materialize, readings
from roadlens.sources.catalog import valid_shards
from roadlens.sources.tables import read_table

# Reference SQL (DuckDB) shares these building blocks: readings once per id,
# and the time named by a shard.
_READINGS_CTE = """
r AS (SELECT DISTINCT reading_id, segment_id, shard_name, passed_at, received_at, vehicle_type, velocity, accident
      FROM sensor_readings),
rb AS (SELECT *, CASE WHEN regexp_full_match(shard_name, 'dt_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}')
                      THEN try_strptime(shard_name, 'dt_%Y_%m_%d_%H_%M_%S') END AS bucket
       FROM r)
"""


def accident_details(spark: SparkSession, root: str) -> DataFrame:
    """Readings involved in accidents, with their bucket time, speed and
    cleaned vehicle type."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity", "vehicle_type"], F.col("accident") == 1)
    return r.select(
        "reading_id", "segment_id", F.col("bucket").alias("datetime"), "velocity", clean_vehicle_type("vehicle_type").alias("vehicle_type")
    )


ACCIDENT_DETAILS_SQL = f"""
WITH {_READINGS_CTE}
SELECT reading_id, segment_id, bucket AS datetime, velocity,
       lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type
FROM rb WHERE accident = 1
"""


def accident_hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Accident buckets per segment and hour of day, every hour of every known
    segment included (0 when none)."""
    r = readings(spark, root, ["segment_id", "shard_name"], F.col("accident") == 1)
    hits = (
        r.where(F.col("bucket").isNotNull())
        .select("segment_id", "bucket")
        .distinct()
        .groupBy("segment_id", F.hour("bucket").alias("hour"))
        .agg(F.count(F.lit(1)).alias("accident_buckets"))
    )
    grid = read_table(spark, root, "road_segments").select(
        "segment_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    return grid.join(hits, ["segment_id", "hour"], "left").select(
        "segment_id", F.col("hour").cast("int"), F.coalesce("accident_buckets", F.lit(0)).cast("long").alias("accident_buckets")
    )


ACCIDENT_HOUR_HISTOGRAM_SQL = f"""
WITH {_READINGS_CTE},
hits AS (SELECT segment_id, hour(bucket) AS hour, count(*) AS n
         FROM (SELECT DISTINCT segment_id, bucket FROM rb WHERE accident = 1 AND bucket IS NOT NULL)
         GROUP BY ALL)
SELECT s.segment_id, h.hour::INT AS hour, coalesce(hits.n, 0)::BIGINT AS accident_buckets
FROM road_segments s CROSS JOIN range(24) h(hour)
LEFT JOIN hits ON hits.segment_id = s.segment_id AND hits.hour = h.hour
"""


def bucket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per known segment and valid catalog bucket: volume, speeders, accidents
    and mean velocity; empty buckets get zeros and a null mean.

    The dense (segment, bucket) grid joins each segment's days, generated by
    ``explode(sequence)``, to the catalog's buckets on the day: an equi-join
    whose output is exactly the grid.
    """
    shards = valid_shards(read_table(spark, root, "shard_tables"))
    span = shards.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    segments = read_table(spark, root, "road_segments").select("segment_id")
    if span["lo"] is None:
        return spark.createDataFrame(
            [], "segment_id bigint, bucket timestamp_ntz, volume bigint, speeders bigint, accidents bigint, mean_velocity double"
        )
    days = segments.select("segment_id", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day"))
    grid = days.join(shards, "day")
    r = readings(spark, root, ["segment_id", "shard_name", "velocity", "accident"])
    stats = profiles.bucket_indicators(r, ["segment_id", "shard_name"])
    joined = grid.join(stats, (grid.segment_id == stats.segment_id) & (grid.table_name == stats.shard_name), "left")
    return joined.select(
        grid.segment_id,
        F.col("shard_time").alias("bucket"),
        F.coalesce("volume", F.lit(0)).cast("long").alias("volume"),
        F.coalesce("speeders", F.lit(0)).cast("long").alias("speeders"),
        F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
        "mean_velocity",
    )


_VALID_SHARDS_CTE = """
vs AS (SELECT DISTINCT table_name, strptime(table_name, 'dt_%Y_%m_%d_%H_%M_%S') AS shard_time
       FROM shard_tables
       WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
         AND regexp_full_match(table_name, 'dt_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}')
         AND try_strptime(table_name, 'dt_%Y_%m_%d_%H_%M_%S') IS NOT NULL
         AND minute(try_strptime(table_name, 'dt_%Y_%m_%d_%H_%M_%S')) % 15 = 0
         AND second(try_strptime(table_name, 'dt_%Y_%m_%d_%H_%M_%S')) = 0)
"""

BUCKET_STATS_SQL = f"""
WITH {_READINGS_CTE}, {_VALID_SHARDS_CTE},
agg AS (SELECT segment_id, shard_name, count(*) AS volume,
               count(*) FILTER (WHERE velocity >= 70) AS speeders,
               count(*) FILTER (WHERE accident = 1) AS accidents,
               avg(velocity) AS mean_velocity
        FROM r GROUP BY ALL)
SELECT s.segment_id, vs.shard_time AS bucket,
       coalesce(agg.volume, 0)::BIGINT AS volume, coalesce(agg.speeders, 0)::BIGINT AS speeders,
       coalesce(agg.accidents, 0)::BIGINT AS accidents, agg.mean_velocity
FROM road_segments s CROSS JOIN vs
LEFT JOIN agg ON agg.segment_id = s.segment_id AND agg.shard_name = vs.table_name
"""


def congestion_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per observed segment bucket: volume, the segment's capacity and the
    crowding factor ``capacity / volume`` when over capacity, else 1."""
    r = readings(spark, root, ["segment_id", "shard_name"])
    volumes = profiles.bucket_volume(r.where(F.col("bucket").isNotNull()), ["segment_id", "bucket"])
    out = congestion(volumes, read_table(spark, root, "road_segments"))
    return out.select("segment_id", "bucket", "volume", "capacity", "congestion_factor")


CONGESTION_FACTOR_SQL = f"""
WITH {_READINGS_CTE},
v AS (SELECT segment_id, bucket, count(*) AS volume FROM rb WHERE bucket IS NOT NULL GROUP BY ALL)
SELECT v.segment_id, v.bucket, v.volume, s.capacity_per_bucket AS capacity,
       CASE WHEN s.capacity_per_bucket IS NULL THEN NULL
            WHEN v.volume > s.capacity_per_bucket THEN s.capacity_per_bucket / v.volume
            ELSE 1.0 END AS congestion_factor
FROM v LEFT JOIN road_segments s USING (segment_id)
"""


def event_time_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each timed reading's pass time floored to the 15-minute grid, beside
    the bucket of the shard it was stored in."""
    r = readings(spark, root, ["shard_name", "passed_at"], F.col("passed_at").isNotNull())
    return r.select(
        "reading_id",
        "passed_at",
        floor_to_bucket("passed_at").alias("event_bucket"),
        F.col("bucket").alias("shard_time"),
        (floor_to_bucket("passed_at") == F.col("bucket")).alias("same_bucket"),
    )


EVENT_TIME_BUCKET_SQL = f"""
WITH {_READINGS_CTE}
SELECT reading_id, passed_at, time_bucket(INTERVAL 15 MINUTE, passed_at) AS event_bucket,
       bucket AS shard_time, time_bucket(INTERVAL 15 MINUTE, passed_at) = bucket AS same_bucket
FROM rb WHERE passed_at IS NOT NULL
"""


def history_exploration_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: accidents per million vehicle-miles (counting accident
    buckets), speeding share, the volume-weighted mean of bucket mean
    speeds, and the travel time that speed implies."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity", "accident"])
    return profiles.exploration_indicators(profiles.bucket_indicators(r, ["segment_id", "bucket"]))


HISTORY_EXPLORATION_INDICATORS_SQL = f"""
WITH {_READINGS_CTE},
b AS (SELECT segment_id, bucket, count(*) AS n, avg(velocity) AS m,
             count(*) FILTER (WHERE velocity >= 70) AS sp, count(*) FILTER (WHERE accident = 1) AS acc
      FROM rb GROUP BY ALL)
SELECT segment_id, sum(n)::BIGINT AS vehicles, sum(sp)::BIGINT AS speeders, sum(acc)::BIGINT AS accident_rows,
       count(*) FILTER (WHERE acc > 0 AND bucket IS NOT NULL)::BIGINT AS accident_buckets,
       count(*) FILTER (WHERE acc > 0 AND bucket IS NOT NULL) / (sum(n) * 5 / 1000000.0) AS accident_rate,
       100.0 * sum(sp) / sum(n) AS speeding_pct,
       sum(m * n) / sum(n) FILTER (WHERE m IS NOT NULL) AS mean_velocity,
       300.0 / (sum(m * n) / sum(n) FILTER (WHERE m IS NOT NULL)) AS implied_minutes
FROM b GROUP BY segment_id
"""


def late_arrival_report(spark: SparkSession, root: str, lateness_minutes: int = 15) -> DataFrame:
    """Per segment and shard day: readings, untimed readings, readings that
    reached the store more than ``lateness_minutes`` after passing, and the
    largest delay in seconds."""
    r = readings(spark, root, ["segment_id", "shard_name", "passed_at", "received_at"])
    delay = F.timestamp_diff("MICROSECOND", F.col("passed_at"), F.col("received_at")) / F.lit(1e6)
    out = (
        r.withColumn("day", F.to_date("bucket"))
        .withColumn("_delay", delay)
        .groupBy("segment_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("passed_at").isNull(), 1)).alias("untimed"),
            F.count(F.when(F.col("_delay") > F.lit(lateness_minutes * 60.0), 1)).alias("late"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )
    return out


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_READINGS_CTE}
SELECT segment_id, bucket::DATE AS day, count(*) AS readings,
       count(*) FILTER (WHERE passed_at IS NULL) AS untimed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(passed_at) > 15 * 60 * 1000000) AS late,
       max((epoch_us(received_at) - epoch_us(passed_at)) / 1e6) AS max_delay_seconds
FROM rb GROUP BY ALL
"""


def segment_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and day: volume, speeders, accidents, speeding share,
    accidents per million vehicle-miles, mean speed and mean travel time."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity", "accident"])
    out = (
        r.withColumn("day", F.to_date("bucket"))
        .groupBy("segment_id", "day")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            profiles.count_if(F.col("velocity") >= SPEEDER_MPH).alias("speeders"),
            profiles.count_if(F.col("accident") == 1).alias("accidents"),
            F.avg("velocity").alias("mean_velocity"),
            F.avg(travel_time("velocity")).alias("mean_travel_time"),
        )
    )
    return out.select(
        "segment_id",
        "day",
        "vehicles",
        "speeders",
        "accidents",
        (F.lit(100.0) * F.col("speeders") / F.col("vehicles")).alias("speeding_pct"),
        profiles.accident_rate("accidents", "vehicles").alias("accident_rate"),
        "mean_velocity",
        "mean_travel_time",
    )


SEGMENT_DAILY_KPIS_SQL = f"""
WITH {_READINGS_CTE}
SELECT segment_id, bucket::DATE AS day, count(*) AS vehicles,
       count(*) FILTER (WHERE velocity >= 70) AS speeders,
       count(*) FILTER (WHERE accident = 1) AS accidents,
       100.0 * count(*) FILTER (WHERE velocity >= 70) / count(*) AS speeding_pct,
       count(*) FILTER (WHERE accident = 1) / (count(*) * 5 / 1000000.0) AS accident_rate,
       avg(velocity) AS mean_velocity,
       avg(CASE WHEN velocity > 0 THEN 300.0 / velocity END) AS mean_travel_time
FROM rb GROUP BY ALL
"""


def speeding_rate_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """At which times of day do most drivers speed: vehicles, speeders
    (velocity >= 70) and speeding percentage per segment and slot, summed
    over all days."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity"])
    per_bucket = profiles.bucket_indicators(r.withColumn("accident", F.lit(0)), ["segment_id", "bucket"])
    out = (
        per_bucket.where(F.col("bucket").isNotNull())
        .withColumn("slot", slot_of("bucket"))
        .groupBy("segment_id", "slot")
        .agg(F.sum("volume").alias("vehicles"), F.sum("speeders").alias("speeders"))
    )
    return out.select(
        "segment_id",
        "slot",
        F.col("vehicles").cast("long"),
        F.col("speeders").cast("long"),
        (F.lit(100.0) * F.col("speeders") / F.col("vehicles")).alias("speeding_pct"),
    )


SPEEDING_RATE_BY_SLOT_SQL = f"""
WITH {_READINGS_CTE}
SELECT segment_id, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot, count(*) AS vehicles,
       count(*) FILTER (WHERE velocity >= 70) AS speeders,
       100.0 * count(*) FILTER (WHERE velocity >= 70) / count(*) AS speeding_pct
FROM rb WHERE bucket IS NOT NULL GROUP BY ALL
"""


def _bucket_times(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "sensor_readings").select("shard_name").distinct()
    return names.select(shard_time("shard_name").alias("bucket")).where(F.col("bucket").isNotNull())


def time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Chart and grouping labels of every bucket named by a reading: date,
    ``HH:mm:ss`` clock, fractional hour and two-digit day of month."""
    return _bucket_times(spark, root).select(
        "bucket",
        F.to_date("bucket").alias("date"),
        F.date_format("bucket", "HH:mm:ss").alias("clock"),
        (F.hour("bucket") + F.minute("bucket") / F.lit(60.0)).alias("hour_fraction"),
        F.date_format("bucket", "dd").alias("day_label"),
    )


TIME_PARTS_SQL = f"""
WITH {_READINGS_CTE}
SELECT DISTINCT bucket, bucket::DATE AS date, strftime(bucket, '%H:%M:%S') AS clock,
       hour(bucket) + minute(bucket) / 60.0 AS hour_fraction, strftime(bucket, '%d') AS day_label
FROM rb WHERE bucket IS NOT NULL
"""


def tag_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every bucket named by a reading with its day type, traffic period and
    the period's reference speed factor and vehicles per minute."""
    return tag(_bucket_times(spark, root)).select("bucket", "day_type", "period", "speed_factor", "vehicles_per_minute")


_PERIODS_VALUES = """
periods(day_type, period, lo, hi, speed_factor, vehicles_per_minute) AS (VALUES
  ('weekday', 'late_night', 0, 300, 0.925, 18), ('weekday', 'normal_early_morn', 301, 419, 1.00, 51),
  ('weekday', 'rush_hour_am', 420, 570, 0.70, 89), ('weekday', 'normal_midday', 571, 989, 0.975, 71),
  ('weekday', 'rush_hour_pm', 990, 1140, 0.65, 86), ('weekday', 'normal_evening', 1141, 1319, 1.00, 55),
  ('weekday', 'later_evening', 1320, 1439, 1.10, 27),
  ('weekend', 'late_night', 0, 240, 1.20, 25), ('weekend', 'quiet_morning', 241, 480, 0.90, 31),
  ('weekend', 'brunch_hours', 481, 780, 0.85, 64), ('weekend', 'afternoon', 781, 1200, 1.00, 66),
  ('weekend', 'evening', 1201, 1439, 1.05, 42))
"""

TAG_PERIODS_SQL = f"""
WITH {_READINGS_CTE}, {_PERIODS_VALUES},
b AS (SELECT DISTINCT bucket, CASE WHEN isodow(bucket) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
             hour(bucket) * 60 + minute(bucket) AS m
      FROM rb WHERE bucket IS NOT NULL)
SELECT b.bucket, b.day_type, p.period, p.speed_factor::DOUBLE AS speed_factor, p.vehicles_per_minute::INT AS vehicles_per_minute
FROM b LEFT JOIN periods p ON p.day_type = b.day_type AND b.m BETWEEN p.lo AND p.hi
"""


def period_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, day type and traffic period: buckets and readings seen,
    vehicles per minute observed, mean speed, beside the period's reference
    speed factor and vehicles per minute.  Aggregates to buckets first, then
    tags the bucket table."""
    r = readings(spark, root, ["segment_id", "shard_name", "velocity"])
    per_bucket = r.groupBy("segment_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("velocity") > 0, F.col("velocity"))).alias("sv"),
        F.count(F.when(F.col("velocity") > 0, 1)).alias("nv"),
    )
    tagged = tag(per_bucket.where(F.col("bucket").isNotNull()))
    out = tagged.groupBy("segment_id", "day_type", "period").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum("n").alias("readings"),
        (F.sum("sv") / F.sum("nv")).alias("mean_velocity"),
        F.first("speed_factor").alias("speed_factor"),
        F.first("vehicles_per_minute").alias("vehicles_per_minute"),
    )
    return out.select(
        "segment_id",
        "day_type",
        "period",
        "buckets",
        F.col("readings").cast("long"),
        (F.col("readings") / (F.col("buckets") * F.lit(15.0))).alias("observed_per_minute"),
        "mean_velocity",
        "speed_factor",
        "vehicles_per_minute",
    )


PERIOD_SPEED_PROFILE_SQL = f"""
WITH {_READINGS_CTE}, {_PERIODS_VALUES},
t AS (SELECT rb.*, CASE WHEN isodow(bucket) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
             hour(bucket) * 60 + minute(bucket) AS m
      FROM rb WHERE bucket IS NOT NULL)
SELECT t.segment_id, t.day_type, p.period, count(DISTINCT t.bucket) AS buckets, count(*) AS readings,
       count(*) / (count(DISTINCT t.bucket) * 15.0) AS observed_per_minute,
       avg(t.velocity) FILTER (WHERE t.velocity > 0) AS mean_velocity,
       any_value(p.speed_factor)::DOUBLE AS speed_factor, any_value(p.vehicles_per_minute)::INT AS vehicles_per_minute
FROM t LEFT JOIN periods p ON p.day_type = t.day_type AND t.m BETWEEN p.lo AND p.hi
GROUP BY t.segment_id, t.day_type, p.period
"""


def speed_band_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per speed band: readings, observed accidents and the accidents the
    band's reference risk expects."""
    r = readings(spark, root, ["velocity", "accident"], F.col("velocity") > 0)
    return band_risk(r)


SPEED_BAND_RISK_SQL = """
WITH r AS (SELECT DISTINCT reading_id, velocity, accident FROM sensor_readings),
bands(band, lo, hi, rate) AS (VALUES (1, NULL, 30.0, 1.00), (2, 30.0, 45.0, 1.25), (3, 45.0, 55.0, 1.75),
                                     (4, 55.0, 65.0, 2.75), (5, 65.0, 75.0, 5.25), (6, 75.0, NULL, 15.00)),
c AS (SELECT b.band, count(r.reading_id) AS readings, count(r.reading_id) FILTER (WHERE r.accident = 1) AS accidents
      FROM bands b LEFT JOIN r ON r.velocity > 0 AND (b.lo IS NULL OR r.velocity > b.lo) AND (b.hi IS NULL OR r.velocity <= b.hi)
      GROUP BY b.band)
SELECT b.band::INT AS band, b.lo::DOUBLE AS lo, b.hi::DOUBLE AS hi, b.rate::DOUBLE AS rate_per_200k,
       c.readings::BIGINT AS readings, c.accidents::BIGINT AS accidents, c.readings * b.rate / 200000.0 AS expected_accidents
FROM bands b JOIN c USING (band)
"""


def vehicle_type_encoding_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle types coded within each segment's bucket, as a per-shard
    extraction would: the number of distinct types of the bucket sorting
    before the reading's type.

    Codes are computed on the distinct ``(segment, bucket, type)`` table,
    whose groups hold a handful of types, then joined back to the readings.
    """
    r = readings(spark, root, ["segment_id", "shard_name", "vehicle_type"], F.col("vehicle_type").isNotNull())
    r = materialize(r.withColumn("vehicle_type", clean_vehicle_type("vehicle_type")), "typed_readings")
    types = r.select("segment_id", "bucket", "vehicle_type").distinct()
    w = Window.partitionBy("segment_id", "bucket").orderBy("vehicle_type")
    codes = types.withColumn("bucket_encoding", (F.dense_rank().over(w) - 1).cast("int"))
    return r.join(codes, ["segment_id", "bucket", "vehicle_type"], "left").select(
        "reading_id", "segment_id", "bucket", "vehicle_type", "bucket_encoding"
    )


VEHICLE_TYPE_ENCODING_BY_BUCKET_SQL = f"""
WITH {_READINGS_CTE},
c AS (SELECT reading_id, segment_id, bucket, lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type FROM rb)
SELECT reading_id, segment_id, bucket, vehicle_type,
       (dense_rank() OVER (PARTITION BY segment_id, bucket ORDER BY vehicle_type) - 1)::INT AS bucket_encoding
FROM c WHERE vehicle_type IS NOT NULL
"""


def time_of_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Speed and travel-time profile per segment, slot and vehicle type over
    all days."""
    usable = (F.col("velocity") > 0) & F.col("vehicle_type").isNotNull()
    r = readings(spark, root, ["segment_id", "shard_name", "velocity", "vehicle_type"], usable)
    r = (
        r.withColumn("travel_time", travel_time("velocity"))
        .withColumn("vehicle_type", clean_vehicle_type("vehicle_type"))
        .where(F.col("vehicle_type").isNotNull())
        .withColumn("slot", slot_of("bucket"))
    )
    return profiles.time_of_day_summary(r, ["segment_id", "slot", "vehicle_type"])


TIME_OF_DAY_SUMMARY_SQL = f"""
WITH {_READINGS_CTE},
c AS (SELECT segment_id, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot,
             lower(regexp_replace(vehicle_type, '^\\s+|\\s+$', '', 'g')) AS vehicle_type,
             velocity, 300.0 / velocity AS travel_time
      FROM rb WHERE velocity > 0)
SELECT segment_id, slot, vehicle_type, count(*) AS count,
       avg(velocity) AS mean_vel, stddev_samp(velocity) AS stddev_vel, min(velocity) AS min_vel, max(velocity) AS max_vel,
       avg(travel_time) AS mean_time, stddev_samp(travel_time) AS stddev_time, min(travel_time) AS min_time, max(travel_time) AS max_time
FROM c WHERE vehicle_type IS NOT NULL GROUP BY ALL
"""


def volume_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Bucket-volume distribution per segment and slot, each bucket weighed
    by its own volume; the profile forecasts draw volumes from."""
    r = readings(spark, root, ["segment_id", "shard_name"])
    return profiles.volume_distribution(r.where(F.col("bucket").isNotNull()), ["segment_id"])


VOLUME_DISTRIBUTION_SQL = f"""
WITH {_READINGS_CTE},
v AS (SELECT rb.segment_id, rb.bucket, count(*) OVER (PARTITION BY rb.segment_id, rb.bucket) AS v FROM rb WHERE bucket IS NOT NULL)
SELECT segment_id, (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot,
       cos(2 * pi() * (hour(bucket) * 4 + minute(bucket) // 15) / 96) AS interval_cos,
       sin(2 * pi() * (hour(bucket) * 4 + minute(bucket) // 15) / 96) AS interval_sin,
       count(*) AS count, avg(v) AS mean_volume, stddev_samp(v) AS stddev_volume
FROM v GROUP BY segment_id, slot, interval_cos, interval_sin
"""


def weekday_slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per segment, day type (weekday Monday-Friday, or weekend) and
    slot, kept apart because pooling both blurs rush hours: the catalog days
    of that type, readings, mean bucket volume over those days (a day with
    no reading counts as 0), mean speed of readings above 0 and the speeding
    percentage."""
    from roadlens.operators.rules import day_type

    shards = valid_shards(read_table(spark, root, "shard_tables"))
    days = (
        shards.select("day")
        .distinct()
        .groupBy(day_type(F.col("day").cast("timestamp_ntz")).alias("day_type"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    r = readings(spark, root, ["segment_id", "shard_name", "velocity"])
    per_slot = (
        r.where(F.col("bucket").isNotNull())
        .groupBy("segment_id", day_type("bucket").alias("day_type"), slot_of("bucket").alias("slot"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.when(F.col("velocity") > 0, F.col("velocity"))).alias("mean_velocity"),
            profiles.count_if(F.col("velocity") >= SPEEDER_MPH).alias("speeders"),
        )
    )
    out = per_slot.join(F.broadcast(days), "day_type", "left")
    return out.select(
        "segment_id",
        "day_type",
        "slot",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        "readings",
        F.when(F.col("days") > 0, F.col("readings") / F.col("days")).alias("mean_volume"),
        "mean_velocity",
        (F.lit(100.0) * F.col("speeders") / F.col("readings")).alias("speeding_pct"),
    )


WEEKDAY_SLOT_PROFILE_SQL = f"""
WITH {_READINGS_CTE}, {_VALID_SHARDS_CTE},
d AS (SELECT CASE WHEN isodow(day) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type, count(*) AS days
      FROM (SELECT DISTINCT shard_time::DATE AS day FROM vs) GROUP BY ALL),
p AS (SELECT segment_id, CASE WHEN isodow(bucket) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
             (hour(bucket) * 4 + minute(bucket) // 15)::INT AS slot, count(*) AS readings,
             avg(velocity) FILTER (WHERE velocity > 0) AS mean_velocity,
             count(*) FILTER (WHERE velocity >= 70) AS speeders
      FROM rb WHERE bucket IS NOT NULL GROUP BY ALL)
SELECT p.segment_id, p.day_type, p.slot, coalesce(d.days, 0)::BIGINT AS days, p.readings,
       CASE WHEN d.days > 0 THEN p.readings / d.days END AS mean_volume, p.mean_velocity,
       100.0 * p.speeders / p.readings AS speeding_pct
FROM p LEFT JOIN d USING (day_type)
"""
