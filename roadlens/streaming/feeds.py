"""Streaming jobs over sensor readings arriving in ``received_at`` order.

Sources are folders of Parquet files read with the declared reading schema.
Retransmitted readings (same ``reading_id``, every column equal, so also
the same ``received_at``) are dropped, however late they arrive: each
micro-batch is compared with what earlier ones wrote for the same days, so no
memory grows with the number of readings.
Sinks are exactly-once on restart: each micro-batch writes to a folder named
by its batch id, which a replayed batch simply overwrites.  Every job keeps its
progress in a checkpoint folder, so a restart after a stop resumes where
the last committed batch ended.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.config import BUCKET_MINUTES, SPEEDER_MPH
from roadlens.functions.measures import travel_time
from roadlens.functions.text import clean_vehicle_type
from roadlens.functions.timecols import shard_time
from roadlens.plans.common import path_exists
from roadlens.sources.tables import SENSOR_READINGS

LOG = logging.getLogger(__name__)

OBSERVATIONS = (
    "reading_id long, segment_id long, day date, datetime timestamp_ntz, vehicle_type string, velocity double, travel_time double, accident int"
)
ACCIDENTS = (
    "reading_id long, segment_id long, road_name string, bucket timestamp_ntz, passed_at timestamp_ntz, received_at timestamp_ntz, "
    "vehicle_type string, velocity double"
)


def readings_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings from a folder of Parquet files, with the declared schema;
    ``file_glob`` keeps only matching file names."""
    reader = spark.readStream.schema(SENSOR_READINGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def first_arrivals(batch: DataFrame, batch_id: int, written: str) -> DataFrame:
    """Readings of a micro-batch that neither repeat within it nor were written by
    an earlier one, with the ``day`` of their bucket.

    ``written`` holds ``reading_id`` in folders by batch and day.  A repeated
    reading has the same day, so only the days of this batch are read.
    """
    rows = batch.dropDuplicates(["reading_id"]).withColumn("day", F.to_date(shard_time("shard_name")))
    spark = batch.sparkSession
    if not path_exists(spark, written):
        return rows
    days = [r["day"] for r in batch.select(F.to_date(shard_time("shard_name")).alias("day")).distinct().collect()]
    earlier = spark.read.schema("reading_id long, batch long, day date").parquet(written).where(F.col("batch") < batch_id)
    same_days = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days))
    return rows.join(earlier.where(same_days).select("reading_id"), "reading_id", "left_anti")


def _write_by_day(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows by day, in files that follow the days' sizes."""
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")


def _append_new(stream: DataFrame, shape, path: str, checkpoint: str) -> None:
    """Process what has arrived: write ``shape(readings)`` of all new readings."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_by_day(shape(first_arrivals(batch, batch_id, path)), batch_id, path)

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def observation_rows(stream: DataFrame) -> DataFrame:
    t = shard_time("shard_name")
    return stream.select(
        "reading_id",
        "segment_id",
        F.to_date(t).alias("day"),
        t.alias("datetime"),
        clean_vehicle_type("vehicle_type").alias("vehicle_type"),
        "velocity",
        travel_time("velocity").alias("travel_time"),
        "accident",
    )


def ingest_observations(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append newly arrived readings, deduplicated and enriched with bucket
    time, day and travel time, to a table partitioned by day; process what
    has arrived, then return the table."""
    stream = readings_stream(spark, source, file_glob, max_files_per_trigger)
    _append_new(stream, observation_rows, out_path, checkpoint)
    return spark.read.schema(f"{OBSERVATIONS}, batch long").parquet(out_path).drop("batch")


def accident_feed(
    spark: SparkSession,
    source: str,
    segments: DataFrame,
    out_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Emit each accident reading once, enriched with its segment's road name
    (joined from the small segment table); process what has
    arrived, then return everything emitted so far."""
    accidents = readings_stream(spark, source, file_glob, max_files_per_trigger).where(F.col("accident") == 1)
    names = segments.select("segment_id", "road_name")
    columns = [
        "reading_id",
        "segment_id",
        "road_name",
        shard_time("shard_name").alias("bucket"),
        "passed_at",
        "received_at",
        clean_vehicle_type("vehicle_type").alias("vehicle_type"),
        "velocity",
        "day",
    ]
    _append_new(accidents, lambda new: new.join(names, "segment_id", "left").select(*columns), out_path, checkpoint)
    return spark.read.schema(f"{ACCIDENTS}, batch long, day date").parquet(out_path).drop("batch", "day")


def _bucket_partials(batch: DataFrame, lateness_minutes: int, out_root: str, batch_id: int) -> None:
    deadline = F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES + lateness_minutes), F.col("bucket"))
    ids = f"{out_root}/ids"
    tagged = first_arrivals(batch, batch_id, ids).withColumn("bucket", shard_time("shard_name")).withColumn(
        "_late", F.coalesce(F.col("received_at") > deadline, F.lit(False))
    )
    tagged = tagged.select("reading_id", "segment_id", "bucket", "velocity", "accident", "day", "_late").persist()
    try:
        _write_by_day(tagged.select("reading_id", "day"), batch_id, ids)
        partial = (
            tagged.where(~F.col("_late"))
            .groupBy("segment_id", "bucket")
            .agg(
                F.count(F.lit(1)).alias("volume"),
                F.count(F.when(F.col("velocity") >= SPEEDER_MPH, 1)).alias("speeders"),
                F.count(F.when(F.col("accident") == 1, 1)).alias("accidents"),
                F.sum("velocity").alias("velocity_sum"),
                F.count("velocity").alias("velocity_count"),
            )
        )
        partial.write.mode("overwrite").parquet(f"{out_root}/partials/batch={batch_id}")
        dropped = tagged.where(F.col("_late")).agg(F.count(F.lit(1)).alias("dropped"))
        dropped.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/dropped/batch={batch_id}")
    finally:
        tagged.unpersist()


def bucket_stats_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    lateness_minutes: int = 120,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain per-segment, per-bucket volume, speeders, accidents and mean
    speed from arriving readings.

    A reading counts unless it arrives later than its bucket's end plus the
    allowed lateness; such readings are dropped and counted (see
    :func:`dropped_late`).  Each micro-batch writes partial sums to a folder
    named by its batch id; the current result sums the partials.
    """
    stream = readings_stream(spark, source, file_glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        _bucket_partials(batch, lateness_minutes, out_root, batch_id)

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(query)
    LOG.info("bucket statistics stream dropped %d readings as too late", dropped_late(spark, out_root))
    return bucket_stats_result(spark, out_root)


def bucket_stats_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Bucket statistics from every committed micro-batch's partial sums."""
    partials = spark.read.parquet(f"{out_root}/partials")
    totals = partials.groupBy("segment_id", "bucket").agg(
        F.sum("volume").alias("volume"),
        F.sum("speeders").alias("speeders"),
        F.sum("accidents").alias("accidents"),
        F.sum("velocity_sum").alias("velocity_sum"),
        F.sum("velocity_count").alias("velocity_count"),
    )
    return totals.where(F.col("volume") > 0).select(
        "segment_id",
        "bucket",
        F.col("volume").cast("long"),
        F.col("speeders").cast("long"),
        F.col("accidents").cast("long"),
        F.when(F.col("velocity_count") > 0, F.col("velocity_sum") / F.col("velocity_count")).alias("mean_velocity"),
    )


def dropped_late(spark: SparkSession, out_root: str) -> int:
    """How many readings the bucket-statistics stream dropped as too late."""
    row = spark.read.parquet(f"{out_root}/dropped").agg(F.sum("dropped")).first()
    return int(row[0] or 0)
