"""Traffic that got through lane closures, from two feeds read together.

Incidents arrive in ``reported_at`` order and readings in ``received_at``
order; either feed may run ahead of the other.  What later batches can still
need is kept as a small table written with each batch:

- incidents whose closure isn't over, and reported ones while a repeated
  message of them may still arrive;
- readings that passed during an open closure of their segment, or so recently
  that an incident which covers them may still arrive.

A closure is over once the readings feed has passed its end and the allowed
lateness.  Batches write to folders named by their number, so a batch that is
repeated after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import BUCKET_MINUTES
from roadlens.functions.timecols import floor_to_bucket
from roadlens.plans.common import list_names, remove_folder
from roadlens.sources.tables import INCIDENTS, SENSOR_READINGS
from roadlens.streaming.feeds import _run

_CLOSURES = "incident_id long, segment_id long, reported_at timestamp_ntz, ended_at timestamp_ntz, lanes_open int"
_OPEN = f"{_CLOSURES}, reported boolean"
_PASSES = "reading_id long, segment_id long, passed_at timestamp_ntz, velocity double"
_CLOCKS = "incidents_until timestamp_ntz, readings_until timestamp_ntz"
_REPORT = f"{_CLOSURES}, vehicles long, mean_velocity double"


def _later(time: Column, minutes: Column | int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes) if isinstance(minutes, int) else minutes, time)


def traffic_during(closures: DataFrame, passes: DataFrame) -> DataFrame:
    """Each closure with its ``vehicles`` and their ``mean_velocity``.

    Closures and readings meet by segment and quarter of an hour, so neither a
    busy segment nor a long feed gathers in one task.
    """
    last = F.greatest("reported_at", F.timestamp_add("MICROSECOND", F.lit(-1), F.col("ended_at")))
    quarters = F.sequence(floor_to_bucket("reported_at"), floor_to_bucket(last), F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTE"))
    spans = closures.select("incident_id", "segment_id", "reported_at", "ended_at", F.explode(quarters).alias("quarter"))
    within = (F.col("passed_at") >= F.col("reported_at")) & (F.col("passed_at") < F.col("ended_at"))
    seen = (
        spans.join(passes.withColumn("quarter", floor_to_bucket("passed_at")), ["segment_id", "quarter"])
        .where(within)
        .groupBy("incident_id")
        .agg(F.count(F.lit(1)).alias("vehicles"), F.avg(F.when(F.col("velocity") > 0, F.col("velocity"))).alias("mean_velocity"))
    )
    return closures.join(seen, "incident_id", "left").select(
        "incident_id", "segment_id", "reported_at", "ended_at", "lanes_open", F.coalesce("vehicles", F.lit(0)).alias("vehicles"), "mean_velocity"
    )


def _feed(spark: SparkSession, path: str, schema, name_filter: str | None, files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(path)


def _both_feeds(incidents: DataFrame, readings: DataFrame, lateness_minutes: int) -> DataFrame:
    """Incidents of known duration and readings that arrived in time, as one
    stream with a struct for either kind."""
    closure = F.struct(
        "incident_id", "segment_id", "reported_at", _later(F.col("reported_at"), F.col("duration_minutes")).alias("ended_at"), "lanes_open"
    )
    in_time = F.col("received_at") <= _later(F.col("passed_at"), lateness_minutes)
    known = incidents.where(F.col("duration_minutes").isNotNull()).select(closure.alias("closure"))
    passes = readings.where(in_time).select("received_at", F.struct("reading_id", "segment_id", "passed_at", "velocity").alias("pass"))
    return known.unionByName(passes, allowMissingColumns=True)


def _state(spark: SparkSession, out_root: str, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Incidents, readings and clocks kept by a batch; empty before the first."""
    kinds = {"open": _OPEN, "passes": _PASSES, "clocks": _CLOCKS}
    if batch_id < 0:
        return tuple(spark.createDataFrame([], schema) for schema in kinds.values())
    return tuple(spark.read.schema(schema).parquet(f"{out_root}/state/batch={batch_id}/{kind}") for kind, schema in kinds.items())


def _advance(batch: DataFrame, batch_id: int, out_root: str, lateness_minutes: int, disorder_minutes: int) -> None:
    spark = batch.sparkSession
    kept, kept_passes, kept_clocks = _state(spark, out_root, batch_id - 1)
    here = f"{out_root}/state/batch={batch_id}"
    batch = batch.persist()
    try:
        arrived = batch.agg(F.max("closure.reported_at").alias("incidents_until"), F.max("received_at").alias("readings_until"))
        clocks = kept_clocks.unionByName(arrived).agg(F.max("incidents_until").alias("incidents_until"), F.max("readings_until").alias("readings_until"))
        clocks.write.mode("overwrite").parquet(f"{here}/clocks")
        # An incident or reading from before these times can no longer arrive.
        incidents_until, readings_until = spark.read.schema(_CLOCKS).parquet(f"{here}/clocks").select(
            *[F.coalesce(_later(F.col(c), -disorder_minutes), F.lit("0001-01-01").cast("timestamp_ntz")).cast("string") for c in ("incidents_until", "readings_until")]
        ).first()
        incidents_until, readings_until = (F.lit(t).cast("timestamp_ntz") for t in (incidents_until, readings_until))

        new = batch.where("closure is not null").select("closure.*").dropDuplicates(["incident_id"]).join(kept, "incident_id", "left_anti")
        closures = kept.unionByName(new.withColumn("reported", F.lit(False)))
        passes = kept_passes.unionByName(batch.where("pass is not null").select("pass.*")).dropDuplicates(["reading_id"])
        over = _later(F.col("ended_at"), lateness_minutes) < readings_until
        traffic_during(closures.where(~F.col("reported") & over).drop("reported"), passes).write.mode("overwrite").parquet(f"{out_root}/report/batch={batch_id}")

        remaining = closures.withColumn("reported", F.col("reported") | over).where(~F.col("reported") | (F.col("reported_at") >= incidents_until))
        remaining.write.mode("overwrite").parquet(f"{here}/open")
        # One row per segment with an open closure.
        needed = spark.read.schema(_OPEN).parquet(f"{here}/open").where(~F.col("reported")).groupBy("segment_id").agg(F.min("reported_at").alias("since"))
        passes.join(needed, "segment_id", "left").where(F.col("passed_at") >= F.least(F.coalesce("since", incidents_until), incidents_until)).drop(
            "since"
        ).write.mode("overwrite").parquet(f"{here}/passes")
    finally:
        batch.unpersist()


def closure_report(
    spark: SparkSession,
    incidents: str,
    readings: str,
    out_root: str,
    checkpoint: str,
    lateness_minutes: int = 120,
    disorder_minutes: int = 60,
    incidents_filter: str | None = None,
    readings_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process what has arrived in both folders and return every closure that
    is over, each reported once, closures without traffic included.

    Readings received more than ``lateness_minutes`` after they passed don't
    count.  Messages of one feed may be up to ``disorder_minutes`` out of order.
    """
    feeds = _both_feeds(
        _feed(spark, incidents, INCIDENTS, incidents_filter, max_files_per_trigger),
        _feed(spark, readings, SENSOR_READINGS, readings_filter, max_files_per_trigger),
        lateness_minutes,
    )

    made = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        _advance(batch, batch_id, out_root, lateness_minutes, disorder_minutes)
        made.add(batch_id)
        if batch_id - 2 in made:  # A repeated batch reads the one before it, never older ones.
            remove_folder(spark, f"{out_root}/state/batch={batch_id - 2}")

    _run(feeds.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(_REPORT).parquet(f"{out_root}/report/batch=*")


def unfinished_closures(spark: SparkSession, out_root: str) -> DataFrame:
    """Closures not reported yet, with their traffic so far: the rest of the
    report once neither feed will bring anything more."""
    last = max((int(name.partition("=")[2]) for name in list_names(spark, f"{out_root}/state")), default=-1)
    closures, passes, _ = _state(spark, out_root, last)
    return traffic_during(closures.where(~F.col("reported")).drop("reported"), passes)
