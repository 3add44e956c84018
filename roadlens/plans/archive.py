"""Forecasts from a stored archive, and stored forecasts under newer models."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import THRESHOLD_RANK
from roadlens.functions.measures import root4
from roadlens.functions.timecols import cyclic_cos, cyclic_sin, floor_to_bucket, parse_forecast_time, slot_of, weekday_flag
from roadlens.operators.models import risk_probability
from roadlens.operators.ranking import rank_threshold
from roadlens.operators.readings import drop_invalid_features, with_bucket_volume
from roadlens.plans.common import forecasts, materialize, work_dir
from roadlens.plans.forecast_reports import _FORECAST_CTE
from roadlens.plans.modeling import _THRESHOLD_CTE, _USABLE_CTE, predict_velocity, usable
from roadlens.sources.files import by_partition
from roadlens.sources.forecasts import TYPED_COLUMNS, regime_number

LOG = logging.getLogger(__name__)

#: Columns of an archive's files; scenario and day stand in the folder names only.
ARCHIVE_FILE = "id long, segment_id long, datetime string, cluster_num string, velocity double, travel_time double, accident int"
#: Month names as they stand in folder names.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def _folder_day(folder: Column, year: int) -> Column:
    """The date that a folder ``<road>_<month>_<day>`` stands for, or null."""
    month = F.array_position(F.lit(MONTHS), F.regexp_extract(folder, r"_([a-z]+)_[0-9]{1,2}\z", 1))
    day = F.regexp_extract(folder, r"_([0-9]{1,2})\z", 1)
    return F.try_to_timestamp(F.concat_ws("-", F.lit(str(year)), month.cast("string"), day), F.lit("yyyy-M-d")).cast("date")


def read_forecast_archive(spark: SparkSession, root: str, year: int) -> DataFrame:
    """All forecasts of an archive of headed CSV files
    ``<scenario>/<road>_<month>_<day>/part*.csv``, typed.

    Scenario and day are taken from the folders; scenario names are url-encoded
    there.  Files and folders of other names are ignored.  Times in either
    format become ``bucket``, null if they don't parse.
    """
    files = spark.read.schema(ARCHIVE_FILE).option("header", True).option("recursiveFileLookup", True).option("pathGlobFilter", "part*.csv").csv(root)
    # A plus sign stands for itself in a path, but for a space in an encoded name.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folders = F.split(path, "/")
    return files.select(
        F.url_decode(F.element_at(folders, -3)).alias("scenario"),
        _folder_day(F.element_at(folders, -2), year).alias("forecast_day"),
        "id",
        "segment_id",
        parse_forecast_time("datetime").alias("bucket"),
        regime_number("cluster_num").alias("cluster_num"),
        "velocity",
        "travel_time",
        "accident",
    ).where(F.col("forecast_day").isNotNull())


def import_forecast_archive(spark: SparkSession, root: str, out_path: str, year: int) -> DataFrame:
    """Write an archive as one table, partitioned by scenario and day, and return
    it as read back.  Importing again replaces the days found."""
    rows, days = read_forecast_archive(spark, root, year), ["scenario", "forecast_day"]
    by_partition(rows, days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*days).parquet(out_path)
    return spark.read.schema(rows.schema).parquet(out_path).select(*TYPED_COLUMNS)


def forecast_rescoring(spark: SparkSession, root: str) -> DataFrame:
    """New speed and accident probability of every stored forecast vehicle under
    the given models.  Vehicles that lack a feature which their model needs are
    left out; their number per scenario is logged and written as a table."""
    rows = with_bucket_volume(forecasts(spark, root).withColumn("bucket", floor_to_bucket("bucket")), ["scenario", "segment_id", "bucket"])
    rows = materialize(rows.drop("velocity", "accident"), "forecast_features")
    threshold, _ = rank_threshold(materialize(usable(spark, root).select("travel_time"), "travel_times"), "travel_time", THRESHOLD_RANK)
    whole = drop_invalid_features(rows.where(F.col("bucket").isNotNull() & (F.col("travel_time") >= 0)), ["travel_time"])
    whole = whole.where(F.col("cluster_num").isNotNull() | (F.col("travel_time") <= F.lit(threshold)))
    _report_left_out(rows, whole)
    slot = slot_of("bucket")
    features = whole.withColumns({"interval_cos": cyclic_cos(slot), "interval_sin": cyclic_sin(slot), "weekday": weekday_flag("bucket").cast("int"), "root4_travel_time": root4("travel_time")})
    scored = predict_velocity(features, threshold).withColumnRenamed("predicted_velocity", "velocity")
    return scored.select("scenario", "forecast_day", "id", "model", "velocity", risk_probability().alias("accident_probability"))


def _report_left_out(rows: DataFrame, whole: DataFrame) -> None:
    kept = whole.groupBy("scenario").agg(F.count("*").alias("kept"))
    counts = rows.groupBy("scenario").agg(F.count("*").alias("rows")).join(kept, "scenario", "left")
    path = work_dir(rows.sparkSession, "forecast_rows_left_out")
    counts.select("scenario", "rows", (F.col("rows") - F.coalesce("kept", F.lit(0))).alias("left_out")).coalesce(1).write.json(path)
    for r in rows.sparkSession.read.schema("scenario string, rows long, left_out long").json(path).collect():
        LOG.info("%s: %d of %d forecast rows lack a feature and are left out", r["scenario"], r["left_out"], r["rows"])


FORECAST_RESCORING_SQL = f"""
WITH {_FORECAST_CTE}, {_USABLE_CTE}, {_THRESHOLD_CTE},
b AS (SELECT * EXCLUDE (bucket), time_bucket(INTERVAL 15 MINUTE, bucket) AS bucket FROM fs),
k AS (SELECT *, count(*) OVER (PARTITION BY scenario, segment_id, bucket) AS cnt FROM b),
p AS (SELECT scenario, forecast_day, id, slot, CASE WHEN travel_time > thr.t THEN 'primary' ELSE 'secondary' END AS model,
             CASE WHEN travel_time > thr.t
                  THEN 4.8 - 1.4 * travel_time ^ 0.25 + 0.02 * cluster_num - 0.001 * cnt
                       + 0.01 * (cos(2 * pi() * slot / 96) + sin(2 * pi() * slot / 96) + (isodow(bucket) <= 5)::INT)
                  ELSE 6.4 - 2.4 * travel_time ^ 0.25 END ^ 4 AS velocity
      FROM k, thr
      WHERE bucket IS NOT NULL AND travel_time >= 0 AND NOT isnan(travel_time) AND (cluster_num IS NOT NULL OR travel_time <= thr.t))
SELECT scenario, forecast_day, id, model, velocity,
       1 / (1 + exp(-(-5 + 0.02 * velocity + 0.1 * cos(2 * pi() * slot / 96) - 0.1 * sin(2 * pi() * slot / 96)))) AS accident_probability
FROM p
"""
