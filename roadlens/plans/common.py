"""Shared readers for the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from roadlens.operators.readings import distinct_readings
from roadlens.sources.forecasts import distinct_forecasts
from roadlens.sources.tables import read_table
from roadlens.functions.timecols import shard_time, slot_of


def readings(spark: SparkSession, root: str, columns, where: Column | None = None) -> DataFrame:
    """Readings once per ``reading_id`` over ``columns`` (only those
    satisfying the row predicate ``where``, applied before deduplication),
    with ``bucket``, the time named by ``shard_name``, when ``shard_name`` is
    among them."""
    df = distinct_readings(read_table(spark, root, "sensor_readings"), columns, where)
    if "shard_name" in columns:
        df = df.withColumn("bucket", shard_time("shard_name"))
    return df


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast rows once per ``(scenario, forecast_day, id)``, typed,
    with the slot of their bucket."""
    return distinct_forecasts(read_table(spark, root, "forecast_rows")).withColumn("slot", slot_of("bucket"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``).  When the session names
    none, the folder lies under ``/tmp`` of the default Hadoop filesystem;
    on a cluster that must not be a local disk, since other machines would
    not see the files."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        p, fs = _hadoop_path(spark, "/tmp/roadlens-work")
        base = str(p.makeQualified(fs.getUri(), fs.getWorkingDirectory()))
        if base.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/roadlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table that a job scans several times to the shared work folder
    and read it back: later passes read compact columnar files (with column
    pruning) instead of recomputing the lineage, and a lost executor costs a
    re-read, not a recomputation."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem (local,
    HDFS, object stores), through the session's Hadoop configuration."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included)."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return set()
    return {str(st.getPath().getName()) for st in fs.listStatus(p)}


def remove_marker(spark: SparkSession, path: str) -> None:
    """Delete one marker file this library wrote (never a folder)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        fs.delete(p, False)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job wrote and no longer needs."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
