"""Preparing raw sensor readings.

The sensor network retransmits some readings: copies share a ``reading_id``
and every column.  Each job first keeps one row per ``reading_id`` over just
the columns it needs (never the long ``diagnostic`` text), then derives the
bucket from the shard the reading was stored in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_readings(readings: DataFrame, columns: Iterable[str], where: Column | None = None) -> DataFrame:
    """One row per ``reading_id`` over ``columns``, optionally only readings
    satisfying ``where``.

    Copies of a reading are whole-row repeats, so a row predicate holds for
    all copies or none and can run before deduplication: it reaches the
    Parquet scan as a pushed filter and shrinks the shuffle.  Only the needed
    columns are projected, so the long diagnostic text never reaches the
    shuffle.  The shuffle is keyed by ``reading_id`` first (evenly spread
    however skewed segments or buckets are), and map-side partial
    deduplication collapses a much-repeated reading before it.
    """
    cols = ["reading_id"] + [c for c in columns if c != "reading_id"]
    source = readings if where is None else readings.where(where)
    rows = source.select(*cols)
    # Copies agree in every column; texts as keys keep this a hash aggregate.
    texts = [name for name, kind in rows.dtypes if kind == "string" and name != "reading_id"]
    return rows.dropDuplicates(["reading_id", *texts])


def with_bucket_volume(
    df: DataFrame, keys: Iterable[str] = ("segment_id", "bucket"), name: str = "count", volumes: DataFrame | None = None
) -> DataFrame:
    """Attach each row's bucket volume (rows sharing ``keys``).

    Expressed as an aggregate joined back on its keys: Spark partially
    aggregates before the shuffle, and the volume table has one row per
    bucket, far smaller than the readings.  Rows with a null key get no
    volume and drop out of the inner join.

    ``volumes`` gives the volumes where they are known already.  If read from
    files, Spark knows their size beforehand and sends a small table to the
    rows instead of shuffling these.
    """
    keys = list(keys)
    if volumes is None:
        volumes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = volumes.select(*[F.col(k).alias(f"_v_{k}") for k in keys], name)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_v_{k}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"_v_{k}" for k in keys])


def speeders(df: DataFrame, threshold: float | None = None) -> DataFrame:
    """Rows at or above the speeding threshold (70 mph by default)."""
    from roadlens.config import SPEEDER_MPH

    return df.where(F.col("velocity") >= F.lit(float(SPEEDER_MPH if threshold is None else threshold)))


def cast_schema(df: DataFrame, category: str, narrow: bool = False) -> DataFrame:
    """Type a text-typed observation or forecast table: ``id``, the category
    column (``vehicle_encoding`` or ``cluster_num``) and ``accident`` as
    integers, velocity and travel time as doubles (``narrow`` gives 32-bit
    floats).  Values that do not parse become null."""
    measure = "float" if narrow else "double"
    casts = {c: F.col(c).try_cast("int") for c in ("id", category, "accident") if c in df.columns}
    casts.update({c: F.col(c).try_cast(measure) for c in ("velocity", "travel_time") if c in df.columns})
    return df.withColumns(casts)


def drop_invalid_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows whose model features are all present and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)
