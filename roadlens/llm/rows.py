"""Helpers shared by the operators: appended columns and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.plans.common import materialize

#: Hash buckets that tell which rows may match a list of keys.
BUCKETS = 2**20


def append_columns(df: DataFrame, fields: str, start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` appended.

    ``start`` runs once in each task and returns the function that computes
    the new columns of an Arrow batch.  Columns of ``df`` that bear one of the
    new names are replaced.
    """
    new = T.StructType.fromDDL(fields)
    kept = df.drop(*new.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            # The new columns may need old ones of the same name, which come last.
            n = len(kept_names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *compute(batch)], names=[*kept_names, *new.names])

    kept_names = kept.columns
    again = [F.col(c).alias(f"__old_{c}") for c in df.columns if c in new.names]
    schema = T.StructType([*kept.schema.fields, *new.fields])
    return df.select(*kept.columns, *again).mapInArrow(run, schema)


def sample_rows(df: DataFrame, most: int, each: str | None = None) -> DataFrame:
    """About ``most`` distinct rows of ``df``, or all if it has no more.  With
    ``each``, a column of few values, as many for each of its values.

    A row is taken by the hash of all its columns, so the same rows are taken
    whatever the partitioning.  Of equal rows one stays, so the sample is small
    even if most rows are copies of one.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    if each is None:
        last = min(int(most / max(df.count(), 1) * 2**64), 2**64 - 1) - 2**63
        chosen = hashed.where(F.col("__hash") <= F.lit(last))
    else:
        # Copies don't count, or a value with very many of them would have few other rows.
        rows = F.least(F.count("*"), F.approx_count_distinct("__hash"))
        large = materialize(hashed.groupBy(F.col(each).alias("__each")).agg(rows.alias("__rows")).where(F.col("__rows") > most), "large_values")
        last = (most / F.col("__rows") * 2.0**64 - 2.0**63).cast("long")
        chosen = hashed.join(F.broadcast(large), F.col(each).eqNullSafe(F.col("__each")), "left").where(F.col("__rows").isNull() | (F.col("__hash") <= last)).select(hashed.columns)
    repeated = materialize(chosen.groupBy("__hash").count().where("count > 1").select("__hash"), "repeated_rows")
    once = chosen.join(repeated, "__hash", "left_semi").dropDuplicates(["__hash"])
    return chosen.join(repeated, "__hash", "left_anti").unionByName(once).drop("__hash")


def _may_be_among(df: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """Rows of ``df`` that share a hash bucket with ``keys`` (``left_semi``), or
    don't (``left_anti``).  There are at most ``BUCKETS`` buckets, so their list is
    small enough to broadcast however many keys there are."""
    bucket = F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")
    taken = keys.select(bucket.alias("__bucket")).distinct()
    return df.withColumn("__bucket", bucket).join(F.broadcast(taken), "__bucket", how).drop("__bucket")


def rows_among(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``keys``.  Most others are left out
    before any shuffle."""
    return _may_be_among(df, keys, column, "left_semi").join(keys, column, "left_semi")


def rows_outside(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not in ``keys``.  Most of them are never
    shuffled."""
    unsure = _may_be_among(df, keys, column, "left_semi").join(keys, column, "left_anti")
    return _may_be_among(df, keys, column, "left_anti").unionByName(unsure.select(df.columns))
