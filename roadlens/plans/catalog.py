"""Jobs over the shard catalog: which bucket tables exist, grouped by day,
and how they compare with the shards readings name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans.common import readings
from roadlens.plans.history import _VALID_SHARDS_CTE
from roadlens.sources import catalog
from roadlens.sources.tables import read_table


def shard_catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """Valid bucket shards of the catalog in time order, with their time and
    day."""
    return catalog.shard_catalog_listing(read_table(spark, root, "shard_tables"))


SHARD_CATALOG_LISTING_SQL = f"""
WITH {_VALID_SHARDS_CTE}
SELECT table_name, shard_time, shard_time::DATE AS day FROM vs ORDER BY shard_time
"""


def shards_by_day(spark: SparkSession, root: str) -> DataFrame:
    """One time-ordered list of valid shard names per day, the unit of work of
    daily extraction."""
    return catalog.shards_by_day(read_table(spark, root, "shard_tables"))


SHARDS_BY_DAY_SQL = f"""
WITH {_VALID_SHARDS_CTE}
SELECT shard_time::DATE AS day, list_sort(list(table_name)) AS shard_names, count(*)::INT AS shard_count
FROM vs GROUP BY ALL
"""


def shard_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Every valid shard and every shard name readings use: whether it is
    listed, and its readings and distinct segments (0 when none).  Shows
    empty shards and readings stored under unlisted names."""
    listed = catalog.valid_shards(read_table(spark, root, "shard_tables")).select(
        F.col("table_name").alias("shard_name"), F.lit(True).alias("listed")
    )
    r = readings(spark, root, ["segment_id", "shard_name"])
    used = r.groupBy("shard_name").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("segment_id").alias("segments")
    )
    joined = listed.join(used, "shard_name", "full_outer")
    return joined.select(
        "shard_name",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
    )


SHARD_COMPLETENESS_REPORT_SQL = f"""
WITH {_VALID_SHARDS_CTE},
r AS (SELECT DISTINCT reading_id, segment_id, shard_name FROM sensor_readings),
u AS (SELECT shard_name, count(*) AS readings, count(DISTINCT segment_id) AS segments FROM r GROUP BY ALL)
SELECT coalesce(vs.table_name, u.shard_name) AS shard_name, vs.table_name IS NOT NULL AS listed,
       coalesce(u.readings, 0)::BIGINT AS readings, coalesce(u.segments, 0)::BIGINT AS segments
FROM vs FULL OUTER JOIN u ON u.shard_name = vs.table_name
"""
