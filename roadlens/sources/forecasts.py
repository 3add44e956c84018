"""Reading stored scenario forecasts into typed columns.

Stored forecast rows keep the bucket start as text in one of two formats and
the traffic regime as text.  ``typed_forecasts`` parses both into typed
columns; rows whose time does not parse are set aside and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timecols import parse_forecast_time

TYPED_COLUMNS = (
    "scenario",
    "forecast_day",
    "id",
    "segment_id",
    "bucket",
    "cluster_num",
    "velocity",
    "travel_time",
    "accident",
)


def regime_number(text) -> F.Column:
    """The regime text, trimmed, as an integer; null when null or not an
    integer."""
    col = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("int"))


def parse_forecasts(raw: DataFrame) -> DataFrame:
    """All stored rows with ``bucket`` parsed (null when it does not parse)
    and ``cluster_num`` as an integer."""
    return raw.select(
        "scenario",
        "forecast_day",
        "id",
        "segment_id",
        parse_forecast_time("datetime").alias("bucket"),
        regime_number("cluster_num").alias("cluster_num"),
        "velocity",
        "travel_time",
        "accident",
    )


def typed_forecasts(raw: DataFrame) -> DataFrame:
    """Stored rows, repeats kept, whose time parses."""
    return parse_forecasts(raw).where(F.col("bucket").isNotNull())


def unparsed_time_count(raw: DataFrame) -> int:
    """Number of stored rows whose time does not parse (a single aggregate)."""
    return parse_forecasts(raw).where(F.col("bucket").isNull()).count()


FORECAST_KEY = ["scenario", "forecast_day", "id"]


def distinct_forecasts(raw: DataFrame) -> DataFrame:
    """Parsed rows once per ``(scenario, forecast_day, id)``; copies of a key
    are whole-row repeats, so any one represents them.  ``bucket`` is null
    where the stored time does not parse."""
    return parse_forecasts(raw).dropDuplicates(FORECAST_KEY)
