"""Column expressions: time grid, measures, text cleaning and keyed draws.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from roadlens.functions.draws import keyed_normal, keyed_uniform
from roadlens.functions.measures import fourth_power, root4, travel_time
from roadlens.functions.timecols import (
    bucket_at_slot,
    cyclic_cos,
    cyclic_sin,
    floor_to_bucket,
    is_grid_time,
    parse_forecast_time,
    shard_name_of,
    shard_time,
    slot_angle,
    slot_of,
    weekday_flag,
)

__all__ = [
    "bucket_at_slot",
    "cyclic_cos",
    "cyclic_sin",
    "floor_to_bucket",
    "fourth_power",
    "is_grid_time",
    "keyed_normal",
    "keyed_uniform",
    "parse_forecast_time",
    "root4",
    "shard_name_of",
    "shard_time",
    "slot_angle",
    "slot_of",
    "travel_time",
    "weekday_flag",
]
