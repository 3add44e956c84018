"""Sources and sinks round-trip rows and types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadlens.operators.readings import cast_schema, drop_invalid_features, speeders


def test_cast_and_clean_helpers(spark):
    df = spark.createDataFrame([("1", "2", "0", "61.5", "4.8"), ("x", "1", "1", "nan", None)], "id string, cluster_num string, accident string, velocity string, travel_time string")
    typed = cast_schema(df, "cluster_num")
    assert dict(typed.dtypes) == {"id": "int", "cluster_num": "int", "accident": "int", "velocity": "double", "travel_time": "double"}
    assert typed.collect()[1]["id"] is None
    assert drop_invalid_features(typed, ["velocity", "travel_time"]).count() == 1
    assert speeders(typed.withColumn("velocity", F.lit(70.0))).count() == 2
