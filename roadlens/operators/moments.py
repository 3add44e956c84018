"""Statistics that merge: a coarse group's follow from those of its parts.

A part keeps the number of its values, their mean, the sum of squared
deviations from it, and the least and greatest value.  Reports at several
levels can so share one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moments(value: str) -> list[Column]:
    """Aggregates that :func:`merge_moments` can merge, over non-null values."""
    v = F.col(value)
    return [
        F.count(v).alias(f"{value}_n"),
        F.avg(v).alias(f"{value}_mean"),
        (F.var_pop(v) * F.count(v)).alias(f"{value}_squares"),
        F.min(v).alias(f"{value}_least"),
        F.max(v).alias(f"{value}_most"),
    ]


def merge_moments(parts: DataFrame, keys: Sequence[str], values: dict[str, str], *others: Column) -> DataFrame:
    """Mean, sample deviation, minimum and maximum by ``keys``, from parts that
    hold :func:`moments`; ``values`` maps each value to the ending of its
    columns.  ``others`` are further aggregates of the parts.

    The mean is found first and deviations are taken from it, so values that lie
    close together keep their precision.  A deviation of fewer than two values is
    null.
    """
    group = Window.partitionBy(*keys)
    mean_of = lambda v: F.sum(F.col(f"{v}_mean") * F.col(f"{v}_n")).over(group) / F.nullif(F.sum(f"{v}_n").over(group), F.lit(0))
    centred = parts.withColumns({f"_{v}_mean": mean_of(v) for v in values})
    out = list(others)
    for v, name in values.items():
        n, mean = F.sum(f"{v}_n"), F.col(f"_{v}_mean")
        apart = F.col(f"{v}_mean") - mean
        squares = F.sum(F.col(f"{v}_squares") + F.col(f"{v}_n") * apart * apart)
        out += [
            F.first(mean).alias(f"mean_{name}"),
            F.when(n > 1, F.sqrt(squares / (n - 1))).alias(f"stddev_{name}"),
            F.min(f"{v}_least").alias(f"min_{name}"),
            F.max(f"{v}_most").alias(f"max_{name}"),
        ]
    return centred.groupBy(*keys).agg(*out)
