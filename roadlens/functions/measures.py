"""Measure expressions: travel time and the fourth-root transform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.config import MINUTES_PER_SEGMENT_MPH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def travel_time(velocity: Column | str) -> Column:
    """Minutes to cover a 5-mile segment, ``300 / velocity``; null unless the
    velocity is above 0."""
    v = _col(velocity)
    return F.when(v > 0, F.lit(MINUTES_PER_SEGMENT_MPH) / v)


def root4(x: Column | str) -> Column:
    """Fourth root; NaN for negative input, as the models expect to drop."""
    return F.pow(_col(x), F.lit(0.25))


def fourth_power(x: Column | str) -> Column:
    """Inverse of :func:`root4`; a negative root still gives a positive value."""
    return F.pow(_col(x), F.lit(4.0))
