"""Time-grid expressions.

A bucket is a dated 15-minute period; its slot is its position in the day
(0-95).  Readings name their bucket through the shard they were stored in,
``dt_YYYY_MM_DD_HH_MM_SS``; forecasts store bucket starts as text in two
formats.  Parsing is strict: a malformed or impossible time gives null
rather than an error, so one bad row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.config import BUCKET_MINUTES, SLOTS_PER_DAY, TWO_PI

SHARD_NAME_PATTERN = r"^dt_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-9]{2}_[0-5][0-9]\z"
FORECAST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-5][0-9]\.000Z| [0-9]{2}:[0-9]{2}:[0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(text: Column, starts: tuple[tuple[int, int], ...]) -> list[Column]:
    return [F.substring(text, pos, length).try_cast("int") for pos, length in starts]


def shard_time(name: Column | str) -> Column:
    """Zone-less time named by a shard ``dt_YYYY_MM_DD_HH_MM_SS``; null if the
    name has another shape or names no real calendar time."""
    n = _col(name)
    parts = _fields(n, ((4, 4), (9, 2), (12, 2), (15, 2), (18, 2), (21, 2)))
    return F.when(n.rlike(SHARD_NAME_PATTERN), F.try_make_timestamp_ntz(*parts))


def _whole_minute(t: Column) -> Column:
    """The zone-less time truncated to its minute, built from its fields so
    no session time zone is involved."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def is_grid_time(ts: Column | str) -> Column:
    """True when a time starts a 15-minute bucket (minute 0/15/30/45, no
    seconds or fractions)."""
    t = _col(ts)
    return (F.minute(t) % BUCKET_MINUTES == 0) & (t == _whole_minute(t))


def shard_name_of(ts: Column | str) -> Column:
    """Inverse of :func:`shard_time`: the shard name of a bucket start."""
    return F.concat(F.lit("dt_"), F.date_format(_col(ts), "yyyy_MM_dd_HH_mm_ss"))


def parse_forecast_time(text: Column | str) -> Column:
    """Bucket start stored as ``YYYY-MM-DDTHH:MM:SS.000Z`` or
    ``YYYY-MM-DD HH:MM:SS``; both denote the same wall-clock time (the ``Z`` is
    not converted).  Anything else gives null."""
    s = _col(text)
    parts = _fields(s, ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))
    return F.when(s.rlike(FORECAST_TIME_PATTERN), F.try_make_timestamp_ntz(*parts))


def floor_to_bucket(ts: Column | str, minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the ``minutes``-long period holding ``ts``, counted from
    midnight; sub-second parts are dropped too."""
    t = _col(ts)
    minute_of_day = F.hour(t) * 60 + F.minute(t)
    floored = minute_of_day - minute_of_day % minutes
    return F.timestamp_add("MINUTE", floored, F.to_date(t).cast("timestamp_ntz"))


def slot_of(ts: Column | str) -> Column:
    """Slot of the day, ``4 x hour + minute / 15`` as an integer 0-95."""
    t = _col(ts)
    return (F.hour(t) * (60 // BUCKET_MINUTES) + F.floor(F.minute(t) / BUCKET_MINUTES)).cast("int")


def slot_angle(slot: Column | str) -> Column:
    """Angle of a slot on the daily clock, ``2 pi x slot / 96``."""
    return F.lit(TWO_PI) * _col(slot) / F.lit(float(SLOTS_PER_DAY))


def cyclic_cos(slot: Column | str) -> Column:
    return F.cos(slot_angle(slot))


def cyclic_sin(slot: Column | str) -> Column:
    return F.sin(slot_angle(slot))


def weekday_flag(ts: Column | str) -> Column:
    """True Monday to Friday; a null time gives false."""
    return F.coalesce(F.weekday(_col(ts)) < 5, F.lit(False))


def bucket_at_slot(start: str, bucket_index: Column | str) -> Column:
    """Bucket start ``start + bucket_index x 15 minutes``, zone-less."""
    return F.timestamp_add(
        "MINUTE", _col(bucket_index) * BUCKET_MINUTES, F.lit(start).cast("timestamp_ntz")
    )
