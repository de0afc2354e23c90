"""Time bucketing on absolute instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_hour_end(ts: Column) -> Column:
    """The whole hour h with ts in [h - 1 h, h)."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) + 1) * F.lit(MICROS_PER_HOUR))
