"""Time-zone independent date and hour buckets.

Spark's ``to_date`` and ``window`` follow the session time zone.  Reports here
are defined on UTC calendar days and hours, so these helpers work on the
instant's microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column, micros: int) -> Column:
    """Start of the fixed-length UTC bucket (e.g. an hour) holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(MICROS_PER_SECOND)
