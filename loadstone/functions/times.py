"""Arithmetic on timestamps without a time zone.

Many of Spark's time functions convert a ``timestamp_ntz`` through the session time zone, which shifts
values that fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, convert_timezone, expr, lit

EPOCH = datetime(1970, 1, 1)
MICROSECOND = "INTERVAL 1 MICROSECOND"


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null for None."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a ``date`` literal."""
    return lit(value.isoformat()).cast("date")


def to_time_zone(
    timestamp: Column, target_zone: str, source_zone: str = "UTC"
) -> Column:
    """Convert a wall-clock timestamp from ``source_zone`` to ``target_zone``."""
    return convert_timezone(lit(source_zone), lit(target_zone), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch. Dates are treated as midnight."""
    elapsed = timestamp.cast("timestamp_ntz") - timestamp_literal(EPOCH)
    return call_function("div", elapsed, expr(MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + micros * expr(MICROSECOND)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("interval hour")
