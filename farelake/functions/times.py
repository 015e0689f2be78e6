"""Time-zone-independent arithmetic on wall-clock timestamps.

``date_trunc`` and ``unix_timestamp`` use the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These expressions return the same result in every time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, timestamp_add, weekday

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-duration time bucket containing ``timestamp``. It is non-decreasing over time."""
    return floor(
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("bigint")
        / duration.total_seconds()
    )


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5
