"""Column expressions for dates and timestamps.

Timestamps are UTC and stored as ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

# Sentinel end timestamp for history rows that are still current.
OPEN_END = datetime(9999, 12, 31)


def timestamp_literal(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, timestamp_literal(date(1970, 1, 1)))


def epoch_hour(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp truncated to the hour."""
    return from_epoch_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def first_whole_second(value: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding fractional seconds up."""
    epoch_seconds = F.timestamp_diff(
        "SECOND", timestamp_literal(date(1970, 1, 1)), value
    )
    return F.when(
        from_epoch_seconds(epoch_seconds) < value, epoch_seconds + 1
    ).otherwise(epoch_seconds)


def at_time(day: Column, time_of_day: time) -> Column:
    """Combine ``day`` and ``time_of_day`` into a timestamp with minute precision."""
    return F.timestamp_add(
        "MINUTE",
        F.lit(time_of_day.hour * 60 + time_of_day.minute),
        day.cast("timestamp_ntz"),
    )


def format_timestamp(value: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return value.cast("string").substr(1, 19)


def is_open(discontinue_ts: Column) -> Column:
    """Return true if a history row ends on 9999-12-31, at any time of day. A null end timestamp returns false."""
    return discontinue_ts.cast("date").eqNullSafe(F.lit(OPEN_END.date()))
