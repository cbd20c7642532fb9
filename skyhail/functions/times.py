"""Time-of-day and timestamp expressions. Timestamps use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    unix_millis,
    unix_seconds,
    when,
)

from skyhail.functions.numbers import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Reverse timestamps count down from the maximum signed 64-bit integer.
REVERSE_TIME_ORIGIN = 9223372036854775807

# Checks only the yyyy-MM-dd HH:mm:ss format; the subsequent cast rejects invalid dates.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_utc(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp, returning null if invalid."""
    return when(
        text.rlike(TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def utc_hour(instant: Column | str) -> Column:
    """Extract the UTC hour of the day (0 to 23)."""
    second_of_day = pmod(unix_seconds(instant), lit(SECONDS_PER_DAY))
    return (second_of_day / SECONDS_PER_HOUR).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Extract the UTC day of the month (1 to 31)."""
    epoch_day = floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    return dayofmonth(date_from_unix_date(epoch_day))


def reverse_timestamp(instant: Column | str) -> Column:
    """Return a reverse timestamp string, so that keys suffixed with it sort newest first."""
    return (lit(REVERSE_TIME_ORIGIN) - unix_millis(instant)).cast("string")


def clock_minutes(hhmm: Column | str) -> Column:
    """Convert a scheduled time in HHMM format to minutes since midnight."""
    hhmm = as_column(hhmm)
    return (floor(hhmm / 100) * 60 + hhmm % 100).cast("int")
