"""Time arithmetic in UTC, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_index(timestamp: Column | str, period_us: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_us)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY_US).cast("int"))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return unix_micros(timestamp) / SECOND_US
