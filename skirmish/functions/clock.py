"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    dayofweek,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    weekday,
)

from skirmish.functions import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SUNDAY, SATURDAY = 1, 7


def floor_to(col: ColumnOrName, step: int) -> Column:
    """Round an integer column down to a multiple of `step`."""
    col = as_column(col)
    return col - pmod(col, lit(step))


def floor_div(col: ColumnOrName, divisor: int) -> Column:
    """Apply exact integer floor division, so that times before 1970 bucket correctly."""
    return call_function("div", floor_to(col, divisor), lit(divisor))


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_hour(epoch_ms: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(floor_div(epoch_ms, HOUR_MS), lit(24)).cast("int")


def timestamp_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(unix_millis(timestamp))


def interval_start(timestamp: ColumnOrName, interval_ms: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return timestamp_millis(floor_to(unix_millis(timestamp), interval_ms))


def delay_ms(timestamp: ColumnOrName, epoch_ms: ColumnOrName = "ts") -> Column:
    """Return whole milliseconds from device time to `timestamp`; negative if the device clock is ahead."""
    return unix_millis(timestamp) - as_column(epoch_ms)


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return dayofweek(date).isin(SUNDAY, SATURDAY)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
