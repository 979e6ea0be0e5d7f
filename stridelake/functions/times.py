"""Date and time helpers that operate in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

HOUR = 3_600
DAY = 24 * HOUR

_WALL_CLOCK_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``instant``, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def period_start(instant: Column | str, period_seconds: int) -> Column:
    return timestamp_seconds(period_index(instant, period_seconds) * period_seconds)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return timestamp_add("second", unix_seconds(instant), expr(_WALL_CLOCK_EPOCH)).cast(
        "string"
    )


def wall_clock_seconds(local_time: Column | str) -> Column:
    """Return the seconds from 1970-01-01 to a ``timestamp_ntz``, ignoring clock changes such as DST."""
    return timestamp_diff("second", expr(_WALL_CLOCK_EPOCH), local_time)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * 1_000_000
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")
