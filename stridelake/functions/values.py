"""Strictly parse typed values from bronze table strings, without trimming or format inference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

# JSON number and whitespace grammar (RFC 8259), and the only timestamp format the API uses.
INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

_COORDINATE_PAIR_PATTERN = rf"{WHITESPACE_PATTERN}\[{WHITESPACE_PATTERN}{NUMBER_PATTERN}{WHITESPACE_PATTERN},{WHITESPACE_PATTERN}{NUMBER_PATTERN}{WHITESPACE_PATTERN}\]{WHITESPACE_PATTERN}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def finite_or_null(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)


def whole_number(text: Column) -> Column:
    """Parse a JSON integer as a bigint, returning null if it is invalid or overflows."""
    return when(full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null if it is invalid or not finite."""
    return when(
        full_match(text, NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def utc_time(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2024-03-01T06:30:00Z``, returning null if it is invalid."""
    return when(full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def wall_clock_time(text: Column) -> Column:
    """Parse the same format as :func:`utc_time` as local time, ignoring the ``Z`` suffix."""
    return when(
        full_match(text, TIMESTAMP_PATTERN),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def extract_coordinate_strings(text: Column) -> Column:
    """Extract both numbers of a JSON coordinate pair as unparsed strings."""
    return when(
        full_match(text, _COORDINATE_PAIR_PATTERN),
        split(translate(text, "[] \t\r\n", ""), ","),
    )


def position(text: Column) -> Column:
    """Parse ``[latitude, longitude]`` into a ``lat``/``lng`` struct. ``[0,0]`` means no GPS fix and becomes null."""

    def to_valid_position(coordinates: Column) -> Column:
        lat, lng = coordinates[0], coordinates[1]
        has_fix = (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ((lat != 0) | (lng != 0))
        return when(has_fix, struct(lat.alias("lat"), lng.alias("lng")))

    return bind(
        extract_coordinate_strings(text).cast("array<double>"), to_valid_position
    )


def positive_or_null(value: Column) -> Column:
    return when(value > 0, value)
