"""Strict JSON parsing built on Spark's variant type.

Valid JSON is exactly one value, with no duplicate keys in any object. ``from_json`` is more lenient (single
quotes, duplicate keys, trailing text), and variant casts coerce between types (``"3"`` and ``3.0`` both
become 3), so neither can validate input on its own.

Spark's parser treats even valid JSON as invalid beyond these fixed limits: 1,000 nesting levels, 1,000 digits
per number, 50,000 characters per key and 20 million per string. Load jobs report such bodies as rejected.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridelake.functions import values

# Schemas that match any object or any array without extracting its contents.
ANY_OBJECT = "struct<nothing:boolean>"
ANY_ARRAY = "array<array<boolean>>"

# Matches the start of a number that may overflow a double.
_HUGE_NUMBER_PATTERN = r"-?(?:[0-9]{200}|[0-9.]++[eE]\+?[0-9]{3})"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse(text: Column, schema: str) -> Column:
    """Parse JSON using ``schema``. Invalid JSON yields null, as does any part that does not match the schema.

    Declare only the fields you need, since extracted values are copied. A leaf declared as ``variant`` keeps its
    JSON type for the ``as_`` functions below.
    """
    return _read_if_valid(
        text, lambda wrapped: try_variant_get(wrapped, "$[0]", schema)
    )


def is_valid(text: Column) -> Column:
    return _read_if_valid(text, lambda _: lit(True)).isNotNull()


def _read_if_valid(text: Column, reader: Callable[[Column], Column]) -> Column:
    # Spark's parser ignores everything after the first value, so the text is parsed as [text,sentinel]. The
    # sentinel, a hash that the text cannot contain, is the second element only if the text is exactly one value.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return values.bind(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel, reader(pair)
        ),
    )


def as_whole_number(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number and the result is finite; otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        values.finite_or_null(value.try_cast("double")),
    )


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_time(value: Column) -> Column:
    """Parse a JSON string as a timestamp. No type check is needed, as no other JSON type can match the format."""
    return values.utc_time(value.try_cast("string"))


def read_key(text: Column, key: str, reader: Callable[[Column], Column]) -> Column:
    """Extract ``key`` from a valid JSON object and convert it with ``reader``, one of the ``as_`` functions."""
    return values.bind(parse(text, f"struct<{key}:variant>")[key], reader)


def compact(text: Column) -> Column:
    """Minify valid JSON by removing whitespace outside strings. Keys, digits and escapes are preserved verbatim."""
    return regexp_replace(
        text,
        rf'\G((?:[^" \t\r\n]++|{_STRING_PATTERN})*+){values.WHITESPACE_PATTERN}',
        "$1",
    )


def parse_preserving_large_numbers(text: Column, schema: StructType) -> Column:
    """Like ``from_json``, but string fields preserve numbers such as ``1e999`` verbatim, even in nested objects."""
    # Large numbers pass through the parser as strings prefixed with a marker. The text cannot contain its own
    # SHA-256, however it is escaped, so the marker cannot collide with an existing string.
    marker = sha2(text, 256)
    skip_pattern = rf'(?:{_STRING_PATTERN}|(?!{_HUGE_NUMBER_PATTERN}){values.NUMBER_PATTERN}|[^"0-9-]++)*+'
    marked = regexp_replace(
        text,
        rf"\G({skip_pattern})({values.NUMBER_PATTERN})",
        format_string('$1"%s$2"', marker),
    )
    # After re-serialization, every string field is a JSON string, so the quotes around nested markers are escaped.
    marker_pattern = format_string(rf'\\"%1$s({values.NUMBER_PATTERN})\\"|%1$s', marker)
    return from_json(
        regexp_replace(to_json(from_json(marked, schema)), marker_pattern, "$1"), schema
    )
