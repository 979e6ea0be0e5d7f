"""Test column expressions against edge cases and generated input."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stridelake.functions import polyline, strict_json, times, values
from tests.awkward import BAD_BODIES, INVALID_TEXTS, encode_route
from tests.helpers import create_df, collect_rows
from tests.plain import reading

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)
POINTS = st.tuples(
    st.integers(-9_000_000, 9_000_000), st.integers(-18_000_000, 18_000_000)
)
few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, inputs, data_type="string"):
    indexed_df = create_df(
        spark, list(enumerate(inputs)), f"number int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(
            collect_rows(indexed_df.select("number", expression(col("value"))))
        )
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    "0",
    "-0",
    "12",
    "-9223372036854775808",
    "1E2",
    "1e-2",
    "NaN",
    "0x1F",
    "١٢",
    "2024-02-29T23:59:59Z",
]
EDGE_CASE_TEXTS += [
    "[1,2]",
    "[-90,180]",
    "[0,1e-3]",
    *(text for texts in INVALID_TEXTS.values() for text in texts),
]


@pytest.mark.parametrize(
    ("expression", "brute_force"),
    [
        (values.whole_number, reading.whole),
        (values.number, reading.number),
        (values.utc_time, reading.as_time),
        (
            values.wall_clock_time,
            lambda text: reading.as_time(text)
            and reading.as_time(text).replace(tzinfo=None),
        ),
        (
            values.position,
            lambda text: reading.position(text)
            and dict(zip(("lat", "lng"), reading.position(text))),
        ),
    ],
)
def test_parses_only_well_formed_strings(spark, expression, brute_force):
    assert evaluate(spark, expression, EDGE_CASE_TEXTS) == [
        brute_force(text) for text in EDGE_CASE_TEXTS
    ]


def test_strict_json_accepts_exactly_one_value(spark):
    texts = [
        *BAD_BODIES,
        "1 2",
        "1,2",
        "1]",
        '"a"',
        " {} ",
        '{"a":"\t"}',
        '{"a":01}',
        "[1,]",
        '{"a":1,"\\u0061":2}',
        "﻿{}",
    ]
    assert evaluate(spark, strict_json.is_valid, texts) == [
        reading.parse_strict_json(text) is not reading.INVALID for text in texts
    ]


@few_large_examples
@given(
    st.lists(
        st.tuples(
            JSON_VALUES,
            st.integers(0, 40),
            st.sampled_from(["", " ", "]", "}", ",", '"', "x", ",1]"]),
        ),
        min_size=30,
    )
)
def test_strict_json_matches_reference_on_corrupted_input(spark, cases):
    # Deliberately corrupt valid JSON by inserting a fragment at an arbitrary offset.
    texts = [
        json.dumps(value)[:offset] + fragment + json.dumps(value)[offset:]
        for value, offset, fragment in cases
    ]
    assert evaluate(spark, strict_json.is_valid, texts) == [
        reading.parse_strict_json(text) is not reading.INVALID for text in texts
    ]


@pytest.mark.parametrize(
    ("read", "brute_force"),
    [
        (strict_json.as_whole_number, reading.as_whole),
        (strict_json.as_number, reading.as_number),
        (strict_json.as_text, reading.as_text),
        (strict_json.as_time, reading.as_time),
    ],
)
def test_read_key_does_not_coerce_json_types(spark, read, brute_force):
    json_literals = [
        "3",
        "3.0",
        "3e0",
        '"3"',
        "true",
        "null",
        "[3]",
        "{}",
        "1e999",
        "9223372036854775807",
        "9223372036854775808",
        '"2024-03-01T06:30:00Z"',
    ]
    texts = [f'{{"key":{literal}}}' for literal in json_literals] + [
        "{}",
        "[1]",
        "null",
    ]
    actual = evaluate(
        spark, lambda text: strict_json.read_key(text, "key", read), texts
    )
    assert actual == [
        brute_force(reading.get(json.loads(text), "key")) for text in texts
    ]


@few_large_examples
@given(st.lists(JSON_VALUES, min_size=30))
def test_compact_removes_only_whitespace_outside_strings(spark, documents):
    compact = [
        json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        for value in documents
    ]
    indented = [
        f" {json.dumps(value, indent='\t', ensure_ascii=False)}\r\n"
        for value in documents
    ]
    assert evaluate(spark, strict_json.compact, indented + compact) == compact + compact


def test_compact_handles_large_documents(spark):
    document = {"text": '\\ " ' * 100_000, "list": ["a b"] * 100_000}
    assert evaluate(spark, strict_json.compact, [json.dumps(document)]) == [
        json.dumps(document, separators=(",", ":"))
    ]


def decode_routes(spark, polylines):
    return [
        [(point["lat"], point["lng"]) for point in route]
        for route in evaluate(spark, polyline.route_points, polylines)
    ]


@few_large_examples
@given(st.lists(st.lists(POINTS, max_size=6), min_size=20))
def test_polyline_round_trip(spark, routes):
    assert decode_routes(spark, [encode_route(route) for route in routes]) == routes


def test_invalid_polyline_yields_no_points_without_affecting_other_rows(spark):
    valid_route = [(3_850_000, -12_020_000), (4_070_000, -12_095_000)]
    out_of_range_polyline = encode_route([(0, 0), (9_000_001, 0), (0, 0)])
    polylines = [
        None,
        "",
        "_p~iF",
        "_p~iF~ps|U_",
        "é?",
        "?? ??",
        out_of_range_polyline,
        "~" * 30 + "??",
        encode_route(valid_route),
        "_" * 30 + "??",
    ]
    assert decode_routes(spark, polylines) == [[]] * 8 + [valid_route, [(0, 0)]]
    assert decode_routes(spark, ["", None]) == [[], []]


def test_timestamp_conversions_use_utc(spark):
    timestamps = [
        datetime(2024, 4, 6, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(spark, times.utc_date, timestamps, "timestamp") == [
        date(2024, 4, 6),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, times.utc_text, timestamps, "timestamp") == [
        "2024-04-06 23:59:59",
        "1969-12-31 23:59:59",
    ]
