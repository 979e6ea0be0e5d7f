"""Vectorized decoding of encoded polylines using Arrow UDFs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from stridelake.functions import values
from stridelake.functions.geo import EARTH_RADIUS_METRES

UNITS_PER_DEGREE = 100_000

# Each character holds a 5-bit varint chunk and a continuation bit (32), offset by 63. Two varints encode a point.
_VALID_POLYLINE_PATTERN = r"(?:[_-~]*+[?-^][_-~]*+[?-^])++"
_MAX_SHIFT = 30


def route_points(polyline: Column) -> Column:
    """Decode a polyline to ``lat``/``lng`` points in units of 0.00001 degrees; empty if any part is invalid."""
    return _apply_decoder(polyline, _decode, "lat:int,lng:int")


def route_points_with_distance(polyline: Column) -> Column:
    """Like :func:`route_points`, but in degrees and with the cumulative great-circle distance ``metres_so_far``."""
    return _apply_decoder(
        polyline, _decode_with_distance, "lat:double,lng:double,metres_so_far:double"
    )


def _apply_decoder(
    polyline: Column, decoder: Callable[[pa.Array], pa.Array], point_schema: str
) -> Column:
    # Mark the UDF nondeterministic so that Spark does not duplicate it in the filters it infers from an explode.
    decode_udf = arrow_udf(
        decoder, f"array<struct<{point_schema}>>"
    ).asNondeterministic()
    return decode_udf(
        when(values.full_match(polyline, _VALID_POLYLINE_PATTERN), polyline).otherwise(
            ""
        )
    )


def _decode_with_distance(polylines: pa.Array) -> pa.Array:
    routes = _decode(polylines)
    offsets = routes.offsets.to_numpy()
    lat, lng = (axis.to_numpy() / UNITS_PER_DEGREE for axis in routes.values.flatten())
    lat_term, lng_term = (
        np.sin(np.radians(axis - np.roll(axis, 1)) / 2) ** 2 for axis in (lat, lng)
    )
    haversine = (
        lat_term
        + np.cos(np.radians(lat)) * np.cos(np.radians(np.roll(lat, 1))) * lng_term
    )
    distances = 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    distances[offsets[offsets < len(distances)]] = 0
    cumulative_distances = np.concatenate(
        [np.cumsum(route) for route in np.split(distances, offsets[1:-1])]
    )
    points = pa.StructArray.from_arrays(
        [lat, lng, cumulative_distances], ["lat", "lng", "metres_so_far"]
    )
    return pa.ListArray.from_arrays(offsets, points)


def _decode(polylines: pa.Array) -> pa.Array:
    encoded = polylines.cast(pa.binary()).to_pylist()
    chunks = np.frombuffer(b"".join(encoded), np.uint8) - 63
    varint_ends = np.flatnonzero(chunks < 32) + 1
    route_ends = (
        np.searchsorted(
            varint_ends, np.cumsum([len(polyline) for polyline in encoded]), "right"
        )
        // 2
    )
    point_counts = np.diff(route_ends, prepend=0)

    deltas = _decode_zigzag_varints(chunks, varint_ends).reshape(-1, 2)
    prefix_sums = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(deltas, axis=0)])
    points = prefix_sums[1:] - np.repeat(
        prefix_sums[route_ends - point_counts], point_counts, axis=0
    )

    out_of_bounds = (np.abs(points) > np.array([90, 180]) * UNITS_PER_DEGREE).any(
        axis=1
    )
    is_valid = np.ones(len(encoded), bool)
    is_valid[np.repeat(np.arange(len(encoded)), point_counts)[out_of_bounds]] = False
    lat, lng = points[np.repeat(is_valid, point_counts)].astype(np.int32).T
    offsets = np.concatenate([[0], np.cumsum(point_counts * is_valid)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([lat, lng], ["lat", "lng"])
    )


def _decode_zigzag_varints(chunks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    # Any bit set at the maximum shift already puts the point out of bounds, so longer varints need not be exact.
    shifts = np.minimum(
        5 * (np.arange(len(chunks)) - np.repeat(starts, lengths)), _MAX_SHIFT
    )
    zigzag = np.add.reduceat((chunks & 31).astype(np.int64) << shifts, starts)
    return (zigzag >> 1) ^ -(zigzag & 1)
