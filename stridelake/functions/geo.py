"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def haversine_metres(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    return (
        2
        * EARTH_RADIUS_METRES
        * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert to Earth-centred coordinates in metres, so grids need no special cases at the antimeridian or poles."""
    lat, lng = radians(lat), radians(lng)
    xy_radius = EARTH_RADIUS_METRES * cos(lat)
    return {
        "x": xy_radius * cos(lng),
        "y": xy_radius * sin(lng),
        "z": EARTH_RADIUS_METRES * sin(lat),
    }


def chord_length(arc_metres: float) -> float:
    """Return the straight-line distance between two points that are ``arc_metres`` apart along the surface."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
