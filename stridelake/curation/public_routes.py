"""Export public routes as GeoJSON, removing points near the start and end that could reveal where athletes live."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    least,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    zip_with,
)

from stridelake.curation.activities import get_current_activities, with_route
from stridelake.functions import geo
from stridelake.functions.polyline import UNITS_PER_DEGREE

PRIVACY_ZONE_METRES = 200

_PROPERTIES_SCHEMA = (
    "activity_id bigint, piece int, athlete_id bigint, name string, sport_type string"
)
_FEATURE_SCHEMA = f"properties struct<{_PROPERTIES_SCHEMA}>, geometry struct<coordinates: array<array<double>>>"


def public_pieces(
    bronze: DataFrame, hidden_metres: float = PRIVACY_ZONE_METRES
) -> DataFrame:
    """Split each public route into visible pieces, numbered by ``piece``, with their ``coordinates``.

    Any point within ``hidden_metres`` of the route's first or last point is hidden, even mid-route. Routes are
    split at hidden points and at the antimeridian, and pieces with fewer than two points are dropped. No shuffle
    is needed after selecting the latest rows.
    """
    fields = ["athlete_id", "name", "sport_type"]
    activities_df = get_current_activities(
        bronze, *fields, "visibility", "private", "polyline"
    )
    public_df = with_route(
        activities_df.filter("visibility = 'everyone' AND private IS NOT TRUE")
    )

    def to_degrees(point: Column) -> list[Column]:
        return [point[axis] / UNITS_PER_DEGREE for axis in ("lat", "lng")]

    def is_visible(point: Column) -> Column:
        first = get("route", 0)
        last = try_element_at("route", lit(-1))
        return (
            least(
                *(
                    geo.haversine_metres(*to_degrees(point), *to_degrees(end))
                    for end in (first, last)
                )
            )
            > hidden_metres
        )

    def find_boundaries(step: int) -> Column:
        """Return the indices at which visible pieces start (``step=-1``) or end (``step=1``)."""

        def is_boundary(i: Column) -> Column:
            lng_wraps = (
                F.abs(get("route", i)["lng"] - get("route", i + step)["lng"])
                > 180 * UNITS_PER_DEGREE
            )
            return get("visible", i) & (
                ~get("visible", i + step).eqNullSafe(True) | lng_wraps
            )

        return F.filter(transform("visible", lambda _, i: i), is_boundary)

    pieces = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.slice("route", first + 1, last - first + 1),
    )
    exploded = posexplode(F.filter(pieces, lambda points: size(points) > 1)).alias(
        "pos", "points"
    )
    pieces_df = public_df.withColumn("visible", transform("route", is_visible)).select(
        "activity_id", *fields, exploded
    )
    coordinates = transform("points", lambda point: array(*reversed(to_degrees(point))))
    return pieces_df.select(
        "activity_id",
        (col("pos") + 1).alias("piece"),
        *fields,
        coordinates.alias("coordinates"),
    )


def to_geojson_features(pieces_df: DataFrame) -> DataFrame:
    """Serialize each piece to a single-line GeoJSON LineString ``feature``, with the other columns as properties."""
    feature = struct(
        lit("Feature").alias("type"),
        struct(lit("LineString").alias("type"), "coordinates").alias("geometry"),
        struct(*pieces_df.drop("coordinates").columns).alias("properties"),
    )
    return pieces_df.select(
        to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def from_geojson_features(lines_df: DataFrame) -> DataFrame:
    """Parse GeoJSON features from the ``body`` column. The inverse of :func:`to_geojson_features`."""
    parsed_df = lines_df.select(from_json("body", _FEATURE_SCHEMA).alias("feature"))
    return parsed_df.select("feature.properties.*", "feature.geometry.coordinates")
