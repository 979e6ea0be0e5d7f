"""Geospatial analyses: heatmaps, commuter flows, start location clusters and route similarity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from stridelake.curation.activities import get_current_activities, with_route
from stridelake.functions import values
from stridelake.operators.density import density_clusters
from stridelake.operators.ordered import exact_median
from stridelake.operators.similarity import find_similar_sets
from stridelake.session import materialize

# Cell sizes are in encoded polyline units of 0.00001 degrees.
HEATMAP_CELL_SIZES = (100, 1_000, 10_000)
FOOTPRINT_CELL_SIZE = 200
MIN_FOOTPRINT_CELLS = 5
SAME_ROUTE_SIMILARITY = 0.7
START_PLACE_METRES = 100
START_PLACE_NEIGHBOURS = 4


def heatmap(
    bronze: DataFrame, cell_sizes: Sequence[int] = HEATMAP_CELL_SIZES
) -> DataFrame:
    """Count points, activities and athletes per grid cell at each cell size, excluding private activities."""
    routes = with_route(
        get_current_activities(bronze, "athlete_id", "private", "polyline").filter(
            "private IS NOT TRUE"
        )
    )
    cells = sort_array(
        transform("route", lambda point: _cell_id(point, col("cell_size")))
    )
    # A route's cells are sorted, so a change from the previous element marks the activity's first point in a cell.
    is_first_in_cell = ~get("cells", col("pos") - 1).eqNullSafe(col("cell"))
    visits = (
        routes.withColumn("cell_size", explode(lit(list(cell_sizes))))
        .select("athlete_id", "cell_size", explode(array(cells)).alias("cells"))
        .select("*", posexplode("cells").alias("pos", "cell"))
        .groupBy("cell_size", "cell", "athlete_id")
        .agg(count("*").alias("points"), count_if(is_first_in_cell).alias("activities"))
    )
    lat = shiftright(col("cell") + 2**31, 32)
    lng = col("cell") - shiftleft(lat, 32)
    return visits.groupBy(
        "cell_size",
        lat.cast("int").alias("cell_lat"),
        lng.cast("int").alias("cell_lng"),
    ).agg(
        F.sum("points").alias("points"),
        F.sum("activities").alias("activities"),
        count("athlete_id").alias("athletes"),
    )


def _cell_id(point: Column, cell_size: Column | int) -> Column:
    lat, lng = (floor(point[axis] / cell_size) for axis in ("lat", "lng"))
    return shiftleft(lat, 32) + lng


def _hundredth_degree_cell(position_col: str) -> Column:
    """Return a position's 0.01-degree cell. Decimals keep 35.41 in cell 3541, avoiding floating-point error."""
    degrees = values.extract_coordinate_strings(col(position_col)).try_cast(
        "array<decimal(34,31)>"
    )
    cell_indices = transform(
        degrees, lambda value: floor(value * lit(100).cast("decimal(3,0)")).cast("int")
    )
    return when(values.position(col(position_col)).isNotNull(), cell_indices)


def compute_commuter_flows(bronze: DataFrame) -> DataFrame:
    """Compute commute counts, median duration and return trips per origin-destination cell pair."""
    keys = ["from_lat", "from_lng", "to_lat", "to_lng"]
    endpoints = when(
        col("commute"),
        concat(
            _hundredth_degree_cell("start_latlng"), _hundredth_degree_cell("end_latlng")
        ),
    )
    trips = materialize(
        get_current_activities(
            bronze, "athlete_id", "elapsed_time", endpoints.alias("ends")
        )
        .filter("ends IS NOT NULL")
        .select(
            "athlete_id",
            "elapsed_time",
            *(col("ends")[index].alias(name) for index, name in enumerate(keys)),
        )
    )
    flows = trips.groupBy(keys).agg(
        count("*").alias("trips"), count_distinct("athlete_id").alias("athletes")
    )
    medians = exact_median(trips.filter("elapsed_time > 0"), keys, "elapsed_time")
    origin = array(keys[:2])
    destination = array(keys[2:])
    two_way_total = F.sum("trips").over(
        Window.partitionBy(least(origin, destination), greatest(origin, destination))
    )
    return flows.join(
        medians.withColumnRenamed("median", "median_elapsed_time"), keys, "left"
    ).withColumn(
        "return_trips",
        when(origin == destination, col("trips")).otherwise(
            two_way_total - col("trips")
        ),
    )


def cluster_start_locations(bronze: DataFrame) -> DataFrame:
    """Cluster start positions by density to find common locations such as trailheads and meeting points."""
    start_points = (
        get_current_activities(bronze, "start")
        .dropna()
        .selectExpr("activity_id AS id", "start.*")
    )
    clusters = density_clusters(
        start_points, START_PLACE_METRES, START_PLACE_NEIGHBOURS
    )
    return clusters.withColumnRenamed("id", "activity_id")


def find_similar_routes(
    bronze: DataFrame, min_similarity: float = SAME_ROUTE_SIMILARITY
) -> DataFrame:
    """Find pairs of activities whose routes cover mostly the same grid cells, regardless of direction."""
    cells = array_distinct(
        transform("route", lambda point: _cell_id(point, FOOTPRINT_CELL_SIZE))
    )
    # Explode a single-element array so the size filter does not recompute the footprint.
    footprints = (
        with_route(get_current_activities(bronze, "polyline"))
        .select(
            col("activity_id").alias("id"),
            explode(array(sort_array(cells))).alias("items"),
        )
        .filter(size("items") >= MIN_FOOTPRINT_CELLS)
    )
    return find_similar_sets(footprints, min_similarity).toDF(
        "activity_a", "activity_b", "shared_cells", "similarity"
    )
