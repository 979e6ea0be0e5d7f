"""Per-athlete exploration statistics, measured in Web Mercator map tiles.

No step collects all of an athlete's tiles: each window partition covers at most one map row, column or diagonal.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    expr,
    floor,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    radians,
    struct,
    tan,
    when,
)

from stridelake.curation.activities import get_current_activities, with_route
from stridelake.functions.polyline import UNITS_PER_DEGREE
from stridelake.operators.components import with_component
from stridelake.session import materialize

ZOOM = 14
# Approximate latitude limit of the Web Mercator projection.
_MAX_LATITUDE = 85
_TILE_KEY = ["athlete_id", "x", "y"]


def get_visited_tiles(bronze: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Return the distinct tiles (``x``, ``y``) that contain a recorded route point for each ``athlete_id``."""
    routes = with_route(
        get_current_activities(bronze, "athlete_id", "polyline").filter(
            "athlete_id IS NOT NULL"
        )
    )
    points = routes.select("athlete_id", inline("route")).filter(
        F.abs("lat") <= _MAX_LATITUDE * UNITS_PER_DEGREE
    )
    x = expr(
        f"{2**zoom}L * (lng + {180 * UNITS_PER_DEGREE}) DIV {360 * UNITS_PER_DEGREE} % {2**zoom}"
    )
    y = floor(
        2 ** (zoom - 1)
        * (1 - asinh(tan(radians(col("lat") / UNITS_PER_DEGREE))) / math.pi)
    )
    return points.select("athlete_id", x.alias("x"), y.alias("y")).distinct()


def compute_exploration_stats(tiles: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Compute each athlete's ``tiles`` count, ``max_square``, ``enclosed_tiles`` and ``max_cluster``.

    ``max_square`` is the side of the largest fully visited square. A tile is enclosed if all four neighbours are
    visited, and a cluster is a connected component of enclosed tiles. The map wraps at the antimeridian.
    """
    tiles, grid_width = materialize(tiles), 2**zoom
    squares = _with_square_size(tiles, grid_width).groupBy("athlete_id")
    squares = squares.agg(
        count("*").alias("tiles"), F.max("square").cast("int").alias("max_square")
    )
    clusters = _compute_cluster_sizes(tiles, grid_width).groupBy("athlete_id")
    clusters = clusters.agg(
        F.sum("count").alias("enclosed_tiles"), F.max("count").alias("max_cluster")
    )
    return squares.join(clusters, "athlete_id", "left").fillna(0)


def _consecutive_tile_count(order_col: str, window: WindowSpec) -> Column:
    """Count the consecutive tiles ending at the current tile. ``window`` must be ordered by ``order_col``."""
    is_consecutive = col(order_col).eqNullSafe(lag(order_col).over(window) + 1)
    return (
        col(order_col) + 1 - F.max(when(~is_consecutive, col(order_col))).over(window)
    )


def _with_square_size(tiles: DataFrame, grid_width: int) -> DataFrame:
    """Add the side length of the largest fully visited square with its south-east corner at each tile.

    The side is bounded by the run lengths to the west and north, and by the north-west neighbour's side plus one.
    This recurrence unrolls to a running minimum along the diagonal, so no iteration is needed.
    """
    row_window = Window.partitionBy("athlete_id", "y")
    column_window = Window.partitionBy("athlete_id", "x").orderBy("y")
    diagonal_window = Window.partitionBy("athlete_id", "diagonal").orderBy("y")
    wraparound_length = F.max(
        when(col("x") == grid_width - 1, col("west")).otherwise(0)
    ).over(row_window)
    max_side = col("y") + F.min(least("west", "north") - col("y")).over(diagonal_window)
    return (
        tiles.withColumn("west", _consecutive_tile_count("x", row_window.orderBy("x")))
        .withColumn(
            "west",
            col("west") + when(col("west") > col("x"), wraparound_length).otherwise(0),
        )
        .withColumns(
            {
                "north": _consecutive_tile_count("y", column_window),
                "diagonal": pmod(col("x") - col("y"), lit(grid_width)),
            }
        )
        .withColumn(
            "square", least(max_side, _consecutive_tile_count("y", diagonal_window))
        )
    )


def _shift_tiles(
    tiles: DataFrame, offsets: list[tuple[int, int]], grid_width: int
) -> DataFrame:
    """Return a shifted copy of each tile for every (east, south) offset."""
    offset = inline(array(*(struct(*map(lit, pair)) for pair in offsets))).alias(
        "east", "south"
    )
    shifted_coords = {
        "x": pmod(col("x") + col("east"), lit(grid_width)),
        "y": col("y") + col("south"),
    }
    return tiles.select("*", offset).withColumns(shifted_coords).drop("east", "south")


def _compute_cluster_sizes(tiles: DataFrame, grid_width: int) -> DataFrame:
    """Return the tile ``count`` per athlete and cluster."""
    neighbourhood_counts = (
        _shift_tiles(tiles, [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)], grid_width)
        .groupBy(_TILE_KEY)
        .count()
    )
    enclosed = materialize(
        neighbourhood_counts.filter("count = 5").drop("count")
    ).withColumn("node", monotonically_increasing_id())
    neighbours = _shift_tiles(enclosed, [(1, 0), (0, 1)], grid_width).withColumnRenamed(
        "node", "neighbour"
    )
    edges = enclosed.join(neighbours, _TILE_KEY).select("node", "neighbour")
    return (
        with_component(enclosed, "node", edges, "cluster")
        .groupBy("athlete_id", "cluster")
        .count()
    )
