"""Exact grid-based DBSCAN clustering of coordinates that avoids pairwise comparisons in dense regions.

Space is divided into cubic cells small enough that any two points in a cell are neighbours (Gunawan 2013;
Gan and Tao 2015). Every point in a dense cell is a core point, so neighbours are counted only for the few
points in sparse cells. Clusters are built by linking cells rather than individual points.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
)

from stridelake.functions import geo
from stridelake.operators.components import with_component
from stridelake.operators.keyed import lookup
from stridelake.session import materialize

# Lengths in this module are in cell widths. The radius is slightly larger than a cell's diagonal.
_RADIUS = math.sqrt(3) * 1.001
_CELLS_PER_BLOCK = 4
_PARTS_PER_AXIS = 8


def density_clusters(
    points: DataFrame, radius_metres: float, min_neighbours: int
) -> DataFrame:
    """Cluster points (``id``, ``lat``, ``lng``) and return ``id``, ``role``, ``cluster_id`` and ``cluster_size``.

    A point is 'core' if at least ``min_neighbours`` other points lie within ``radius_metres``. Connected core
    points form a cluster, identified by its minimum core id. A non-core point within the radius of a core point
    is 'border' and is assigned to the neighbouring cluster with the lowest id. All other points are 'noise'.
    """
    points = materialize(points)
    positions = materialize(
        _aggregate_positions(points, geo.chord_length(radius_metres) / _RADIUS)
    )
    cells = positions.groupBy("cell").agg(
        _bounding_box(), (F.sum("weight") > min_neighbours).alias("crowded")
    )
    cell_pairs = materialize(_neighbour_cell_pairs(cells))
    sparse_neighbours = materialize(_find_sparse_neighbours(positions, cell_pairs))
    non_cores = sparse_neighbours.groupBy("spot").agg(
        F.sum("other_weight").alias("around")
    )
    non_cores = non_cores.filter(col("around") <= min_neighbours).select("spot")
    cores = materialize(positions.join(non_cores, "spot", "left_anti"))

    cell_ids = cores.groupBy("cell").agg(F.min("spot").alias("cell_id"))
    links = _find_linked_cells(
        cores, cell_pairs.filter("cell < other_cell").select("cell", "other_cell")
    )
    edges = links.join(cell_ids, "cell").join(
        cell_ids.toDF("other_cell", "other_id"), "other_cell"
    )
    clusters = with_component(
        cell_ids, "cell_id", edges.select("cell_id", "other_id"), "cluster_id"
    )

    core_labels = materialize(
        lookup(cores, clusters, ["cell"]).select("spot", "cluster_id")
    )
    border_labels = (
        sparse_neighbours.join(non_cores, "spot")
        .join(core_labels.toDF("other_spot", "cluster_id"), "other_spot")
        .groupBy("spot")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labels = core_labels.withColumn("role", lit("core")).unionByName(
        border_labels.withColumn("role", lit("border"))
    )
    labelled = materialize(
        labels.join(positions.select("spot", "lat", "lng", "weight"), "spot")
    )
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        F.sum("weight").alias("cluster_size")
    )
    return lookup(
        points, lookup(labelled, cluster_sizes, ["cluster_id"]), ["lat", "lng"], "left"
    ).select(
        "id", coalesce("role", lit("noise")).alias("role"), "cluster_id", "cluster_size"
    )


def _aggregate_positions(points: DataFrame, cell_width_metres: float) -> DataFrame:
    """Return one row per distinct position, identified by its minimum id and weighted by its point count."""
    coords = geo.to_cartesian(col("lat"), col("lng"))
    return (
        points.groupBy("lat", "lng")
        .agg(F.min("id").alias("spot"), F.count("*").alias("weight"))
        .withColumn(
            "place",
            struct(
                *((coords[axis] / cell_width_metres).alias(axis) for axis in geo.AXES)
            ),
        )
        .withColumn("cell", _grid_key("place", 1))
    )


def _neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return ordered pairs of cells that may contain neighbours, including self-pairs (at most 125 per cell)."""
    probe_cells = cells
    for axis in geo.AXES:
        search_bounds = (
            col(f"bounds.low.{axis}") - _RADIUS,
            col(f"bounds.high.{axis}") + _RADIUS,
        )
        blocks = sequence(*(floor(bound / _CELLS_PER_BLOCK) for bound in search_bounds))
        probe_cells = probe_cells.withColumn(axis, explode(blocks))
    indexed_cells = cells.select(
        _grid_key("cell", 1 / _CELLS_PER_BLOCK).alias("block"),
        col("cell").alias("other_cell"),
        col("bounds").alias("other_bounds"),
    )
    return (
        probe_cells.withColumn("block", struct(*geo.AXES))
        .join(indexed_cells, "block")
        .filter(_boxes_within_radius("bounds", "other_bounds"))
        .select("cell", "crowded", "other_cell")
    )


def _find_sparse_neighbours(positions: DataFrame, cell_pairs: DataFrame) -> DataFrame:
    """Pair each position in a sparse cell with every position within its radius.

    Any position is compared with at most a few hundred positions from sparse cells.
    """
    probes = (
        cell_pairs.filter(~col("crowded"))
        .join(positions, "cell")
        .select("spot", "place", "other_cell")
    )
    candidates = positions.select("cell", "spot", "place", "weight")
    candidates = candidates.toDF(*(f"other_{name}" for name in candidates.columns))
    return (
        lookup(candidates, probes, ["other_cell"])
        .filter(_are_neighbours("place", "other_place"))
        .select("spot", "other_spot", "other_weight")
    )


def _find_linked_cells(cores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate cell pairs that contain neighbouring core points.

    A pair of regions is linked if their representative points are neighbours, and pruned if their bounding
    boxes are farther apart than the radius. Only unresolved pairs are subdivided, at most until each region
    contains a single position.
    """
    pair_keys = ["cell", "other_cell"]
    unresolved = candidates.withColumns(
        {"part": col("cell"), "other_part": col("other_cell")}
    )
    link_dfs = []
    for depth in count(1):
        scale = _PARTS_PER_AXIS ** (depth - 1)
        parent_key = _grid_key("place", max(scale // _PARTS_PER_AXIS, 1)).alias("whole")
        subcells = cores.groupBy(
            parent_key, _grid_key("place", scale).alias("part")
        ).agg(_bounding_box(), F.min("place").alias("witness"))
        subcell_pairs = materialize(
            unresolved.select(*pair_keys, "part", "other_part")
            .toDF(*pair_keys, "whole", "other_whole")
            .join(subcells, "whole")
            .join(
                subcells.toDF(*(f"other_{name}" for name in subcells.columns)),
                "other_whole",
            )
            .filter(_boxes_within_radius("bounds", "other_bounds"))
            .select(
                *pair_keys,
                "part",
                "other_part",
                _are_neighbours("witness", "other_witness").alias("linked"),
            )
        )
        link_dfs.append(subcell_pairs.filter("linked").select(*pair_keys).distinct())
        unresolved = subcell_pairs.join(link_dfs[-1], pair_keys, "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, link_dfs)


def _grid_key(coords_col: str, scale: float) -> Column:
    return expr(
        f"struct({', '.join(f'floor({coords_col}.{axis} * {scale}D) AS {axis}' for axis in geo.AXES)})"
    )


def _bounding_box() -> Column:
    def corner(agg_func: Callable[[str], Column]) -> Column:
        return struct(*(agg_func(f"place.{axis}").alias(axis) for axis in geo.AXES))

    return struct(corner(F.min).alias("low"), corner(F.max).alias("high")).alias(
        "bounds"
    )


def _are_neighbours(a: str, b: str) -> Column:
    return _within_radius([expr(f"{a}.{axis} - {b}.{axis}") for axis in geo.AXES])


def _boxes_within_radius(a: str, b: str) -> Column:
    gap_template = "greatest({a}.low.{axis} - {b}.high.{axis}, {b}.low.{axis} - {a}.high.{axis}, 0D)"
    return _within_radius(
        [expr(gap_template.format(a=a, b=b, axis=axis)) for axis in geo.AXES]
    )


def _within_radius(deltas: list[Column]) -> Column:
    return reduce(add, (delta * delta for delta in deltas)) <= _RADIUS**2
