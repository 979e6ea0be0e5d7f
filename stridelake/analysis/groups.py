"""Detect group activities, athlete groups and duplicate uploads."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    log,
    sequence,
    struct,
    unix_seconds,
)

from stridelake.curation.activities import get_current_activities
from stridelake.operators.components import with_component
from stridelake.operators.keyed import lookup
from stridelake.operators.proximity import find_nearby_owners, find_nearby_pairs
from stridelake.session import materialize

GROUP_START_RADIUS_METRES = 200
GROUP_START_TOLERANCE_SECONDS = 300
DUPLICATE_TOLERANCE_SECONDS = 60
DUPLICATE_DISTANCE_TOLERANCE = 0.05

# Distances in the same band are always within tolerance; distances within tolerance are at most two bands apart.
_BAND_WIDTH = math.log1p(DUPLICATE_DISTANCE_TOLERANCE)
_MAX_BAND_OFFSET = 2


def _get_activity_starts(bronze: DataFrame) -> DataFrame:
    return (
        get_current_activities(bronze, "athlete_id", "type", "start_date", "start")
        .dropna()
        .selectExpr(
            "activity_id AS id",
            "athlete_id AS owner",
            "type AS kind",
            "unix_seconds(start_date) AS second",
            "start.*",
        )
    )


def find_group_activity_pairs(bronze: DataFrame) -> DataFrame:
    """Find pairs of same-sport activities by different athletes with nearly the same start time and location."""
    return find_nearby_pairs(
        _get_activity_starts(bronze),
        GROUP_START_RADIUS_METRES,
        GROUP_START_TOLERANCE_SECONDS,
    ).selectExpr(
        "least(id_a, id_b) AS activity_a",
        "greatest(id_a, id_b) AS activity_b",
        "if(id_a < id_b, owner_a, owner_b) AS athlete_a",
        "if(id_a < id_b, owner_b, owner_a) AS athlete_b",
        "seconds_apart",
        "metres_apart",
    )


def find_athlete_groups(bronze: DataFrame) -> DataFrame:
    """Group athletes who have started an activity together into connected components."""
    partner_edges = materialize(
        find_nearby_owners(
            _get_activity_starts(bronze),
            GROUP_START_RADIUS_METRES,
            GROUP_START_TOLERANCE_SECONDS,
        )
    )
    athletes = (
        partner_edges.select(explode(array("owner_a", "owner_b")).alias("athlete_id"))
        .groupBy("athlete_id")
        .agg(count("*").alias("partners"))
    )
    members = with_component(athletes, "athlete_id", partner_edges, "circle_id")
    group_sizes = members.groupBy("circle_id").agg(count("*").alias("circle_size"))
    return lookup(members, group_sizes, ["circle_id"]).select(
        "athlete_id", "circle_id", "circle_size", "partners"
    )


def find_duplicate_uploads(bronze: DataFrame) -> DataFrame:
    """Find activities uploaded under multiple ids and flag the longest in each group with ``is_kept``.

    Two activities with the same athlete and sport are duplicates if they start within a minute and their distances
    differ by at most 5%. Matches are grouped transitively. Activities are first bucketed by start second and
    narrow distance band, which keeps the edge count low regardless of the number of duplicates.
    """
    bucket_keys = ["athlete_id", "type", "second", "band"]
    activities = materialize(
        get_current_activities(bronze, "athlete_id", "type", "start_date", "distance")
        .dropna()
        .filter("distance > 0")
        .select(
            "activity_id",
            "athlete_id",
            "type",
            "distance",
            unix_seconds("start_date").alias("second"),
            floor(log("distance") / _BAND_WIDTH).alias("band"),
        )
    )
    buckets = materialize(
        activities.groupBy(bucket_keys).agg(
            F.min("activity_id").alias("bundle"),
            count("*").alias("size"),
            F.min("distance").alias("shortest"),
            F.max("distance").alias("longest"),
            F.min(struct(-col("distance"), "activity_id")).alias("best"),
        )
    )
    labelled_buckets = with_component(
        buckets, "bundle", _build_duplicate_edges(buckets), "group_id"
    )
    duplicate_groups = (
        labelled_buckets.groupBy("group_id")
        .agg(
            F.sum("size").alias("group_size"),
            F.min("best")["activity_id"].alias("kept_id"),
        )
        .filter("group_size > 1")
    )
    return lookup(
        activities,
        lookup(labelled_buckets, duplicate_groups, ["group_id"]),
        bucket_keys,
    ).selectExpr(
        "activity_id",
        "athlete_id",
        "group_id",
        "group_size",
        "activity_id = kept_id AS is_kept",
    )


def _build_duplicate_edges(buckets: DataFrame) -> DataFrame:
    """Return pairs of buckets that contain duplicates of each other. Each join cell has at most 480 buckets."""
    widths = {"second": 2 * DUPLICATE_TOLERANCE_SECONDS, "band": 2 * _MAX_BAND_OFFSET}
    offset_bounds = {
        "second": (-DUPLICATE_TOLERANCE_SECONDS, DUPLICATE_TOLERANCE_SECONDS),
        "band": (0, _MAX_BAND_OFFSET),
    }
    lower = buckets
    for axis, width in widths.items():
        cells = sequence(
            *(floor((col(axis) + offset) / width) for offset in offset_bounds[axis])
        )
        lower = lower.withColumn(f"{axis}_cell", explode(cells))
    upper = buckets.withColumns(
        {f"{axis}_cell": floor(col(axis) / width) for axis, width in widths.items()}
    )
    distance_gap = col("upper.shortest") - col("lower.longest")
    return (
        lower.alias("lower")
        .join(upper.alias("upper"), ["athlete_id", "type", "second_cell", "band_cell"])
        .filter("lower.bundle != upper.bundle AND lower.band <= upper.band")
        .filter(
            F.abs(col("upper.second") - col("lower.second"))
            <= DUPLICATE_TOLERANCE_SECONDS
        )
        .filter(distance_gap <= DUPLICATE_DISTANCE_TOLERANCE * col("upper.shortest"))
        .select("lower.bundle", "upper.bundle")
    )
