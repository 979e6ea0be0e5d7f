"""Spatiotemporal self-joins that find nearby events belonging to different owners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    explode,
    floor,
    sequence,
    spark_partition_id,
    struct,
)

from stridelake.functions import geo
from stridelake.operators.keyed import salted_join, lookup
from stridelake.session import materialize

# With a cell width of four times the search radius, an event's search window overlaps about five cells.
_CELL_WIDTHS = 4
_AXES = ("second", *geo.AXES)
_CELL_KEY = ["kind", *(f"cell_{axis}" for axis in _AXES)]
_COLUMNS = ("id", "owner", "second", "lat", "lng")


def find_nearby_pairs(
    events: DataFrame, max_metres: float, max_seconds: int
) -> DataFrame:
    """Return unique event pairs of the same ``kind`` and different owners within ``max_metres`` and ``max_seconds``.

    ``events`` has ``id``, ``owner``, ``kind``, ``second``, ``lat`` and ``lng``. The result has ``id_a``,
    ``id_b``, ``owner_a`` (the lower one), ``owner_b``, ``seconds_apart`` and ``metres_apart``.

    Events are compared only within the cells of a spatiotemporal grid. Each event is joined to the other owners
    in a cell first and then to their events, so duplicate events from the same owner are never paired.
    """
    probe_events, indexed_events = (
        df.select(*_CELL_KEY, *(col(name).alias(f"{name}_{side}") for name in _COLUMNS))
        for df, side in zip(_assign_grid_cells(events, max_metres, max_seconds), "ab")
    )
    return (
        _join_on_cell(probe_events, indexed_events)
        .select(
            "id_a",
            "id_b",
            "owner_a",
            "owner_b",
            F.abs(col("second_a") - col("second_b")).alias("seconds_apart"),
            geo.haversine_metres(*map(col, ("lat_a", "lng_a", "lat_b", "lng_b"))).alias(
                "metres_apart"
            ),
        )
        .filter(
            (col("seconds_apart") <= max_seconds) & (col("metres_apart") <= max_metres)
        )
    )


def find_nearby_owners(
    events: DataFrame, max_metres: float, max_seconds: int
) -> DataFrame:
    """Return the distinct ``owner_a`` and ``owner_b`` of :func:`find_nearby_pairs` without generating event pairs.

    Events are collected into one array per cell, owner and task. Comparing two arrays stops at the first match.
    """

    def collect_events(df: DataFrame, side: str) -> DataFrame:
        grouped = df.groupBy(
            *_CELL_KEY,
            col("owner").alias(f"owner_{side}"),
            col("_task").alias(f"id_{side}"),
        )
        return materialize(
            grouped.agg(
                collect_set(struct("second", "lat", "lng")).alias(f"events_{side}")
            )
        )

    def is_nearby(a: Column, b: Column) -> Column:
        metres_apart = geo.haversine_metres(a["lat"], a["lng"], b["lat"], b["lng"])
        return (F.abs(a["second"] - b["second"]) <= max_seconds) & (
            metres_apart <= max_metres
        )

    candidates = _join_on_cell(
        *map(
            collect_events,
            _assign_grid_cells(
                events.withColumn("_task", spark_partition_id()),
                max_metres,
                max_seconds,
            ),
            "ab",
        )
    )
    has_nearby_pair = exists(
        "events_a", lambda a: exists("events_b", lambda b: is_nearby(a, b))
    )
    return candidates.filter(has_nearby_pair).select("owner_a", "owner_b").distinct()


def _assign_grid_cells(
    events: DataFrame, max_metres: float, max_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return both join sides: events replicated to every cell in their search window, and keyed by their own cell."""
    radius_by_axis = dict.fromkeys(_AXES, max_metres) | {"second": max_seconds}
    cartesian_events = materialize(
        events.withColumns(geo.to_cartesian(col("lat"), col("lng")))
    )

    def cell_index(axis: str, offset: float) -> Column:
        return floor((col(axis) + offset) / (_CELL_WIDTHS * radius_by_axis[axis]))

    probe_events = cartesian_events
    for axis, radius in radius_by_axis.items():
        overlapping_cells = sequence(
            cell_index(axis, -radius), cell_index(axis, radius)
        )
        probe_events = probe_events.withColumn(
            f"cell_{axis}", explode(overlapping_cells)
        )
    return probe_events, cartesian_events.withColumns(
        {f"cell_{axis}": cell_index(axis, 0) for axis in radius_by_axis}
    )


def _join_on_cell(probe_events: DataFrame, indexed_events: DataFrame) -> DataFrame:
    """Join probe events to indexed events in the same cell where ``owner_a`` < ``owner_b``."""
    cell_owners = indexed_events.select(*_CELL_KEY, "owner_b").distinct()
    max_owners = cell_owners.groupBy(*_CELL_KEY).agg(
        F.max("owner_b").alias("last_owner")
    )
    eligible_probes = lookup(probe_events, max_owners, _CELL_KEY).filter(
        "owner_a < last_owner"
    )
    event_owner_pairs = salted_join(
        eligible_probes, cell_owners, _CELL_KEY, "owner_b"
    ).filter("owner_a < owner_b")
    return salted_join(
        event_owner_pairs, indexed_events, [*_CELL_KEY, "owner_b"], "id_b"
    )
