"""Flatten the arrays and routes stored as JSON strings in bronze.

A truncated or otherwise invalid JSON array yields no rows. ``pos`` is the zero-based index in the original
array. Each window covers one activity, whose elements all come from a single row, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from stridelake.curation.activities import get_current_activities
from stridelake.functions import polyline, strict_json, values
from stridelake.schema import LOAD_TIME

_READERS = {
    **dict.fromkeys(
        ["id", "elapsed_time", "moving_time", "pr_rank"], strict_json.as_whole_number
    ),
    **dict.fromkeys(
        ["distance", "elevation_difference", "average_grade"], strict_json.as_number
    ),
    **dict.fromkeys(["name", "activity_type", "city"], strict_json.as_text),
    "start_date": strict_json.as_time,
}


def _build_variant_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct schema with a variant field at each dotted path."""
    subpaths = defaultdict(list)
    for key, _, rest in (path.partition(".") for path in paths):
        subpaths[key].append(rest)
    fields = (
        f"{key}:{_build_variant_schema(rest) if all(rest) else 'variant'}"
        for key, rest in subpaths.items()
    )
    return f"struct<{','.join(fields)}>"


def explode_json_objects(df: DataFrame, array_col: str, *paths: str) -> DataFrame:
    """Explode a JSON array into one row per object, replacing ``array_col`` with ``pos`` and a typed column per path.

    Dots become underscores in column names, so ``segment.id`` yields ``segment_id``.
    """
    other_cols = [name for name in df.columns if name != array_col]
    elements = posexplode(
        strict_json.parse(col(array_col), f"array<{_build_variant_schema(paths)}>")
    ).alias("pos", "element")
    fields = [
        _READERS[path.rpartition(".")[2]](col(f"element.{path}")).alias(
            path.replace(".", "_")
        )
        for path in paths
    ]
    return (
        df.select(*other_cols, elements)
        .filter("element IS NOT NULL")
        .select(*other_cols, "pos", *fields)
    )


def splits(bronze: DataFrame) -> DataFrame:
    """Return per-kilometre and per-mile splits with pace and cumulative distance."""
    arrays_df = get_current_activities(
        bronze, "splits_metric", "splits_standard"
    ).selectExpr(
        "activity_id",
        "stack(2, 'metric', splits_metric, 'standard', splits_standard) AS (unit, splits)",
    )
    running_window = (
        Window.partitionBy("activity_id", "unit")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    distance = col("distance")
    moving_time = col("moving_time")
    return explode_json_objects(
        arrays_df,
        "splits",
        "distance",
        "moving_time",
        "elapsed_time",
        "elevation_difference",
    ).withColumns(
        {
            "pace_s_per_km": 1000.0
            * values.positive_or_null(moving_time)
            / values.positive_or_null(distance),
            "distance_so_far": F.sum(coalesce(distance, lit(0.0))).over(running_window),
        }
    )


def laps(bronze: DataFrame) -> DataFrame:
    """Return laps with their speed and flag each activity's fastest lap. Ties go to the earliest lap."""
    fields = ["name", "start_date", "distance", "moving_time", "elapsed_time"]
    laps_df = explode_json_objects(
        get_current_activities(bronze, "athlete_id", "laps"), "laps", "id", *fields
    )
    speed_window = Window.partitionBy("activity_id").orderBy(
        desc_nulls_last("speed"), "pos"
    )
    speed = values.positive_or_null(col("distance")) / values.positive_or_null(
        col("moving_time")
    )
    return laps_df.select(
        "activity_id",
        "pos",
        "athlete_id",
        col("id").alias("lap_id"),
        *fields,
        speed.alias("speed"),
    ).withColumn(
        "is_fastest", col("speed").isNotNull() & (row_number().over(speed_window) == 1)
    )


def extract_efforts(activities_df: DataFrame, *paths: str) -> DataFrame:
    """Explode ``segment_efforts`` into ``effort_id``, ``segment_id`` and the values at ``paths``.

    Efforts missing either id are dropped. The rest are deduplicated by effort id per activity, keeping the first.
    """
    has_ids = expr("effort_id IS NOT NULL AND segment_id IS NOT NULL")
    dedup_window = Window.partitionBy("activity_id", "effort_id").orderBy("pos")
    return (
        explode_json_objects(
            activities_df, "segment_efforts", "id", "segment.id", *paths
        )
        .withColumnRenamed("id", "effort_id")
        .withColumn("first_pos", F.min(when(has_ids, col("pos"))).over(dedup_window))
        .filter("pos = first_pos")
        .drop("first_pos")
    )


def effort_table(bronze: DataFrame) -> DataFrame:
    """Return all efforts, with ``pass_no`` numbering an activity's efforts on the same segment."""
    fields = ["start_date", "elapsed_time", "moving_time", "distance", "pr_rank"]
    segment_window = Window.partitionBy("activity_id", "segment_id").orderBy("pos")
    return extract_efforts(
        get_current_activities(bronze, "athlete_id", "segment_efforts"), *fields
    ).select(
        "activity_id",
        "effort_id",
        "pos",
        "athlete_id",
        "segment_id",
        row_number().over(segment_window).alias("pass_no"),
        *fields,
    )


def segments(bronze: DataFrame) -> DataFrame:
    """Return one row per segment with usage statistics and its most recently loaded attributes."""
    fields = ["name", "activity_type", "distance", "average_grade", "city"]
    attributes = struct(*(col(f"segment_{name}").alias(name) for name in fields))
    activities_df = get_current_activities(bronze, "athlete_id", "segment_efforts")
    return (
        extract_efforts(
            activities_df, "start_date", *(f"segment.{name}" for name in fields)
        )
        .groupBy("segment_id")
        .agg(
            max_by(attributes, struct(LOAD_TIME, "activity_id", "effort_id")).alias(
                "copy"
            ),
            count("*").alias("efforts"),
            count_distinct("athlete_id").alias("athletes"),
            F.min("start_date").alias("first_effort"),
            F.max("start_date").alias("last_effort"),
        )
        .select(
            "segment_id", "copy.*", "efforts", "athletes", "first_effort", "last_effort"
        )
    )


def route_points(bronze: DataFrame) -> DataFrame:
    """Explode valid routes into one row per point, with coordinates in degrees and cumulative distance."""
    routes_df = get_current_activities(bronze, "polyline").withColumn(
        "route", polyline.route_points_with_distance(col("polyline"))
    )
    points_df = routes_df.select(
        "activity_id", posexplode("route").alias("seq", "point")
    )
    return points_df.select("activity_id", "seq", "point.*")
