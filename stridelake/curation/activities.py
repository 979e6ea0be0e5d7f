"""Typed snapshots and the current state of each activity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, regexp_extract

from stridelake.functions import polyline, strict_json, values
from stridelake.schema import LOAD_TIME

# Matches the API's usual athlete format, so the id can be extracted without invoking a JSON parser.
_ATHLETE_FAST_PATH_PATTERN = (
    rf'\A\{{"id":({values.INTEGER_PATTERN}),"resource_state":[0-9]\}}\z'
)


def _parse_athlete_id(text: Column) -> Column:
    fast_path_id = regexp_extract(text, _ATHLETE_FAST_PATH_PATTERN, 1).try_cast(
        "bigint"
    )
    return coalesce(
        fast_path_id, strict_json.read_key(text, "id", strict_json.as_whole_number)
    )


_DOUBLE_FIELDS = (
    "distance total_elevation_gain average_speed max_speed calories utc_offset".split()
)
_INTEGER_FIELDS = "moving_time elapsed_time kudos_count".split()

# Maps each typed field to its bronze source column and parser.
_FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "activity_id": ("id", values.whole_number),
    "athlete_id": ("athlete", _parse_athlete_id),
    "gear_name": (
        "gear",
        lambda text: strict_json.read_key(text, "name", strict_json.as_text),
    ),
    "polyline": (
        "map",
        lambda text: strict_json.read_key(text, "polyline", strict_json.as_text),
    ),
    "start_date": ("start_date", values.utc_time),
    "start_date_local": ("start_date_local", values.wall_clock_time),
    "local_date": (
        "start_date_local",
        lambda text: values.wall_clock_time(text).cast("date"),
    ),
    "start": ("start_latlng", values.position),
    "finish": ("end_latlng", values.position),
    **{name: (name, values.number) for name in _DOUBLE_FIELDS},
    **{name: (name, values.whole_number) for name in _INTEGER_FIELDS},
}


def source_column(field: str) -> str:
    """Return the name of a field's bronze source column."""
    return _FIELDS[field][0] if field in _FIELDS else field


def typed(field: str) -> Column:
    """Parse a bronze field to its target type. Fields without a parser pass through unchanged."""
    if field not in _FIELDS:
        return col(field)
    source, parser = _FIELDS[field]
    return parser(col(source)).alias(field)


def snapshots(bronze: DataFrame, *fields: str | Column) -> DataFrame:
    """Select ``activity_id``, ``upload_ts`` and the given fields from every row with a valid id."""
    columns = (typed(field) if isinstance(field, str) else field for field in fields)
    return bronze.select(typed("activity_id"), LOAD_TIME, *columns).filter(
        "activity_id IS NOT NULL"
    )


def get_current_activities(bronze: DataFrame, *fields: str | Column) -> DataFrame:
    """Return ``activity_id``, ``upload_ts`` and the given fields from each activity's latest snapshot.

    Fields are parsed first, so the shuffle carries numbers instead of strings and at most one row per activity
    per task. The result is partitioned by activity, so downstream per-activity operations need no shuffle.
    """
    df = snapshots(bronze, *fields)
    return df.groupBy("activity_id").agg(
        F.max(LOAD_TIME).alias(LOAD_TIME), *_latest_value_exprs(df.columns[2:])
    )


def with_route(activities_df: DataFrame) -> DataFrame:
    """Decode ``polyline`` into ``route`` points. Call this after any shuffle, as the points are 7x larger."""
    return activities_df.withColumn(
        "route", polyline.route_points(col("polyline"))
    ).drop("polyline")


def _latest_value_exprs(columns: list[str]) -> list[Column]:
    return [expr(f"max_by(`{name}`, {LOAD_TIME}) AS `{name}`") for name in columns]


def build_typed_table(bronze: DataFrame) -> DataFrame:
    """Return current activities with their main typed fields, snapshot count and first and last load times."""
    leading_fields = """athlete_id name type sport_type start_date start_date_local distance moving_time
        elapsed_time total_elevation_gain average_speed calories kudos_count""".split()
    trailing_fields = ["gear_id", "commute", "private"]
    fields = [*leading_fields, "start", *trailing_fields]
    load_metrics = {
        "snapshots": count_distinct(LOAD_TIME),
        "first_loaded": F.min(LOAD_TIME),
        "last_loaded": F.max(LOAD_TIME),
    }
    current_df = (
        snapshots(bronze, *fields)
        .groupBy("activity_id")
        .agg(
            *_latest_value_exprs(fields),
            *(metric.alias(name) for name, metric in load_metrics.items()),
        )
    )
    start_columns = col("start.lat").alias("start_lat"), col("start.lng").alias(
        "start_lng"
    )
    return current_df.select(
        "activity_id", *leading_fields, *start_columns, *trailing_fields, *load_metrics
    )


def get_rows_without_id(bronze: DataFrame) -> DataFrame:
    return bronze.filter(values.whole_number(col("id")).isNull())
