"""Incrementally upsert detail responses into a table of current activities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, lit, struct, when
from pyspark.sql.types import StructType

from stridelake.curation.activities import get_current_activities, source_column, typed
from stridelake.loading import bronze, verdicts
from stridelake.operators.keyed import last_per_key
from stridelake.schema import LOAD_TIME
from stridelake.session import materialize
from stridelake.sinks.upserts import UpsertTable

EVENT_ORDER = ("as_of", "response_id")

_FIELDS = (
    "athlete_id",
    "name",
    "sport_type",
    "start_date",
    "distance",
    "kudos_count",
    "private",
)
_SCHEMA = (
    "activity_id bigint, athlete_id bigint, name string, sport_type string, start_date timestamp, "
    "distance double, kudos_count bigint, private boolean, as_of timestamp, origin string, "
    "response_id bigint, deleted boolean"
)


def extract_activity_events(details_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert detail responses to change events with ``activity_id``, ``deleted``, ``as_of`` and ``fields``.

    A valid document is keyed by the id in its body. A 404 yields a delete event for the requested id, with null fields.
    """
    is_deleted = col("status").eqNullSafe(verdicts.HTTP_NOT_FOUND)
    document = from_json(
        when(~is_deleted, col("body")),
        bronze.bronze_subschema("id", *map(source_column, fields)),
    )
    # Use inline instead of a plain projection so that the id filter does not parse the body a second time.
    parsed_df = details_df.filter(is_deleted | verdicts.detail_error().isNull()).select(
        is_deleted.alias("deleted"),
        col("activity_id").alias("asked"),
        "fetched_at",
        "response_id",
        inline(array(document)),
    )
    return parsed_df.select(
        when(col("deleted"), col("asked"))
        .otherwise(typed("activity_id"))
        .alias("activity_id"),
        "deleted",
        col("fetched_at").alias("as_of"),
        "response_id",
        *map(typed, fields),
    ).filter("activity_id IS NOT NULL")


class CurrentActivityTable:
    """A table with one row per activity. Each merge is committed as a single atomic batch.

    A deleted activity leaves a tombstone with its deletion time, so an older document cannot restore it.
    Merges are therefore idempotent and independent of the order in which responses arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, StructType.fromDDL(_SCHEMA), ["activity_id"]
        )

    def start_from(self, bronze_df: DataFrame) -> None:
        """Initialize a new table from each activity's latest bronze row. This is a no-op for an existing table."""
        initial_df = get_current_activities(bronze_df, *_FIELDS).withColumnRenamed(
            LOAD_TIME, "as_of"
        )
        self._table.upsert(
            initial_df.withColumns({"origin": lit("stored"), "deleted": lit(False)}), 0
        )

    def merge(self, details_df: DataFrame) -> None:
        """Upsert each activity's latest event, unless that event or a newer one has already been applied."""
        events_df = materialize(
            last_per_key(
                extract_activity_events(details_df, _FIELDS),
                ["activity_id"],
                EVENT_ORDER,
            )
        )
        # Rows seeded from bronze have a null response id, which sorts first, so an event wins a timestamp tie.
        existing_df = self._table.read(matching=events_df.select("activity_id")).select(
            "activity_id",
            struct(*EVENT_ORDER).alias("known"),
            col("origin").alias("known_origin"),
        )
        origin_expr = "CASE known_origin WHEN 'stored' THEN 'updated' ELSE coalesce(known_origin, 'inserted') END"
        changes_df = (
            events_df.join(existing_df, "activity_id", "left")
            .filter(col("known").isNull() | (struct(*EVENT_ORDER) > col("known")))
            .withColumn("origin", expr(origin_expr))
        )
        self._table.upsert(changes_df, (self._table.last_batch() or 0) + 1)

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT deleted").drop("response_id", "deleted")
