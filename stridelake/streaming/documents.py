"""Streaming bronze and current activity tables, built from detail responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from stridelake.curation.merging import EVENT_ORDER, extract_activity_events
from stridelake.loading import bronze, verdicts
from stridelake.schema import BRONZE_SCHEMA, BRONZE_TABLE, LOAD_DATE, table_schema
from stridelake.sinks.batches import BATCHES_PER_SEGMENT, AppendLog
from stridelake.sinks.folders import with_load_date
from stridelake.streaming.live_table import KeyedLiveTable, LiveTable

_REJECTS_SCHEMA = (
    "response_id bigint, run_id bigint, account_id bigint, activity_id bigint, fetched_at timestamp, "
    "status int, reject_reason string, excerpt string"
)


class LiveBronze(LiveTable):
    """Deduplicates responses, writing valid ones to bronze (partitioned by load date) and invalid ones to rejects.

    Small files are compacted every ``compact_after`` batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_after: int = BATCHES_PER_SEGMENT
    ):
        super().__init__(spark, folder)
        schema = StructType([*table_schema(response_id="long"), *BRONZE_SCHEMA]).add(
            LOAD_DATE, "date"
        )
        self.rows = AppendLog(
            spark, f"{folder}/{BRONZE_TABLE}", schema, [LOAD_DATE], compact_after
        )
        self.rejects = AppendLog(
            spark,
            f"{folder}/rejects",
            StructType.fromDDL(_REJECTS_SCHEMA),
            compact_after=compact_after,
        )

    def changes(self, details_df: DataFrame) -> DataFrame:
        return verdicts.with_reject_reason(
            verdicts.deduplicate_responses(details_df), verdicts.detail_error()
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self.rejects.append(changes_df.filter("reject_reason IS NOT NULL"), batch_id)
        # Rebalance to avoid small files while still splitting date partitions that are too large for one task.
        valid_df = with_load_date(
            changes_df.filter("reject_reason IS NULL"), "fetched_at"
        ).hint("rebalance", LOAD_DATE)
        self.rows.append(
            bronze.to_bronze(valid_df, "fetched_at", keep=["response_id", LOAD_DATE]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.rows.read().drop(LOAD_DATE)


class LiveActivities(KeyedLiveTable):
    """The latest state of each activity. Deletes are kept as tombstones so that late events cannot undo them."""

    columns = (
        "activity_id bigint, deleted boolean, as_of timestamp, response_id bigint, athlete_id bigint, "
        "name string, distance double, kudos_count bigint"
    )
    keys = ("activity_id",)

    def changes(self, details_df: DataFrame) -> DataFrame:
        fields = ["athlete_id", "name", "distance", "kudos_count"]
        latest_event = F.max(struct(*EVENT_ORDER, "deleted", *fields)).alias("last")
        return (
            extract_activity_events(details_df, fields)
            .groupBy("activity_id")
            .agg(latest_event)
            .select("activity_id", "last.*")
        )
