"""Streaming tables for monitoring API traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    window,
)

from stridelake.curation.activities import snapshots
from stridelake.functions import times
from stridelake.loading import listing, verdicts
from stridelake.loading.pipeline import REQUEST_KEY
from stridelake.schema import table_schema
from stridelake.sinks.upserts import DELETED, ROWS_PER_BUCKET, UpsertTable
from stridelake.streaming.live_table import KeyedLiveTable

ALERT_MIN_CALLS = 5
ALERT_FAILURE_RATE = 0.25
DOCUMENT_TIMEOUT_SECONDS = 600


class NewActivityFeed(KeyedLiveTable):
    """Listed activities missing from the ``stored`` bronze table, with their first-seen time and occurrence count.

    The first batch writes the stored IDs to a bucketed table once. Each batch reads only the buckets for its IDs.
    """

    columns = "activity_id bigint, first_seen timestamp, account_id bigint, run_id bigint, sightings bigint"
    keys = ("activity_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, folder, rows_per_bucket)
        schema = table_schema(activity_id="long")
        self.stored = UpsertTable(
            spark,
            f"{folder}/stored",
            schema,
            self.keys,
            rows_per_bucket=rows_per_bucket,
        )
        self._stored_ids = snapshots(stored).select("activity_id").distinct()

    def changes(self, lists_df: DataFrame) -> DataFrame:
        response = struct(
            col("fetched_at").alias("first_seen"), "response_id", "account_id", "run_id"
        )
        pages_df = lists_df.select(
            "response_id", response.alias("response"), listing.page_ids().alias("ids")
        )
        return (
            verdicts.deduplicate_responses(pages_df)
            .select(
                "response", explode(listing.distinct_ids("ids")).alias("activity_id")
            )
            .groupBy("activity_id")
            .agg(F.min("response").alias("first"), count("*").alias("sightings"))
            .select("activity_id", "first.*", "sightings")
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self.stored.upsert(self._stored_ids, 0)
        # The aggregation leaves one row per ID, so the join key is not skewed.
        stored_ids_df = self.stored.read(matching=changes_df.select("activity_id"))
        super().apply(
            changes_df.join(stored_ids_df, "activity_id", "left_anti"), batch_id
        )


class ApiHealth(KeyedLiveTable):
    """Call and failure counts per endpoint over one-hour windows sliding every 15 minutes. 404s are not failures."""

    columns = (
        "endpoint string, window_start timestamp, calls bigint, failures bigint, throttled bigint, "
        "timeouts bigint, alert boolean"
    )
    keys = ("endpoint", "window_start")

    def changes(self, lists_df: DataFrame, details_df: DataFrame) -> DataFrame:
        def select_calls(responses_df: DataFrame, endpoint: str) -> DataFrame:
            return responses_df.select(
                lit(endpoint).alias("endpoint"), "response_id", "fetched_at", "status"
            )

        status = col("status")
        failures = col("failures")
        return (
            select_calls(lists_df, "list")
            .union(select_calls(details_df, "detail"))
            .dropDuplicates(["endpoint", "response_id"])
            .groupBy("endpoint", window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("calls"),
                count_if(
                    ~verdicts.is_success() & ~status.eqNullSafe(verdicts.HTTP_NOT_FOUND)
                ).alias("failures"),
                count_if(status == verdicts.HTTP_TOO_MANY_REQUESTS).alias("throttled"),
                count_if(status.isNull()).alias("timeouts"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn(
                "alert",
                (col("calls") >= ALERT_MIN_CALLS)
                & (failures >= ALERT_FAILURE_RATE * col("calls")),
            )
        )


class UnansweredListings(KeyedLiveTable):
    """Listed activities with no valid detail response in the same run within ten minutes.

    A stream-stream outer join would require a watermark and drop late rows. Instead, both streams are aggregated
    per request and ten-minute slot. A listing is matched if and only if the last document in its slot is not earlier
    than it, or the first in the next slot meets the deadline, so each slot's state needs only those two timestamps.
    """

    columns = "list_response_id bigint, activity_id bigint, run_id bigint, account_id bigint, listed_at timestamp"
    keys = ("list_response_id", "activity_id")

    def changes(self, lists_df: DataFrame, details_df: DataFrame) -> DataFrame:
        slot = times.period_index("fetched_at", DOCUMENT_TIMEOUT_SECONDS).alias("slot")
        listings_df = lists_df.select(
            "run_id",
            explode(listing.distinct_ids(listing.page_ids())).alias("activity_id"),
            slot,
            expr(
                "struct(response_id AS list_response_id, account_id, fetched_at AS listed_at) AS listing"
            ),
        )
        documents_df = (
            details_df.filter(verdicts.detail_error().isNull())
            .select(*REQUEST_KEY, slot, "fetched_at")
            .selectExpr(
                *REQUEST_KEY,
                "stack(2, slot, fetched_at, NULL, slot - 1, NULL, fetched_at) AS (slot, own, next)",
            )
        )
        deadline = times.add_seconds("listed_at", DOCUMENT_TIMEOUT_SECONDS)
        is_matched = (col("last_own") >= col("listed_at")) | (
            col("first_next") <= deadline
        )
        return (
            listings_df.unionByName(documents_df, allowMissingColumns=True)
            .groupBy(*REQUEST_KEY, "slot")
            .agg(
                collect_set("listing").alias("listings"),
                F.max("own").alias("last_own"),
                F.min("next").alias("first_next"),
            )
            .select(*REQUEST_KEY, "last_own", "first_next", inline("listings"))
            .withColumn(DELETED, is_matched.eqNullSafe(True))
        )
