"""Streaming jobs. Each processes the files that landed since its last run on ``output_dir``, then stops.

To run a job continuously instead, call ``follow(..., every="1 minute")`` on its table.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.loading import bronze
from stridelake.schema import BRONZE_TABLE
from stridelake.session import output_folder
from stridelake.sinks.upserts import ROWS_PER_BUCKET
from stridelake.sources.tables import Tables
from stridelake.streaming.documents import LiveActivities, LiveBronze
from stridelake.streaming.totals import WeeklyTotals
from stridelake.streaming.traffic import ApiHealth, NewActivityFeed, UnansweredListings


def _read_response_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.stream("list_responses"), tables.stream("detail_responses")


def stream_ingest_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and parse incoming detail responses into a bronze folder with exactly-once semantics."""
    table = LiveBronze(spark, output_folder(spark, output_dir))
    return bronze.pack_minor_columns(
        table.catch_up(Tables(spark, data_dir).stream("detail_responses"))
    )


def stream_current_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each activity, handling deletions and out-of-order responses."""
    table = LiveActivities(spark, output_folder(spark, output_dir))
    return table.catch_up(Tables(spark, data_dir).stream("detail_responses"))


def stream_new_activity_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Emit one record for each listed activity that is missing from the bronze table."""
    tables = Tables(spark, data_dir)
    feed = NewActivityFeed(
        spark, output_folder(spark, output_dir), tables.bronze, rows_per_bucket
    )
    return feed.catch_up(tables.stream("list_responses"))


def stream_api_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each endpoint's failure rate over sliding one-hour windows and alert when it is high."""
    return ApiHealth(spark, output_folder(spark, output_dir)).catch_up(
        *_read_response_streams(spark, data_dir)
    )


def stream_unanswered_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report listed activities whose document did not arrive within ten minutes."""
    return UnansweredListings(spark, output_folder(spark, output_dir)).catch_up(
        *_read_response_streams(spark, data_dir)
    )


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Incrementally update athletes' weekly totals as snapshots are appended, adjusting for edits."""
    totals = WeeklyTotals(spark, output_folder(spark, output_dir), rows_per_bucket)
    return totals.catch_up(Tables(spark, data_dir).stream(BRONZE_TABLE))
