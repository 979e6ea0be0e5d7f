"""Jobs that monitor loads and data quality."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.loading import pipeline
from stridelake.monitoring import delivery, quality, queues, runs, schedule
from stridelake.schema import EXTRA_SIGN_INS
from stridelake.session import output_folder
from stridelake.sinks.folders import write_table
from stridelake.sources.tables import Tables


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities each run listed, and how many were accepted, rejected or never fetched."""
    return runs.reconcile(Tables(spark, data_dir).traffic)


def sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that may have missed activities because their single page does not overlap the previous run's."""
    tables = Tables(spark, data_dir)
    return runs.find_sync_gaps(tables.runs, tables.lists)


def account_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each account last ran, authenticated and delivered a document, and whether it is stale."""
    tables = Tables(spark, data_dir)
    return runs.freshness(tables.accounts, tables.runs, tables.details)


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each API application's calls per 15-minute window, with a running daily total."""
    tables = Tables(spark, data_dir)
    traffic = tables.traffic
    if tables.has(EXTRA_SIGN_INS):
        extra_sign_ins_df = tables.read(EXTRA_SIGN_INS).selectExpr(
            "response_id AS run_id",
            "account_id",
            "fetched_at AS started_at",
            "status AS token_status",
        )
        traffic = traffic._replace(
            runs=traffic.runs.unionByName(extra_sign_ins_df, allowMissingColumns=True)
        )
    return runs.quota_usage(tables.accounts, traffic)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the main load and count its rejects by day, stage and reason."""
    return delivery.count_rejects(
        pipeline.predict_rejects(Tables(spark, data_dir).traffic)
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency of each activity's first load into the bronze table, aggregated by month."""
    return delivery.first_load_latency(Tables(spark, data_dir).bronze)


def refetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the queue of activities whose last fetch failed with a retryable error."""
    tables = Tables(spark, data_dir)
    queue_df = queues.find_failed_fetches(tables.details, tables.accounts)
    return write_table(queue_df, f"{output_folder(spark, output_dir)}/refetch_queue")


def plan_fetch_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a refetch schedule for stored activities, fair across athletes and within each application's quota."""
    schedule_df = schedule.build_fetch_schedule(Tables(spark, data_dir))
    return write_table(
        schedule_df, f"{output_folder(spark, output_dir)}/fetch_schedule"
    )


def changed_activity_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored activities that differ from a newer list summary, along with the changed fields."""
    tables = Tables(spark, data_dir)
    return queues.find_changed_activities(tables.lists, tables.bronze)


def detect_removed_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely deletions: stored activities missing from a later page that covers their start time."""
    tables = Tables(spark, data_dir)
    return queues.find_removed_activities(tables.bronze, tables.lists, tables.accounts)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in API responses, flagging those the bronze schema drops or nulls."""
    return quality.profile_key_types(Tables(spark, data_dir).details)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bronze columns are unpopulated, nearly constant, or candidates for a numeric type."""
    return quality.profile_columns(Tables(spark, data_dir).bronze)


def oversize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed values too long for a TEXT column and check whether the bronze table has a truncated copy."""
    tables = Tables(spark, data_dir)
    return quality.find_oversize_values(tables.details, tables.bronze)


def activity_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data quality rule violations found in current activities."""
    violations_df = quality.find_rule_violations(Tables(spark, data_dir).bronze)
    return write_table(violations_df, f"{output_folder(spark, output_dir)}/violations")
