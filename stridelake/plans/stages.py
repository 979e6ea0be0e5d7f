"""Individual load stages for inspecting a landed batch or loading it manually.

Read-only stages return valid documents only; ``validate_documents`` lists the rejects with their reasons.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stridelake.loading import bronze, listing, pipeline, verdicts
from stridelake.schema import BRONZE_SCHEMA, BRONZE_TABLE
from stridelake.session import output_folder
from stridelake.sinks import Target
from stridelake.sinks.database import get_configured_database
from stridelake.sinks.folders import DailyParquetTable
from stridelake.sinks.origins import with_origin
from stridelake.sources.tables import Tables

# Bronze columns for which the API returns a JSON object or array.
NESTED_COLUMNS = """
    athlete map start_latlng end_latlng segment_efforts splits_metric splits_standard laps gear photos
    stats_visibility similar_activities available_zones
""".split()


def extract_activity_ids(
    spark: SparkSession, data_dir: str, *, count: int = listing.DEFAULT_COUNT
) -> DataFrame:
    """Extract ids from the first ``count`` elements of each run's first page, preserving order and duplicates."""
    return listing.explode_listed_ids(
        listing.first_page_answers(Tables(spark, data_dir).lists), count
    ).drop("page")


def parse_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the body of each valid detail response into a ``document`` struct using the bronze schema."""
    valid_df = verdicts.get_valid_documents(Tables(spark, data_dir).details)
    return bronze.parse_documents(valid_df.select("response_id", "body"))


def flatten_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the output of :func:`parse_activity` into one column per field."""
    return bronze.flatten_documents(
        parse_activity(spark, data_dir), keep=["response_id"]
    )


def nested_as_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid document's objects and arrays as compact JSON strings for storage in a flat table."""
    return flatten_activity(spark, data_dir).select("response_id", *NESTED_COLUMNS)


def stamp_upload_ts(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime | None = None
) -> DataFrame:
    """Return valid documents as bronze rows with load time ``loaded_at`` (default: the batch's latest fetch time)."""
    details_df = Tables(spark, data_dir).details
    load_time = (
        lit(loaded_at) if loaded_at else details_df.agg(F.max("fetched_at")).scalar()
    )
    return bronze.with_load_time(flatten_activity(spark, data_dir), load_time)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the bronze table and the landed documents, without writing anything."""
    tables = Tables(spark, data_dir)
    return bronze.union_batches(
        tables.bronze, pipeline.responses_to_bronze(tables.details, BRONZE_SCHEMA)
    )


def sink_jdbc_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Target | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the bronze table in ``data_dir`` to the database table, creating it if needed, and return its rows."""
    target = target or get_configured_database(spark, output_folder(spark, output_dir))
    target.create_if_absent()
    target.append(with_origin(Tables(spark, data_dir).bronze), load_id)
    return target.read()


def sink_parquet_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed documents to a Parquet table partitioned by fetch date and return its rows."""
    output_dir = output_folder(spark, output_dir)
    target = DailyParquetTable(spark, Tables(spark, output_dir).path(BRONZE_TABLE))
    valid_df = pipeline.filter_valid_responses(
        Tables(spark, data_dir).details, f"{output_dir}/rejects"
    )
    target.append(bronze.to_bronze(valid_df, "fetched_at"))
    return target.read()
