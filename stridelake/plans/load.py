"""Jobs that load activity documents into the bronze table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit, pmod, unix_seconds
from pyspark.sql.types import StructType

from stridelake.functions import strict_json, times
from stridelake.loading import bronze, listing, pipeline
from stridelake.loading.all_or_nothing import load_complete_runs
from stridelake.loading.resumable import ResumableLoad
from stridelake.schema import (
    BRONZE_SCHEMA,
    BRONZE_TABLE,
    CORRECTED_SCHEMA,
    LOAD_DATE,
    LOAD_TIME,
    TEXT_COLUMNS,
)
from stridelake.session import materialize, output_folder
from stridelake.sinks import Target
from stridelake.sinks.database import (
    NARROW_TEXT_BYTES,
    DatabaseTable,
    ColumnWidth,
    get_configured_database,
    find_oversize_columns,
)
from stridelake.sinks.folders import (
    DailyParquetTable,
    ParquetTable,
    write_lines,
    write_table,
)
from stridelake.sinks.origins import ORIGIN_COLUMN, with_origin
from stridelake.sources.json_lines import read_lines
from stridelake.sources.tables import Tables

EXAMPLE_API_URL = "https://api.example.invalid/api/v3"


def ingest_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Target | None = None,
    count: int = listing.DEFAULT_COUNT,
    strict: bool = False,
    load_id: str | None = None,
) -> DataFrame:
    """Append the latest activities of every run to the database table (the main ingestion job).

    Loads the documents for the first ``count`` ids on page 1 of each authenticated run. Failed records are
    written to ``rejects`` with a reason; with ``strict``, they fail the job before it writes.
    Prints a preview, creates the table if it does not exist, and returns the table's contents.

    Rerunning after a failure completes the interrupted load. Rerunning after success appends again, unless the
    same ``load_id`` is used.
    """
    output_dir = output_folder(spark, output_dir)
    target = target or get_configured_database(spark, output_dir)
    load = pipeline.load_latest_activities(Tables(spark, data_dir).traffic, count)
    pipeline.deliver(
        load,
        target,
        f"{output_dir}/rejects",
        strict=strict,
        preview=True,
        load_id=load_id,
    )
    return bronze.pack_minor_columns(target.read())


def ingest_activities_to_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 20,
) -> DataFrame:
    """Append the latest activities of every run to a Parquet folder partitioned by load date.

    Runs started before noon UTC are appended first, then the rest, to simulate a twice-daily schedule.
    Each append adds one file per day and leaves existing files in place.
    """
    output_dir = output_folder(spark, output_dir)
    target = DailyParquetTable(spark, Tables(spark, output_dir).path(BRONZE_TABLE))
    load = pipeline.load_latest_activities(Tables(spark, data_dir).traffic, count)
    load.rejects.write.mode("append").parquet(f"{output_dir}/rejects")
    before_noon = pmod(unix_seconds(LOAD_TIME), lit(times.DAY)) < 12 * times.HOUR
    bronze_df = load.rows()
    document_count = load.documents.count()
    for half_day_filter in (before_noon, ~before_noon):
        target.append(bronze_df.filter(half_day_filter), at_most=document_count)
    return bronze.pack_minor_columns(target.read())


def ingest_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Target | None = None,
    count: int = listing.DEFAULT_COUNT,
) -> DataFrame:
    """Load each run in full or not at all, without checking status codes, and return each run's outcome."""
    target = target or ParquetTable(
        spark, Tables(spark, output_folder(spark, output_dir)).path(BRONZE_TABLE)
    )
    return load_complete_runs(Tables(spark, data_dir).traffic, target, count)


def ingest_resumably(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Load the runs not yet in ``output_dir`` in batches. Safe to interrupt and restart at any point."""
    load = ResumableLoad(
        Tables(spark, data_dir).traffic,
        output_folder(spark, output_dir),
        batches=batches,
    )
    load.run()
    return bronze.pack_minor_columns(load.read())


def ingest_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure between writing a batch and recording its completion, then resume the load."""
    output_dir = output_folder(spark, output_dir)
    interrupted_load = ResumableLoad(
        Tables(spark, data_dir).traffic, output_dir, batches=3
    )
    pending_batches = interrupted_load.pending()
    for batch in pending_batches[:1]:
        interrupted_load.write(batch)
        interrupted_load.record(batch)
    for batch in pending_batches[1:2]:
        interrupted_load.write(batch)
    return ingest_resumably(spark, data_dir, output_dir)


def ingest_new_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Target | None = None,
    count: int = listing.DEFAULT_COUNT,
) -> DataFrame:
    """Append the listed activities missing from the target, deduplicated, and return the new rows.

    An empty target is first seeded from the stored bronze table. Rerunning adds no rows.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    target = target or ParquetTable(spark, Tables(spark, output_dir).path(BRONZE_TABLE))
    _seed_target(target, tables.bronze)
    load = pipeline.load_new_activities(tables.traffic, target.read(), count)
    pipeline.deliver(load, target, f"{output_dir}/rejects")
    new_ids_df = load.documents.select(col("activity_id").cast("string").alias("id"))
    return bronze.pack_minor_columns(
        target.read().join(new_ids_df, "id", "left_semi").select(BRONZE_SCHEMA.names)
    )


def append_to_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Target | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append all valid landed documents to a previously loaded database table and return the full table.

    An empty target is first seeded from the stored bronze table. Rows are not updated or deduplicated.
    Invalid responses are written to ``rejects``.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_folder(spark, output_dir)
    target = target or get_configured_database(spark, output_dir)
    _seed_target(target, tables.bronze)
    batch = pipeline.validate_responses(tables.details)
    bronze_df = bronze.to_bronze(batch.documents, "fetched_at", keep=[ORIGIN_COLUMN])
    target.append(bronze_df, load_id, {f"{output_dir}/rejects": batch.rejects})
    return bronze.pack_minor_columns(target.read())


def append_to_original_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: Target | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append valid landed documents to a legacy table with narrow columns, quarantining oversize rows.

    Legacy tables limit text to 65,535 bytes and timestamps to whole seconds; a missing table is created the same way.
    Column widths are read from the database. Oversize rows are written untruncated to ``quarantine``, with their
    ``response_id`` and the offending columns in ``too_long``. Returns both the target and quarantined rows.
    """
    output_dir = output_folder(spark, output_dir)
    target = target or get_configured_database(spark, output_dir)
    if isinstance(target, DatabaseTable):
        replace(target, narrow=True).create_if_absent()
        widths = {name.lower(): width for name, width in target.text_widths().items()}
    else:
        target.create_if_absent()
        widths = dict.fromkeys(TEXT_COLUMNS, ColumnWidth(NARROW_TEXT_BYTES))
    batch = pipeline.validate_responses(Tables(spark, data_dir).details)
    df = bronze.to_bronze(
        batch.documents,
        times.period_start("fetched_at", 1),
        keep=[ORIGIN_COLUMN, "response_id"],
    )
    oversize_columns = find_oversize_columns(
        {name: widths[name] for name in TEXT_COLUMNS if name in widths}
    )
    df = materialize(df.withColumn("too_long", oversize_columns))

    oversize_df = df.filter("size(too_long) > 0").drop(ORIGIN_COLUMN)
    quarantine = ParquetTable(spark, f"{output_dir}/quarantine", oversize_df.schema)
    side_outputs = {
        f"{output_dir}/rejects": batch.rejects,
        quarantine.path: oversize_df,
    }
    target.append(
        df.filter("size(too_long) = 0").drop("response_id", "too_long"),
        load_id,
        side_outputs,
    )
    stored_df = (
        target.read()
        .select(BRONZE_SCHEMA.names)
        .withColumn("too_long", array().cast("array<string>"))
    )
    packed_df = bronze.pack_minor_columns(
        stored_df.unionByName(quarantine.read().drop("response_id"))
    )
    return packed_df.select(*bronze.HEADLINE_COLUMNS, "other_values", "too_long")


def _seed_target(target: Target, stored: DataFrame) -> None:
    """Seed an empty target from ``stored``. Once pending loads finish, a non-empty target is fully seeded."""
    target.create_if_absent()
    target.finish_pending()
    if target.read().isEmpty():
        target.append(with_origin(stored), load_id="take-over")


def finish_pending_loads(
    spark: SparkSession, data_dir: str, *, target: DatabaseTable | None = None
) -> DataFrame:
    """Complete database loads interrupted after staging, without rereading their input, and return all loads.

    A load that is still ``open`` has added no rows, and its job must be rerun. When using the fallback database,
    ``data_dir`` is the output folder of the load that created it.
    """
    if not isinstance(
        target := target or get_configured_database(spark, data_dir), DatabaseTable
    ):
        raise TypeError("Only a database table has a ledger of its loads.")
    target.finish_pending()
    return target.loads()


def backfill_activity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all list pages and write the latest valid document for each account and activity."""
    output_dir = output_folder(spark, output_dir)
    load = pipeline.load_full_histories(Tables(spark, data_dir).traffic)
    write_table(load.rejects, f"{output_dir}/rejects")
    history_df = write_table(
        load.rows(["account_id", "activity_id", "run_id"]), f"{output_dir}/history"
    )
    return bronze.pack_minor_columns(history_df)


def load_document_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the JSON Lines files in ``data_dir`` and quarantine lines that are not valid activity documents."""
    output_dir = output_folder(spark, output_dir)
    target = ParquetTable(spark, Tables(spark, output_dir).path(BRONZE_TABLE))
    pipeline.load_lines(
        read_lines(spark, data_dir), target, f"{output_dir}/quarantine", loaded_at
    )
    return bronze.pack_minor_columns(target.read())


def replay_with_new_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schema: StructType = CORRECTED_SCHEMA,
) -> DataFrame:
    """Reparse all valid landed documents into a new table, using the corrected schema by default.

    Invalid responses are written to ``rejects``.
    """
    output_dir = output_folder(spark, output_dir)
    valid_df = pipeline.filter_valid_responses(
        Tables(spark, data_dir).details, f"{output_dir}/rejects"
    )
    bronze_df = bronze.to_bronze(valid_df, "fetched_at", ["response_id"], schema)
    return bronze.pack_minor_columns(write_table(bronze_df, f"{output_dir}/replayed"))


def validate_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Split detail responses into accepted documents and rejects, and return each validation result."""
    df = pipeline.split_responses(
        Tables(spark, data_dir).details, output_folder(spark, output_dir), strict=strict
    )
    return df.select(
        "response_id", "account_id", "activity_id", "reject_reason", "excerpt"
    )


def compact_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive valid documents as compact JSON Lines, preserving all keys; write invalid ones to ``rejects``."""
    output_dir = output_folder(spark, output_dir)
    details_df = Tables(spark, data_dir).details
    valid_df = pipeline.filter_valid_responses(
        details_df, f"{output_dir}/rejects", strict_json.compact(col("body"))
    )
    write_lines(valid_df, "body", f"{output_dir}/documents")
    return valid_df.select(
        "response_id", "activity_id", col("body").alias("compact_body")
    )


def compact_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the bronze table into the fewest files per load date and return per-partition statistics."""
    table = DailyParquetTable(
        spark, Tables(spark, output_folder(spark, output_dir)).path(BRONZE_TABLE)
    )
    table.write_new(Tables(spark, data_dir).bronze)
    return (
        table.read()
        .groupBy(LOAD_DATE)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("id").alias("id_count"),
            F.min(LOAD_TIME).alias("first_load"),
            F.max(LOAD_TIME).alias("last_load"),
            count_distinct("_metadata.file_path").alias("file_count"),
        )
    )


def scan_activity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity ids from each authenticated run's paginated list, in server order."""
    tables = Tables(spark, data_dir)
    listed_ids_df = listing.explode_listed_ids(
        listing.all_pages(tables.runs, tables.lists)
    )
    return listed_ids_df.select("run_id", "account_id", "page", "pos", "activity_id")


def build_request_urls(
    spark: SparkSession, data_dir: str, *, base_url: str = EXAMPLE_API_URL
) -> DataFrame:
    """Build the list and detail request URLs for each run. The URLs contain no access tokens."""
    tables = Tables(spark, data_dir)
    return listing.request_urls(tables.runs, tables.lists, base_url)


def fetch_activity_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one recorded response per listed id, including errors. Ids that were never requested are kept."""
    tables = Tables(spark, data_dir)
    joined_df = pipeline.look_up_details(
        listing.explode_listed_ids(listing.page_answers(tables.lists)), tables.details
    )
    return joined_df.select(
        "run_id",
        "page",
        "pos",
        "activity_id",
        "attempts",
        "response_id",
        "status",
        "body",
    )


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently loaded bronze rows, with values truncated to 20 characters."""
    return bronze.preview_latest_loads(Tables(spark, data_dir).bronze)
