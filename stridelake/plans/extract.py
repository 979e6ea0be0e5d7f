"""Jobs that ingest data from external sources: the live API and the database."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.curation.activities import snapshots
from stridelake.loading import bronze, pipeline
from stridelake.loading.listing import DEFAULT_COUNT
from stridelake.monitoring import runs
from stridelake.schema import BRONZE_TABLE
from stridelake.session import output_folder
from stridelake.sinks import Target
from stridelake.sinks.database import get_configured_database
from stridelake.sinks.folders import write_table
from stridelake.sinks.mirror import DailyMirror
from stridelake.sources import extraction
from stridelake.sources.api import ApiSettings
from stridelake.sources.tables import MIRROR_FOLDER, Tables


def extract_from_live_api(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    api: ApiSettings | None = None,
    skip_stored: bool = False,
) -> DataFrame:
    """Ingest the list pages and detail documents for every active account, and reconcile each new run.

    API traffic is appended to the data directory ``output_dir``, which may be the same as ``data_dir``. With
    ``skip_stored``, details are not fetched for activities already in the bronze table of ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    landing_tables = Tables(spark, output_folder(spark, output_dir))
    stored_ids = snapshots(tables.bronze) if skip_stored else None
    return runs.reconcile(
        extraction.extract(
            tables.accounts,
            api or ApiSettings.from_environment(),
            landing_tables,
            stored_ids,
        )
    )


def sync_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    api: ApiSettings | None = None,
    target: Target | None = None,
    count: int = DEFAULT_COUNT,
) -> DataFrame:
    """Extract each account's latest activities from the API and load them into the database.

    Returns the rows appended by this run.
    """
    api = api or ApiSettings.from_environment(per_page=count)
    output_dir = output_folder(spark, output_dir)
    target = target or get_configured_database(spark, output_dir)
    traffic = extraction.extract(
        Tables(spark, data_dir).accounts, api, Tables(spark, output_dir)
    )
    load = pipeline.load_latest_activities(traffic, count)
    pipeline.deliver(load, target, f"{output_dir}/rejects", preview=True)
    return bronze.pack_minor_columns(load.rows())


def export_bronze_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: Target | None = None,
) -> DataFrame:
    """Export the database's bronze table to a new data directory for other jobs to read.

    In a dry run, ``data_dir`` is the output directory of the load that created the stub database.
    """
    bronze_df = (source or get_configured_database(spark, data_dir)).read()
    return write_table(
        bronze_df, Tables(spark, output_folder(spark, output_dir)).path(BRONZE_TABLE)
    )


def mirror_database_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: Target | None = None,
) -> DataFrame:
    """Incrementally sync a Parquet mirror of the database's bronze table, rewriting only changed daily partitions.

    Rerun with the same ``output_dir`` to pick up inserts, updates and deletes. Returns the mirror, including each
    row's ``dt`` and ``written_by`` (the run that wrote it). See ``export_bronze_table`` for ``data_dir``.
    """
    mirror = DailyMirror(spark, f"{output_folder(spark, output_dir)}/{MIRROR_FOLDER}")
    mirror.sync(source or get_configured_database(spark, data_dir))
    return bronze.pack_minor_columns(mirror.read())
