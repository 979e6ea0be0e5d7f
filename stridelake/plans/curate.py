"""Jobs that clean up the bronze table or transform it into typed, current-state and flattened tables."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.curation import (
    activities,
    archives,
    erasure,
    history,
    nested,
    public_routes,
)
from stridelake.curation.merging import CurrentActivityTable
from stridelake.loading import bronze
from stridelake.schema import BRONZE_TABLE
from stridelake.session import output_folder
from stridelake.sinks.folders import write_lines, write_table
from stridelake.sources.json_lines import read_lines
from stridelake.sources.tables import Tables


def typed_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per activity, and quarantine bronze rows with a missing or unparseable id."""
    bronze_df = Tables(spark, data_dir).bronze
    output_dir = output_folder(spark, output_dir)
    write_table(activities.get_rows_without_id(bronze_df), f"{output_dir}/quarantine")
    return write_table(
        activities.build_typed_table(bronze_df), f"{output_dir}/activities"
    )


def merge_current_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently apply upserts and deletes from the detail responses to the current activities table.

    A new table is initialised from the bronze table.
    """
    tables = Tables(spark, data_dir)
    current_table = CurrentActivityTable(
        spark, f"{output_folder(spark, output_dir)}/current_activities"
    )
    current_table.start_from(tables.bronze)
    current_table.merge(tables.details)
    return current_table.read()


def activity_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each activity's edit history (SCD Type 2), with the period in which each version was the latest known."""
    versions = history.build_version_history(Tables(spark, data_dir).bronze)
    return write_table(
        versions, f"{output_folder(spark, output_dir)}/activity_versions"
    )


def prune_repeated_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bronze table without empty rows, duplicates or unchanged snapshots. The source is not modified."""
    pruned = history.drop_unchanged_snapshots(Tables(spark, data_dir).bronze)
    destination = Tables(spark, output_folder(spark, output_dir))
    return bronze.pack_minor_columns(
        write_table(pruned, destination.path(BRONZE_TABLE))
    )


def erase_revoked_athletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bronze and traffic tables without athletes who revoked access, and return an erasure report."""
    return erasure.erase_athlete_data(
        Tables(spark, data_dir), Tables(spark, output_folder(spark, output_dir))
    )


def flatten_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the kilometre and mile splits as one typed table, with pace and cumulative distance."""
    return write_table(
        nested.splits(Tables(spark, data_dir).bronze),
        f"{output_folder(spark, output_dir)}/splits",
    )


def flatten_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the laps as a typed table, flagging the fastest lap of each activity."""
    return write_table(
        nested.laps(Tables(spark, data_dir).bronze),
        f"{output_folder(spark, output_dir)}/laps",
    )


def flatten_segment_efforts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per segment effort (a timed attempt at a segment)."""
    efforts = nested.effort_table(Tables(spark, data_dir).bronze)
    return write_table(efforts, f"{output_folder(spark, output_dir)}/efforts")


def segment_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segment dimension table. Bronze stores segments only as denormalised copies nested in efforts."""
    segments = nested.segments(Tables(spark, data_dir).bronze)
    return write_table(segments, f"{output_folder(spark, output_dir)}/segments")


def decode_route_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the points of every route, with the cumulative distance at each point."""
    points = nested.route_points(Tables(spark, data_dir).bronze)
    return write_table(points, f"{output_folder(spark, output_dir)}/route_points")


def export_public_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write public routes as newline-delimited GeoJSON, redacting the 200 metres around their start and end."""
    path = f"{output_folder(spark, output_dir)}/public_routes"
    write_lines(
        public_routes.to_geojson_features(
            public_routes.public_pieces(Tables(spark, data_dir).bronze)
        ),
        "feature",
        path,
    )
    return public_routes.from_geojson_features(read_lines(spark, path))


def export_athlete_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest row of each activity to per-athlete CSV files, and return the rows read back from them."""
    path = f"{output_folder(spark, output_dir)}/athlete_archives"
    archives.write_archives(
        archives.get_latest_rows(Tables(spark, data_dir).bronze), path
    )
    return bronze.pack_minor_columns(archives.read_archives(spark, path))
