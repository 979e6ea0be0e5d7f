"""Erase the data of athletes who revoked access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from stridelake.curation.activities import typed
from stridelake.operators.keyed import broadcast_if_small, lookup
from stridelake.schema import BRONZE_TABLE, TRAFFIC_TABLES
from stridelake.session import materialize
from stridelake.sinks.folders import write_table
from stridelake.sources.tables import Tables

# Maps each account-keyed table to the report column that counts its removed rows.
_REMOVED_COUNT_COLUMNS = dict(
    zip(TRAFFIC_TABLES, ("run_rows", "list_rows", "detail_rows"))
)


def find_athletes_to_erase(accounts_df: DataFrame) -> DataFrame:
    """Return athletes whose accounts are all revoked. Athletes with any active account keep all their data."""
    return (
        accounts_df.groupBy("athlete_id")
        .agg(
            count("*").alias("account_count"),
            F.max("revoked_at").alias("last_revoked_at"),
            count("revoked_at").alias("revoked"),
        )
        .filter("revoked = account_count")
        .drop("revoked")
    )


def erase_athlete_data(source: Tables, destination: Tables) -> DataFrame:
    """Write the bronze and traffic tables without the erased athletes and return removed row counts per athlete.

    The source is not modified. The caller must retire it after switching to the destination.
    """
    athletes_df = materialize(find_athletes_to_erase(source.accounts))
    athlete_ids_df = broadcast_if_small(athletes_df.select("athlete_id"))
    accounts_df = lookup(
        source.accounts.select("account_id", "athlete_id"),
        athlete_ids_df,
        ["athlete_id"],
    )
    accounts_df = broadcast_if_small(materialize(accounts_df))

    bronze = source.bronze.withColumn("athlete_id", typed("athlete_id"))
    retained_df = lookup(bronze, athlete_ids_df, ["athlete_id"], "left_anti").drop(
        "athlete_id"
    )
    write_table(retained_df, destination.path(BRONZE_TABLE))
    removed_df = bronze.select("athlete_id", lit("bronze_rows").alias("counted_in"))
    for table_name, metric in _REMOVED_COUNT_COLUMNS.items():
        table_df = source.read(table_name)
        write_table(
            lookup(table_df, accounts_df, ["account_id"], "left_anti"),
            destination.path(table_name),
        )
        removed_df = removed_df.union(
            lookup(table_df, accounts_df, ["account_id"]).select(
                "athlete_id", lit(metric)
            )
        )

    metrics = ["bronze_rows", *_REMOVED_COUNT_COLUMNS.values()]
    counts_df = removed_df.groupBy("athlete_id").agg(
        *(count_if(col("counted_in") == m).alias(m) for m in metrics)
    )
    return athletes_df.join(counts_df, "athlete_id", "left").fillna(0, metrics)
