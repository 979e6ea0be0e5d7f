"""Reject counts and ingestion latency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    unix_seconds,
)

from stridelake.curation.activities import snapshots
from stridelake.functions import times
from stridelake.operators.ordered import exact_median
from stridelake.schema import LOAD_TIME
from stridelake.session import materialize


def count_rejects(rejects: DataFrame) -> DataFrame:
    """Count a load's rejects and affected accounts by UTC run date, stage and reason."""
    return rejects.groupBy(
        times.utc_date("started_at").alias("run_date"), "stage", "reject_reason"
    ).agg(count("*").alias("rejects"), count_distinct("account_id").alias("accounts"))


def first_load_latency(stored: DataFrame) -> DataFrame:
    """Summarize the latency from activity start to first load, per UTC month of that load.

    Start times come from the latest snapshot, since athletes correct them. Negative latencies are clamped to 0.
    """
    latency = greatest(
        unix_seconds("first_loaded") - unix_seconds("start_date"), lit(0)
    )
    latencies = materialize(
        snapshots(stored, "start_date")
        .groupBy("activity_id")
        .agg(
            F.min(LOAD_TIME).alias("first_loaded"),
            max_by("start_date", LOAD_TIME).alias("start_date"),
        )
        .filter("start_date IS NOT NULL")
        .select(
            times.month_start(times.utc_date("first_loaded")).alias("load_month"),
            latency.alias("seconds"),
        )
    )
    monthly_stats = latencies.groupBy("load_month").agg(
        count("*").alias("activities"),
        count_if(col("seconds") <= times.DAY).alias("within_a_day"),
        F.max("seconds").alias("longest_seconds"),
    )
    medians = exact_median(latencies, ["load_month"], "seconds")
    return monthly_stats.join(
        medians.withColumnRenamed("median", "median_seconds"), "load_month"
    )
