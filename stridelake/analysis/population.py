"""Aggregate statistics across all athletes."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    months_between,
    pmod,
    posexplode,
    sequence,
    struct,
    try_sum,
    when,
)

from stridelake.analysis.athletes import LONGEST_ACTIVITY_SECONDS, sum_or_zero
from stridelake.curation.activities import get_current_activities
from stridelake.functions import times
from stridelake.operators.keyed import lookup
from stridelake.operators.ordered import exact_median
from stridelake.session import materialize

# 1 January 1970 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def build_month_sport_cube(bronze: DataFrame) -> DataFrame:
    """Build a cube of totals by month, sport and country, including all subtotals.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 4 for month, 2 for sport, 1 for country.
    """
    dimensions = ["month_start", "sport_type", "location_country"]
    activities = materialize(
        get_current_activities(
            bronze,
            "local_date",
            *dimensions[1:],
            "athlete_id",
            "distance",
            "moving_time"
        )
        .filter("local_date IS NOT NULL")
        .withColumn("month_start", times.month_start("local_date"))
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    # Pre-aggregate both branches before expanding their rows into the eight grouping sets.
    totals = (
        activities.groupBy(*dimensions, "athlete_id")
        .agg(
            count("*").alias("activities"),
            *(sum_or_zero(name).alias(name) for name in ("distance", "moving_time"))
        )
        .cube(*dimensions)
        .agg(
            grouping_id,
            F.sum("activities").alias("activities"),
            count_distinct("athlete_id").alias("athletes"),
            F.sum("distance").alias("distance"),
            when(every(col("moving_time").isNotNull()), try_sum("moving_time")).alias(
                "moving_time"
            ),
        )
    )
    grouping_sets = [
        ["moving_time", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    duration_counts = (
        activities.groupBy("moving_time", *dimensions)
        .count()
        .groupingSets(grouping_sets, "moving_time", *dimensions)
        .agg(grouping_id, F.sum("count").alias("count"))
    )
    group_keys = ["rolled_up", *dimensions]
    medians = exact_median(
        duration_counts, group_keys, "moving_time", weight=col("count")
    )
    return lookup(
        totals,
        medians.withColumnRenamed("median", "median_moving_time"),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "activities",
        "athletes",
        "distance",
        "moving_time",
        "median_moving_time"
    )


def aggregate_by_weekday_hour(bronze: DataFrame) -> DataFrame:
    """Aggregate active seconds and activity starts by sport, local weekday (1 is Monday) and hour."""
    intervals = (
        get_current_activities(bronze, "type", "start_date_local", "elapsed_time")
        .filter(
            col("start_date_local").isNotNull()
            & col("elapsed_time").between(1, LONGEST_ACTIVITY_SECONDS)
        )
        .withColumn("start", times.wall_clock_seconds("start_date_local"))
        .withColumn("stop", col("start") + col("elapsed_time"))
    )
    start = col("start")
    stop = col("stop")
    hour = col("hour")
    hours = sequence(floor(start / times.HOUR), floor((stop - 1) / times.HOUR))
    overlap_seconds = least(stop, (hour + 1) * times.HOUR) - greatest(
        start, hour * times.HOUR
    )
    return (
        intervals.select(
            "type", "start", "stop", posexplode(hours).alias("pos", "hour")
        )
        .groupBy(
            "type",
            (pmod(floor(hour / 24) + _EPOCH_WEEKDAY, lit(7)) + 1)
            .cast("int")
            .alias("weekday"),
            pmod(hour, lit(24)).cast("int").alias("hour_of_day"),
        )
        .agg(
            F.sum(overlap_seconds).alias("active_seconds"),
            count_if(col("pos") == 0).alias("starts"),
        )
    )


def compute_cohort_retention(bronze: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of athletes grouped by their first active month."""
    active_months = (
        get_current_activities(bronze, "athlete_id", "local_date")
        .dropna()
        .select("athlete_id", times.month_start("local_date").alias("month"))
        .distinct()
    )
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("athlete_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("athletes"))
        .groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct("month", "athletes"))).alias("active")
        )
    )
    max_month_offset = months_between(
        active_months.agg(F.max("month")).scalar(), "cohort_month"
    ).cast("int")
    return (
        cohorts.withColumn("horizon", max_month_offset)
        .withColumn("months_since", explode(sequence(lit(0), "horizon")))
        .selectExpr(
            "cohort_month",
            "months_since",
            "active[cohort_month] AS cohort_size",
            "coalesce(try_element_at(active, add_months(cohort_month, months_since)), 0) AS active_athletes",
        )
        .withColumn("retention", col("active_athletes") / col("cohort_size"))
    )
