"""Per-athlete analyses: latest activities, training volume, streaks, records, gear usage and sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    asc,
    col,
    collect_set,
    count,
    datediff,
    desc,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    min_by,
    row_number,
    struct,
    try_sum,
    unix_date,
    when,
)

from stridelake.curation import nested
from stridelake.curation.activities import get_current_activities
from stridelake.functions import times
from stridelake.operators.ordered import min_aggregate, total, with_preceding_aggregates
from stridelake.session import materialize

RECORD_SPLITS = 5
SHORTEST_FULL_SPLIT_METRES = 990
GEAR_MILESTONE_METRES = 500_000
SESSION_BREAK_SECONDS = 1_800
LONGEST_ACTIVITY_SECONDS = 7 * times.DAY


def sum_or_zero(column: str) -> Column:
    """Sum a column, treating nulls as 0. Overflow returns null for that group instead of failing the job."""
    return expr(f"try_sum(coalesce(`{column}`, 0))")


def get_latest_activities_per_athlete(
    bronze: DataFrame, limit: int = 10, ascending: bool = False
) -> DataFrame:
    """Return each athlete's latest ``limit`` activities (earliest if ``ascending``), ranked from 1 in ``place``."""
    sort_order = asc if ascending else desc
    rank_window = Window.partitionBy("athlete_id").orderBy(
        sort_order("start_date"), sort_order("activity_id")
    )
    fields = ["start_date", "name", "sport_type"]
    # Spark applies the limit in each task before the shuffle, so even a skewed athlete key shuffles few rows.
    return (
        get_current_activities(bronze, "athlete_id", *fields)
        .dropna(subset=["athlete_id", "start_date"])
        .select(
            "athlete_id",
            row_number().over(rank_window).alias("place"),
            "activity_id",
            *fields,
        )
        .filter(col("place") <= limit)
    )


def compute_weekly_volume(bronze: DataFrame) -> DataFrame:
    """Compute totals per athlete, sport and week, along with the previous week's distance."""
    measures = ["distance", "moving_time", "total_elevation_gain"]
    weekly_totals = (
        get_current_activities(
            bronze, "athlete_id", "sport_type", "local_date", *measures
        )
        .dropna(subset=["athlete_id", "local_date"])
        .groupBy(
            "athlete_id",
            "sport_type",
            times.week_start("local_date").alias("week_start"),
        )
        .agg(
            count("*").alias("activities"),
            *(sum_or_zero(name).alias(name) for name in measures),
            F.max("distance").alias("longest_distance"),
        )
    )
    week_window = Window.partitionBy("athlete_id", "sport_type").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    return weekly_totals.withColumn(
        "previous_distance",
        when(is_consecutive_week, lag("distance").over(week_window)).otherwise(0.0),
    )


def find_streaks(bronze: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive active days and flag each athlete's longest (the earliest on a tie)."""
    daily_counts = (
        get_current_activities(bronze, "athlete_id", "local_date")
        .dropna()
        .groupBy("athlete_id", "local_date")
        .agg(count("*").alias("activities"))
    )
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = unix_date("local_date") - row_number().over(
        Window.partitionBy("athlete_id").orderBy("local_date")
    )
    rank_window = Window.partitionBy("athlete_id").orderBy(
        desc("day_count"), "first_day"
    )
    return (
        daily_counts.withColumn("streak", streak_id)
        .groupBy("athlete_id", "streak")
        .agg(
            F.min("local_date").alias("first_day"),
            F.max("local_date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("activities").alias("activities"),
        )
        .drop("streak")
        .filter(col("day_count") >= min_days)
        .withColumn("is_longest", row_number().over(rank_window) == 1)
    )


def compute_five_km_bests(bronze: DataFrame) -> DataFrame:
    """Find each run's fastest five consecutive full kilometre splits and flag new personal records."""
    run_splits = when(
        expr("type = 'Run' AND flagged IS NOT TRUE"), col("splits_metric")
    ).alias("splits")
    runs = get_current_activities(
        bronze, "athlete_id", "start_date", run_splits
    ).dropna()
    is_full_split = (col("distance") >= SHORTEST_FULL_SPLIT_METRES) & (
        col("elapsed_time") > 0
    )
    window = (
        Window.partitionBy("activity_id")
        .orderBy("pos")
        .rangeBetween(0, RECORD_SPLITS - 1)
    )
    best_times = materialize(
        nested.explode_json_objects(runs, "splits", "distance", "elapsed_time")
        .withColumn("full_time", when(is_full_split, col("elapsed_time")))
        .withColumns(
            {
                "time": try_sum("full_time").over(window),
                "full": count("full_time").over(window),
            }
        )
        .filter((col("full") == RECORD_SPLITS) & col("time").isNotNull())
        .groupBy("activity_id", "athlete_id", "start_date")
        .agg(
            F.min("time").alias("best_time"),
            min_by("pos", struct("time", "pos")).alias("first_pos"),
        )
    )
    with_previous_best = with_preceding_aggregates(
        best_times,
        keys=["athlete_id"],
        order=["start_date", "activity_id"],
        folds={"previous_best": min_aggregate(col("best_time"))},
    )
    return with_previous_best.withColumn(
        "is_record", expr("previous_best IS NULL OR best_time < previous_best")
    )


def compute_gear_usage(bronze: DataFrame) -> DataFrame:
    """Compute distance per athlete and gear item, and the start time of the activity in which it reached 500 km."""
    group_keys = ["athlete_id", "gear_id"]
    metres = greatest("distance", lit(0.0))
    # Decimal sums are order-independent, so the check is deterministic for a total exactly at the milestone.
    exact_metres = least(metres, lit(GEAR_MILESTONE_METRES)).cast("decimal(16,9)")
    name_version = when(
        col("gear_name").isNotNull(), struct("start_date", "activity_id", "gear_name")
    )
    usage = (
        get_current_activities(
            bronze, *group_keys, "start_date", "distance", "gear_name"
        )
        .filter("athlete_id IS NOT NULL AND start_date IS NOT NULL AND gear_id != ''")
        .groupBy(*group_keys, "start_date")
        .agg(
            count("*").alias("activities"),
            F.sum(metres).alias("distance"),
            F.sum(exact_metres).alias("step"),
            F.max(name_version).alias("naming"),
        )
    )
    running_totals = with_preceding_aggregates(
        usage, group_keys, ["start_date"], {"before": total(col("step"))}
    )
    reached_milestone = col("before") + col("step") >= GEAR_MILESTONE_METRES
    return running_totals.groupBy(group_keys).agg(
        F.max("naming")["gear_name"].alias("gear_name"),
        F.sum("activities").alias("activities"),
        F.sum("distance").alias("distance"),
        F.min("start_date").alias("first_used"),
        F.max("start_date").alias("last_used"),
        F.min(when(reached_milestone, col("start_date"))).alias("passed_500km_at"),
    )


def find_multisport_sessions(
    bronze: DataFrame, max_gap_seconds: int = SESSION_BREAK_SECONDS
) -> DataFrame:
    """Find sessions with more than one sport. A gap longer than ``max_gap_seconds`` ends a session."""
    # Pre-aggregate into time buckets: activities starting within max_gap_seconds always share a session.
    time_buckets = (
        get_current_activities(
            bronze, "athlete_id", "start_date", "type", "elapsed_time", "distance"
        )
        .dropna(subset=["athlete_id", "start_date", "type"])
        .filter(col("elapsed_time").between(1, LONGEST_ACTIVITY_SECONDS))
        .groupBy(
            "athlete_id",
            times.period_index("start_date", max_gap_seconds).alias("slot"),
        )
        .agg(
            F.min("start_date").alias("start"),
            F.max(times.add_seconds("start_date", col("elapsed_time"))).alias("end"),
            count("*").alias("activities"),
            collect_set("type").alias("types"),
            sum_or_zero("distance").alias("distance"),
        )
    )
    athlete_window = Window.partitionBy("athlete_id").orderBy("slot")
    previous_end = F.max("end").over(
        athlete_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("start") <= times.add_seconds(previous_end, max_gap_seconds)
    return (
        time_buckets.withColumn(
            "opening", when(is_same_session, None).otherwise(col("start"))
        )
        .withColumn("session_start", F.max("opening").over(athlete_window))
        .groupBy("athlete_id", "session_start")
        .agg(
            F.max("end").alias("session_end"),
            F.sum("activities").alias("activities"),
            array_sort(array_distinct(flatten(collect_set("types")))).alias("types"),
            F.sum("distance").alias("distance"),
        )
        .filter("size(types) > 1")
    )
