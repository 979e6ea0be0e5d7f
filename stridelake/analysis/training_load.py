"""Daily training load from each athlete's first activity to their last, including rest days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from stridelake.curation.activities import get_current_activities

ACUTE_DAYS = 7
CHRONIC_DAYS = 28
# Time constants of the two exponential moving averages in the fitness-fatigue model (Banister 1975).
TIME_CONSTANT_DAYS = {"fitness": 42, "fatigue": 7}

_ERA_DAYS = 1024


def _aggregate_daily_moving_time(bronze: DataFrame) -> DataFrame:
    """Sum moving time into ``seconds`` per athlete and active day, using decimals to avoid overflow."""
    return (
        get_current_activities(bronze, "athlete_id", "local_date", "moving_time")
        .filter("athlete_id IS NOT NULL AND local_date IS NOT NULL AND moving_time > 0")
        .groupBy("athlete_id", "local_date")
        .agg(F.sum(col("moving_time").cast("decimal(19,0)")).alias("seconds"))
    )


def compute_rolling_load(bronze: DataFrame) -> DataFrame:
    """Compute daily, 7-day and 28-day moving time in seconds. A high ``ratio`` indicates a spike in load."""
    date_window = Window.partitionBy("athlete_id").orderBy("local_date")
    days_until_next = coalesce(
        datediff(lead("local_date").over(date_window), "local_date"), lit(1)
    )
    calendar_df = (
        _aggregate_daily_moving_time(bronze)
        .withColumns(
            {"span": days_until_next, "so_far": F.sum("seconds").over(date_window)}
        )
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .withColumn("local_date", date_add("local_date", "offset"))
    )

    def rolling_sum(days: int) -> Column:
        return (col("so_far") - lag("so_far", days, 0).over(date_window)).try_cast(
            "bigint"
        )

    acute = rolling_sum(ACUTE_DAYS)
    chronic = rolling_sum(CHRONIC_DAYS)
    ratio = try_divide(acute * (CHRONIC_DAYS / ACUTE_DAYS), chronic)
    return calendar_df.select(
        "athlete_id",
        "local_date",
        rolling_sum(1).alias("load_day"),
        acute.alias("load_7d"),
        chronic.alias("load_28d"),
        when(row_number().over(date_window) >= CHRONIC_DAYS, ratio).alias("ratio"),
    )


def compute_fitness_and_fatigue(bronze: DataFrame) -> DataFrame:
    """Compute fitness and fatigue as slow and fast exponential moving averages of daily moving minutes.

    The recurrence expands to a sum of all earlier loads, each decayed by its age. Loads are rescaled to the start
    of their era, a block of days short enough to avoid overflow. A running sum covers the current era, and per-era
    totals cover earlier ones. Only active days are summed; rest days decay the last active day's value.
    """
    day, era = col("day"), col("era")
    day_window = Window.partitionBy("athlete_id").orderBy("day")
    era_window = Window.partitionBy("athlete_id", "era").orderBy("day")
    daily_df = _aggregate_daily_moving_time(bronze).select(
        "athlete_id",
        unix_date("local_date").alias("day"),
        floor(unix_date("local_date") / _ERA_DAYS).alias("era"),
        (col("seconds").cast("double") / 60).alias("minutes"),
    )

    def decay(value: Column, name: str, age_days: Column) -> Column:
        return value * F.pow(1 - 1 / TIME_CONSTANT_DAYS[name], age_days)

    def add_previous_eras(name: str) -> Column:
        return aggregate(
            "eras",
            col(name),
            lambda acc, prev: acc
            + decay(prev[name], name, (era - prev["era"]) * _ERA_DAYS),
        )

    era_running_sums = {
        name: F.sum(
            decay(col("minutes") / time_constant, name, era * _ERA_DAYS - day)
        ).over(era_window)
        for name, time_constant in TIME_CONSTANT_DAYS.items()
    }
    is_era_end = floor(col("next_day") / _ERA_DAYS) > era
    preceding = day_window.rowsBetween(Window.unboundedPreceding, -1)
    calendar_df = (
        daily_df.withColumn("next_day", coalesce(lead(day).over(day_window), day + 1))
        .withColumns(era_running_sums)
        .withColumn(
            "eras",
            collect_list(when(is_era_end, struct(era, *TIME_CONSTANT_DAYS))).over(
                preceding
            ),
        )
        .withColumns({name: add_previous_eras(name) for name in TIME_CONSTANT_DAYS})
        .withColumn("today", explode(sequence(day, col("next_day") - 1)))
    )
    return calendar_df.select(
        "athlete_id",
        date_from_unix_date("today").alias("local_date"),
        when(col("today") == day, col("minutes")).otherwise(0.0).alias("load_minutes"),
        *(
            decay(col(name), name, col("today") - era * _ERA_DAYS).alias(name)
            for name in TIME_CONSTANT_DAYS
        ),
    )
