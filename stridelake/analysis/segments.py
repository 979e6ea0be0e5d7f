"""Rankings for segments, the route sections on which athletes compare times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    exp,
    expr,
    lag,
    lead,
    lit,
    log,
    row_number,
    when,
)

from stridelake.curation import nested
from stridelake.curation.activities import get_current_activities
from stridelake.operators.keyed import MAX_BROADCAST_ROWS, first_per_key, lookup
from stridelake.session import materialize

LEADERBOARD_MAX_RANK = 10
RATING_ITERATIONS = 10

_PUBLIC_FILTER = "private IS NOT TRUE AND flagged IS NOT TRUE"
_ITERATIONS_PER_CHECKPOINT = 2


def _get_timed_efforts(bronze: DataFrame, condition: str, *fields: str) -> DataFrame:
    """Return efforts with a positive elapsed time from activities that match ``condition`` and have an athlete id."""
    matching_efforts = when(expr(condition), col("segment_efforts")).alias(
        "segment_efforts"
    )
    activities = get_current_activities(bronze, "athlete_id", matching_efforts).dropna()
    efforts = nested.extract_efforts(activities, "elapsed_time", *fields).filter(
        "elapsed_time > 0"
    )
    return efforts.select(
        "segment_id", "athlete_id", "activity_id", "effort_id", "elapsed_time", *fields
    )


def build_leaderboard(
    bronze: DataFrame, max_rank: int = LEADERBOARD_MAX_RANK
) -> DataFrame:
    """Rank the fastest athletes on each segment by their best public effort. Ties share a rank."""
    best_efforts = materialize(
        first_per_key(
            _get_timed_efforts(bronze, _PUBLIC_FILTER),
            ["segment_id", "athlete_id"],
            ["elapsed_time", "effort_id", "activity_id"],
        )
    )
    # Rank one row per distinct time in seconds to avoid sorting every effort in a popular segment or a large tie.
    segment_window = Window.partitionBy("segment_id")
    ranking_cols = {
        "place": (
            F.sum("count").over(segment_window.orderBy("elapsed_time"))
            - col("count")
            + 1
        ).cast("int"),
        "behind": col("elapsed_time") - F.min("elapsed_time").over(segment_window),
        "field_size": F.sum("count").over(segment_window),
    }
    join_keys = ["segment_id", "elapsed_time"]
    ranked_times = (
        best_efforts.groupBy(join_keys)
        .count()
        .withColumns(ranking_cols)
        .filter(col("place") <= max_rank)
    )
    return lookup(best_efforts, ranked_times, join_keys).select(
        "segment_id",
        "athlete_id",
        "place",
        "activity_id",
        "effort_id",
        "elapsed_time",
        "behind",
        "field_size",
    )


def build_record_history(bronze: DataFrame) -> DataFrame:
    """Return each public effort that set a segment record, and the period for which it held the record."""
    sort_cols = ["start_date", "elapsed_time", "effort_id", "activity_id"]
    efforts = _get_timed_efforts(bronze, _PUBLIC_FILTER, "start_date").filter(
        "start_date IS NOT NULL"
    )
    # A tie does not set a record, so keep only the earliest effort per distinct time in seconds. This reduces
    # even the most popular segment to a few thousand rows.
    candidates = first_per_key(efforts, ["segment_id", "elapsed_time"], sort_cols)
    segment_window = Window.partitionBy("segment_id").orderBy(*sort_cols)
    return (
        candidates.withColumn("best_so_far", F.min("elapsed_time").over(segment_window))
        .filter("elapsed_time = best_so_far")
        .select(
            "segment_id",
            row_number().over(segment_window).alias("record_no"),
            "athlete_id",
            "effort_id",
            "elapsed_time",
            col("start_date").alias("set_at"),
            lead("start_date").over(segment_window).alias("held_until"),
            (lag("elapsed_time").over(segment_window) - col("elapsed_time")).alias(
                "improvement"
            ),
        )
    )


def compute_runner_ratings(
    bronze: DataFrame, iterations: int = RATING_ITERATIONS
) -> DataFrame:
    """Estimate each runner's ``time_factor`` relative to segment baseline times. Values below 1 are faster.

    Elapsed time is modelled as the segment baseline multiplied by the athlete's factor. Starting from factors of 1,
    baselines and factors are alternately re-estimated as geometric means, computed in log space as sums over
    athlete-segment pairs.
    """
    pair_stats = materialize(
        _get_timed_efforts(bronze, "type = 'Run' AND flagged IS NOT TRUE")
        .groupBy("athlete_id", "segment_id")
        .agg(count("*").alias("efforts"), F.sum(log("elapsed_time")).alias("log_time"))
    )
    effect = expr("sum(log_time - efforts * effect) / sum(efforts) AS effect")
    factors = pair_stats.select("athlete_id", lit(0.0).alias("effect")).distinct()
    cardinalities = pair_stats.agg(
        *(count_distinct(key).alias(key) for key in ("athlete_id", "segment_id"))
    ).first()

    def join_effects(effects: DataFrame, key: str) -> DataFrame:
        return lookup(
            pair_stats,
            broadcast(effects) if cardinalities[key] <= MAX_BROADCAST_ROWS else effects,
            [key],
        )

    for iteration in range(1, iterations + 1):
        baselines = (
            join_effects(factors, "athlete_id").groupBy("segment_id").agg(effect)
        )
        factors = (
            join_effects(baselines, "segment_id").groupBy("athlete_id").agg(effect)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            factors = materialize(factors)
    athlete_totals = pair_stats.groupBy("athlete_id").agg(
        F.sum("efforts").alias("efforts"), count("*").alias("segments")
    )
    return factors.select("athlete_id", exp("effect").alias("time_factor")).join(
        athlete_totals, "athlete_id"
    )
