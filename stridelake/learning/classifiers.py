"""Classifiers that predict an activity's sport and detect commutes and implausible recordings."""

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    struct,
    try_divide,
    weekday,
    when,
)

from stridelake.curation.activities import get_current_activities
from stridelake.functions import geo, times
from stridelake.learning.training import (
    TrainingResult,
    fit_predict_random_forest,
    score_binary_label,
    with_features,
    with_holdout_flag,
)
from stridelake.operators.keyed import broadcast_if_small, lookup
from stridelake.session import materialize

MAX_TREE_DEPTH = 30

_MEASURES = (
    "distance",
    "moving_time",
    "elapsed_time",
    "total_elevation_gain",
    "max_speed",
)


def _safe_divide(numerator: str, denominator: str) -> Column:
    return try_divide(numerator, denominator)


def suggest_sports(bronze: DataFrame) -> TrainingResult:
    """Predict each activity's sport from its measurements and report holdout accuracy."""
    activities = get_current_activities(
        bronze, "sport_type", *_MEASURES, "calories", "trainer", "manual", "start"
    )
    features = {
        name: col(name)
        for name in ("distance", "moving_time", "max_speed", "trainer", "manual")
    } | {
        "speed": _safe_divide("distance", "moving_time"),
        "climb_rate": _safe_divide("total_elevation_gain", "distance"),
        "burn_rate": _safe_divide("calories", "moving_time"),
        "moving_share": _safe_divide("moving_time", "elapsed_time"),
        "outdoors": col("start").isNotNull(),
    }
    df = with_features(
        with_holdout_flag(activities.filter("moving_time > 0")),
        features,
        "activity_id",
        "held_out",
        "sport_type",
    )
    indexer = StringIndexer(
        inputCol="sport_type", outputCol="sport_no", handleInvalid="keep"
    )
    indexer_model = indexer.fit(df.filter("NOT held_out AND sport_type IS NOT NULL"))
    sports = indexer_model.labels
    majority_class = lit(sports[0] if sports else None).cast("string")

    predicted = majority_class
    if len(sports) > 1:
        label = when(col("sport_type").isNotNull(), col("sport_no"))
        # Separating more classes requires deeper trees.
        depth = min(max(8, 2 * (len(sports) - 1).bit_length()), MAX_TREE_DEPTH)
        df = fit_predict_random_forest(
            indexer_model.transform(df), label, depth, classes=len(sports)
        )
        predicted = lit(sports)[
            array_position("probabilities", array_max("probabilities")) - 1
        ]
    result = materialize(
        df.select("activity_id", "held_out", "sport_type", predicted.alias("predicted"))
    )
    report = result.filter("held_out AND sport_type IS NOT NULL").agg(
        count("*").alias("held_out"),
        avg((col("sport_type") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("sport_type") == majority_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return TrainingResult(result, report)


def score_commutes(bronze: DataFrame) -> TrainingResult:
    """Score each ride's commute probability from its timing, length and how often the athlete repeats the trip."""
    measures = ("distance", "moving_time", "elapsed_time")
    endpoint_cells = [
        expr(f"array(floor({endpoint}.lat * 100), floor({endpoint}.lng * 100))")
        for endpoint in ("start", "finish")
    ]
    rides = materialize(
        get_current_activities(
            bronze,
            "type",
            "commute",
            "athlete_id",
            "start_date_local",
            "start",
            "finish",
            *measures,
        )
        .filter("type = 'Ride' AND start_date_local IS NOT NULL")
        .withColumn(
            "trip",
            struct(
                least(*endpoint_cells).alias("one_end"),
                greatest(*endpoint_cells).alias("other_end"),
            ),
        )
    )
    trip_counts = rides.groupBy("athlete_id", "trip").agg(count("*").alias("repeats"))
    displacement = geo.haversine_metres(
        *map(col, ("start.lat", "start.lng", "finish.lat", "finish.lng"))
    )
    features = {name: col(name) for name in (*measures, "repeats")} | {
        "time_of_day": pmod(
            times.wall_clock_seconds("start_date_local"), lit(times.DAY)
        ),
        "weekday": weekday("start_date_local"),
        "displacement": displacement,
        "directness": try_divide(displacement, "distance"),
    }
    df = with_holdout_flag(lookup(rides, trip_counts, ["athlete_id", "trip"]))
    return score_binary_label(
        with_features(df, features, "activity_id", "held_out", "commute"),
        "commute",
        depth=6,
    )


def score_suspects(bronze: DataFrame) -> TrainingResult:
    """Score each activity's probability of being flagged, mainly from its speeds relative to the sport's average."""
    activities = materialize(
        with_holdout_flag(
            get_current_activities(
                bronze, "sport_type", "flagged", *_MEASURES, "manual", "trainer"
            )
        )
        .filter("distance > 0 AND moving_time > 0")
        .withColumns(
            {
                "sport": lower("sport_type"),
                "log_speed": log("distance") - log("moving_time"),
                "log_top_speed": log("max_speed"),
            }
        )
    )
    speed_columns = ("log_speed", "log_top_speed")
    # Round to six decimals so that floating-point summation order across tasks does not affect the model.
    sport_averages = (
        activities.filter("NOT held_out")
        .groupBy("sport")
        .agg(*(F.round(avg(s), 6).alias(f"usual_{s}") for s in speed_columns))
    )
    features = {name: col(name) for name in ("log_speed", "manual", "trainer")} | {
        **{
            f"excess_{speed}": col(speed) - col(f"usual_{speed}")
            for speed in speed_columns
        },
        "moving_share": _safe_divide("moving_time", "elapsed_time"),
        "climb_speed": _safe_divide("total_elevation_gain", "moving_time"),
    }
    joined_df = lookup(
        activities, broadcast_if_small(materialize(sport_averages)), ["sport"], "left"
    )
    features_df = with_features(
        joined_df, features, "activity_id", "held_out", "flagged"
    )
    return score_binary_label(features_df, "flagged", depth=4)
