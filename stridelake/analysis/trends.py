"""Athlete speed trends over time, controlling for distance because longer activities are slower."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    expr,
    log,
    unix_seconds,
    when,
)

from stridelake.curation.activities import get_current_activities
from stridelake.functions import times

MIN_ACTIVITIES = 10
MONTH_SECONDS = 30 * times.DAY
# The effects of time and distance are identifiable only if both vary and they are not collinear.
MIN_DISTANCE_RATIO = 1.1
MAX_SQUARED_CORRELATION = 0.99


def fit_speed_trends(bronze: DataFrame) -> DataFrame:
    """Estimate the speed multiplier per month and per doubling of distance for each athlete and sport.

    Fits a least-squares regression of log speed on time and log distance. The normal equations need only
    covariances, which are partially aggregated before the shuffle. Flagged and manually entered activities
    are excluded.
    """
    fields = ("athlete_id", "sport_type", "start_date", "distance", "moving_time")
    activities_df = (
        get_current_activities(bronze, *fields, "flagged", "manual")
        .dropna(subset=fields)
        .filter(
            "distance > 0 AND moving_time > 0 AND flagged IS NOT TRUE AND manual IS NOT TRUE"
        )
        .withColumns({"second": unix_seconds("start_date"), "d": log("distance")})
        .withColumns(
            {"t": col("second") / MONTH_SECONDS, "s": col("d") - log("moving_time")}
        )
    )
    moments_df = activities_df.groupBy("athlete_id", "sport_type").agg(
        count("*").alias("activities"),
        exp(avg("s")).alias("typical_speed"),
        (F.max("second") - F.min("second") >= MONTH_SECONDS).alias("times_vary"),
        (F.max("distance") >= MIN_DISTANCE_RATIO * F.min("distance")).alias(
            "distances_vary"
        ),
        *(covar_pop(*pair).alias(pair) for pair in ("tt", "dd", "td", "ts", "ds")),
    )
    can_fit = expr(
        f"times_vary AND distances_vary AND td * td < {MAX_SQUARED_CORRELATION}D * tt * dd"
    )
    return moments_df.filter(col("activities") >= MIN_ACTIVITIES).select(
        "athlete_id",
        "sport_type",
        "activities",
        "typical_speed",
        when(can_fit, expr("exp((dd * ts - td * ds) / (tt * dd - td * td))")).alias(
            "monthly_factor"
        ),
        when(can_fit, expr("pow(2, (tt * ds - td * ts) / (tt * dd - td * td))")).alias(
            "doubling_factor"
        ),
    )
