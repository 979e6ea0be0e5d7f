"""Impute calories for activities that do not report them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    when,
)

from stridelake.curation.activities import get_current_activities
from stridelake.functions import values
from stridelake.learning.training import TrainingResult, with_holdout_flag
from stridelake.operators.keyed import broadcast_if_small, lookup
from stridelake.session import materialize

# Smoothing pseudo-count: each group's factor is estimated with this many extra zero-residual rows.
_PRIOR_ROWS = 1
_MAX_EXPONENT = 700.0


def fill_calories(bronze: DataFrame) -> TrainingResult:
    """Estimate calories as the product of moving time, a global rate, and per-sport and per-athlete factors.

    Factors are fitted sequentially in log space, each as the smoothed mean of the remaining residuals, so training
    takes a few aggregations and joins for any number of athletes. Unseen sports and athletes get a factor of 1.
    """
    df = materialize(
        with_holdout_flag(
            get_current_activities(
                bronze, "type", "sport_type", "athlete_id", "moving_time", "calories"
            )
        )
        .filter("moving_time > 0")
        .withColumn("calories", values.positive_or_null(col("calories")))
        .withColumns(
            {
                "log_estimate": log("moving_time"),
                "log_known": when(~col("held_out"), log("calories")),
            }
        )
    )
    residual = col("log_known") - col("log_estimate")
    log_rate, median_calories = df.agg(
        avg(residual), exp(percentile_approx("log_known", 0.5))
    ).first()
    df = df.withColumn(
        "log_estimate", col("log_estimate") + lit(log_rate).cast("double")
    )
    for group_keys in (["type"], ["type", "sport_type"], ["athlete_id"]):
        factors = df.groupBy(group_keys).agg(
            (F.sum(residual) / (count(residual) + _PRIOR_ROWS)).alias("factor")
        )
        factors = broadcast_if_small(materialize(factors))
        updated_estimate = col("log_estimate") + coalesce("factor", lit(0.0))
        df = materialize(
            lookup(df, factors, group_keys)
            .withColumn("log_estimate", updated_estimate)
            .drop("factor")
        )

    exponent = when(col("log_estimate") > _MAX_EXPONENT, _MAX_EXPONENT).otherwise(
        col("log_estimate")
    )
    result = df.select(
        "activity_id",
        "held_out",
        "calories",
        F.round(exp(exponent), 1).alias("estimate"),
    )
    report = result.filter("held_out AND calories IS NOT NULL").agg(
        count("*").alias("held_out"),
        avg(F.abs(col("estimate") - col("calories"))).alias("mean_absolute_error"),
        avg(F.abs(lit(median_calories).cast("double") - col("calories"))).alias(
            "baseline_error"
        ),
    )
    return TrainingResult(
        result.withColumn("filled", coalesce("calories", "estimate")), report
    )
