"""Approximate aggregations using sketches: fixed-size summaries that are built per task and merged losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    substring,
)

from stridelake.curation import nested
from stridelake.curation.activities import get_current_activities, snapshots
from stridelake.functions import times

PERCENTILES = (10, 25, 50, 75, 90)
MIN_POPULAR_SHARE = 0.002

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the frequent-items sketch's error is below 0.04% of the total row count.
_MAX_TRACKED_SEGMENTS = 10_000


def build_monthly_sketches(bronze: DataFrame) -> DataFrame:
    """Count bronze rows and build HyperLogLog sketches of athletes and activities per UTC start month.

    Duplicates do not affect a sketch, so the log needs no deduplication and no input rows are shuffled.
    """
    return (
        snapshots(bronze, "athlete_id", "start_date")
        .dropna()
        .groupBy(
            substring(times.utc_date("start_date").cast("string"), 1, 7).alias("period")
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("athlete_id", _REGISTER_BITS).alias("athletes"),
            hll_sketch_agg("activity_id", _REGISTER_BITS).alias("activities"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from :func:`build_monthly_sketches`, per month and merged as period 'all'."""
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("athletes", "activities")
            ),
        )
    )


def estimate_speed_percentiles(
    bronze: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate speed percentiles per sport in metres per second, excluding flagged activities."""
    speed = col("distance") / col("moving_time")
    quantiles = percentile_approx(
        speed, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        get_current_activities(
            bronze, "sport_type", "distance", "moving_time", "flagged"
        )
        .filter("distance > 0 AND moving_time > 0 AND flagged IS NOT TRUE")
        .groupBy("sport_type")
        .agg(count("*").alias("activities"), quantiles.alias("speeds"))
        .select("sport_type", "activities", posexplode("speeds").alias("pos", "speed"))
        .select(
            "sport_type",
            lit(list(percentiles))[col("pos")].alias("percentile"),
            "activities",
            "speed",
        )
    )


def find_popular_segments(
    bronze: DataFrame, min_share: float = MIN_POPULAR_SHARE
) -> DataFrame:
    """Return every segment with at least ``min_share`` of all efforts, and none with less than half that share."""
    # Use the midpoint of the two bounds, so the margin on each side exceeds the sketch's maximum error.
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("segment_id"),
        lit(int(2 / min_share)),
        lit(_MAX_TRACKED_SEGMENTS),
    )
    return (
        nested.extract_efforts(get_current_activities(bronze, "segment_efforts"))
        .agg(top_k.alias("busiest"), count("*").alias("total_efforts"))
        .select(inline("busiest").alias("segment_id", "efforts"), "total_efforts")
        .filter(col("efforts") >= threshold * col("total_efforts"))
    )
