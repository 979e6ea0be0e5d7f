"""Cluster athletes by their mix of sports."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
)

from stridelake.curation.activities import get_current_activities
from stridelake.learning.training import (
    SEED,
    TrainingResult,
    repartition_deterministically,
)
from stridelake.session import materialize

NUM_CLUSTERS = 5
MIN_ACTIVITIES = 5

# Activity types counted in each share column. All other types, including null, count towards other_share.
SPORT_FAMILIES = {
    "run_share": ["Run"],
    "ride_share": ["Ride", "VirtualRide"],
    "walk_share": ["Walk", "Hike"],
}
SHARE_COLUMNS = [*SPORT_FAMILIES, "other_share"]


def cluster_by_sport_mix(
    bronze: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> TrainingResult:
    """Return each athlete's sport shares and k-means ``cluster_no``, with a report of centroids and cluster sizes."""
    conditions = {
        share: col("type").isin(types) for share, types in SPORT_FAMILIES.items()
    }
    conditions["other_share"] = ~coalesce(greatest(*conditions.values()), lit(False))
    athletes = materialize(
        get_current_activities(bronze, "athlete_id", "type")
        .filter("athlete_id IS NOT NULL")
        .groupBy("athlete_id")
        .agg(
            count("*").alias("activities"),
            *((count_if(conditions[s]) / count("*")).alias(s) for s in SHARE_COLUMNS)
        )
        .filter(col("activities") >= MIN_ACTIVITIES)
    )
    if athletes.isEmpty():
        result = athletes.withColumn("cluster_no", lit(0))
    else:
        features_df = repartition_deterministically(athletes, "athlete_id").withColumn(
            "features", array_to_vector(array(SHARE_COLUMNS))
        )
        model = KMeans(
            k=num_clusters, seed=SEED, maxIter=100, predictionCol="cluster_no"
        ).fit(features_df)
        result = model.transform(features_df).drop("features")
    centroids = result.groupBy("cluster_no").agg(
        count("*").alias("athletes"), *(avg(s).alias(s) for s in SHARE_COLUMNS)
    )
    return TrainingResult(result, centroids)
