"""Recommend segments using MinHash collaborative filtering (Das et al. 2007).

Athletes are assigned to peer groups by MinHashes of their histories, so the probability of a hash collision
approximates their Jaccard similarity. Each group recommends the segments its members have completed. There are
no pairwise comparisons of athletes or segments, so the cost scales linearly with the number of interactions.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from stridelake.curation import nested
from stridelake.curation.activities import get_current_activities
from stridelake.learning.training import TrainingResult
from stridelake.operators.keyed import broadcast_if_small, lookup
from stridelake.operators.ordered import total, with_preceding_aggregates
from stridelake.session import materialize

NUM_RECOMMENDATIONS = 5
NUM_PEER_GROUPS = 12
TEST_FROM = datetime(2024, 6, 1, tzinfo=UTC)

_INTERACTION_KEY = ["athlete_id", "segment_id"]
_GLOBAL_GROUP_ID = 0
_RANKS_PER_BUCKET = 256


def recommend_new_segments(
    bronze: DataFrame, test_from: datetime = TEST_FROM, top_k: int = NUM_RECOMMENDATIONS
) -> TrainingResult:
    """Recommend ``top_k`` segments each athlete had not completed before ``test_from``, ranked by ``place``.

    Later efforts are used only for evaluation. The report gives the hit rate (the fraction of test athletes who
    went on to complete a recommended segment) alongside a popularity baseline.
    """
    activities = get_current_activities(
        bronze, "athlete_id", "start_date", "segment_efforts"
    ).dropna()
    interactions = materialize(
        nested.extract_efforts(activities)
        .groupBy(_INTERACTION_KEY)
        .agg((F.min("start_date") < test_from).alias("known"))
    )
    history = interactions.filter("known").select(_INTERACTION_KEY)
    candidates = materialize(_generate_candidates(history, top_k))
    result = materialize(_select_top_candidates(candidates, top_k))

    test_interactions = lookup(
        interactions.filter("NOT known"),
        history.select("segment_id").distinct(),
        ["segment_id"],
        "left_semi",
    )
    popularity_baseline = _select_top_candidates(
        candidates.filter(col("peers") == _GLOBAL_GROUP_ID), top_k
    )
    athlete_hits = (
        lookup(
            test_interactions,
            history.select("athlete_id").distinct(),
            ["athlete_id"],
            "left_semi",
        )
        .join(result, _INTERACTION_KEY, "left")
        .join(
            popularity_baseline.withColumnRenamed("place", "popular_place"),
            _INTERACTION_KEY,
            "left",
        )
        .groupBy("athlete_id")
        .agg(
            (count("place") > 0).alias("hit"),
            (count("popular_place") > 0).alias("popular_hit"),
        )
    )
    report = athlete_hits.selectExpr(
        "count(*) AS test_athletes",
        "avg(int(hit)) AS hit_rate",
        "avg(int(popular_hit)) AS popularity_hit_rate",
    )
    return TrainingResult(result, report)


def _generate_candidates(history: DataFrame, top_k: int) -> DataFrame:
    """For each athlete and peer group, return the group's most popular segments the athlete has not completed.

    One global group contains all athletes. For an athlete with n completed segments, taking a group's top
    n + ``top_k`` guarantees ``top_k`` unseen candidates whenever the group has that many.
    """
    minhashes = [
        F.min(xxhash64(lit(seed), "segment_id")) for seed in range(NUM_PEER_GROUPS)
    ]
    memberships = materialize(
        history.groupBy("athlete_id")
        .agg(
            count("*").alias("done"),
            array(lit(_GLOBAL_GROUP_ID), *minhashes).alias("groups"),
        )
        .select("athlete_id", "done", explode("groups").alias("peers"))
    )
    group_sizes = broadcast_if_small(
        memberships.groupBy("peers").agg(count("*").alias("members"))
    )
    segment_counts = (
        lookup(history, memberships, ["athlete_id"])
        .groupBy("peers", "segment_id")
        .count()
    )
    ranked_segments = with_preceding_aggregates(
        lookup(segment_counts, group_sizes, ["peers"]).withColumn(
            "unpopularity", -col("count")
        ),
        keys=["peers"],
        order=["unpopularity", "segment_id"],
        folds={"rank": total(lit(1))},
    ).select(
        "peers",
        "rank",
        "segment_id",
        expr("decimal(1e9 * count / members)").alias("support"),
    )
    # Explode ranks in buckets so that a very long history is spread across tasks instead of causing skew.
    first_rank = col("first_rank")
    last_rank = col("done") + top_k - 1
    candidate_ranks = (
        memberships.withColumn(
            "first_rank", explode(sequence(lit(0), last_rank, lit(_RANKS_PER_BUCKET)))
        )
        .repartition("athlete_id", "peers", "first_rank")
        .withColumn(
            "rank",
            explode(
                sequence(
                    first_rank, least(first_rank + _RANKS_PER_BUCKET - 1, last_rank)
                )
            ),
        )
    )
    ranked_segments = broadcast_if_small(materialize(ranked_segments))
    candidates = lookup(candidate_ranks, ranked_segments, ["peers", "rank"]).join(
        history, _INTERACTION_KEY, "left_anti"
    )
    return candidates.select(*_INTERACTION_KEY, "peers", "support")


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    support_window = Window.partitionBy("athlete_id").orderBy(
        desc("support"), "segment_id"
    )
    return (
        candidates.groupBy(_INTERACTION_KEY)
        .agg(F.sum("support").alias("support"))
        .select(
            "athlete_id", row_number().over(support_window).alias("place"), "segment_id"
        )
        .filter(col("place") <= top_k)
    )
