"""Set similarity join using MinHash LSH banding (Broder 1997; Leskovec, Rajaraman and Ullman, ch. 3)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from stridelake.operators.keyed import salted_join, lookup, self_join_pairs
from stridelake.session import materialize

# A pair with similarity s becomes a candidate with probability 1 - (1 - s^5)^32:
# 99.7% at 0.7, 7.5% at 0.3 and 1% at 0.2.
BANDS = 32
HASHES_PER_BAND = 5


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs with Jaccard similarity >= ``threshold``: ``id_a`` < ``id_b``, ``shared`` and ``similarity``.

    ``sets`` has an ``id`` and ``items``, a non-empty sorted array of distinct bigints. Returned values are exact
    and identical sets are always found, but the banding, tuned for thresholds of 0.7 and above, may miss a few
    other pairs. Identical sets are deduplicated before the search, and matches are then expanded to all their ids.
    """
    digest = unhex(sha2(col("items").cast("string"), 256))
    sets = materialize(sets.withColumn("digest", digest))
    distinct_sets = materialize(
        sets.groupBy("digest").agg(
            F.min("id").alias("shape"),
            count("*").alias("copies"),
            first("items").alias("items"),
        )
    )
    exact_matches = distinct_sets.filter("copies > 1").selectExpr(
        "digest AS digest_a",
        "digest AS digest_b",
        "size(items) AS shared",
        "1D AS similarity",
    )
    matches = _verify_candidate_pairs(
        _find_candidate_pairs(distinct_sets), distinct_sets, threshold
    ).unionByName(exact_matches)
    for side in "ab":
        ids_by_digest = _disable_broadcast(
            sets.select("digest", "id").toDF(f"digest_{side}", f"id_{side}")
        )
        matches = salted_join(matches, ids_by_digest, [f"digest_{side}"], f"id_{side}")
    return matches.filter("digest_a != digest_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "shared",
        "similarity",
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that joins with ``df`` shuffle both sides.

    A checkpoint retains Spark's size estimate from the compressed source. That estimate is far too low for
    decoded sets and their bands, so Spark would collect tables that grow with the input to the driver.
    """
    return df.hint("merge")


def _find_candidate_pairs(distinct_sets: DataFrame) -> DataFrame:
    """Return pairs of sets that share an LSH bucket. Each pair is emitted once, from its lowest shared bucket."""
    band_keys_udf = arrow_udf(_band_keys, "array<bigint>")
    hashed_items = transform("items", lambda item: xxhash64(item))
    signatures = materialize(
        distinct_sets.select("shape", band_keys_udf(hashed_items).alias("buckets"))
    )
    banded = signatures.select("shape", explode("buckets").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    # Most buckets contain a single set. Drop them before replicating a set's bucket array to each of its rows.
    collisions = lookup(
        banded, _disable_broadcast(shared_buckets), ["bucket"], "left_semi"
    )
    buckets_by_set = materialize(
        collisions.groupBy("shape").agg(
            sort_array(collect_set("bucket")).alias("buckets")
        )
    )
    entries = buckets_by_set.select(
        "shape", "buckets", posexplode("buckets").alias("pos", "bucket")
    ).select("shape", "bucket", F.slice("buckets", 1, col("pos")).alias("earlier"))
    pairs = self_join_pairs(_disable_broadcast(entries), ["bucket"], "shape")
    return pairs.filter(~arrays_overlap("earlier_a", "earlier_b")).select(
        "shape_a", "shape_b"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: float
) -> DataFrame:
    for side in "ab":
        set_items = _disable_broadcast(distinct_sets.select("shape", "digest", "items"))
        candidates = lookup(
            candidates,
            set_items.toDF(*(f"{name}_{side}" for name in set_items.columns)),
            [f"shape_{side}"],
        )
    intersection_size = size(array_intersect("items_a", "items_b"))
    return (
        candidates.withColumn("shared", intersection_size)
        .withColumn(
            "similarity", expr("shared / (size(items_a) + size(items_b) - shared)")
        )
        .filter(col("similarity") >= threshold)
        .select("digest_a", "digest_b", "shared", "similarity")
    )


def _band_keys(sets: pa.Array) -> pa.Array:
    """Compute one LSH bucket key per band for each set of pre-hashed items."""
    items = sets.flatten().to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    odd_multipliers = np.random.PCG64(0).random_raw(
        (BANDS, HASHES_PER_BAND)
    ) | np.uint64(1)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for band, multipliers in enumerate(odd_multipliers):
        for multiplier in multipliers:
            keys[:, band] = (
                keys[:, band] + np.minimum.reduceat(items * multiplier, starts)
            ) * multiplier
    output_offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(output_offsets, keys.view(np.int64).ravel())
