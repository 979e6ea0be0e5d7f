"""Test generic operators against brute-force references, with skewed keys and multiple partitions."""

import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, spark_partition_id

from stridelake.operators import ordered, spans
from stridelake.operators.components import connected_components
from stridelake.operators.density import density_clusters
from stridelake.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    salted_join,
    last_per_key,
    lookup,
    self_join_pairs,
)
from stridelake.operators.proximity import find_nearby_owners, find_nearby_pairs
from stridelake.operators.similarity import find_similar_sets
from tests.helpers import assert_rows_equal, get_executed_plan, create_df, collect_rows
from tests.plain import analyse as plain
from tests.plain.reading import group_by_key, haversine_metres, drop_nulls

NO_BROADCAST_CONF = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
MULTI_PARTITION_CONF = NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "8"}


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def keyed_rows(rng):
    return [
        (
            rng.choice(["hot", "hot", "a", None]),
            sequence_no,
            rng.choice([None, -5, 0, 7, 70_000, 2**40]),
        )
        for sequence_no in range(-150, 150)
    ]


def test_first_and_last_per_key_keep_nulls(spark, keyed_rows):
    df = create_df(spark, keyed_rows, "key string, turn int, value bigint")
    groups = group_by_key(keyed_rows, lambda row: row[0])
    assert_rows_equal(
        first_per_key(df, ["key"], ["turn"]), [group[0] for group in groups.values()]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["turn"]), [group[-1] for group in groups.values()]
    )


@pytest.mark.parametrize("partitions", ["1", "3", "50"])
def test_running_aggregates_are_independent_of_partition_count(
    spark, configure, keyed_rows, partitions
):
    value = col("value")
    aggs = {
        "total": ordered.total(value),
        "lowest": ordered.min_aggregate(value),
        "highest": ordered.max_aggregate(value),
    }
    df = create_df(spark, keyed_rows, "key string, turn int, value bigint")
    expected = []
    for group in group_by_key(keyed_rows, lambda row: row[0]).values():
        for index, row in enumerate(group):
            preceding = drop_nulls(value for *_, value in group[:index])
            expected.append(
                (
                    *row,
                    sum(preceding),
                    min(preceding, default=None),
                    max(preceding, default=None),
                )
            )
    with configure(MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": partitions}):
        assert_rows_equal(
            ordered.with_preceding_aggregates(df, ["key"], ["turn"], aggs), expected
        )


def test_running_total_distributes_single_key_across_tasks(spark, configure):
    df = spark.range(80_000).withColumn("key", lit(1))
    with configure(MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "32"}):
        totals_df = ordered.with_preceding_aggregates(
            df, ["key"], ["id"], {"before": ordered.total(lit(1))}
        )
        by_task = totals_df.withColumn("task", spark_partition_id()).groupBy("task")
        task_stats_df = by_task.agg(F.count("*"), every(col("before") == col("id")))
        assert all(
            row_count < 20_000 and is_correct
            for _, row_count, is_correct in task_stats_df.collect()
        )


def test_exact_median(spark, configure, keyed_rows):
    rows = [
        *keyed_rows,
        ("one", 0, 4),
        ("two", 0, 1),
        ("two", 1, 2**20),
        ("none", 0, None),
    ]
    values = {
        key: drop_nulls(row[2] for row in group)
        for key, group in group_by_key(rows, lambda row: row[0]).items()
    }
    with configure(MULTI_PARTITION_CONF):
        result_df = ordered.exact_median(
            create_df(spark, rows, "key string, turn int, value bigint"),
            ["key"],
            "value",
        )
    assert_rows_equal(
        result_df,
        [(key, float(median(group))) for key, group in values.items() if group],
    )


def test_lookup_against_own_aggregate_uses_skew_join(spark, configure):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with configure(NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(
            lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_salted_join_matches_inner_join(spark, configure, rng):
    left, right = (
        [(rng.choice([1, 1, 1, 2, unmatched_key]), i) for i in range(120)]
        for unmatched_key in (3, 4)
    )
    with configure(MULTI_PARTITION_CONF):
        result_df = salted_join(
            create_df(spark, left, "key int, a int"),
            create_df(spark, right, "key int, b int"),
            ["key"],
            "b",
        )
        assert_rows_equal(
            result_df,
            [
                (key, a, b)
                for key, a in left
                for other_key, b in right
                if key == other_key
            ],
        )


def test_self_join_emits_each_pair_within_a_key_once(spark, rng):
    rows = [(rng.choice([1, 1, 1, 2, row_id]), row_id) for row_id in range(300)]
    pairs_df = self_join_pairs(create_df(spark, rows, "key int, id int"), ["key"], "id")
    expected = [
        (a, b) for (key, a), (other_key, b) in combinations(rows, 2) if key == other_key
    ]
    assert_rows_equal(
        pairs_df.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)"), expected
    )


def test_broadcasts_only_small_tables(spark, configure):
    with configure(NO_BROADCAST_CONF):
        plans = [
            get_executed_plan(
                spark.range(9).join(broadcast_if_small(spark.range(5), limit), "id")
            )
            for limit in (5, 4)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("edges_at_once", [100, 1_000_000])
def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, configure, rng, edges_at_once
):
    chain = rng.sample(range(-(10**12), 10**12), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *((10**13 + 500, 10**13 + leaf) for leaf in range(1500)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges += [(2 * 10**13 + step, 2 * 10**13 + step + 1) for step in range(1000)]
    rng.shuffle(edges)
    with configure(MULTI_PARTITION_CONF):
        result_df = connected_components(
            create_df(spark, edges, "a bigint, b bigint").repartition(8), edges_at_once
        )
    assert_rows_equal(
        result_df,
        [
            (node, root)
            for node, root in plain.find_components(edges).items()
            if node != root
        ],
    )


def test_point_shares_exactly_one_block_with_each_containing_span(spark, rng):
    bounds = [
        (rng.randint(-600, 600), rng.choice([-1, 0, 1, 7, 8, 63, 64, 511, 512, 700]))
        for _ in range(80)
    ]
    intervals = [
        (span_id, start, start + length)
        for span_id, (start, length) in enumerate([*bounds, (0, 511), (-64, 63)])
    ]
    blocks_df = spans.span_blocks(
        create_df(spark, intervals, "span int, first bigint, last bigint"),
        "first",
        "last",
    )
    points_df = spans.point_blocks(
        spark.range(-610, 1310), "id", spans.max_block_level(lit(701))
    )
    expected = [
        (span_id, value)
        for span_id, start, end in intervals
        for value in range(start, end + 1)
    ]
    assert_rows_equal(
        blocks_df.join(points_df, list(spans.BLOCK_KEY)).select("span", "id"), expected
    )


def generate_positions(rng, count, spread):
    """Yield random coordinates near a mid-latitude location, the antimeridian and the South Pole."""
    for _ in range(count):
        lat, lng, lng_scale = rng.choice(
            [(48.0, 11.0, 1), (0.0, 180.0, 1), (-90 + spread, 0.0, 180 / spread)]
        )
        yield lat + rng.uniform(-spread, spread), (
            lng + rng.uniform(-spread, spread) * lng_scale + 180
        ) % 360 - 180


def test_nearby_pairs(spark, configure, rng):
    events = [
        (
            event_id,
            rng.choice([1, 1, 1, 2, 3, event_id]),
            rng.choice("ab"),
            rng.randrange(-900, 900, 100),
            *position,
        )
        for event_id, position in enumerate(generate_positions(rng, 700, 0.004))
    ]
    expected = [
        (a[0], b[0], a[1], b[1], abs(a[3] - b[3]), haversine_metres(a[4:], b[4:]))
        for a, b in combinations(sorted(events, key=lambda event: event[1]), 2)
        if a[1] != b[1]
        and a[2] == b[2]
        and abs(a[3] - b[3]) <= 300
        and haversine_metres(a[4:], b[4:]) <= 200
    ]
    schema = (
        "id bigint, owner bigint, kind string, second bigint, lat double, lng double"
    )
    with configure(MULTI_PARTITION_CONF):
        assert_rows_equal(
            find_nearby_pairs(create_df(spark, events, schema), 200, 300), expected
        )
        assert_rows_equal(
            find_nearby_owners(create_df(spark, events, schema), 200, 300),
            {pair[2:4] for pair in expected},
        )


def test_nearby_pairs_avoids_join_explosion_on_same_owner_events(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id = 0, 2L, 1L) AS owner", "'a' AS kind", "id % 100 AS second"
    )
    assert (
        find_nearby_pairs(
            df.withColumns({"lat": lit(5.0), "lng": lit(5.0)}), 200, 300
        ).count()
        == 199_999
    )


@pytest.mark.parametrize("spread", [0.002, 0.008])
def test_density_clusters(spark, rng, spread):
    positions = list(generate_positions(rng, 900, spread))
    points = dict(enumerate(positions + rng.choices(positions[:20], k=60)))
    df = create_df(
        spark,
        [(i, *position) for i, position in points.items()],
        "id bigint, lat double, lng double",
    )
    assert_rows_equal(
        density_clusters(df, 100, 4), plain.density_clusters(points, 100, 4)
    )


@pytest.mark.parametrize(("gap_metres", "clusters"), [(99.99, 1), (100.01, 2)])
def test_dense_clusters_merge_only_if_closest_points_are_within_radius(
    spark, gap_metres, clusters
):
    # Two 50 m x 50 m grids of 50,000 points each, north and south of a gap at the equator.
    north_offset_expr = (
        f"if(id % 2 = 0, 1, -1) * ({gap_metres / 2} + (id DIV 2 % 250) * 0.2)"
    )
    points_df = spark.range(100_000).selectExpr(
        "id",
        f"degrees({north_offset_expr} / 6371000D) AS lat",
        "degrees(id DIV 500 / 4 / 6371000D) AS lng",
    )
    assert (
        density_clusters(points_df, 100, 4).select("cluster_id").distinct().count()
        == clusters
    )


def test_similar_sets_finds_all_exact_and_most_near_duplicates(spark, rng):
    bases = [rng.sample(range(-5000, 5000), 30) for _ in range(25)]
    sets = [
        sorted(
            rng.choice(bases)[
                rng.choice([0, 0, 2, 5, 9]) : rng.choice([30, 30, 28, 24])
            ]
        )
        for _ in range(250)
    ]
    true_pairs = {
        (a, b, len(set(x) & set(y)), len(set(x) & set(y)) / len({*x, *y}))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    }
    true_pairs = {pair for pair in true_pairs if pair[3] >= 0.7}
    actual = collect_rows(
        find_similar_sets(
            create_df(spark, list(enumerate(sets)), "id bigint, items array<bigint>"),
            0.7,
        )
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[3] == 1} <= set(actual) <= true_pairs
