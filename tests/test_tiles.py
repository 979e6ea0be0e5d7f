"""Tests for tile squares and clusters on a small grid that wraps at the antimeridian."""

import random
from datetime import UTC, datetime

from stridelake.analysis import tiles
from stridelake.schema import BRONZE_SCHEMA
from tests.awkward import encode_route
from tests.helpers import assert_rows_equal, create_df
from tests.plain.analyse import exploration
from tests.plain.reading import to_bronze_row

ALL_TILES = [(x, y) for x in range(16) for y in range(16)]


def test_exploration_stats_match_reference_from_sparse_to_full_coverage(spark):
    rng = random.Random(0)
    tile_sets = [
        {tile for tile in ALL_TILES if rng.random() < (n / 60) ** 0.3}
        for n in range(1, 61)
    ]
    tile_sets += [
        {(x % 16, y) for x in range(-3, 2) for y in range(6)},
        {(x, y) for x, y in ALL_TILES if y < 3},
        {(0, 0)},
    ]
    rows = [
        (athlete_id, *tile)
        for athlete_id, visited in enumerate(tile_sets)
        for tile in visited
    ]
    result_df = tiles.compute_exploration_stats(
        create_df(spark, rows, "athlete_id bigint, x bigint, y bigint"), zoom=4
    )
    assert [exploration(visited, 16) for visited in tile_sets[-3:]] == [
        (30, 5, 12, 12),
        (48, 3, 16, 16),
        (1, 1, 0, 0),
    ]
    assert_rows_equal(
        result_df,
        [
            (athlete_id, *exploration(visited, 16))
            for athlete_id, visited in enumerate(tile_sets)
        ],
    )


def test_visited_tiles_at_map_boundaries(spark):
    points = [
        (0, 18_000_000),
        (0, -18_000_000),
        (1, 17_999_999),
        (8_500_000, 0),
        (8_500_001, 4_500_000),
        (-1, -1),
    ]
    document = {
        "id": 1,
        "athlete": {"id": 7},
        "map": {"polyline": encode_route(points)},
    }
    bronze_df = create_df(
        spark,
        [to_bronze_row(document, datetime(2024, 7, 1, tzinfo=UTC))],
        BRONZE_SCHEMA,
    )
    assert_rows_equal(
        tiles.get_visited_tiles(bronze_df),
        [(7, 0, 8192), (7, 16383, 8191), (7, 8192, 26), (7, 8191, 8192)],
    )
