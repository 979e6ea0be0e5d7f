"""Tests that the approximate analyses stay within their documented error bounds."""

import math
from collections import Counter

from stridelake.plans import analyse
from tests.helpers import collect_rows
from tests.plain import analyse as plain
from tests.plain.reading import parse_segment_efforts, group_by_key, typed


def test_active_athletes(spark, world):
    rows = [
        row
        for row in map(typed, world.bronze)
        if None not in (row.id, row.athlete_id, row.start_date)
    ]
    rows_by_period = group_by_key(
        rows, lambda row: f"{row.start_date:%Y-%m}"
    ) | group_by_key(rows, lambda _: "all")
    result = collect_rows(analyse.approx_active_athletes(spark, world.folder))
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(group)) for period, group in rows_by_period.items()
    )
    for period, _, *estimates in result:
        for estimate, field in zip(estimates, ("athlete_id", "id")):
            exact_count = len({getattr(row, field) for row in rows_by_period[period]})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_speed_percentiles(spark, world):
    valid_activities = [
        a
        for a in plain.activities_with_fields(world, "distance", "moving_time")
        if a.distance > 0 and a.moving_time > 0 and not a.flagged
    ]
    activities_by_sport = group_by_key(valid_activities, lambda a: a.sport_type)
    result = collect_rows(analyse.approx_speed_percentiles(spark, world.folder))
    assert Counter(row[:3] for row in result) == Counter(
        (s, p, len(group))
        for s, group in activities_by_sport.items()
        for p in (10, 25, 50, 75, 90)
    )
    for sport, percentile, size, speed in result:
        speeds = sorted(a.distance / a.moving_time for a in activities_by_sport[sport])
        min_rank = math.floor((percentile - 1) * size / 100)
        max_rank = math.ceil((percentile + 1) * size / 100) + 1
        assert speeds[max(min_rank, 1) - 1] <= speed <= speeds[min(max_rank, size) - 1]


def test_popular_segments(spark, world):
    counts = Counter(
        effort.segment_id
        for activity in world.activities
        for effort in parse_segment_efforts(activity)
    )
    total = counts.total()
    result = collect_rows(analyse.approx_popular_segments(spark, world.folder))
    assert {segment for segment, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in result
    }
    for segment, estimate, reported_total in result:
        assert reported_total == total and counts[segment] >= 0.001 * total >= abs(
            estimate - counts[segment]
        )


def test_repeated_routes(spark, world):
    exact_pairs = set(plain.repeated_routes(world))
    approx_pairs = collect_rows(analyse.approx_repeated_routes(spark, world.folder))
    assert len(approx_pairs) == len(set(approx_pairs)) >= int(0.95 * len(exact_pairs))
    assert (
        {pair for pair in exact_pairs if pair[3] == 1}
        <= set(approx_pairs)
        <= exact_pairs
    )
