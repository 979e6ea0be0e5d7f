"""Tests that extreme but parseable values affect only their own aggregates and never fail the job."""

from datetime import UTC, date, datetime, timedelta

import pytest

from stridelake.plans import analyse
from tests.helpers import assert_rows_equal, write_tables
from tests.plain import analyse as plain
from tests.plain.reading import ReferenceDataset, to_bronze_row

MAX_INT64 = 2**63 - 1
FIRST, LAST = date(1, 1, 1), date(9999, 12, 31)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    activities = {
        MAX_INT64: (1, LAST, MAX_INT64),
        -MAX_INT64 - 1: (1, LAST, MAX_INT64),
        0: (2, FIRST, 60),
    }
    documents = [
        {
            "id": activity_id,
            "athlete": {"id": athlete_id},
            "start_date_local": f"{day}T00:00:00Z",
            "moving_time": seconds,
        }
        for activity_id, (athlete_id, day, seconds) in activities.items()
    ]
    rows = [
        to_bronze_row(document, datetime(2024, 1, 1, tzinfo=UTC))
        for document in documents
    ]
    return write_tables(
        tmp_path_factory.mktemp("extremes"), {"activity_detail_bronze": rows}
    )


def test_weekly_total_is_null_on_int64_overflow(spark, folder):
    weekly_df = analyse.weekly_training_volume(spark, folder).select(
        "athlete_id", "week_start", "moving_time"
    )
    assert_rows_equal(weekly_df, [(1, date(9999, 12, 27), None), (2, FIRST, 60)])


def test_rolling_load_is_null_on_int64_overflow(spark, folder):
    daily_df = analyse.rolling_training_load(spark, folder).select(
        "athlete_id", "local_date", "load_7d"
    )
    assert_rows_equal(daily_df, [(1, LAST, None), (2, FIRST, 60)])


def test_subtotal_is_null_if_any_subgroup_overflows(spark, folder):
    totals_df = (
        analyse.sport_month_rollup(spark, folder)
        .filter("rolled_up IN (3, 7)")
        .select("month_start", "moving_time")
    )
    assert_rows_equal(
        totals_df, [(FIRST, 60), (LAST.replace(day=1), None), (None, None)]
    )


def test_fitness_carries_over_multi_year_gaps(spark, tmp_path):
    days = [
        date(1969, 12, 20) + timedelta(days=offset)
        for offset in (0, 11, 12, 13, 1035, 1036, 4000, 4001, 4200)
    ]
    documents = [
        {
            "id": activity_id,
            "athlete": {"id": 1},
            "start_date_local": f"{day}T00:00:00Z",
            "moving_time": 10**7 + activity_id,
        }
        for activity_id, day in enumerate(days)
    ]
    rows = [
        to_bronze_row(document, datetime(2024, 1, 1, tzinfo=UTC))
        for document in documents
    ]
    dataset = ReferenceDataset(write_tables(tmp_path, {"activity_detail_bronze": rows}))
    assert_rows_equal(
        analyse.fitness_fatigue_curve(spark, dataset.folder),
        plain.fitness_fatigue_curve(dataset),
    )
