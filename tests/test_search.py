"""Tests for querying the activity search index."""

from datetime import UTC, datetime

import pytest

from stridelake.plans import analyse
from stridelake.schema import BRONZE_TABLE
from tests.helpers import assert_rows_equal, get_executed_plan, write_tables
from tests.plain import analyse as plain
from tests.plain.reading import ReferenceDataset, to_bronze_row

NAMES = [
    "Café run",
    "cafe\u0301, CAFÉ",
    "cafe",
    "hill",
    "#hills_again",
    "ΟΔΟΣ İz",
    "朝練",
    "run" * 9,
    "!!!",
    "",
    None,
]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    documents = [
        {"id": n, "name": name, "description": "a run " * (n % 3) or None}
        for n, name in enumerate(NAMES)
    ]
    rows = [
        to_bronze_row(document, datetime(2024, 7, 1, tzinfo=UTC))
        for document in documents
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("indexed"), {BRONZE_TABLE: rows})
    analyse.search_activities(spark, data_dir, data_dir)
    return ReferenceDataset(data_dir)


@pytest.mark.parametrize(
    "searches",
    [["CAFE\u0301", "cafe", "Hills", "οδος İZ", "run RUN a", "朝", "?", "a", "a"], []],
)
def test_search_on_persisted_index_matches_reference(spark, indexed, searches):
    result_df = analyse.search_activity_index(spark, indexed.folder, searches=searches)
    assert_rows_equal(result_df, plain.search_activities(indexed, searches))


def test_search_normalizes_unicode_and_pushes_down_word_filter(spark, indexed):
    result_df = analyse.search_activity_index(
        spark, indexed.folder, searches=["café", "hills"]
    )
    assert_rows_equal(
        result_df.select("search_text", "activity_id"),
        [("café", 0), ("café", 1), ("hills", 4)],
    )
    assert "In(word, [café,hills])" in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
