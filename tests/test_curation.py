"""Tests for the curation jobs' output files and idempotency."""

import json
from datetime import UTC, datetime

from stridelake.curation.merging import CurrentActivityTable
from stridelake.plans import curate
from stridelake.schema import TABLE_SCHEMAS
from stridelake.sources.tables import Tables
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.plain import curate as plain
from tests.plain.reading import typed


def test_rows_without_valid_id_are_quarantined(spark, awkward, tmp_path):
    curate.typed_activities(spark, awkward.folder, str(tmp_path))
    expected = [tuple(row.values()) for row in awkward.bronze if typed(row).id is None]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_merge_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        merged_df = curate.merge_current_activities(
            spark, awkward.folder, str(tmp_path)
        )
    assert_rows_equal(merged_df, plain.merge_current_activities(awkward))


def test_stale_document_does_not_restore_deleted_activity(spark, tmp_path):
    table = CurrentActivityTable(spark, str(tmp_path))

    def merge_and_read(response_id, day, status):
        response = (
            response_id,
            1,
            1,
            5,
            datetime(2024, 7, day, tzinfo=UTC),
            status,
            '{"id":5}',
        )
        table.merge(create_df(spark, [response], TABLE_SCHEMAS["detail_responses"]))
        return collect_rows(table.read().select("activity_id", "origin"))

    inserted = [(5, "inserted")]
    assert [
        merge_and_read(1, 1, 200),
        merge_and_read(2, 9, 404),
        merge_and_read(1, 1, 200),
        merge_and_read(3, 10, 200),
    ] == [inserted, [], [], inserted]


def test_exported_routes_are_geojson(spark, sample, tmp_path):
    curate.export_public_routes(spark, sample.folder, str(tmp_path))
    features = [
        json.loads(line)
        for (line,) in spark.read.text(f"{tmp_path}/public_routes").collect()
    ]
    assert {(feature["type"], feature["geometry"]["type"]) for feature in features} == {
        ("Feature", "LineString")
    }


def test_snapshot_pruning_is_idempotent(spark, awkward, tmp_path):
    pruned_df = curate.prune_repeated_snapshots(spark, awkward.folder, str(tmp_path))
    assert_rows_equal(
        curate.prune_repeated_snapshots(spark, str(tmp_path)), collect_rows(pruned_df)
    )


def test_erasure_removes_only_revoked_athletes_rows(spark, awkward, tmp_path):
    erased_athlete_ids = {
        row.athlete_id
        for row in curate.erase_revoked_athletes(
            spark, awkward.folder, str(tmp_path)
        ).collect()
    }
    erased_account_ids = {
        account.account_id
        for account in awkward.accounts.values()
        if account.athlete_id in erased_athlete_ids
    }
    output_tables = Tables(spark, str(tmp_path))
    assert_rows_equal(
        output_tables.bronze,
        [
            tuple(row.values())
            for row in awkward.bronze
            if typed(row).athlete_id not in erased_athlete_ids
        ],
    )
    for name in ("sync_runs", "list_responses", "detail_responses"):
        assert_rows_equal(
            output_tables.read(name),
            [
                tuple(row.values())
                for row in awkward.table(name)
                if row["account_id"] not in erased_account_ids
            ],
        )
