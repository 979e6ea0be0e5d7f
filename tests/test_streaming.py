"""Tests that streaming jobs match the brute-force reference for any batching and recover from a mid-batch crash."""

import random
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stridelake.plans import stream
from stridelake.schema import BRONZE_TABLE
from stridelake.sinks.batches import BatchFolder
from stridelake.sinks.upserts import UpsertTable
from stridelake.sources.tables import Tables
from stridelake.streaming.traffic import ApiHealth
from tests.helpers import assert_rows_equal, append_rows
from tests.plain import stream as plain
from tests.plain.reading import to_bronze_row

RESPONSE_TABLES = ["list_responses", "detail_responses"]
STREAMED_TABLES = {
    "stream_ingest_documents": RESPONSE_TABLES[1:],
    "stream_current_activities": RESPONSE_TABLES[1:],
    "stream_new_activity_feed": RESPONSE_TABLES[:1],
    "stream_api_health": RESPONSE_TABLES,
    "stream_unanswered_ids": RESPONSE_TABLES,
    "stream_weekly_totals": [BRONZE_TABLE],
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    with configure({"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("name", "tables"), STREAMED_TABLES.items(), ids=STREAMED_TABLES
)
def test_out_of_order_batches_match_reference_after_post_write_crash(
    spark, awkward, tmp_path, monkeypatch, name, tables
):
    job = getattr(stream, name)
    landing_dir = f"{tmp_path}/landing"
    output_dir = f"{tmp_path}/output"
    if BRONZE_TABLE not in tables:
        append_rows(landing_dir, BRONZE_TABLE, awkward.bronze)
    shuffled_rows = {
        table: random.Random(1).sample(rows := awkward.table(table), len(rows))
        for table in tables
    }
    original_write_once = BatchFolder.write_once

    def write_and_crash(*args):
        original_write_once(*args)
        raise RuntimeError("stopped before the batch was recorded")

    for run_index in range(3):
        for table, rows in shuffled_rows.items():
            append_rows(landing_dir, table, rows[run_index::3])
        if run_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patch.setattr(BatchFolder, "write_once", write_and_crash)
                job(spark, landing_dir, output_dir)
        else:
            result_df = job(spark, landing_dir, output_dir)
    assert_rows_equal(result_df, getattr(plain, name)(awkward))

    if name == "stream_ingest_documents":
        partition_dirs = Path(output_dir).glob(
            "activity_detail_bronze/batch=*/attempt=*/dt=*"
        )
        assert {
            len(list(partition_dir.glob("*.parquet")))
            for partition_dir in partition_dirs
        } == {1}
        rejects_df = spark.read.parquet(f"{output_dir}/rejects").select(
            "response_id", "reject_reason"
        )
        assert_rows_equal(
            rejects_df,
            [
                (response.response_id, response.fault)
                for response in awkward.details
                if response.fault
            ],
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_single_batch_matches_reference(spark, sample, empty, name):
    for dataset in (sample, empty):
        assert_rows_equal(
            getattr(stream, name)(spark, dataset.folder), getattr(plain, name)(dataset)
        )


def test_running_stream_processes_one_file_per_trigger(spark, awkward, tmp_path):
    api_health = ApiHealth(spark, str(tmp_path))
    tables = Tables(spark, awkward.folder)
    query = api_health.follow(
        *(tables.stream(name, files_per_batch=1) for name in RESPONSE_TABLES),
        every="0 seconds",
    )
    query.processAllAvailable()
    query.stop()
    assert api_health.table.last_batch() == 2
    assert_rows_equal(api_health.read(), plain.stream_api_health(awkward))


@pytest.mark.parametrize("name", ["stream_weekly_totals", "stream_new_activity_feed"])
def test_single_row_batch_reads_and_writes_one_bucket(
    spark, awkward, tmp_path, monkeypatch, name
):
    job = partial(getattr(stream, name), rows_per_bucket=4)
    (table,), landing_dir = STREAMED_TABLES[name], f"{tmp_path}/landing"
    for source_table in (BRONZE_TABLE, "list_responses"):
        append_rows(landing_dir, source_table, awkward.table(source_table))
    job(spark, landing_dir, f"{tmp_path}/output")

    now = datetime(2024, 9, 2, tzinfo=UTC)
    files_per_read = []
    original_read = UpsertTable.read
    activity = {
        "id": 77,
        "athlete": {"id": 1},
        "start_date_local": "2024-09-02T08:00:00Z",
    }
    list_response = (-1, 1, 1, 1, now, 200, '[{"id":77}]')
    append_rows(
        landing_dir,
        table,
        [to_bronze_row(activity, now) if table == BRONZE_TABLE else list_response],
    )

    def spy_read(upsert_table, matching=None):
        df = original_read(upsert_table, matching)
        files_per_read.append(
            max(Counter(Path(file).parents[1] for file in df.inputFiles()).values())
        )
        return df

    monkeypatch.setattr(UpsertTable, "read", spy_read)
    job(spark, landing_dir, f"{tmp_path}/output")
    *batch_file_counts, final_file_count = files_per_read
    assert batch_file_counts == [1] and final_file_count > 1
    buckets_written = Counter(
        path.parents[3].name for path in tmp_path.glob("output/*/*/batch=1/*/bucket=*")
    )
    assert set(buckets_written.values()) == {1}
