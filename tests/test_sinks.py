"""Tests for sink round trips, retried writes and interrupted writes."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from stridelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from stridelake.sinks import database
from stridelake.sinks.batches import AppendLog, BatchFolder
from stridelake.sinks.files import FileStore
from stridelake.sinks.folders import DailyParquetTable, ParquetTable, write_table
from stridelake.sinks.upserts import UpsertTable
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    list_staging_tables,
)
from tests.plain.reading import to_bronze_row

NOON = datetime(2024, 7, 1, 12, 0, 0, 123_456, UTC)
ROWS = [
    to_bronze_row(
        {
            "id": 1,
            "name": "é😀 trailing ",
            "description": "x" * 70_000,
            "commute": True,
        },
        NOON,
    ),
    to_bronze_row(
        {"id": 2, "name": "", "resource_state": 3, "commute": False},
        NOON + timedelta(hours=13),
    ),
    to_bronze_row({}, NOON),
]


@pytest.fixture(params=["database", "folder", "daily folder"])
def target(request, spark, tmp_path):
    if request.param == "database":
        return database.get_embedded_database(spark, str(tmp_path))
    return {"folder": ParquetTable, "daily folder": DailyParquetTable}[request.param](
        spark, f"{tmp_path}/table"
    )


def test_append_preserves_values_and_existing_rows(spark, target):
    target.create_if_absent()
    assert target.read().columns[:64] == BRONZE_COLUMNS and target.read().isEmpty()
    target.append(create_df(spark, ROWS, BRONZE_SCHEMA))
    target.create_if_absent()
    target.append(create_df(spark, ROWS, BRONZE_SCHEMA).select(BRONZE_COLUMNS[::-1]))
    assert_rows_equal(
        target.read().select(BRONZE_COLUMNS), [tuple(row.values()) for row in ROWS * 2]
    )


def test_append_rejects_unknown_column(spark, target):
    target.create_if_absent()
    with pytest.raises(ValueError, match="no column named weather"):
        target.append(
            create_df(spark, ROWS, BRONZE_SCHEMA).withColumn("weather", lit("rain"))
        )
    assert target.read().isEmpty()


def test_append_with_load_id_is_idempotent_including_side_outputs(
    spark, target, tmp_path
):
    target.create_if_absent()
    for load_id in ("Monday's", "Monday's", "monday's"):
        target.append(
            create_df(spark, ROWS, BRONZE_SCHEMA),
            load_id,
            {f"{tmp_path}/rejects": spark.range(2)},
        )
    assert_rows_equal(
        target.read().select(BRONZE_COLUMNS), [tuple(row.values()) for row in ROWS * 2]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rejects"), [(0,), (1,)] * 2)


def test_parquet_table_finishes_load_interrupted_between_file_moves(
    spark, tmp_path, monkeypatch
):
    table = DailyParquetTable(spark, str(tmp_path))
    original_move = FileStore.move

    def move_and_crash(*args):
        original_move(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileStore, "move", move_and_crash)
        table.append(create_df(spark, ROWS, BRONZE_SCHEMA), "broken")
    assert 0 < table.read().count() < len(ROWS)
    table.finish_pending()
    assert_rows_equal(
        table.read().select(BRONZE_COLUMNS), [tuple(row.values()) for row in ROWS]
    )


@pytest.fixture
def derby(spark, tmp_path):
    return replace(
        database.get_embedded_database(spark, str(tmp_path)), rows_per_transaction=7
    )


def create_numbered_df(spark, num_rows):
    return create_df(
        spark,
        [to_bronze_row({"id": n, "name": "x" * n}, NOON) for n in range(num_rows)],
        BRONZE_SCHEMA,
    )


def test_database_task_retry_does_not_duplicate_rows_or_restage_load(
    spark, derby, monkeypatch
):
    original_stage = database.DatabaseTable._stage
    calls = []

    def stage_with_task_retries(table, df, staging_table):
        calls.append(table)
        for attempt_df in (
            df.limit(3),
            df,
            df.filter("_origin.row < 7").repartition(3),
        ):
            original_stage(table, attempt_df, staging_table)

    monkeypatch.setattr(database.DatabaseTable, "_stage", stage_with_task_retries)
    derby.create_if_absent()
    derby.append(
        create_numbered_df(spark, 30).union(create_numbered_df(spark, 5)).coalesce(2)
    )
    assert_rows_equal(
        derby.read().select("id"), [(str(n),) for n in [*range(30), *range(5)]]
    )
    assert len(calls) == 1 and not list_staging_tables(derby)


def test_task_attempt_tags_are_unique_without_python_udf(spark):
    tags_df = spark.range(0, 1_000, numPartitions=20).select(
        database.task_attempt_tag()
    )
    assert len(set(tags_df.collect()) | set(tags_df.collect())) == 2_000
    assert "Python" not in get_executed_plan(tags_df)


def test_incomplete_staging_leaves_table_unchanged(spark, derby, monkeypatch):
    original_stage = database.DatabaseTable._stage
    monkeypatch.setattr(
        database.DatabaseTable,
        "_stage",
        lambda table, df, name: original_stage(table, df.limit(2), name),
    )
    derby.create_if_absent()
    with pytest.raises(RuntimeError, match="unchanged"):
        derby.append(create_df(spark, ROWS, BRONZE_SCHEMA))
    assert derby.read().isEmpty() and not list_staging_tables(derby)


def test_jdbc_read_is_partitioned_only_when_table_has_index(spark, derby):
    timestamps = [None, *(NOON + timedelta(hours=n * n) for n in range(80))]
    rows = [
        to_bronze_row({"resource_state": n}, timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    original_table = replace(derby, table="original", narrow=True)
    for table in (derby, original_table):
        table.create_if_absent()
        table.append(create_df(spark, rows, BRONZE_SCHEMA))

    def get_partition_sizes(table):
        assert_rows_equal(table.read(), [tuple(row.values()) for row in rows])
        return sorted(
            row["count"]
            for row in table.read().groupBy(spark_partition_id()).count().collect()
        )

    assert get_partition_sizes(derby) == [1] + [10] * 8 and get_partition_sizes(
        original_table
    ) == [81]
    derby.database.execute('CREATE INDEX by_state ON original ("resource_state")')
    assert get_partition_sizes(original_table) == [10] * 7 + [11]


def test_jdbc_read_uses_all_connections_when_load_timestamps_are_equal(spark, derby):
    derby.create_if_absent()
    derby.append(create_numbered_df(spark, 80))
    partition_sizes = derby.read().groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_sizes) == derby.connections
        and max(row["count"] for row in partition_sizes) < 20
    )


def test_narrow_table_reports_oversize_values_before_writing(spark, derby):
    replace(derby, narrow=True).create_if_absent()
    derby.create_if_absent()
    max_size_row, oversize_row = (
        to_bronze_row({"id": 9, "laps": "é" * 32_767 + suffix}, NOON)
        for suffix in ("x", "é")
    )
    with pytest.raises(
        database.OversizeValues, match="2 rows .*description of id 1; laps of id 9"
    ):
        derby.append(
            create_df(
                spark, [*ROWS, max_size_row, oversize_row], BRONZE_SCHEMA
            ).coalesce(1)
        )
    assert derby.read().isEmpty() and not list_staging_tables(derby)
    derby.append(create_df(spark, [max_size_row], BRONZE_SCHEMA))
    assert_rows_equal(derby.read(), [tuple(max_size_row.values())])


def test_configured_jdbc_driver_is_loaded_before_first_statement(spark):
    # The URL and driver class are dummy values.
    table = database.DatabaseTable(
        spark,
        "jdbc:mysql://db.example.invalid/x",
        properties={"driver": "made.up.Driver"},
    )
    with pytest.raises(Exception, match="ClassNotFoundException: made.up.Driver"):
        table.create_if_absent()


def test_mysql_ddl_supports_long_text_and_fractional_seconds():
    statement = database.build_mysql_create_statement("bronze", BRONZE_SCHEMA)
    assert statement.startswith(
        "CREATE TABLE IF NOT EXISTS bronze (`resource_state` INT, `athlete` LONGTEXT, "
    )
    assert statement.endswith("`upload_ts` TIMESTAMP(6) NULL) DEFAULT CHARSET=utf8mb4")


def test_database_is_configured_from_env_and_repr_hides_credentials(
    spark, tmp_path, monkeypatch
):
    # The URL and password are dummy values.
    monkeypatch.setenv("STRIDELAKE_DB_URL", "jdbc:mysql://db.example.invalid/fitness")
    monkeypatch.setenv("STRIDELAKE_DB_PASSWORD", "made-up-password")
    table = database.get_configured_database(spark, str(tmp_path))
    assert table.properties == {
        "password": "made-up-password"
    } and "made-up" not in repr(table)


def test_database_fallback_requires_explicit_opt_in(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    assert isinstance(
        database.get_configured_database(spark, str(tmp_path)), ParquetTable
    )
    monkeypatch.delenv("STRIDELAKE_DB_URL")
    with pytest.raises(RuntimeError, match="STRIDELAKE_DB_URL"):
        database.get_configured_database(spark, str(tmp_path))


def test_large_daily_partitions_are_split_into_fewest_files(spark, tmp_path):
    rows_per_day = {0: 1, 1: 100, 2: 101, 3: 950}
    rows = [
        to_bronze_row({}, NOON + timedelta(days=day))
        for day, size in rows_per_day.items()
        for _ in range(size)
    ]
    DailyParquetTable(spark, str(tmp_path), max_rows_per_file=100).append(
        create_df(spark, rows, BRONZE_SCHEMA).repartition(7)
    )
    file_row_counts = [
        sorted(
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        )
        for partition_dir in sorted(tmp_path.glob("dt=*"))
    ]
    assert file_row_counts == [[1], [100], [1, 100], [50] + [100] * 9]


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), f"{tmp_path}/table")


def test_batch_writes_are_idempotent_and_incomplete_attempts_are_ignored(
    spark, tmp_path
):
    sink = BatchFolder(spark, str(tmp_path), StructType().add("id", "long"))
    failed_attempt_dir = Path(tmp_path, "batch=1", "attempt=a0")
    failed_attempt_dir.mkdir(parents=True)
    pq.write_table(spark.range(90, 99).toArrow(), failed_attempt_dir / "part-0.parquet")
    assert sink.read().isEmpty()
    for batch_id, df in [
        (0, spark.range(2)),
        (1, spark.range(2, 3)),
        (1, spark.range(50)),
    ]:
        sink.write_once(df, batch_id)
    assert_rows_equal(sink.read(), [(0,), (1,), (2,)])

    sink.write_once(spark.range(0), 10)
    Path(tmp_path, "batch=11", "attempt=a0").mkdir(parents=True)
    assert [batch_id for batch_id, _ in sink.newest_first()] == [10, 1, 0]


@pytest.fixture
def log(spark, tmp_path):
    return AppendLog(
        spark,
        f"{tmp_path}/log",
        StructType.fromDDL("id bigint, day int"),
        ["day"],
        compact_after=3,
    )


def create_daily_batch_df(spark, batch_id):
    return spark.range(4 * batch_id, 4 * batch_id + 4).selectExpr(
        "id", "int(id % 2) AS day"
    )


def test_append_log_compacts_small_files_once_and_skips_originals_on_read(
    spark, log, tmp_path
):
    assert log.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 1, 4, 5, 6):
        log.append(create_daily_batch_df(spark, batch_id), batch_id)
    assert_rows_equal(log.read(), [(n, n % 2) for n in range(28)])
    scanned_dirs = {Path(file).parents[2] for file in log.read().inputFiles()}
    assert {(batch_dir.parent.name, batch_dir.name) for batch_dir in scanned_dirs} == {
        ("log_compacted", "batch=2"),
        ("log_compacted", "batch=5"),
        ("log", "batch=6"),
    }
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("log_compacted/**/*.parquet")
        )
        == 24
    )
    assert len(list(tmp_path.glob("log_compacted/**/*.parquet"))) == 4


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, log, tmp_path):
    failed_attempt_dir = Path(
        tmp_path, "log_compacted", "batch=2", "attempt=a0", "day=0"
    )
    failed_attempt_dir.mkdir(parents=True)
    pq.write_table(spark.range(1).toArrow(), failed_attempt_dir / "part-0.parquet")
    for batch_id in range(3):
        log.append(create_daily_batch_df(spark, batch_id), batch_id)
        assert_rows_equal(log.read(), [(n, n % 2) for n in range(4 * batch_id + 4)])
    assert all("log_compacted" in file for file in log.read().inputFiles())


@pytest.mark.parametrize("compact_after", [2, 20])
def test_upserts_insert_update_and_delete(spark, tmp_path, compact_after):
    table = UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key string, value int"),
        ["key"],
        compact_after,
    )
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False)],
        [("a", None, False), ("b", None, True), ("unknown", None, True)],
        [],
        [("b", 3, False), (None, 3, False)],
        [("c", 4, False), ("b", None, True)],
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(
            create_df(spark, changes, "key string, value int, _deleted boolean"),
            batch_id,
        )
        expected |= {key: (value, deleted) for key, value, deleted in changes}
        assert_rows_equal(
            table.read(),
            [(key, value) for key, (value, deleted) in expected.items() if not deleted],
        )
    assert_rows_equal(
        table.read(matching=create_df(spark, [(None,), ("b",)], "key string")),
        [(None, 3)],
    )
    assert Path(tmp_path, "snapshots").exists() == (compact_after == 2)


def create_numbers_table(spark, path, num_rows, **settings):
    table = UpsertTable(
        spark,
        str(path),
        StructType.fromDDL("id bigint, value bigint"),
        ["id"],
        **settings,
    )
    table.upsert(spark.range(num_rows).selectExpr("id", "0L AS value"), 0)
    return table


def test_small_batches_are_compacted_together_and_lookup_prunes_buckets(
    spark, tmp_path
):
    table = create_numbers_table(
        spark, tmp_path, 200, compact_after=3, rows_per_bucket=13
    )
    for batch_id, key in enumerate([8, 7, 7], 1):
        table.upsert(
            spark.range(key, key + 1).selectExpr(
                "id", f"{batch_id}L AS value", "id = 8 AS _deleted"
            ),
            batch_id,
        )
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("snapshots/**/*.parquet")
    ] == [2]
    matched_df = table.read(matching=spark.range(7, 8))
    assert len(matched_df.inputFiles()) == 3 and len(table.read().inputFiles()) == 18
    assert_rows_equal(matched_df, [(7, 3)])
    assert_rows_equal(
        table.read(), [(key, 3 * (key == 7)) for key in range(200) if key != 8]
    )

    table.upsert(spark.range(200, 400).selectExpr("id", "0L AS value"), 4)
    assert all("snapshots/batch=4" in file for file in table.read().inputFiles())
    assert_rows_equal(
        table.read(), [(key, 3 * (key == 7)) for key in range(400) if key != 8]
    )


def test_lookup_scan_size_stays_similar_when_table_grows_tenfold(spark, tmp_path):
    def measure_scan_bytes(num_rows):
        matched_df = create_numbers_table(
            spark, tmp_path / str(num_rows), num_rows, rows_per_bucket=100
        ).read(matching=spark.range(100))
        assert matched_df.count() == 100
        return sum(
            Path(file.removeprefix("file://")).stat().st_size
            for file in matched_df.inputFiles()
        )

    assert measure_scan_bytes(200_000) < 1.5 * measure_scan_bytes(20_000)
