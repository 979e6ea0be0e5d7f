"""Test that the mirror replicates inserts, updates and deletes, rewriting only the affected date partitions."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from stridelake.plans import extract
from stridelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from stridelake.sinks import database
from stridelake.sinks.batches import BatchFolder
from stridelake.sinks.database import get_embedded_database
from stridelake.sinks.folders import repartition_by_day, with_load_date
from stridelake.sinks.mirror import DailyMirror
from stridelake.sources.tables import Tables
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.plain.reading import to_bronze_row


def july(day):
    return date(2024, 7, day)


def row(day, **fields):
    return to_bronze_row(
        {"resource_state": day, **fields},
        day and datetime(2024, 7, day, 23, 59, 59, 999_999, UTC),
    )


@pytest.fixture
def source(spark, tmp_path):
    table = get_embedded_database(spark, f"{tmp_path}/source")
    table.create_if_absent()
    table.append(
        create_df(
            spark,
            [*(row(day, name="x") for day in range(1, 9)), row(None), row(1), row(1)],
            BRONZE_SCHEMA,
        )
    )
    return table


def update_source_rows(source, set_clause, day):
    source.database.execute(
        f'UPDATE {source.table} SET {set_clause} WHERE COALESCE("resource_state", 0) = {day}'
    )


def get_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in folder.glob("**/*.parquet")}


def get_compression_codecs(folder):
    footers = (pq.read_metadata(file) for file in folder.glob("**/part-*.parquet"))
    return {footer.row_group(0).column(0).compression for footer in footers}


def get_shuffle_bytes(df):
    node = df._jdf.queryExecution().executedPlan()
    node.execute().count()
    node = node.executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleBytesWritten").value()


def test_sync_rewrites_only_changed_partitions(spark, source, tmp_path):
    mirror = DailyMirror(spark, f"{tmp_path}/copy")
    assert mirror.sync(source) == ({None, *map(july, range(1, 9))}, set())
    initial_mtimes = get_file_mtimes(tmp_path)

    source.append(
        create_df(spark, [row(2, name="x"), row(2, name="x"), row(20)], BRONZE_SCHEMA)
    )
    update_source_rows(source, """"description" = ''""", 3)
    update_source_rows(source, """"name" = NULL, "distance" = 'x'""", 4)
    update_source_rows(source, """"name" = 'x '""", 7)
    update_source_rows(source, '"commute" = FALSE', 0)
    source.database.execute(f'DELETE FROM {source.table} WHERE "resource_state" = 5')
    assert mirror.sync(source) == ({None, *map(july, [2, 3, 4, 7, 20])}, {july(5)})
    assert_rows_equal(mirror.read().select(BRONZE_COLUMNS), collect_rows(source.read()))
    assert_rows_equal(
        mirror.read().filter("written_by = 1").select("dt").distinct(),
        [(july(day),) for day in (1, 6, 8)],
    )
    assert (
        len(mirror.superseded()) == 6
        and initial_mtimes.items()
        < (updated_mtimes := get_file_mtimes(tmp_path)).items()
    )

    assert (
        mirror.sync(source) == (set(), set())
        and get_file_mtimes(tmp_path) == updated_mtimes
    )
    source.database.execute(f"DELETE FROM {source.table}")
    assert len(mirror.sync(source).removed) == 9 and mirror.read().isEmpty()


def test_failed_sync_keeps_previous_snapshot_and_next_sync_recovers(
    spark, source, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    mirror = DailyMirror(spark, f"{tmp_path}/copy")
    original_rows = collect_rows(source.read())
    mirror.sync(source)
    update_source_rows(source, """"name" = 'first'""", 3)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BatchFolder, "write_once", raise_connection_error)
        mirror.sync(source)
    assert_rows_equal(mirror.read().select(BRONZE_COLUMNS), original_rows)
    update_source_rows(source, """"name" = 'second'""", 3)
    assert mirror.sync(source).written == {july(3)}
    assert_rows_equal(mirror.read().select(BRONZE_COLUMNS), collect_rows(source.read()))


def test_mirror_is_readable_as_bronze_table(spark, source, tmp_path):
    extract.mirror_database_table(spark, f"{tmp_path}/source", f"{tmp_path}/data")
    assert_rows_equal(
        Tables(spark, f"{tmp_path}/data").bronze, collect_rows(source.read())
    )


def test_sync_compresses_shuffle_data_and_output_files(spark, tmp_path, monkeypatch):
    written_dfs = []
    original_write = BatchFolder.write_attempt

    def spy_write(folder, df, *args):
        written_dfs.append(df)
        return original_write(folder, df, *args)

    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(BatchFolder, "write_attempt", spy_write)
    # Synthetic laps that vary from row to row.
    lap_expr = "named_struct('lap', n, 'distance', pmod(hash(id, n), 9000), 'moving_time', pmod(hash(n, id), 900))"
    laps_expr = (
        f"to_json(transform(sequence(1, 1 + int(id % 9)), n -> {lap_expr})) AS laps"
    )
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id", laps_expr, "timestamp_seconds(id * 100) AS upload_ts"
    )
    source = database.get_fallback_database(spark, f"{tmp_path}/source")
    source.append(df.withColumn("id", col("id").cast("string")))
    mirror = DailyMirror(spark, f"{tmp_path}/copy")
    mirror.sync(source)

    assert get_shuffle_bytes(written_dfs[0]) < 0.6 * get_shuffle_bytes(
        with_load_date(source.read()).hint("rebalance", "dt")
    )
    assert (
        get_compression_codecs(tmp_path / "copy/days")
        == get_compression_codecs(tmp_path / "source")
        == {"ZSTD"}
    )
    assert len(get_file_mtimes(tmp_path / "copy/days")) == 7
    assert_rows_equal(mirror.read().select(BRONZE_COLUMNS), collect_rows(source.read()))


def test_repartition_by_day_preserves_values_and_keeps_each_day_in_one_partition(
    spark, configure
):
    # Synthetic strings: null, empty, padded, and deliberately invalid UTF-8.
    text_expr = "element_at(array(NULL, '', 'é ', string(unhex('FF00C3'))), 1 + int(id % 4)) AS text"
    day = "if(id % 7 = 0, NULL, date_from_unix_date(int(id % 300) - 150)) AS dt"
    ts_expr = "timestamp_micros((id % 600 - 300) * 99999999999999) AS upload_ts"
    df = spark.range(1500, numPartitions=3).selectExpr(
        text_expr, day, ts_expr, "nullif(id % 3, 0) = 1 AS commute"
    )
    lossless_cols = ["hex(text)", "dt", "unix_micros(upload_ts)", "commute"]
    with configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"}):
        assert_rows_equal(
            repartition_by_day(df).selectExpr(lossless_cols),
            collect_rows(df.selectExpr(lossless_cols)),
        )
        day_partitions = (
            repartition_by_day(df)
            .select("dt", spark_partition_id())
            .distinct()
            .collect()
        )
    assert len(day_partitions) == len(dict(day_partitions)) == 301
    assert repartition_by_day(df.filter("length(text) > 9")).isEmpty()
