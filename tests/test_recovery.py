"""Crash recovery tests: rerunning a database load that crashed at any step gives the same result as a clean run."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stridelake.plans import load, stages
from stridelake.schema import table_schema
from stridelake.sinks.database import get_embedded_database
from stridelake.sinks.jdbc import Database
from tests.helpers import assert_rows_equal, list_staging_tables
from tests.plain import load as plain


class Killed(BaseException):
    """Simulates a killed process: no error handler runs, and no later statement reaches the database."""


@pytest.fixture
def kill(monkeypatch):
    """Within ``with kill(table, predicate)``, crash after the first commit whose statements match ``predicate``."""
    crash_predicates = {}
    crashed_urls = set()
    original_transaction = Database.transaction

    @contextmanager
    def patched_transaction(database):
        statements = []
        with original_transaction(database) as execute:
            yield lambda statement, *params: statements.append(statement) or execute(
                statement, *params
            )
            if database.url in crashed_urls:
                raise Killed
        if database.url in crash_predicates and crash_predicates[database.url](
            " ".join(statements)
        ):
            crashed_urls.add(database.url)
            raise Killed

    @contextmanager
    def inject_crash(table, predicate):
        crash_predicates[table.url], completed = predicate, []
        with suppress(Killed):
            yield completed
            completed.append("survived")
        del crash_predicates[table.url]
        crashed_urls.discard(table.url)

    monkeypatch.setattr(Database, "transaction", patched_transaction)
    return inject_crash


def match_nth_occurrence(n, substring=""):
    counter = count(1)
    return lambda statements: substring in statements and next(counter) == n


def get_load_states(table):
    return [
        state
        for (state,) in table.database.query(
            "SELECT load_state FROM t_loads ORDER BY started_ms", most=9
        )
    ]


def create_small_table(spark, path):
    settings = {
        "table": "t",
        "schema": table_schema(id="long"),
        "rows_per_transaction": 4,
        "connections": 1,
    }
    table = replace(get_embedded_database(spark, str(path)), **settings)
    table.create_if_absent()
    return table


@pytest.fixture
def table(spark, tmp_path):
    return create_small_table(spark, tmp_path)


def create_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=1)


# Two commits create the ledger tables, followed by the ledger entry, the staging table, its index,
# marking the load as staged, three insert batches and dropping the staging table.
INTERMEDIATE_COMMITS = 10


@pytest.mark.parametrize(
    "commits",
    [[n] for n in range(1, INTERMEDIATE_COMMITS + 1)] + [[4, 1, 2, 2, 1], [7, 1, 3]],
)
def test_recovers_from_crash_after_any_commit_including_during_recovery(
    spark, table, tmp_path, kill, commits
):
    df = create_range_df(spark, 0, 10)
    side_outputs = {f"{tmp_path}/rejects": create_range_df(spark, 0, 2)}
    for commit in commits:
        with kill(table, match_nth_occurrence(commit)) as completed:
            table.append(df, beside=side_outputs)
        assert not completed
    table.append(df, beside=side_outputs)
    assert_rows_equal(table.read(), [(n,) for n in range(10)])
    assert_rows_equal(spark.read.parquet(*side_outputs), [(0,), (1,)])
    assert not list_staging_tables(table) and get_load_states(table) == ["done"]


def test_retry_after_final_commit_is_idempotent_only_with_load_id(spark, table, kill):
    with kill(table, match_nth_occurrence(INTERMEDIATE_COMMITS + 1)) as completed:
        table.append(create_range_df(spark, 0, 10), "first")
    assert not completed and get_load_states(table) == ["done"]
    for load_id in ("first", None, None):
        table.append(create_range_df(spark, 0, 10), load_id)
    assert_rows_equal(table.read(), [(n,) for n in range(10)] * 3)


def test_next_load_finishes_crashed_load_and_retry_adds_no_duplicates(
    spark, table, kill
):
    with kill(table, match_nth_occurrence(1, "INSERT INTO t (")):
        table.append(create_range_df(spark, 0, 20))
    assert 0 < table.read().count() < 20
    table.append(create_range_df(spark, 20, 23))
    assert get_load_states(table) == ["published", "done"] and not list_staging_tables(
        table
    )
    table.append(create_range_df(spark, 0, 20).repartition(3))
    assert_rows_equal(table.read(), [(n,) for n in range(23)])
    assert get_load_states(table) == ["done", "done"]


def test_staged_load_is_published_without_source_data(spark, table, kill):
    for load_id, crash_point in (
        ("early", match_nth_occurrence(1, "CREATE INDEX")),
        ("late", match_nth_occurrence(1, "INSERT INTO t (")),
    ):
        with kill(table, crash_point):
            table.append(create_range_df(spark, 0, 20), load_id)
    assert_rows_equal(
        table.loads().drop("started_at"),
        [("early", "open", 20, 20), ("late", "staged", 20, 16)],
    )
    report_df = load.finish_pending_loads(spark, "unused", target=table)
    assert_rows_equal(
        report_df.drop("started_at"),
        [("early", "open", 20, 20), ("late", "published", 20, 0)],
    )
    assert_rows_equal(table.read(), [(n,) for n in range(20)])


def test_staging_table_of_another_run_is_kept_until_abandon_timeout(spark, table, kill):
    with kill(table, match_nth_occurrence(1, "CREATE INDEX")):
        table.append(create_range_df(spark, 0, 10))
    table.append(create_range_df(spark, 10, 12))
    assert len(list_staging_tables(table)) == 1
    replace(table, abandon_after=timedelta(0)).finish_pending()
    assert not list_staging_tables(table)
    assert_rows_equal(table.read(), [(10,), (11,)])


def test_expired_load_cannot_publish(spark, table, kill):
    def expire_load(statements):
        if "CREATE INDEX" in statements:
            table.database.execute("UPDATE t_loads SET started_ms = 0")

    with kill(table, expire_load), pytest.raises(RuntimeError, match="unchanged"):
        table.append(create_range_df(spark, 0, 10))
    assert table.read().isEmpty() and not list_staging_tables(table)


def test_concurrent_loads_are_written_exactly_once(spark, table):
    table.append(create_range_df(spark, 0, 0))
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda start: table.append(create_range_df(spark, start, start + 40)),
                range(0, 160, 40),
            )
        )
    assert_rows_equal(table.read(), [(n,) for n in range(160)])
    assert get_load_states(table) == ["done"] * 5 and not list_staging_tables(table)


JOBS = [
    load.ingest_activities,
    load.append_to_stored_table,
    load.append_to_original_table,
    stages.sink_jdbc_append,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_clean_run_after_crash_in_every_phase(
    spark, awkward, tmp_path, kill, job
):
    target = replace(
        get_embedded_database(spark, str(tmp_path)), rows_per_transaction=5
    )
    crash_points = [
        match_nth_occurrence(1, "_key ON"),
        match_nth_occurrence(3, f"INSERT INTO {target.table} ("),
        match_nth_occurrence(1, "DROP TABLE"),
    ]
    if job is load.append_to_stored_table:
        crash_points.append(match_nth_occurrence(3, f"INSERT INTO {target.table} ("))
    for crash_point in crash_points:
        with kill(target, crash_point) as completed:
            job(spark, awkward.folder, f"{tmp_path}/broken", target=target)
        assert not completed
    assert_rows_equal(
        job(spark, awkward.folder, f"{tmp_path}/broken", target=target),
        getattr(plain, job.__name__)(awkward),
    )
    assert not list_staging_tables(target)
    if job is not stages.sink_jdbc_append:
        job(spark, awkward.folder, f"{tmp_path}/calm")
        rejects_df, expected_df = (
            spark.read.parquet(f"{tmp_path}/{run}/rejects")
            for run in ("broken", "calm")
        )
        assert rejects_df.count() == expected_df.count() > 0


@pytest.mark.parametrize(
    "job", [JOBS[0], JOBS[1], JOBS[3]], ids=lambda job: job.__name__
)
def test_landing_data_is_staged_without_checkpoint_regardless_of_file_splits(
    spark, awkward, configure, monkeypatch, job
):
    monkeypatch.setattr(DataFrame, "checkpoint", None)
    with configure(
        {"spark.sql.files.maxPartitionBytes": "20k", "parquet.block.size": "4096"}
    ):
        assert_rows_equal(
            job(spark, awkward.folder), getattr(plain, job.__name__)(awkward)
        )
