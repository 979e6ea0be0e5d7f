"""Compare each deterministic batch job with its brute-force reference and, where available, its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stridelake import duckdb_sql
from stridelake.cli import JOBS
from tests.helpers import assert_rows_equal, run_sql
from tests.plain import analyse, curate, load, monitor

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (load, curate, monitor, analyse)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case, keyed by job name and data directory.

    Jobs run concurrently because a single job leaves most cores idle on tables this small.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    data_dirs = {
        case["world"]: request.getfixturevalue(case["world"]).folder for case in cases
    }
    executor = ThreadPoolExecutor(5)

    def submit_job(name, data_dir):
        return executor.submit(lambda: JOBS[name](spark, data_dir).toArrow())

    yield {
        (case["name"], data_dirs[case["world"]]): submit_job(
            case["name"], data_dirs[case["world"]]
        )
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job(results, world, name):
    result = results.pop((name, world.folder)).result()
    assert_rows_equal(result, REFERENCE_IMPLEMENTATIONS[name](world))
    if name in duckdb_sql.JOBS_WITH_SQL:
        columns, rows = run_sql(duckdb_sql.build_job_sql(name), world.folder)
        assert result.column_names == columns
        assert_rows_equal(result, rows)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_reference_returns_rows_for_edge_case_tables(awkward, name):
    assert list(REFERENCE_IMPLEMENTATIONS[name](awkward))


def test_every_sql_job_has_reference_implementation():
    assert set(duckdb_sql.JOBS_WITH_SQL) <= set(REFERENCE_IMPLEMENTATIONS)
