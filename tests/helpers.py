"""Helpers for writing test tables and comparing actual and expected results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.schema import TABLE_SCHEMAS


def create_arrow_table(rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def append_rows(data_dir, name, rows, files=1):
    """Append rows to a table in the data directory, split across `files` new Parquet files."""
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    offset = len(list(path.iterdir()))
    for part in range(files):
        pq.write_table(
            create_arrow_table(rows[part::files], TABLE_SCHEMAS[name]),
            path / f"{offset + part}.parquet",
        )


def write_tables(data_dir, tables, files=1):
    """Write every table to the data directory. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []), files)
    return str(data_dir)


def _normalize_value(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _collect_as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result):
    return [
        tuple(map(_normalize_value, row.values()))
        for row in _collect_as_arrow(result).to_pylist()
    ]


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        relation = connection.sql(query)
        return relation.columns, relation.fetchall()


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_rows_equal(result, expected):
    """Assert that the result has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    result = _collect_as_arrow(result)
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    columns = result.column_names
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        diff = {
            name: (a, b)
            for name, a, b in zip(columns, row, expected_row, strict=True)
            if not _values_equal(a, b)
        }
        assert (
            not diff
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; at {row[:4]!r:.300}: {diff!r:.900}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def list_staging_tables(target):
    """Return the names of all tables in a Derby database except the target and its load-tracking tables."""
    rows = target.database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'", most=100
    )
    return {name.lower() for (name,) in rows} - {
        target.table,
        f"{target.table}_loads",
        f"{target.table}_parts",
    }
