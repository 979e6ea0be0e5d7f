"""JDBC table sink."""

import logging
import os
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    lit,
    reflect,
    substring,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from stridelake.schema import BRONZE_SCHEMA, BRONZE_TABLE, LOAD_TIME
from stridelake.session import runs_in_one_process
from stridelake.sinks import Target, ledger
from stridelake.sinks.folders import (
    ParquetTable,
    append_to_folders,
    reject_unknown_columns,
)
from stridelake.sinks.jdbc import Database
from stridelake.sinks.origins import ORIGIN_COLUMN, aggregate_digest, ensure_origin
from stridelake.sources.tables import Tables

log = logging.getLogger(__name__)

URL_ENV_VAR = "STRIDELAKE_DB_URL"
PROPERTY_ENV_VARS = {
    "user": "STRIDELAKE_DB_USER",
    "password": "STRIDELAKE_DB_PASSWORD",
    "driver": "STRIDELAKE_DB_DRIVER",
}
# Use this value instead of a JDBC URL for a trial run without a database server.
REHEARSAL = "rehearsal"

# Column types by dialect. MySQL's TEXT is limited to 65,535 bytes and its plain TIMESTAMP drops fractional seconds.
NARROW_TEXT_BYTES = 65_535
_COMMON_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INT",
    "bigint": "BIGINT",
    "double": "DOUBLE",
}
MYSQL_TYPES = _COMMON_TYPES | {"string": "LONGTEXT", "timestamp": "TIMESTAMP(6) NULL"}
_NARROW_MYSQL_TYPES = _COMMON_TYPES | {"string": "TEXT", "timestamp": "TIMESTAMP NULL"}
_STANDARD_TYPES = _COMMON_TYPES | {"string": "CLOB", "timestamp": "TIMESTAMP"}
_NARROW_STANDARD_TYPES = _STANDARD_TYPES | {"string": f"CLOB({NARROW_TEXT_BYTES})"}
# Maximum size in bytes of each MySQL text type.
_MYSQL_TEXT_BYTES = {
    "TINYTEXT": 255,
    "TEXT": 65_535,
    "MEDIUMTEXT": 16_777_215,
    "LONGTEXT": 4_294_967_295,
}

_LONGEST_SPARK_TEXT = 2**31 - 1
_NAMED_ROWS, _SPREADING_COLUMNS = 5, 6


class OversizeValues(ValueError):
    """Raised before anything is written if a value exceeds its column's size limit."""


class ColumnWidth(NamedTuple):
    limit: int
    in_bytes: bool = True


def find_oversize_columns(widths: Mapping[str, ColumnWidth]) -> Column:
    """Return a per-row array of the names of columns that exceed their width, in the order of ``widths``."""
    checks = (
        f"if({'octet_length' if in_bytes else 'length'}(`{name}`) > {limit}, '{name}', NULL)"
        for name, (limit, in_bytes) in widths.items()
    )
    return array_compact(expr(f"array({', '.join([*checks, 'string(NULL)'])})"))


def build_mysql_create_statement(
    table: str, schema: StructType, sql_types: Mapping[str, str] = MYSQL_TYPES
) -> str:
    columns = ", ".join(
        f"`{field.name}` {sql_types[field.dataType.simpleString()]}" for field in schema
    )
    return f"CREATE TABLE IF NOT EXISTS {table} ({columns}) DEFAULT CHARSET=utf8mb4"


@dataclass(frozen=True)
class DatabaseTable:
    """An append-only table in MySQL or Derby. Use a ``jdbc:mysql:`` URL for MariaDB as well.

    The ``driver`` property names a JDBC driver class, which may come from ``--jars`` or ``--packages``. A table
    created with ``narrow`` limits text values to 65,535 bytes, matching tables from legacy loaders. Other runs
    treat a load as abandoned if it is still staging after ``abandon_after``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = BRONZE_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType = field(default_factory=lambda: BRONZE_SCHEMA, repr=False)
    connections: int = 8
    rows_per_insert: int = 1_000
    rows_per_transaction: int = 20_000
    narrow: bool = False
    abandon_after: timedelta = timedelta(days=1)

    @property
    def database(self) -> Database:
        return Database(self.spark, self.url, self.properties)

    def create_if_absent(self) -> None:
        """Create the table if missing, with no primary key. Unless it is narrow, index the load time for reads."""
        if self._create() and not self.narrow and LOAD_TIME in self.schema.names:
            index = f"{self.table.rpartition('.')[2]}_by_load_time"
            self.database.execute(
                f"CREATE INDEX {index} ON {self.table} ({self.database.quoted(LOAD_TIME)})"
            )

    def text_widths(self) -> dict[str, ColumnWidth]:
        """Return each text column's size limit from the database metadata, omitting unbounded columns."""
        widths = {}
        with self.database.connection() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {self.table} WHERE 1=0")
                .getMetaData()
            )
            for position, column in enumerate(self._select(self.table).schema, 1):
                if column.dataType.typeName() in ("string", "varchar", "char"):
                    type_name = metadata.getColumnTypeName(position).upper()
                    limit = _MYSQL_TEXT_BYTES.get(type_name) or metadata.getPrecision(
                        position
                    )
                    if 0 < limit < _LONGEST_SPARK_TEXT:
                        widths[column.name] = ColumnWidth(
                            limit, in_bytes="CHAR" not in type_name
                        )
        return widths

    def finish_pending(self) -> None:
        """Finish publishing all fully staged loads and drop the staging tables of abandoned runs."""
        if self._ledger.exists():
            for load in self._ledger.staged():
                log.warning("Finishing load %s, which another run began.", load.load_id)
                self._publish(load, ledger.PUBLISHED)
            self._ledger.abandon(self.abandon_after)

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append each row exactly once, even if tasks are retried or the call is repeated after a failure.

        An oversize value fails the append before anything is written. Rows with an origin column (see
        :mod:`.origins`) are staged directly; others are checkpointed first. See :mod:`.ledger` for the protocol.
        """
        table_columns = self._select(self.table).columns
        reject_unknown_columns(df, [*table_columns, ORIGIN_COLUMN])
        canonical_names = {
            name.lower(): name for name in [*table_columns, ORIGIN_COLUMN]
        }
        df = ensure_origin(
            df.toDF(*(canonical_names[name.lower()] for name in df.columns))
        )
        self._refuse_oversize(df)
        row_count, digest = df.agg(
            count("*"), aggregate_digest(col(ORIGIN_COLUMN)["hash"])
        ).collect()[0]

        self.finish_pending()
        self._ledger.create_if_absent()
        load = self._ledger.find(load_id, digest)
        if load is None or load.state == ledger.OPEN:
            load = self._ledger.open(load, load_id, digest, row_count)
            append_to_folders(beside, load.load_id)
            try:
                self._stage(df, self._ledger.staging_table(load))
                load = self._ledger.seal(load)
            except Exception:
                self._ledger.discard_staging(load)
                raise
        self._publish(load, ledger.DONE)

    def read(self) -> DataFrame:
        """Read the table, range-partitioned on an indexed integer, date or timestamp column, or else in one scan."""
        table_df = self._select(self.table)
        index_column = self.database.indexed_column(self.table)
        dtype = table_df.schema[index_column].dataType if index_column else StringType()
        if not (
            isinstance(dtype, IntegralType) or dtype.typeName() in ("date", "timestamp")
        ):
            return table_df
        predicates = self._shares(
            self.database.quoted(index_column),
            isinstance(dtype, IntegralType),
            table_df.schema,
        )
        return self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self._options()
        )

    def loads(self) -> DataFrame:
        """Return the ledger: ``load_id``, ``state``, ``started_at``, ``rows`` and ``rows_missing`` from the table."""
        self._ledger.create_if_absent()
        df = self._select(f"({self._ledger.report_query()}) e").toDF(
            "load_id", "state", "ms", "rows", "waiting"
        )
        missing = (
            when(col("state") == ledger.OPEN, col("rows"))
            .otherwise(col("waiting"))
            .alias("rows_missing")
        )
        return df.select(
            "load_id",
            "state",
            timestamp_millis("ms").alias("started_at"),
            "rows",
            missing,
        )

    @property
    def _ledger(self) -> ledger.LoadLedger:
        return ledger.LoadLedger(self.database, self.table)

    def _create(self) -> bool:
        if self.database.is_mysql:
            sql_types = _NARROW_MYSQL_TYPES if self.narrow else MYSQL_TYPES
            return self.database.create_if_absent(
                self.table,
                build_mysql_create_statement(self.table, self.schema, sql_types),
            )
        sql_types = _NARROW_STANDARD_TYPES if self.narrow else _STANDARD_TYPES
        columns = ", ".join(
            f'"{column.name}" {sql_types[column.dataType.simpleString()]}'
            for column in self.schema
        )
        return self.database.create_if_absent(
            self.table, f"CREATE TABLE {self.table} ({columns})"
        )

    def _refuse_oversize(self, df: DataFrame) -> None:
        if not (
            widths := {
                name: width
                for name, width in self.text_widths().items()
                if name in df.columns
            }
        ):
            return
        short_id = (
            substring(col("id").cast("string"), 1, 40)
            if "id" in df.columns
            else lit(None)
        )
        oversize_df = df.select(
            short_id, find_oversize_columns(widths).alias("columns")
        ).filter("size(columns) > 0")
        if sample_rows := oversize_df.take(_NAMED_ROWS):
            details = "; ".join(
                f"{', '.join(columns)} of id {row_id}"
                for row_id, columns in sample_rows
            )
            raise OversizeValues(
                f"Nothing was written. {oversize_df.count()} rows do not fit {self.table}: {details}"
            )

    def _stage(self, df: DataFrame, staging: str) -> None:
        part_id = expr(
            f"xxhash64({ORIGIN_COLUMN}.file, {ORIGIN_COLUMN}.row DIV {self.rows_per_transaction})"
        )
        key_columns = {
            ledger.PART: part_id,
            ledger.ROW: col(ORIGIN_COLUMN)["row"],
            ledger.COPY: task_attempt_tag(),
        }
        staging_df = df.withColumns(key_columns).drop(ORIGIN_COLUMN)
        replace(self, table=staging, schema=staging_df.schema, narrow=False)._create()
        staging_df.write.jdbc(self.url, staging, "append", self._options())

    def _publish(self, load: ledger.LedgerEntry, state: str) -> None:
        self._ledger.publish(
            load, lambda staging: self._select(staging).columns, self.connections, state
        )

    def _shares(self, column: str, is_numeric: bool, schema: StructType) -> list[str]:
        """Build JDBC partition predicates that split the rows evenly at the quantiles of an indexed column.

        A skewed value that spans several partitions, such as one large load's timestamp, is bucketed by text length.
        """
        from_non_null = f"FROM {self.table} WHERE {column} IS NOT NULL"
        row_count = int(
            self.database.query(f"SELECT COUNT(*) {from_non_null}", most=1)[0][0]
        )
        offset_clauses = (
            self.database.row_at(i * row_count // self.connections)
            for i in range(self.connections)
        )
        quantile_counts = Counter(
            value if is_numeric else f"'{value}'"
            for clause in offset_clauses
            for (value,) in self.database.query(
                f"SELECT {column} {from_non_null} ORDER BY {column} {clause}", most=1
            )
        )
        boundaries = list(quantile_counts)[1:]
        lower_bounds = [
            "1 = 1",
            *(f"{column} >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"{column} < {boundary}" for boundary in boundaries),
            f"{column} IS NOT NULL",
        ]
        text_columns = [
            self.database.quoted(f.name) for f in schema if f.dataType == StringType()
        ]
        length_sum = " + ".join(
            [
                "0",
                *(
                    f"COALESCE(LENGTH({name}), 0)"
                    for name in text_columns[:_SPREADING_COLUMNS]
                ),
            ]
        )
        predicates = [
            f"{lower} AND {upper}"
            + (
                f" AND MOD({length_sum}, {num_buckets}) = {bucket}"
                if num_buckets > 1
                else ""
            )
            for lower, upper, num_buckets in zip(
                lower_bounds, upper_bounds, quantile_counts.values() or [1]
            )
            for bucket in range(num_buckets)
        ]
        return [*predicates, f"{column} IS NULL"]

    def _options(self) -> dict[str, str]:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_insert),
            "fetchsize": str(self.rows_per_insert),
            # Derby stores text as CLOBs, which it cannot compare.
            "pushDownPredicate": str(not self.url.startswith("jdbc:derby:")).lower(),
        }
        return options | dict(self.properties)

    def _select(self, source: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, source, properties=self._options())


def task_attempt_tag() -> Column:
    """Return a random number that changes on task retry, unlike Spark's deliberately repeatable random functions."""
    return xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))


def get_embedded_database(spark: SparkSession, folder: str) -> DatabaseTable:
    """Return the bronze table in an embedded Derby database in a local folder, accessible only to this process."""
    os.makedirs(folder, exist_ok=True)
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return DatabaseTable(
        spark, f"jdbc:derby:{folder}/database;create=true", properties=properties
    )


def get_configured_database(spark: SparkSession, output_dir: str) -> Target:
    """Return the bronze table in the database configured by environment variables. Raise if no URL is set.

    Setting the URL to ``rehearsal`` uses :func:`get_fallback_database` in ``output_dir``.
    """
    if not (url := os.environ.get(URL_ENV_VAR)):
        raise RuntimeError(
            f"Pass a target, or set {URL_ENV_VAR} to a JDBC address or to '{REHEARSAL}'."
        )
    if url != REHEARSAL:
        properties = {
            key: os.environ[name]
            for key, name in PROPERTY_ENV_VARS.items()
            if name in os.environ
        }
        return DatabaseTable(spark, url, properties=properties)
    log.warning("This is a rehearsal: the bronze table is kept in %s.", output_dir)
    return get_fallback_database(spark, output_dir)


def get_fallback_database(spark: SparkSession, output_dir: str) -> Target:
    """Return an embedded database table, or a Parquet table if the path is remote or executors could not reach it."""
    location = urlparse(output_dir)
    if runs_in_one_process(spark) and location.scheme in ("", "file"):
        return get_embedded_database(spark, location.path)
    return ParquetTable(
        spark, Tables(spark, output_dir).path(BRONZE_TABLE), compression="zstd"
    )
