"""Run individual SQL statements through the JDBC drivers in Spark's JVM. Bulk data transfer goes through Spark."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# SQLSTATE codes that Derby and MySQL return for an unknown table or schema.
_TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42Y07", "42S02")


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_mysql(self) -> bool:
        return self.url.startswith("jdbc:mysql:")

    def quoted(self, *names: str) -> str:
        quote = "`" if self.is_mysql else '"'
        return ", ".join(f"{quote}{name}{quote}" for name in names)

    def row_at(self, offset: int) -> str:
        """Return the SQL clause that selects the row at a zero-based ``offset`` in an ordered result."""
        return (
            f"LIMIT 1 OFFSET {offset}"
            if self.is_mysql
            else f"OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
        )

    @contextmanager
    def connection(self) -> Iterator:
        jvm = self.spark._jvm
        if driver := self.properties.get("driver"):
            # DriverManager only sees the JVM's startup classpath; Spark's registry exposes drivers added later.
            getattr(
                jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
            ).register(driver)
        java_properties = getattr(jvm, "java.util.Properties")()
        for key, value in self.properties.items():
            java_properties.setProperty(key, value)
        with closing(
            getattr(jvm, "java.sql.DriverManager").getConnection(
                self.url, java_properties
            )
        ) as connection:
            yield connection

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield a function that runs parameterized SQL in the transaction and returns the affected row count."""
        with self.connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield lambda statement, *params: _prepare_statement(
                    connection, statement, params
                ).executeUpdate()
                connection.commit()
            finally:
                connection.rollback()

    def execute(self, statement: str, *params: str | int | None) -> int:
        with self.transaction() as execute_update:
            return execute_update(statement, *params)

    def query(
        self, statement: str, *params: str | int, most: int
    ) -> list[tuple[str | None, ...]]:
        """Run a query and return up to ``most`` rows, with values as strings."""
        with self.connection() as connection:
            prepared = _prepare_statement(connection, statement, params)
            rows = []
            prepared.setMaxRows(most)
            result_set = prepared.executeQuery()
            column_positions = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(
                    tuple(
                        result_set.getString(position) for position in column_positions
                    )
                )
            return rows

    def has(self, table: str) -> bool:
        with self.connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return False
                raise
            return True

    def create_if_absent(self, table: str, statement: str) -> bool:
        """Create the table if it does not exist, and return whether this call created it."""
        return self._ensure(lambda: self.has(table), statement)

    def drop_if_present(self, table: str) -> None:
        self._ensure(lambda: not self.has(table), f"DROP TABLE {table}")

    def _ensure(self, is_applied: Callable[[], bool], statement: str) -> bool:
        """Run ``statement`` unless already applied, ignoring the failure if a concurrent loader applies it first."""
        if is_applied():
            return False
        try:
            self.execute(statement)
        except Py4JJavaError:
            if is_applied():
                return False
            raise
        return True

    def indexed_column(self, table: str) -> str | None:
        """Return the leading column of one of the table's indexes, preferring a unique index."""
        schema_name, _, table_name = table.rpartition(".")
        with self.connection() as connection:
            metadata = connection.getMetaData()
            if self.is_mysql:
                table_ref = schema_name or connection.getCatalog(), None, table_name
            else:
                normalize_case = (
                    str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
                )
                table_ref = (
                    None,
                    normalize_case(schema_name) or connection.getSchema(),
                    normalize_case(table_name),
                )
            with closing(metadata.getIndexInfo(*table_ref, False, True)) as index_info:
                while index_info.next():
                    if index_info.getInt("ORDINAL_POSITION") == 1:
                        return index_info.getString("COLUMN_NAME")
        return None


def _prepare_statement(connection, statement: str, params: tuple):
    prepared = connection.prepareStatement(statement)
    for position, value in enumerate(params, 1):
        prepared.setObject(position, value)
    return prepared
