"""Track a table's loads in the same database so that interrupted loads can be resumed.

A load is too large for one transaction. ``TABLE_loads`` has one row per load, which moves through these states:

- *open*: rows are being written to a staging table. The target table is unchanged.
- *staged*: all rows are staged, and ``TABLE_parts`` lists the parts still to be copied. Each part is copied and
  removed from that list in one transaction. From this point, any loader can finish the load without its input.
- *published*: another loader finished the load, but the original job has not acknowledged it yet.
- *done*: the original job has acknowledged completion.

A load is identified by its caller-supplied ID. Without one, it is identified by a digest of its rows until it is
done, so rerunning a job after a failure resumes its load, while rerunning it after success appends a new one.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from functools import cache
from typing import NamedTuple

from stridelake.sinks.jdbc import Database

OPEN = "open"
STAGED = "staged"
PUBLISHED = "published"
DONE = "done"
# Extra staging table columns. Duplicate rows written by a retried task differ only in the last one.
PART, ROW, COPY = STAGING_KEY = ("staged_part", "staged_row", "staged_copy")

_LOADS_DDL = (
    "load_id VARCHAR(190) NOT NULL PRIMARY KEY, digest CHAR(32), load_state VARCHAR(9) NOT NULL, "
    "staging CHAR(12), row_total BIGINT NOT NULL, started_ms BIGINT NOT NULL"
)
_PARTS_DDL = "staging CHAR(12) NOT NULL, part BIGINT NOT NULL, row_total BIGINT NOT NULL, PRIMARY KEY (staging, part)"
_ENTRY_BATCH_SIZE = 500


class LedgerEntry(NamedTuple):
    """A load's ledger record. ``staging`` is its staging table suffix, regenerated for each staging attempt."""

    load_id: str
    state: str
    staging: str | None


@dataclass(frozen=True)
class LoadLedger:
    database: Database
    table: str

    def exists(self) -> bool:
        return self.database.has(f"{self.table}_loads")

    def create_if_absent(self) -> None:
        # Without a binary collation, MySQL compares load IDs case-insensitively.
        options = (
            " DEFAULT CHARSET=utf8mb4 COLLATE=utf8mb4_bin"
            if self.database.is_mysql
            else ""
        )
        for name, columns in (
            (f"{self.table}_parts", _PARTS_DDL),
            (f"{self.table}_loads", _LOADS_DDL),
        ):
            self.database.create_if_absent(
                name, f"CREATE TABLE {name} ({columns}){options}"
            )

    def staging_table(self, load: LedgerEntry) -> str:
        return f"{self.table}_{load.staging}"

    def report_query(self) -> str:
        """Return SQL listing each load's state, start time, row count and number of staged rows not yet copied."""
        pending = f"SELECT COALESCE(SUM(p.row_total), 0) FROM {self.table}_parts p WHERE p.staging = l.staging"
        return f"SELECT load_id, load_state, started_ms, row_total, ({pending}) AS waiting FROM {self.table}_loads l"

    def find(self, load_id: str | None, digest: str) -> LedgerEntry | None:
        """Look up a load by ID or, if no ID is given, by digest among the loads that are not yet done."""
        if load_id is not None:
            return self._first("load_id = ?", load_id)
        return self._first("digest = ? AND load_state <> ?", digest, DONE)

    def open(
        self,
        existing_load: LedgerEntry | None,
        load_id: str | None,
        digest: str,
        row_count: int,
    ) -> LedgerEntry:
        """Record a new load or take over an open ``existing_load``. Any run still staging that load will fail."""
        staging_suffix = uuid.uuid4().hex[:12]
        now = _now_ms()
        if existing_load is None:
            load = LedgerEntry(
                uuid.uuid4().hex if load_id is None else load_id, OPEN, staging_suffix
            )
            params = (
                load.load_id,
                digest if load_id is None else None,
                OPEN,
                staging_suffix,
                row_count,
                now,
            )
            self.database.execute(
                f"INSERT INTO {self.table}_loads VALUES (?, ?, ?, ?, ?, ?)", *params
            )
            return load
        self.discard_staging(existing_load)
        claim_sql = (
            f"UPDATE {self.table}_loads SET staging = ?, row_total = ?, started_ms = ? "
            "WHERE load_id = ? AND load_state = ? AND staging IS NULL"
        )
        if not self.database.execute(
            claim_sql, staging_suffix, row_count, now, existing_load.load_id, OPEN
        ):
            raise RuntimeError(
                f"Another run is at work on load {existing_load.load_id}."
            )
        return existing_load._replace(staging=staging_suffix)

    def seal(self, load: LedgerEntry) -> LedgerEntry:
        """Register the load's parts and mark it staged, after verifying its row count in the database."""
        staging, (part_col, row_col) = self.staging_table(load), map(
            self.database.quoted, (PART, ROW)
        )
        index = f"{staging.rpartition('.')[2]}_key"
        self.database.execute(
            f"CREATE INDEX {index} ON {staging} ({self.database.quoted(*STAGING_KEY)})"
        )
        with self.database.transaction() as execute_update:
            execute_update(
                f"INSERT INTO {self.table}_parts "
                f"SELECT '{load.staging}', {part_col}, COUNT(DISTINCT {row_col}) FROM {staging} GROUP BY {part_col}"
            )
            updated_count = execute_update(
                f"UPDATE {self.table}_loads SET load_state = ? WHERE load_id = ? AND staging = ? AND started_ms > 0 "
                f"AND row_total = (SELECT COUNT(*) FROM (SELECT DISTINCT {part_col}, {row_col} FROM {staging}) d)",
                STAGED,
                load.load_id,
                load.staging,
            )
            if not updated_count:
                raise RuntimeError(
                    "Rows were not staged, or another run took the load over; the table is unchanged."
                )
        return load._replace(state=STAGED)

    def publish(
        self,
        load: LedgerEntry,
        get_columns: Callable[[str], list[str]],
        connections: int,
        state: str,
    ) -> None:
        """Copy a staged load's remaining parts to the target table, drop its staging table and set its ``state``."""
        parts_sql, get_columns = (
            f"SELECT part, row_total FROM {self.table}_parts WHERE staging = ?",
            cache(get_columns),
        )
        while load.state == STAGED and (
            parts := self.database.query(
                parts_sql, load.staging, most=_ENTRY_BATCH_SIZE
            )
        ):
            with ThreadPoolExecutor(connections) as pool:
                list(
                    pool.map(
                        lambda part: self._copy(load, get_columns, *map(int, part)),
                        parts,
                    )
                )
        self._drop_staging_table(load)
        sql = f"UPDATE {self.table}_loads SET load_state = ?, staging = NULL WHERE load_id = ? AND load_state <> ?"
        self.database.execute(sql, state, load.load_id, DONE)

    def staged(self) -> Iterator[LedgerEntry]:
        """Iterate over staged loads, oldest first. The caller must publish each one before fetching the next."""
        return iter(lambda: self._first("load_state = ?", STAGED), None)

    def abandon(self, older_than: timedelta) -> None:
        """Drop the staging tables of loads open for at least ``older_than``, whose runs are assumed to have failed."""
        cutoff_ms = _now_ms() - older_than // timedelta(milliseconds=1)
        while load := self._first(
            "load_state = ? AND staging IS NOT NULL AND started_ms <= ?",
            OPEN,
            cutoff_ms,
        ):
            self.discard_staging(load)

    def discard_staging(self, load: LedgerEntry) -> None:
        """Drop a load's staging table if the load is still open. The load keeps its ID for the next run."""
        condition = "load_id = ? AND load_state = ? AND staging = ?"
        params = (load.load_id, OPEN, load.staging or "")
        # Setting started_ms to 0 prevents sealing while keeping the staging table tracked until it is dropped.
        if self.database.execute(
            f"UPDATE {self.table}_loads SET started_ms = 0 WHERE {condition}", *params
        ):
            self._drop_staging_table(load)
            self.database.execute(
                f"UPDATE {self.table}_loads SET staging = NULL WHERE {condition}",
                *params,
            )

    def _copy(
        self,
        load: LedgerEntry,
        get_columns: Callable[[str], list[str]],
        part_id: int,
        row_count: int,
    ) -> None:
        staging, (part_col, row_col, copy_col) = self.staging_table(load), map(
            self.database.quoted, STAGING_KEY
        )
        with self.database.transaction() as execute_update:
            # The delete claims the part: if two loaders publish the same load, only one can delete its row.
            if not execute_update(
                f"DELETE FROM {self.table}_parts WHERE staging = ? AND part = ?",
                load.staging,
                part_id,
            ):
                return
            columns = self.database.quoted(
                *(name for name in get_columns(staging) if name not in STAGING_KEY)
            )
            copied_count = execute_update(
                f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging} s WHERE s.{part_col} = ? "
                f"AND NOT EXISTS (SELECT 1 FROM {staging} o "
                f"WHERE o.{part_col} = s.{part_col} AND o.{row_col} = s.{row_col} AND o.{copy_col} < s.{copy_col})",
                part_id,
            )
            if copied_count != row_count:
                raise RuntimeError(
                    f"A part of {staging} has {copied_count} rows in the place of {row_count}."
                )

    def _drop_staging_table(self, load: LedgerEntry) -> None:
        if load.staging:
            self.database.drop_if_present(self.staging_table(load))

    def _first(self, condition: str, *params: str | int) -> LedgerEntry | None:
        statement = f"SELECT load_id, load_state, staging FROM {self.table}_loads WHERE {condition} ORDER BY started_ms"
        return next(
            (
                LedgerEntry(*row)
                for row in self.database.query(statement, *params, most=1)
            ),
            None,
        )


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
