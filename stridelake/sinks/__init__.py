"""Data sinks. Sinks never overwrite or delete files or rows written by an earlier run."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame


class Target(Protocol):
    """An append-only destination table for loads."""

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist; leave an existing table unchanged."""

    def finish_pending(self) -> None:
        """Complete any partial loads left by a failed run."""

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append ``df``, matching columns by name. A column that is not in the table raises an error.

        ``beside`` maps Parquet paths to side outputs to append, such as rejects. Appends with the same
        ``load_id`` are idempotent.
        """

    def read(self) -> DataFrame:
        """Return all rows of the table."""
