"""Base classes for streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stridelake.sinks.folders import create_empty_df
from stridelake.sinks.upserts import ROWS_PER_BUCKET, UpsertTable


class LiveTable(ABC):
    """A table in ``folder`` maintained by a streaming query, which can be stopped and resumed at any time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def changes(self, *source_dfs: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of new or changed rows."""

    @abstractmethod
    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes`. Must be idempotent, as a batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""

    def follow(
        self, *source_dfs: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'); if unset, process available data and stop."""
        return (
            self.changes(*source_dfs)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, *source_dfs: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the table."""
        self.follow(*source_dfs).awaitTermination()
        return self.read()

    def _run_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        # State is committed only when the batch is evaluated, so force that even if its output is already written.
        changes_df.persist()
        try:
            changes_df.count()
            # The micro-batch session disables adaptive query execution, which the writes need to balance their
            # tasks. A union inherits the session of its left side, so this switches to the main session.
            self.apply(
                create_empty_df(self.spark, changes_df.schema).union(changes_df),
                batch_id,
            )
        finally:
            changes_df.unpersist()


class KeyedLiveTable(LiveTable):
    """A live table that upserts changes by ``keys``.

    Lowering ``rows_per_bucket`` makes lookups cheaper and files smaller. It can be changed between runs.
    """

    columns: str
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(self.columns)
        self.table = UpsertTable(
            spark, f"{folder}/table", schema, self.keys, rows_per_bucket=rows_per_bucket
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
