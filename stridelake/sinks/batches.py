"""Parquet tables written in numbered batches with exactly-once semantics."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.sinks.files import FileStore
from stridelake.sinks.folders import create_empty_df

BATCH = "batch"
BATCHES_PER_SEGMENT = 100


@dataclass(frozen=True)
class BatchFolder:
    """A folder of ``batch=N/attempt=X`` partitions.

    An attempt is committed once Spark writes its ``_SUCCESS`` marker, so no rename is needed, interrupted writes
    need no cleanup, and rewriting a committed batch is a no-op. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    compression: str | None = None

    @cached_property
    def files(self) -> FileStore:
        return FileStore(self.spark, self.path)

    def complete(self, batch_id: int | str = "*") -> dict[int, str]:
        """Map committed batch ids to their folders, optionally restricted to ``batch_id``."""
        markers = self.files.find(f"{BATCH}={batch_id}/attempt=*/_SUCCESS")
        return {
            int(
                re.split("[=/]", path)[1]
            ): f"{self.path}/{path.removesuffix('/_SUCCESS')}"
            for path in markers
        }

    def started(self) -> list[int]:
        """Return all batch ids, committed or not, newest first, without listing the batches' contents."""
        return sorted(
            (int(name.partition("=")[2]) for name in self.files.find(f"{BATCH}=*")),
            reverse=True,
        )

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the id and folder of each committed batch, newest first. Batch contents are listed lazily."""
        for batch_id in self.started():
            yield from self.complete(batch_id).items()

    def write_once(self, df: DataFrame, batch_id: int, suffix: str = "") -> None:
        if not self.complete(batch_id):
            self.write_attempt(df, batch_id, suffix)

    def write_attempt(self, df: DataFrame, batch_id: int, suffix: str = "") -> str:
        """Write ``df`` to a new attempt folder whose name ends in ``suffix``, and return its path."""
        folder = f"{self.path}/{BATCH}={batch_id}/attempt=a{uuid.uuid4().hex}{suffix}"
        writer = df.to(self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(
            folder, compression=self.compression
        )
        return folder

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered(self.complete().values()).drop(BATCH)

    def read_numbered(self, folders: Iterable[str]) -> DataFrame:
        """Read the given committed batch folders, including the ``batch`` partition column."""
        schema = StructType(list(self.schema)).add(BATCH, "long")
        if not (folders := list(folders)):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(schema.fieldNames())


class AppendLog:
    """An append-only table that compacts small batches to keep reads fast.

    Every ``compact_after`` batches are compacted into one segment in ``PATH_compacted``, so each row is
    rewritten at most once. A segment takes the id of its last batch. Reads combine all segments with the batches
    after the latest segment; earlier batches are never read again, so the table's owner can safely delete them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        compact_after: int = BATCHES_PER_SEGMENT,
    ):
        self._batches = BatchFolder(spark, path, schema, partition_by)
        self._segments = BatchFolder(spark, f"{path}_compacted", schema, partition_by)
        self._compact_after = compact_after

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Batch ids must increase from 0."""
        last_compacted_id = next(
            (segment_id for segment_id, _ in self._segments.newest_first()), -1
        )
        if batch_id <= last_compacted_id:
            return
        self._batches.write_once(df, batch_id)
        if batch_id - last_compacted_id >= self._compact_after:
            uncompacted_df = self._batches.read_numbered(
                self._after(last_compacted_id, until=batch_id)
            ).drop(BATCH)
            self._segments.write_once(
                uncompacted_df.hint("rebalance", *self._batches.partition_by), batch_id
            )

    def read(self) -> DataFrame:
        segments = self._segments.complete()
        uncompacted_df = self._batches.read_numbered(
            self._after(max(segments, default=-1))
        )
        return (
            self._segments.read_numbered(segments.values())
            .unionByName(uncompacted_df)
            .drop(BATCH)
        )

    def _after(self, last_compacted_id: int, until: float = inf) -> list[str]:
        """Return the folders of committed batches after ``last_compacted_id``, up to and including ``until``."""
        batch_ids = [
            batch_id
            for batch_id in self._batches.started()
            if last_compacted_id < batch_id <= until
        ]
        return [
            folder
            for batch_id in batch_ids
            for folder in self._batches.complete(batch_id).values()
        ]
