"""Parquet mirror of a table with no primary key, synchronized by daily partition."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, StructType

from stridelake.functions import times
from stridelake.schema import (
    BRONZE_SCHEMA,
    LOAD_DATE,
    LOAD_TIME,
    override_schema,
    table_schema,
)
from stridelake.sinks import Target
from stridelake.sinks.batches import BATCH, BatchFolder
from stridelake.sinks.files import FileStore
from stridelake.sinks.folders import repartition_by_day, with_load_date
from stridelake.sinks.origins import aggregate_digest, row_hash

_MANIFEST_SCHEMA = table_schema(dt="date", digest="string", attempt_folder="string")
_EPOCH = date(1970, 1, 1)


class PartitionChanges(NamedTuple):
    """The partition dates written and removed by a sync. None is the partition for rows with a null load time."""

    written: set[date | None]
    removed: set[date | None]


class DailyMirror:
    """A mirror at ``path``, partitioned by ``dt``, that reflects inserts, updates and deletes in any partition.

    Rows cannot be matched individually without a key, so whole partitions are compared by digest. Each run writes
    the changed partitions to a new folder, then a manifest that maps every partition to its folder. Readers use the
    latest manifest, so runs appear atomic and files never change during a read. Unreferenced folders remain until
    the mirror's owner deletes them; see :meth:`superseded`. Only one job may write at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = BRONZE_SCHEMA
    ):
        self._columns = schema.names
        partitioned_schema = override_schema(schema, **{LOAD_DATE: DateType()})
        self._days = BatchFolder(
            spark, f"{path}/days", partitioned_schema, [LOAD_DATE], compression="zstd"
        )
        self._manifests = BatchFolder(spark, f"{path}/manifests", _MANIFEST_SCHEMA)

    def sync(self, source: Target) -> PartitionChanges:
        """Synchronize the mirror with ``source``, which is not modified. Write nothing if no partition changed."""
        last_run, manifest_df = self._manifest()
        mirror_digests = dict(manifest_df.select(LOAD_DATE, "digest").collect())
        source_df = self._dated(source)
        if mirror_digests:
            source_digests = dict(self._digests(source_df).collect())
            if not (
                changed := {
                    day
                    for day in source_digests | mirror_digests
                    if source_digests.get(day) != mirror_digests.get(day)
                }
            ):
                return PartitionChanges(set(), set())
            source_df = source_df.filter(_load_time_range_filter(changed))
            manifest_df = manifest_df.filter(~_load_date_filter(changed))
        attempt_dir = self._days.write_attempt(
            repartition_by_day(source_df), last_run + 1
        )
        # Compute digests from the written files. If the source changed after the comparison, the next run detects it.
        digests_df = self._digests(self._days.read_numbered([attempt_dir]))
        new_entries_df = digests_df.withColumn(
            "attempt_folder", lit(attempt_dir.removeprefix(f"{self._days.path}/"))
        )
        self._manifests.write_once(
            manifest_df.unionByName(new_entries_df).repartition(1), last_run + 1
        )

        folders = self._folders()
        written_days = {
            day
            for day, folder in folders.items()
            if f"{self._days.path}/{folder}".startswith(attempt_dir)
        }
        return PartitionChanges(written_days, mirror_digests.keys() - folders.keys())

    def read(self) -> DataFrame:
        """Read the mirror, including ``dt`` and ``written_by``, the 1-based number of the run that wrote each row."""
        df = self._days.read_numbered(
            f"{self._days.path}/{folder}" for folder in self._folders().values()
        )
        return df.withColumn("written_by", col(BATCH).cast("int")).drop(BATCH)

    def superseded(self) -> list[str]:
        """List the folders of rewritten, removed or uncommitted partitions, for the mirror's owner to delete."""
        all_folders = FileStore(self._days.spark, self._days.path).find(
            f"{BATCH}=*/attempt=*/{LOAD_DATE}=*"
        )
        return [
            f"{self._days.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self._folders().values()))
        ]

    def _dated(self, source: Target) -> DataFrame:
        return with_load_date(source.read().select(self._columns))

    def _digests(self, df: DataFrame) -> DataFrame:
        """Compute one digest per day, a result small enough to collect. Row hashes are pre-aggregated in each task."""
        digest = aggregate_digest(*(row_hash(self._columns, seed) for seed in (0, 1)))
        return df.groupBy(LOAD_DATE).agg(digest.alias("digest"))

    def _manifest(self) -> tuple[int, DataFrame]:
        last_run, folder = next(self._manifests.newest_first(), (0, None))
        return last_run, self._manifests.read_numbered([folder] if folder else []).drop(
            BATCH
        )

    def _folders(self) -> dict[date | None, str]:
        entries = self._manifest()[1].select(LOAD_DATE, "attempt_folder").collect()
        return {
            day: f"{attempt_dir}/{LOAD_DATE}={day or '__HIVE_DEFAULT_PARTITION__'}"
            for day, attempt_dir in entries
        }


def _load_date_filter(days: Collection[date | None]) -> Column:
    epoch_days = ", ".join(["NULL", *(str((day - _EPOCH).days) for day in days if day)])
    return expr(
        f"if({LOAD_DATE} IS NULL, {None in days}, (unix_date({LOAD_DATE}) IN ({epoch_days})) IS TRUE)"
    )


def _load_time_range_filter(days: Collection[date | None]) -> Column:
    """Build a filter that matches ``days`` by load time ranges, so that a database can use its index."""
    epoch_days = {(day - _EPOCH).days for day in days if day}
    boundaries = sorted(epoch_days ^ {epoch_day + 1 for epoch_day in epoch_days})
    predicates = [
        f"{LOAD_TIME} >= timestamp_seconds({start * times.DAY}) AND {LOAD_TIME} < timestamp_seconds({end * times.DAY})"
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return expr(" OR ".join(predicates + [f"{LOAD_TIME} IS NULL"] * (None in days)))
