"""Readers for a data folder's accounts, API traffic and bronze tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stridelake.schema import BRONZE_COLUMNS, BRONZE_TABLE, LOAD_DATE, TABLE_SCHEMAS
from stridelake.session import warn_if_skew_join_disabled
from stridelake.sinks.files import FileStore
from stridelake.sinks.mirror import DailyMirror

MIRROR_FOLDER = f"{BRONZE_TABLE}.mirror"


class ApiTraffic(NamedTuple):
    """Recorded API traffic, with one row per sync run, list request attempt and detail request attempt."""

    runs: DataFrame
    lists: DataFrame
    details: DataFrame


@dataclass(frozen=True)
class Tables:
    """Reads the tables of a data folder with their declared schemas.

    Each table is one file or a folder of files, which may be partitioned by load date.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        warn_if_skew_join_disabled(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        return FileStore(self.spark, self.folder).exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(self.path(name))
            .drop(LOAD_DATE)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams accept only directories and globs, so use a glob to also match single-file tables.
        return reader.parquet(self.path(f"{{{name}}}"))

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def runs(self) -> DataFrame:
        return self.read("sync_runs")

    @property
    def lists(self) -> DataFrame:
        return self.read("list_responses")

    @property
    def details(self) -> DataFrame:
        return self.read("detail_responses")

    @property
    def bronze(self) -> DataFrame:
        """The bronze table, read from the database mirror if that is the only copy in the folder."""
        if FileStore(self.spark, self.folder).find(f"{BRONZE_TABLE}.*") == [
            MIRROR_FOLDER
        ]:
            return (
                DailyMirror(self.spark, f"{self.folder.rstrip('/')}/{MIRROR_FOLDER}")
                .read()
                .select(BRONZE_COLUMNS)
            )
        return self.read(BRONZE_TABLE)

    @property
    def traffic(self) -> ApiTraffic:
        return ApiTraffic(self.runs, self.lists, self.details)
