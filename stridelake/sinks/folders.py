"""Parquet and JSON Lines sinks."""

import os
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import DateType, StructType

from stridelake.functions import times
from stridelake.operators.keyed import broadcast_if_small, lookup
from stridelake.schema import BRONZE_SCHEMA, LOAD_DATE, LOAD_TIME, override_schema
from stridelake.session import materialize
from stridelake.sinks.files import FileStore
from stridelake.sinks.origins import ORIGIN_COLUMN

MAX_ROWS_PER_FILE = 1_000_000

# Kept low so that a batch yields blocks large enough to compress well, however many days it spans.
_DAY_GROUPS = 128
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_empty_df(
    spark: SparkSession, schema: StructType | str = BRONZE_SCHEMA
) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a text column to a new folder, one line per row. Values must not contain line breaks."""
    df.select(column).write.text(path)


def write_files(df: DataFrame, path: str, suffix: str, terminator: str = "\n") -> None:
    """Write each row's string or binary ``content``, followed by ``terminator``, to its own file in a new folder.

    All other columns are partition columns. Files are renamed with ``suffix`` once all have been written.
    """
    partition_columns = [name for name in df.columns if name != "content"]
    writer = df.withColumn("content", col("content").cast("string")).write.partitionBy(
        *partition_columns
    )
    writer.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep=terminator
    )
    store = FileStore(df.sparkSession, path)
    for file_path in store.find("*/" * len(partition_columns) + "part-*.txt"):
        # In an unpartitioned write, the first task creates a file even if it has no rows.
        if partition_columns or store.size(file_path):
            store.move(file_path, file_path.removesuffix(".txt") + suffix)


def write_many_files(
    df: DataFrame, path: str, partition_column: str, suffix: str, terminator: str = "\n"
) -> None:
    """Write files like :func:`write_files`, for a high-cardinality, non-null integer ``partition_column``.

    The ``part`` column numbers the files within a partition. On a mounted file system, Spark's writer spawns a
    process per file and folder, and the driver then moves them sequentially. To avoid this, tasks write files
    under their final names in a hidden staging folder, which is renamed to ``path`` once all are complete.
    """
    store = FileStore(df.sparkSession, path)
    if not (local_path := store.mounted_at()):
        write_files(df.select(partition_column, "content"), path, suffix, terminator)
        return
    if store.exists():
        raise FileExistsError(f"{path} already exists.")
    staging_dir = Path(local_path).with_name(f"_unfinished-{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task atomically replaces each of its own files.
        temp_file = staging_dir / f"_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_file.write_bytes(content.as_py() + terminator.encode())
                (staging_dir / name).parent.mkdir(exist_ok=True)
                os.replace(temp_file, staging_dir / name)
            yield batch.select(["name"])

    file_path = format_string(
        "%s=%d/part-%05d%s",
        lit(partition_column),
        partition_column,
        "part",
        lit(suffix),
    )
    files_df = df.select(file_path.alias("name"), col("content").cast("binary"))
    files_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
    (staging_dir / "_SUCCESS").touch()
    staging_dir.rename(local_path)


def read_many_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Recursively read files ending in ``suffix`` into ``file`` and ``content`` columns, rebalanced by size."""
    # By default, Spark runs one listing task per subfolder. Listing happens when the DataFrame is created.
    original_parallelism = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(
        _LISTING_TASKS,
        min(int(original_parallelism), spark.sparkContext.defaultParallelism),
    )
    try:
        files_df = spark.read.text(
            path, wholetext=True, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
        )
    finally:
        spark.conf.set(_LISTING_TASKS, original_parallelism)
    # Rebalance because the scan assigns few files per task, however small, and the first tasks get all the large ones.
    return files_df.selectExpr("_metadata.file_path AS file", "value AS content").hint(
        "rebalance", "file"
    )


def append_to_folders(
    dfs_by_path: Mapping[str, DataFrame] | None, load_id: str | None
) -> None:
    """Append each of a load's DataFrames to the Parquet folder at its path."""
    for path, df in (dfs_by_path or {}).items():
        _append(df.sparkSession, df.write, path, load_id)


def _append(
    spark: SparkSession, writer: DataFrameWriter, path: str, load_id: str | None
) -> None:
    """Append to ``path``. With a load ID, stage the files in a hidden folder and promote them once all are written.

    The staging folder is kept as a record of the load, so a repeated call only promotes the remaining files.
    """
    if load_id is None:
        writer.mode("append").parquet(path)
        return
    store = FileStore(spark, path)
    load_dir = f"_loads/{sha256(load_id.encode()).hexdigest()[:32]}"
    if not store.find(f"{load_dir}/*/_COMPLETE"):
        attempt_dir = f"{load_dir}/{uuid.uuid4().hex}"
        writer.parquet(f"{path}/{attempt_dir}")
        store.mark(f"{attempt_dir}/_COMPLETE")
    _promote_staged_files(store, load_dir)


def _promote_staged_files(store: FileStore, load_glob: str) -> None:
    for staged_path in store.find(f"{load_glob}/*/part-*") + store.find(
        f"{load_glob}/*/*=*/part-*"
    ):
        *attempt_segments, final_path = staged_path.split("/", 3)
        if store.exists("/".join([*attempt_segments, "_COMPLETE"])):
            store.move(staged_path, final_path)


def reject_unknown_columns(df: DataFrame, known_columns: list[str]) -> None:
    known_lowercase = {name.lower() for name in known_columns}
    if unknown_columns := [
        name for name in df.columns if name.lower() not in known_lowercase
    ]:
        raise ValueError(f"The table has no column named {', '.join(unknown_columns)}.")


def with_load_date(df: DataFrame, timestamp_column: str = LOAD_TIME) -> DataFrame:
    return df.withColumn(LOAD_DATE, times.utc_date(timestamp_column))


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Co-locate rows by ``dt`` for a partitioned write, splitting large days across tasks.

    Spark's shuffle is row-oriented, which compresses wide rows poorly. Days are therefore bucketed into groups,
    and each group's rows within a batch are shuffled as one compressed columnar block.
    """

    def compress_batch(batch: pa.RecordBatch) -> bytes:
        buffer = pa.BufferOutputStream()
        with pa.CompressedOutputStream(buffer, "zstd") as stream, pa.ipc.new_stream(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        return buffer.getvalue().to_pybytes()

    def serialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("_group")
            groups, values = pc.run_end_encode(
                sorted_batch["_group"]
            ), sorted_batch.drop_columns("_group")
            blocks = [
                compress_batch(values[start:end])
                for start, end in pairwise([0, *groups.run_ends.to_pylist()])
            ]
            yield pa.record_batch(
                {"_group": groups.values, "block": pa.array(blocks, pa.binary())}
            )

    def deserialize_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(
                    pa.input_stream(block.as_buffer(), compression="zstd")
                )

    bucketed_df = df.withColumn(
        "_group", expr(f"coalesce(pmod(unix_date({LOAD_DATE}), {_DAY_GROUPS}), -1)")
    )
    serialized_df = bucketed_df.mapInArrow(serialize_groups, "_group int, block binary")
    return serialized_df.hint("rebalance", "_group").mapInArrow(
        deserialize_groups, df.schema
    )


def repartition_for_fewest_files(
    df: DataFrame, max_rows: int = MAX_ROWS_PER_FILE, skip_count: bool = False
) -> DataFrame:
    """Repartition so that a write with ``maxRecordsPerFile`` produces the fewest possible files per ``dt``.

    A day that fits in one file goes to one task. Rows of larger days are numbered and split into full files across
    tasks; only a day's last file is partially filled. Set ``skip_count`` to avoid counting rows per day when every
    day is known to fit in one file.
    """
    if (
        skip_count
        or df.groupBy(LOAD_DATE).count().filter(col("count") > max_rows).isEmpty()
    ):
        return df.repartition(LOAD_DATE)
    # Within a partition, a day's rows get consecutive IDs. Offsetting them by that day's row count
    # in earlier partitions numbers the whole day without shuffling its rows.
    group_keys = [LOAD_DATE, "_partition"]
    numbered_df = materialize(
        df.sortWithinPartitions(LOAD_DATE).withColumns(
            {"_partition": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_total = F.sum("size").over(
        Window.partitionBy(LOAD_DATE).orderBy("_partition")
    )
    offsets_df = (
        numbered_df.groupBy(group_keys)
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *group_keys,
            (running_total - col("size") - col("first_row")).alias("_shift"),
        )
    )
    joined_df = lookup(
        numbered_df, broadcast_if_small(materialize(offsets_df)), group_keys
    )
    return joined_df.repartition(
        LOAD_DATE, expr(f"(_row + _shift) DIV {max_rows}")
    ).select(df.columns)


@dataclass(frozen=True)
class ParquetTable:
    """An append-only Parquet table. ``compression`` defaults to the session's codec."""

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: BRONZE_SCHEMA)
    compression: str | None = field(default=None, kw_only=True)

    def create_if_absent(self) -> None:
        create_empty_df(self.spark, self.schema).write.mode("ignore").parquet(self.path)

    def finish_pending(self) -> None:
        _promote_staged_files(FileStore(self.spark, self.path), "_loads/*")

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> None:
        writer = self._writer(self._conform(df))
        append_to_folders(beside, load_id)
        _append(self.spark, writer, self.path, load_id)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        reject_unknown_columns(df, [*self.schema.names, ORIGIN_COLUMN])
        return df.to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.option("compression", self.compression)
            if self.compression
            else df.write
        )


@dataclass(frozen=True)
class DailyParquetTable(ParquetTable):
    """An append-only Parquet table partitioned by ``dt``, the UTC date of the ``date_from`` column."""

    date_from: str = LOAD_TIME
    max_rows_per_file: int = MAX_ROWS_PER_FILE

    def create_if_absent(self) -> None:
        self._writer(
            with_load_date(create_empty_df(self.spark, self.schema), self.date_from)
        ).parquet(self.path, "ignore")

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        beside: Mapping[str, DataFrame] | None = None,
        at_most: int | None = None,
    ) -> None:
        """Append ``df``. Passing ``at_most``, an upper bound on its row count, can avoid counting rows per day."""
        writer = self._writer(
            self._arranged(
                df, at_most is not None and at_most <= self.max_rows_per_file
            )
        )
        append_to_folders(beside, load_id)
        _append(self.spark, writer, self.path, load_id)

    def write_new(self, df: DataFrame) -> None:
        """Create the table from ``df``. Fail if the path already exists."""
        self._writer(self._arranged(df)).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            override_schema(self.schema, **{LOAD_DATE: DateType()})
        ).parquet(self.path)

    def _arranged(self, df: DataFrame, skip_count: bool = False) -> DataFrame:
        dated_df = with_load_date(self._conform(df), self.date_from)
        return repartition_for_fewest_files(
            dated_df, self.max_rows_per_file, skip_count
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df)
            .option("maxRecordsPerFile", self.max_rows_per_file)
            .partitionBy(LOAD_DATE)
        )
