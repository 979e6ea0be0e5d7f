"""Stable row identifiers that let a sink distinguish a row written twice from two rows with identical values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from stridelake.session import materialize

# Lineage struct holding the source ``file`` ID, the ``row`` index and a ``hash`` of the source row.
ORIGIN_COLUMN = "_origin"


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash. Includes a null flag per column because Spark's hash functions skip nulls."""
    return expr(
        f"xxhash64({seed}, {', '.join(f'`{name}`, isnull(`{name}`)' for name in sorted(columns))})"
    )


def aggregate_digest(*hash_cols: Column) -> Column:
    """Return an order-independent checksum of a group of rows, including duplicates."""
    sums = (F.sum(hash_col.cast("decimal(28,0)")) for hash_col in hash_cols)
    return md5(concat_ws(" ", count("*"), *sums))


def with_origin(parquet_df: DataFrame) -> DataFrame:
    """Add the origin column to rows read directly from Parquet. Its values do not depend on Spark's file splits."""
    return _add_origin_column(
        parquet_df, xxhash64("_metadata.file_path"), col("_metadata.row_index")
    )


def ensure_origin(df: DataFrame) -> DataFrame:
    """If the origin column is missing, checkpoint ``df`` and derive it from each row's partition ID and index."""
    if ORIGIN_COLUMN in df.columns:
        return df
    index_in_partition = monotonically_increasing_id() % 2**33
    return _add_origin_column(
        materialize(df), spark_partition_id().cast("long"), index_in_partition
    )


def _add_origin_column(df: DataFrame, file_id: Column, row_index: Column) -> DataFrame:
    return df.withColumn(
        ORIGIN_COLUMN,
        struct(
            file_id.alias("file"),
            row_index.alias("row"),
            row_hash(df.columns).alias("hash"),
        ),
    )
