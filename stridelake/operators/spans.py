"""Rewrite point-in-interval range joins as equi-joins.

The integers are divided into aligned blocks of size 1, 8, 64 and so on. A span decomposes into a few such
blocks, and a point lies in one block of each size, so it shares exactly one block with each span that contains
it and none with any other. Spans can then be counted per block without joining them to individual points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    sequence,
    when,
)

BITS_PER_LEVEL = 3
BLOCK_KEY = ("level", "block")


def max_block_level(length: Column) -> Column:
    """Return an upper bound on the level of any block that fits in a span of ``length`` integers."""
    return floor(log2(length + 1) / BITS_PER_LEVEL).cast("int")


def span_blocks(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each span from ``start_col`` to ``end_col`` (both inclusive) into one row per maximal block."""

    def full_block_bounds(level: Column) -> tuple[Column, Column]:
        return -_block_index(-col(start_col), level), _block_index(
            col(end_col) + 1, level
        )

    def block_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    start, stop = full_block_bounds(col("level"))
    inner_start, inner_stop = (
        bound * (1 << BITS_PER_LEVEL) for bound in full_block_bounds(col("level") + 1)
    )
    blocks = when(
        inner_start < inner_stop,
        concat(block_range(start, inner_start), block_range(inner_stop, stop)),
    ).otherwise(block_range(start, stop))
    levels = sequence(lit(0), max_block_level(col(end_col) - col(start_col) + 1))
    return (
        spans.filter(col(start_col) <= col(end_col))
        .withColumn("level", explode(levels))
        .withColumn("block", explode(blocks))
    )


def point_blocks(points: DataFrame, value_col: str, max_level: Column) -> DataFrame:
    """Explode each point into one row per block containing ``value_col``, from level 0 to ``max_level``."""
    point_levels = points.withColumn("level", explode(sequence(lit(0), max_level)))
    return point_levels.withColumn("block", _block_index(col(value_col), col("level")))


def _block_index(value: Column, level: Column) -> Column:
    return call_function("shiftright", value, level * BITS_PER_LEVEL)
