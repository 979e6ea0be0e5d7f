"""Skew-resistant running aggregates and medians that distribute a hot key across tasks."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from stridelake.operators.keyed import lookup
from stridelake.session import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a sum aggregate that evaluates to 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def min_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add the aggregates in ``folds``, computed over the preceding rows of the same key when sorted by ``order``.

    A window partitioned by key would sort all rows of a hot key in one task. Instead, the rows are split into
    equal-sized range partitions, so a hot key spans many. One window runs within each partition, and a second,
    over one summary row per partition, carries over the aggregates from the key's earlier partitions.
    Sampling the range boundaries causes the last stage of ``df`` to be computed twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding_frame)
    )
    local_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )

    carry_aggs = {f"_carried_{name}": agg for name, agg in folds.items()}
    carry_df = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(carry_window)
                for name, agg in carry_aggs.items()
            }
        )
        .withColumn("_continues", count("*").over(carry_window) > 0)
        .filter("_continues")
        .drop("_continues")
    )
    running_aggs = {
        name: agg.merge(col(carry_col), agg.aggregate(agg.value).over(local_window))
        for (name, agg), carry_col in zip(folds.items(), carry_aggs)
    }
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    return (
        lookup(partitioned, broadcast(carry_df), [*keys, "_range"], "left")
        .withColumns(running_aggs)
        .drop("_range", *carry_aggs)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order`` and ``columns``, null for a key's first row."""
    return with_preceding_aggregates(
        df, keys, order, {"previous": max_aggregate(struct(*order, *columns))}
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key from the cumulative frequencies of its values.

    Each row is counted ``weight`` times. Nulls are ignored, and keys with only null values are omitted.
    """
    frequency = col("frequency")
    count_below = col("below")
    count_expr = count("*") if weight is None else F.sum(weight)
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count_expr.alias("frequency"))
    )
    cumulative = with_preceding_aggregates(
        histogram, keys, [value_col], {"below": total(frequency)}
    )
    group_sizes = cumulative.groupBy(*keys).agg(F.sum(frequency).alias("size"))
    # A value is one of the two middle values if at most half the rows are below it and at most half are above it.
    middle_values = lookup(cumulative, group_sizes, keys).filter(
        col("size").between(2 * count_below, 2 * (count_below + frequency))
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
