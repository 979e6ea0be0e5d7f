"""Aggregations and joins by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000
JOIN_SALT_BUCKETS = 256


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key, using partial aggregation before the shuffle."""
    return _pick_per_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key."""
    return _pick_per_key(rows, keys, order, min_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    payload_sql = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(expr(f"struct({payload_sql})"), struct(*order)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``table`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from
    a shuffle, which is not the case after an aggregation on the same keys. Null-safe join keys force a
    dedicated shuffle on both sides, so the partition can always be split.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, using salting to distribute hot keys.

    Such keys have small input but large output, so AQE does not detect the skew. The right side is salted
    by ``spread_by``, and each left row is replicated only to the salt values present for its key.
    """
    salted = right.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(JOIN_SALT_BUCKETS))
    )
    salts = salted.select(*keys, "_salt").distinct()
    return lookup(lookup(left, salts, keys), salted, [*keys, "_salt"]).drop("_salt")


def self_join_pairs(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each unordered pair of rows that share a key once, suffixing non-key columns with ``_a`` and ``_b``.

    ``id_col`` identifies rows within a key and is used for salting as in :func:`salted_join`. Each row is
    replicated only to salts greater than or equal to its own, giving the upper triangle of the pair matrix.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(id_col), lit(JOIN_SALT_BUCKETS)))
    non_key_cols = [name for name in salted.columns if name not in keys]
    left, right = (
        salted.withColumnsRenamed({name: f"{name}_{side}" for name in non_key_cols})
        for side in "ab"
    )
    replicated = lookup(left, right.select(*keys, "_salt_b").distinct(), keys).filter(
        "_salt_a <= _salt_b"
    )
    pairs = lookup(replicated, right, [*keys, "_salt_b"]).filter(
        f"_salt_a < _salt_b OR {id_col}_a < {id_col}_b"
    )
    return pairs.drop("_salt_a", "_salt_b")


def broadcast_if_small(
    table: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    made_from: DataFrame | None = None,
) -> DataFrame:
    """Count ``table`` and add a broadcast hint if it has at most ``max_rows`` rows; otherwise joins shuffle.

    Assumes narrow rows of a few numeric columns. If ``table`` contains arrays, pass the rows they were
    collected from as ``made_from`` to count those instead.
    """
    return (
        broadcast(table)
        if (table if made_from is None else made_from).count() <= max_rows
        else table
    )
