"""Document normalization, deduplication, filtering and sampling helpers shared by all operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    rank,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from stridelake.operators.keyed import broadcast_if_small
from stridelake.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NUM_SALTS = 256


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``, dropping null IDs.

    The duplicate check reads only the IDs, so texts are never shuffled when the IDs are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    num_rows, num_distinct_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if num_rows == num_distinct_ids:
        return docs
    row = struct("*")
    selected_row = max_by(row, struct(col("text"), to_json(row)))
    return (
        docs.groupBy(col("doc_id").alias("key"))
        .agg(selected_row.alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicating by ID and replacing null text with an empty string."""
    unique_docs = deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return unique_docs.select("doc_id", coalesce("text", lit("")).alias("text"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_docs``, preserving all columns."""
    excluded_ids = broadcast_if_small(materialize(excluded_docs.select("doc_id")))
    unique_docs = deduplicate_by_doc_id(docs)
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a document to a holdout fold. The fold depends only on the ID, so it is stable across runs."""
    return crc32(doc_id.cast("string")) % num_folds


def sample_stratified(
    df: DataFrame, stratum_size: Column, limit: int, key: Sequence[str] = ("doc_id",)
) -> pa.Table:
    """Sample at most ``limit`` rows deterministically by ``key``, with roughly equal counts per stratum.

    Each row's bucket (``turn``) is its key hash modulo its stratum size, giving about one row per stratum per bucket.
    Buckets at or above ``limit`` are filtered out during the scan.
    """
    candidates = df.withColumn("turn", pmod(xxhash64(*key), stratum_size)).filter(
        col("turn") < limit
    )
    return (
        candidates.orderBy("turn", *key)
        .limit(limit)
        .toArrow()
        .sort_by([(name, "ascending") for name in key])
    )


def mark_later_occurrences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    salt_by: Sequence[str],
    forget: Sequence[str] = (),
) -> DataFrame:
    """Add a ``later`` flag, true when a row with the same ``keys`` sorts strictly earlier by ``order_by``.

    To avoid skew from hot keys, rows are ranked within salted partitions, then only the top-ranked rows are
    compared per key. Columns in ``forget`` are set to null as soon as a row is flagged.
    """
    is_later = col("later")
    updated_flag = is_later | (
        rank().over(Window.partitionBy(*keys, "salt").orderBy(*order_by)) > 1
    )
    df = df.withColumns(
        {"salt": pmod(xxhash64(*salt_by), lit(_NUM_SALTS)), "later": lit(False)}
    )
    for _ in range(2):
        nulled_columns = {name: when(~is_later, col(name)) for name in forget}
        df = df.withColumn("later", updated_flag).withColumns(
            {"salt": when(is_later, col("salt")), **nulled_columns}
        )
    return df.drop("salt")
