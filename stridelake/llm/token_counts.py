"""Compute corpus token counts as an exact histogram of document lengths.

A corpus of T tokens has at most about sqrt(2T) distinct document lengths, so the histogram stays small even for
large corpora. Its suffix sums provide totals and context-limit statistics without a second pass over the data.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    try_divide,
    when,
)

from stridelake.llm.blocks import as_bytes
from stridelake.llm.corpus import select_texts
from stridelake.llm.tokens import encode_blocks, broadcast_tokenizer
from stridelake.operators.ordered import total, with_preceding_aggregates
from stridelake.session import materialize


def token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``length``, the full token count excluding special tokens (0 for null or empty text)."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return as_bytes(select_texts(docs)).mapInArrow(
        partial(_count_tokens, tokenizer), "doc_id bigint, length bigint"
    )


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return a histogram with one row per distinct document length in tokens.

    Null or empty text has length 0. Rows with a null id are dropped, duplicate ids keep the maximum text, other
    columns are ignored, and empty input returns no rows.

    ==================================  ==========================================================
    ``length``, ``documents``           token length and number of documents with that length
    ``longer_documents``                number of documents longer than ``length`` tokens
    ``longer_tokens``                   total tokens in those longer documents
    ``truncated_tokens``                total tokens after truncating every document to ``length``
    ``quantile``                        fraction of documents with at most ``length`` tokens
    ``total_documents, total_tokens``   totals for the whole corpus
    ==================================  ==========================================================
    """
    return with_suffix_sums(
        token_lengths(docs, tokenizer_path)
        .groupBy("length")
        .agg(count("*").alias("documents"))
    )


def with_suffix_sums(counts_df: DataFrame) -> DataFrame:
    """Add suffix sums, quantiles and totals to ``documents`` counts per distinct ``length``, e.g. merged histograms."""
    counts_df = materialize(counts_df.select("length", "documents"))
    doc_count = col("documents")
    length = col("length")
    totals = counts_df.agg(F.sum(doc_count), F.sum(doc_count * length)).first()
    total_documents, total_tokens = (lit(value).cast("long") for value in totals)
    aggregates = {
        "longer_documents": total(doc_count),
        "longer_tokens": total(doc_count * length),
    }
    suffix_sums_df = with_preceding_aggregates(
        counts_df.withColumn("descending", -length), [], ["descending"], aggregates
    )
    return suffix_sums_df.select(
        "length",
        "documents",
        *aggregates,
        (total_tokens - col("longer_tokens") + length * col("longer_documents")).alias(
            "truncated_tokens"
        ),
        try_divide(total_documents - col("longer_documents"), total_documents).alias(
            "quantile"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``cut_documents``) and remaining tokens (``truncated_tokens``) per context ``limit``.

    Both are derived from the suffix sums of the smallest length at or above the limit.
    """
    limit = col("limit")
    doc_count = col("documents")
    truncated_doc_count = col("longer_documents") + when(
        col("length") > limit, doc_count
    ).otherwise(0)
    remaining_tokens = col("truncated_tokens") - (col("length") - limit) * (
        col("longer_documents") + doc_count
    )
    candidate_length = when(col("length") >= limit, col("length"))
    return (
        histogram_df.withColumn(
            "limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            coalesce(min_by(truncated_doc_count, candidate_length), lit(0)).alias(
                "cut_documents"
            ),
            coalesce(
                min_by(remaining_tokens, candidate_length), F.max("total_tokens")
            ).alias("truncated_tokens"),
        )
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` whose cumulative document fraction reaches each probability (``share``) in [0, 1]."""
    exploded_df = histogram_df.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded_df.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def _count_tokens(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, _, offsets in encode_blocks(tokenizer, batches):
        yield pa.record_batch({"doc_id": block.ids, "length": np.diff(offsets)})
