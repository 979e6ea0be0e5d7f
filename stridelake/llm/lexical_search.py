"""Exact top-k BM25 search that uses upper-bound pruning to rescore only a few candidate documents.

1. The index stores bit-sliced Bloom signatures (see :mod:`.signatures`), which have false positives but no false
   negatives. A weighted sum of slices is therefore an upper bound on each document's score.
2. The documents with the highest bounds are scored exactly from their texts. The k-th best result for each query
   sets its pruning *threshold*.
3. Documents whose bound is below the threshold can safely be pruned. All others are scored exactly.

Scores are integers, with k1 = 1.2 and b = 0.25. For ``N`` documents with ``L`` terms in total, let a term have
document frequency ``df`` and occur ``tf`` times in a document of ``n`` terms. Each occurrence in the query adds::

    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * n * N // L)))

The index is built and scanned without a shuffle. Queries are processed in blocks of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from stridelake.llm import signatures
from stridelake.llm.blocks import (
    Block,
    as_bytes,
    iter_blocks,
    iter_chunk_ranges,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    mark_run_starts,
)
from stridelake.llm.corpus import select_texts
from stridelake.operators.keyed import broadcast_if_small
from stridelake.session import materialize
from stridelake.sinks.folders import create_empty_df

_SCORE_SCHEMA = "query bigint, doc_id bigint, score bigint"
_RANKING_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
# Candidates scored per requested result to set the threshold. Higher values prune more but never change the result.
_THRESHOLD_CANDIDATE_FACTOR = 3
_TERMS_AT_ONCE = 512
_PAIRS_AT_ONCE = 1 << 20
_SALTS = (256, 16, 4, 1)


class SearchIndex(NamedTuple):
    """Index segments (:data:`.signatures.SEGMENT_SCHEMA`) with their total counts of ``documents`` and ``terms``."""

    segments: DataFrame
    documents: int
    terms: int


class _QueryBatch(NamedTuple):
    """A block of queries. Query ``i`` has the entries ``offsets[i]:offsets[i + 1]`` of ``term`` and ``weight``."""

    terms: pa.Array
    offsets: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    corpus_documents: int
    corpus_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        relative_lengths = (
            lengths.astype(object) * (25 * self.corpus_documents) // self.corpus_terms
        )
        return 12 * (75 + relative_lengths.astype(np.int64))


def build_index(docs: DataFrame, bits_per_key: int = 10) -> SearchIndex:
    """Build a full-text index. Increasing ``bits_per_key`` tightens the bounds without affecting the rankings.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Texts
    with no terms, including null texts, are neither counted nor matched. Rows with a null id are dropped, and
    duplicate ids keep their lexicographically greatest text. Other columns are ignored.
    """
    if bits_per_key < 1:
        raise ValueError("A signature needs at least one bit per key.")
    segments = as_bytes(select_texts(docs)).mapInArrow(
        partial(signatures.segments, bits_per_key), signatures.SEGMENT_SCHEMA
    )
    return index_from_segments(materialize(segments))


def index_from_segments(segments: DataFrame) -> SearchIndex:
    """Create an index from existing segments, such as persisted ones or a union across several corpora."""
    lengths = segments.select(explode("lengths").alias("length"))
    n_docs, n_terms = lengths.agg(F.count("*"), F.sum("length")).first()
    return SearchIndex(segments, n_docs, n_terms or 0)


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    index: SearchIndex | None = None,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each query's ``top`` hits scoring above 0.

    ``queries`` has ``item_id`` and ``text`` columns, which are handled like document ids and texts; see
    :func:`build_index`. Ties are broken by ascending ``doc_id``. A query with no terms matches nothing, and no rows
    are returned if either input is empty. ``index`` must correspond to ``docs`` and is built if omitted.
    Each block contains up to ``block_bytes`` of query text, or a single longer query.
    """
    if top < 1:
        raise ValueError("Ask for at least one document.")
    index, texts = index or build_index(docs), as_bytes(select_texts(docs))
    blocks = _iter_query_blocks(queries, block_bytes) if index.documents else ()
    rankings = [
        materialize(_rank_query_block(block, index, texts, top)) for block in blocks
    ]
    return reduce(
        DataFrame.union, rankings, create_empty_df(docs.sparkSession, _RANKING_SCHEMA)
    )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[Block]:
    """Yield blocks of queries, fetching one roughly block-sized partition to the driver at a time."""
    texts = as_bytes(
        select_texts(queries.select(col("item_id").alias("doc_id"), "text")).filter(
            "text != ''"
        )
    )
    n_partitions = 1 + (texts.agg(F.sum(length("text"))).first()[0] or 0) // block_bytes
    buffer, buffer_bytes = [], 0
    for row in texts.repartition(n_partitions).toLocalIterator():
        if buffer and buffer_bytes + len(row.text) > block_bytes:
            yield _rows_to_block(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(row.asDict())
        buffer_bytes += len(row.text)
    if buffer:
        yield _rows_to_block(buffer)


def _rows_to_block(rows: list[dict]) -> Block:
    batch = pa.RecordBatch.from_pylist(rows)
    return Block(batch, *flatten_bytes(batch["text"]))


def _rank_query_block(
    block: Block, index: SearchIndex, texts: DataFrame, top: int
) -> DataFrame:
    spark = texts.sparkSession
    n_queries = len(block.ids)
    n_seeds = _THRESHOLD_CANDIDATE_FACTOR * top
    queries = spark.sparkContext.broadcast(_weight_query_terms(block, index))
    segments = index.segments.select("doc_ids", "lengths", "band_sizes", "slices")

    seed_candidates = _top_k_per_query(
        segments.mapInArrow(
            partial(_select_top_upper_bounds, queries, n_seeds), _SCORE_SCHEMA
        ),
        n_seeds,
    )
    thresholds = np.array([(1, np.iinfo(np.int64).max)] * n_queries)
    for kth_hit in (
        _rescored(seed_candidates, texts, queries, top)
        .filter(col("rank") == top)
        .collect()
    ):
        thresholds[kth_hit.query] = kth_hit.score, kth_hit.doc_id

    candidates = segments.mapInArrow(
        partial(_filter_candidates_by_threshold, queries, thresholds), _SCORE_SCHEMA
    )
    item_lookup = spark.createDataFrame(
        pa.table({"query": np.arange(n_queries), "item_id": block.ids})
    )
    ranking = _rescored(candidates, texts, queries, top).join(
        broadcast(item_lookup), "query"
    )
    return ranking.select("item_id", "rank", "doc_id", "score")


def _weight_query_terms(block: Block, index: SearchIndex) -> _QueryBatch:
    """Weight the terms in a block of queries by their exact inverse document frequency (IDF)."""
    postings = signatures.count_terms(block)
    vocabularies = index.segments.select("terms", "holders")
    partial_counts = vocabularies.mapInArrow(
        partial(_count_document_frequencies, postings.terms),
        "term bigint, holders bigint",
    )
    idf = np.zeros(len(postings.terms), np.int64)
    for term_id, doc_freq in (
        partial_counts.groupBy("term").agg(F.sum("holders")).collect()
    ):
        idf[term_id] = math.floor(
            1000 * math.log((2 * index.documents + 2) / (2 * doc_freq + 1))
        )
    weights = idf[postings.term] * postings.count
    offsets = np.searchsorted(postings.row[weights > 0], np.arange(len(block.ids) + 1))
    return _QueryBatch(
        postings.terms,
        offsets,
        postings.term[weights > 0],
        weights[weights > 0],
        *index[1:],
    )


def _count_document_frequencies(
    wanted: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(wanted) + 1, np.int64)
    for batch in batches:
        for terms, doc_freqs in zip(batch["terms"], batch["holders"]):
            term_ids = _lookup_term_indices(
                pc.split_pattern(terms, b" ").values, wanted
            )
            np.add.at(totals, term_ids, doc_freqs.values.to_numpy().astype(np.int64))
    matched_ids = np.flatnonzero(totals[:-1])
    yield pa.record_batch({"term": matched_ids, "holders": totals[matched_ids]})


def _lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary terms."""
    return pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _term_frequency_score(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return the score contribution of a term with weight 1, which is non-decreasing in ``count``."""
    return 10**9 * count // (1000 * count + damping)


def _iter_score_upper_bounds(
    queries: _QueryBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the query index, document ids and per-document score upper bounds for each segment and query."""
    keys = signatures.term_keys(queries.terms)
    for segment in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        doc_ids = np.array(segment["doc_ids"])
        lengths = np.array(segment["lengths"])
        presence_bits, doc_bit_indices = signatures.probe_signatures(
            segment["band_sizes"], segment["slices"], keys
        )
        # Maximum frequency of a term that is present at one level but not the next.
        max_term_freqs = np.vstack(
            [np.minimum(signatures.LEVELS[1:, None] - 1, lengths), lengths]
        )
        increments = np.diff(
            _term_frequency_score(max_term_freqs, queries.damping(lengths)),
            axis=0,
            prepend=0,
        )
        for query, (start, end) in enumerate(zip(queries.offsets, queries.offsets[1:])):
            weight_sums = np.zeros(
                (len(presence_bits), 8 * presence_bits.shape[2]), np.int64
            )
            for chunk_start in range(start, end, _TERMS_AT_ONCE):
                chunk = slice(chunk_start, min(chunk_start + _TERMS_AT_ONCE, end))
                bitmaps = np.unpackbits(presence_bits[:, queries.term[chunk]], axis=2)
                weight_sums += np.einsum("t,ltd->ld", queries.weight[chunk], bitmaps)
            yield query, doc_ids, (weight_sums[:, doc_bit_indices] * increments).sum(
                axis=0
            )


def _select_top_upper_bounds(
    queries: Broadcast, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_segment_candidates() -> Iterator[np.ndarray]:
        for query, doc_ids, bounds in _iter_score_upper_bounds(queries.value, batches):
            top_indices = np.argpartition(bounds, max(len(bounds) - count, 0))[-count:]
            yield np.stack(
                [
                    np.full(len(top_indices), query),
                    doc_ids[top_indices],
                    bounds[top_indices],
                ]
            )

    yield _top_k_per_task(iter_segment_candidates(), count)


def _filter_candidates_by_threshold(
    queries: Broadcast, bars: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep documents whose upper bound ranks at or above the query's ``(score, doc_id)`` threshold in ``bars``."""

    def iter_segment_candidates() -> Iterator[np.ndarray]:
        for query, doc_ids, bounds in _iter_score_upper_bounds(queries.value, batches):
            score, doc_id = bars[query]
            if len(
                indices := np.flatnonzero(
                    (bounds > score) | ((bounds == score) & (doc_ids <= doc_id))
                )
            ):
                yield np.stack(
                    [np.full(len(indices), query), doc_ids[indices], bounds[indices]]
                )

    return map(_to_score_batch, _rebatch_scores(iter_segment_candidates()))


def _rescored(
    pairs: DataFrame, texts: DataFrame, queries: Broadcast, top: int
) -> DataFrame:
    """Score query-document pairs exactly and return the ``top`` per query. Each text is read once for all queries."""
    pairs = materialize(pairs.select("query", "doc_id"))
    queries_by_doc = pairs.groupBy("doc_id").agg(collect_list("query").alias("queries"))
    candidates = texts.join(
        broadcast_if_small(queries_by_doc, made_from=pairs), "doc_id"
    )
    return _top_k_per_query(
        candidates.mapInArrow(
            partial(_compute_exact_scores, queries, top), _SCORE_SCHEMA
        ),
        top,
    )


def _compute_exact_scores(
    queries: Broadcast, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _top_k_per_task(
        (
            chunk
            for block in iter_blocks(batches)
            for chunk in _score_block(queries.value, block)
        ),
        top,
    )


def _score_block(queries: _QueryBatch, block: Block) -> Iterator[np.ndarray]:
    postings = signatures.count_terms(block)
    queries_by_doc = block.rows["queries"]
    damping = queries.damping(postings.lengths(len(queries_by_doc)))
    term_ids = _lookup_term_indices(postings.terms, queries.terms)[postings.term]
    is_query_term = term_ids < len(queries.terms)
    posting_keys, order = np.unique(
        postings.row[is_query_term] << 32 | term_ids[is_query_term], return_index=True
    )
    posting_keys = np.append(posting_keys, np.iinfo(np.int64).max)
    term_freqs = np.append(postings.count[is_query_term][order], 0)

    pair_rows = np.repeat(
        np.arange(len(queries_by_doc)), queries_by_doc.value_lengths().to_numpy()
    )
    pair_queries = queries_by_doc.flatten().to_numpy()
    query_sizes = np.diff(queries.offsets)[pair_queries]
    for start, end in iter_chunk_ranges(query_sizes, _PAIRS_AT_ONCE):
        query_ids = pair_queries[start:end]
        sizes = query_sizes[start:end]
        entries = expand_ranges(queries.offsets[query_ids], sizes)
        rows = np.repeat(pair_rows[start:end], sizes)
        lookup_keys = rows << 32 | queries.term[entries]
        positions = np.searchsorted(posting_keys, lookup_keys)
        term_scores = queries.weight[entries] * _term_frequency_score(
            term_freqs[positions] * (posting_keys[positions] == lookup_keys),
            damping[rows],
        )
        yield np.stack(
            [
                query_ids,
                block.ids[pair_rows[start:end]],
                np.diff(lengths_to_offsets(term_scores)[lengths_to_offsets(sizes)]),
            ]
        )


def _rebatch_scores(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate score arrays (rows: query, document, score) into larger batches of bounded size."""
    buffer, buffer_size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (buffer_size := buffer_size + chunk.size) >= _PAIRS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield np.hstack(buffer)


def _to_score_batch(scored: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(scored), ["query", "doc_id", "score"])


def _top_k_per_task(chunks: Iterable[np.ndarray], count: int) -> pa.RecordBatch:
    top_k = np.empty((3, 0), np.int64)
    for batch in _rebatch_scores(chunks):
        query, doc_id, score = top_k = np.hstack([top_k, batch[:, batch[2] > 0]])
        top_k = top_k[:, np.lexsort([doc_id, -score, query])]
        positions = np.arange(top_k.shape[1])
        top_k = top_k[
            :,
            positions - np.maximum.accumulate(positions * mark_run_starts(top_k[0]))
            < count,
        ]
    return _to_score_batch(top_k)


def _top_k_per_query(scored: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` rows per query, ranking over progressively fewer salt buckets to limit skew."""
    for n_salts in _SALTS:
        window = Window.partitionBy("query", pmod(xxhash64("doc_id"), lit(n_salts)))
        rank = row_number().over(window.orderBy(desc("score"), "doc_id"))
        scored = scored.withColumn("rank", rank).filter(col("rank") <= count)
    return scored
