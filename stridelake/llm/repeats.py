"""Find every duplicate text window in a corpus while shuffling little more than the duplicated text.

Both substring operators use this pipeline; each supplies its own anchors and exact matching.

1. Assign each window an *anchor*, a key that depends only on its content and is usually shared by neighbouring
   windows. Only anchors are shuffled. A window whose anchor occurs once cannot be a duplicate.
2. Assign each repeated anchor a *route*, a partition key derived from the position of its first occurrence. Identical
   windows thus share a route, as do the consecutive anchors of a copied passage, which merge into one *region*.
3. Extract the regions from the texts. A region that equals an earlier one is a duplicate in its entirety.
4. Partition the remaining regions by route into shards, in which the operator matches windows exactly.

Hashes only determine shard assignment, so a collision costs time but never changes a result. An anchor that is
frequent within a task is not grouped into a single bucket, and a skewed route is split into individual windows.
Very long documents are processed in overlapping slices.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    struct,
    substring,
)

from stridelake.llm.blocks import (
    Block,
    to_binary_array,
    iter_blocks,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    mark_run_starts,
)
from stridelake.llm.corpus import mark_later_occurrences
from stridelake.llm.parcels import BucketShuffle, Records
from stridelake.operators.keyed import lookup
from stridelake.session import materialize

_TEXT_PER_BUCKET, _LEAST_BUCKETS, _FAN_OUT = 4 << 20, 64, 8192
_TEXT_PER_CHUNK, _TEXT_PER_BLOCK = 8 << 20, 256 << 10
_CHUNK_FREQUENCY_THRESHOLD = 16
_ROUTE_BYTES, _REGION_BYTES = 1024, 2048
# A route is also split if it exceeds this fraction of a task's text, unless it is too small to matter.
_HOT_SHARE, _SMALL_ROUTE_BYTES = 0.25, 16 << 10

_FIELDS = {
    "tag": np.uint32,
    "doc_id": np.int64,
    "start": np.int32,
    "length": np.int32,
    "common": np.bool_,
}
_REGION_SCHEMA = "doc_id bigint, route bigint, start bigint, end bigint"
_REGION_TEXT_SCHEMA = f"{_REGION_SCHEMA}, text binary, shifts array<int>"
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


class Anchors(NamedTuple):
    """Byte spans of a block, each within one document, whose windows all share the anchor ``key``.

    When deduplicating within documents, a span must not contain two identical windows.
    """

    key: np.ndarray
    start: np.ndarray
    end: np.ndarray


class DedupStrategy(Protocol):
    """The interface that each substring deduplication operator implements.

    Blocks of regions have a ``start`` column, their offset in the document. When within-document duplicates are
    ignored, one region represents all its copies in a document, and ``shifts`` holds their offsets from ``start``.
    """

    order: tuple[str, ...]  # Sort columns that determine which occurrence comes first.
    shard_bytes: int  # Target bytes of text per shard; a single route may exceed it.
    route_bytes: int  # Maximum bytes of text per route.

    def slices(self, block: Block, size: int) -> Iterator[tuple[int, Block]]:
        """Yield offsets and slices of about ``size`` bytes for a single-text block. Each window is in one slice."""

    def anchors(self, block: Block) -> Anchors: ...

    def single_windows(self, block: Block) -> Anchors:
        """Return anchors that depend on each window's full content."""

    def match(self, shard: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id``, ``start`` and ``end`` of the windows in a shard's regions that also occur earlier."""


def with_duplicate_spans(texts: DataFrame, method: DedupStrategy) -> DataFrame:
    """Add ``starts`` and ``ends`` of duplicate byte ranges to rows with a unique ``doc_id`` and binary ``text``."""
    regions = materialize(_find_candidate_regions(texts, method), release_shuffles=True)
    per_doc_df = regions.groupBy("doc_id").agg(
        collect_list(struct("route", "start", "end")).alias("regions")
    )
    exploded_df = texts.join(per_doc_df.hint("merge"), "doc_id").select(
        "doc_id", "text", inline("regions")
    )
    region_text_df = exploded_df.withColumn(
        "text", substring("text", col("start") + 1, col("end") - col("start"))
    )
    region_text_df = region_text_df.select(
        "doc_id", "route", "start", "end", "text", array(lit(0)).alias("shifts")
    )
    if "start" not in method.order:
        region_text_df = region_text_df.mapInArrow(
            partial(map, _deduplicate_regions), _REGION_TEXT_SCHEMA
        )
    marked_df = _split_skewed_routes(
        _mark_duplicate_regions(region_text_df, method), method
    )

    partitioned_df = (
        marked_df.filter(~col("later"))
        .repartition("route")
        .sortWithinPartitions("route")
    )
    matched_df = partitioned_df.mapInArrow(partial(_match_shards, method), _SPAN_SCHEMA)
    shifted_spans = expr(
        "transform(shifts, shift -> named_struct('start', start + shift, 'end', end + shift))"
    )
    spans_df = matched_df.select("doc_id", array(struct("start", "end")).alias("spans"))
    spans_df = spans_df.union(marked_df.filter("later").select("doc_id", shifted_spans))
    per_doc_df = spans_df.groupBy("doc_id").agg(
        flatten(collect_list("spans")).alias("spans")
    )
    per_doc_df = materialize(per_doc_df, release_shuffles=True)
    bounds = (
        coalesce(f"spans.{side}", array()).alias(f"{side}s")
        for side in ("start", "end")
    )
    return texts.join(per_doc_df.hint("merge"), "doc_id", "left").select(
        "doc_id", "text", *bounds
    )


def merge_repeated_ranges(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends of each text's merged duplicate ranges, for a block from :func:`with_duplicate_spans`."""
    doc_offsets = np.repeat(
        block.offsets[:-1], block.rows["starts"].value_lengths().to_numpy()
    )
    start, end = (
        np.sort(block.rows[side].flatten().to_numpy() + doc_offsets)
        for side in ("starts", "ends")
    )
    is_range_start = mark_run_starts(doc_offsets)
    is_range_start[1:] |= start[1:] > end[:-1]
    return start[is_range_start], end[np.roll(is_range_start, -1)]


def kept_byte_mask(block: Block, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes outside the ranges from :func:`merge_repeated_ranges`."""
    lengths = np.diff(
        np.stack([start, end], axis=1).ravel(), prepend=0, append=len(block.data)
    )
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def find_window_runs(
    is_run_start: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last window of each run, given an ``is_run_start`` mask over a block's window positions.

    ``offsets`` are the document boundaries; windows of ``width`` that cross one are excluded.
    """
    limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_run_start = np.append(is_run_start, True)
    is_run_start[
        np.minimum(np.concatenate([offsets, limits]), len(is_run_start) - 1)
    ] = True
    bounds = np.flatnonzero(is_run_start)
    start, end = bounds[:-1], bounds[1:]
    in_bounds = start < limits[np.searchsorted(offsets, start, side="right") - 1]
    start, end = start[in_bounds], end[in_bounds]
    num_splits = -((start - end) // _REGION_BYTES)
    start = (
        np.repeat(start, num_splits)
        + expand_ranges(np.zeros_like(num_splits), num_splits) * _REGION_BYTES
    )
    return start, np.minimum(start + _REGION_BYTES, np.repeat(end, num_splits)) - 1


def _find_candidate_regions(texts: DataFrame, method: DedupStrategy) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle = BucketShuffle(
        _FIELDS, max(total_bytes // _TEXT_PER_BUCKET, _LEAST_BUCKETS), _FAN_OUT
    )
    # Sorting makes the chunks deterministic, so a retried task flags the same anchors as common.
    sorted_df = texts.sortWithinPartitions("doc_id")
    anchors_df = sorted_df.mapInArrow(
        partial(_partition_anchors, method, shuffle), shuffle.schema
    )
    routed_df = shuffle.deliver(
        anchors_df,
        partial(_route_repeated_anchors, shuffle, "start" in method.order),
        shuffle.schema,
    )
    return shuffle.deliver(routed_df, _merge_into_regions, _REGION_SCHEMA)


def _locate_spans(
    anchor_fn: Callable[[Block], Anchors], block: Block
) -> tuple[np.ndarray, ...]:
    """Return the hashed key, row index, offset within the row's text and length of each span from ``anchor_fn``."""
    key, start, end = anchor_fn(block)
    row = np.searchsorted(block.offsets, start, side="right") - 1
    return mix64(key), row, start - block.offsets[row], end - start


def _iter_anchor_chunks(
    method: DedupStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield the key, document id, start and length of the anchors in each chunk of a partition's text."""
    buffer, buffered_bytes = [], 0
    for block in iter_blocks(batches, _TEXT_PER_BLOCK):
        for offset, part in (
            method.slices(block, _TEXT_PER_BLOCK)
            if len(block.ids) == 1
            else [(0, block)]
        ):
            key, row, start, length = _locate_spans(method.anchors, part)
            buffer.append(
                (
                    key,
                    part.ids[row],
                    (offset + start).astype(np.int32),
                    length.astype(np.int32),
                )
            )
            if (buffered_bytes := buffered_bytes + len(part.data)) >= _TEXT_PER_CHUNK:
                chunk = list(map(np.concatenate, zip(*buffer)))
                buffer = []
                buffered_bytes = 0
                yield chunk
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _partition_anchors(
    method: DedupStrategy, parcels: BucketShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, doc_id, start, length in _iter_anchor_chunks(method, batches):
        bucket_ids = (key >> np.uint64(32)).astype(np.int64) % parcels.buckets
        tag = key.astype(np.uint32)
        sorted_keys = np.sort(key)
        hot_keys = np.unique(
            sorted_keys[_CHUNK_FREQUENCY_THRESHOLD:][
                sorted_keys[_CHUNK_FREQUENCY_THRESHOLD:]
                == sorted_keys[:-_CHUNK_FREQUENCY_THRESHOLD]
            ]
        )
        is_common = np.isin(key, hot_keys)
        # One occurrence flags the anchor as common in its bucket. The rest need no route lookup, so any bucket works.
        spread_indices = np.flatnonzero(is_common)
        spread_indices = np.delete(
            spread_indices, np.unique(key[spread_indices], return_index=True)[1]
        )
        bucket_ids[spread_indices] = _document_bucket(
            doc_id[spread_indices], parcels.buckets
        )
        yield parcels.pack(
            bucket_ids,
            {
                "tag": tag,
                "doc_id": doc_id,
                "start": start,
                "length": length,
                "common": is_common,
            },
        )


def _route_repeated_anchors(
    parcels: BucketShuffle, within_documents: bool, anchors: Records
) -> pa.RecordBatch:
    """Keep a bucket's repeated anchors, replace each tag with its route, and bucket them by document."""
    order = np.argsort(anchors["tag"])
    is_unique = mark_run_starts(anchors["tag"][order])
    is_unique[:-1] &= is_unique[1:]
    order = order[~is_unique | anchors["common"][order]]
    order = order[
        np.lexsort([anchors[name][order] for name in ("start", "doc_id", "tag")])
    ]
    anchors = {name: values[order] for name, values in anchors.items()}

    is_group_start = mark_run_starts(anchors["tag"])
    group_ids = np.cumsum(is_group_start) - 1
    first_indices = np.flatnonzero(is_group_start)[group_ids]
    is_common = np.bincount(group_ids, anchors["common"])[group_ids] > 0
    in_multiple_docs = (
        np.bincount(group_ids, anchors["doc_id"] != anchors["doc_id"][first_indices])[
            group_ids
        ]
        > 0
    )
    position_hash = mix64(
        mix64(anchors["doc_id"][first_indices].view(np.uint64))
        + (anchors["start"][first_indices] // _ROUTE_BYTES).astype("u8")
    )
    anchors["tag"] = np.where(
        is_common, anchors["tag"], position_hash.astype(np.uint32)
    )
    anchors = {
        name: values[is_common | in_multiple_docs | within_documents]
        for name, values in anchors.items()
    }
    return parcels.pack(_document_bucket(anchors["doc_id"], parcels.buckets), anchors)


def _merge_into_regions(anchors: Records) -> pa.Table:
    order = np.lexsort([anchors[name] for name in ("start", "tag", "doc_id")])
    route, doc_id, start, length = (
        anchors[name][order].astype(np.int64) for name in _FIELDS if name != "common"
    )
    end = start + length
    is_region_start = mark_run_starts(doc_id, route)
    is_region_start[1:] |= start[1:] >= end[:-1]
    # Cap the region size, since highly repetitive text would otherwise form one unbounded region.
    is_region_start |= mark_run_starts(
        (start - start[is_region_start][np.cumsum(is_region_start) - 1])
        // _REGION_BYTES
    )
    is_region_end = np.append(is_region_start[1:], True)
    return pa.table(
        {
            "doc_id": doc_id[is_region_start],
            "route": route[is_region_start],
            "start": start[is_region_start],
            "end": end[is_region_end],
        }
    )


def _document_bucket(doc_id: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(doc_id.view(np.uint64)) % np.uint64(num_buckets)).astype(np.int64)


def _mark_duplicate_regions(regions: DataFrame, method: DedupStrategy) -> DataFrame:
    """Flag regions whose text also occurs earlier as ``later``, keeping the text only for first occurrences."""
    marked_df = mark_later_occurrences(
        regions, ["route", "text"], method.order, salt_by=["doc_id"], forget=["text"]
    )
    return materialize(marked_df, release_shuffles=True)


def _deduplicate_regions(regions: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse a document's identical regions into one row, since they all get the same match result."""
    text_codes = regions["text"].dictionary_encode().indices.to_numpy()
    start = regions["start"].to_numpy()
    keys = [text_codes, regions["route"].to_numpy(), regions["doc_id"].to_numpy()]
    order = np.lexsort(keys)
    is_group_start = mark_run_starts(*(key[order] for key in keys))
    shifts = regions["shifts"].take(order)
    first_indices = order[is_group_start]
    counts = shifts.value_lengths().to_numpy()
    start_deltas = start[order] - start[first_indices][np.cumsum(is_group_start) - 1]
    values = shifts.flatten().to_numpy() + np.repeat(start_deltas, counts)
    offsets = lengths_to_offsets(counts)[np.append(is_group_start, True)]
    merged_shifts = pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32)
    )
    return pa.record_batch(
        [*regions.drop_columns("shifts").take(first_indices).columns, merged_shifts],
        regions.column_names,
    )


def _split_skewed_routes(regions: DataFrame, method: DedupStrategy) -> DataFrame:
    """Split the regions of skewed routes into individual windows, routed by a hash of their full content."""
    pending_df = regions.filter(~col("later"))
    total_bytes = F.sum(col("end") - col("start"))
    bytes_per_task = (pending_df.agg(total_bytes).first()[0] or 0) / int(
        regions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = min(
        max(_HOT_SHARE * bytes_per_task, _SMALL_ROUTE_BYTES), method.route_bytes
    )
    skewed_routes_df = materialize(
        pending_df.groupBy("route")
        .agg(total_bytes.alias("load"))
        .filter(col("load") > skew_threshold)
    )
    if not skewed_routes_df.count():
        return regions
    joined_df = lookup(regions, skewed_routes_df, ["route"], "left")
    is_skewed = col("load").isNotNull() & ~col("later")
    windows_df = joined_df.filter(is_skewed).mapInArrow(
        partial(_split_into_windows, method), _REGION_TEXT_SCHEMA
    )
    return (
        joined_df.filter(~is_skewed)
        .drop("load")
        .unionByName(_mark_duplicate_regions(windows_df, method))
    )


def _split_into_windows(
    method: DedupStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _TEXT_PER_BLOCK // 16):
        key, row, start, length = _locate_spans(method.single_windows, block)
        text = to_binary_array(
            block.data[expand_ranges(block.offsets[row] + start, length)],
            np.append(0, np.cumsum(length)),
        )
        start = start + block.rows["start"].to_numpy()[row]
        region_columns = {
            "doc_id": block.ids[row],
            "route": key.view(np.int64),
            "start": start,
            "end": start + length,
        }
        windows = pa.record_batch(
            {**region_columns, "text": text, "shifts": block.rows["shifts"].take(row)}
        )
        yield windows if "start" in method.order else _deduplicate_regions(windows)


def _match_shards(
    method: DedupStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match a partition sorted by route one shard at a time, never splitting a route across shards."""
    blocks = iter_blocks(batches, _TEXT_PER_BLOCK)
    next_block = next(blocks, None)

    def iter_shard_blocks() -> Iterator[Block]:
        nonlocal next_block
        shard_size, last_route = 0, None
        while next_block is not None and shard_size < method.shard_bytes:
            yield next_block
            shard_size, last_route = (
                shard_size + len(next_block.data),
                next_block.rows["route"][-1].as_py(),
            )
            next_block = next(blocks, None)
        while next_block is not None and (
            num_route_rows := np.count_nonzero(
                next_block.rows["route"].to_numpy() == last_route
            )
        ):
            yield from iter_blocks([next_block.rows[:num_route_rows]])
            next_block = next(
                iter_blocks([next_block.rows[num_route_rows:]]), None
            ) or next(blocks, None)

    while next_block is not None:
        yield from method.match(iter_shard_blocks())
