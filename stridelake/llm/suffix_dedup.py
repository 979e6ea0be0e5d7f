"""Deduplicate byte substrings across documents using suffix arrays.

Spark groups candidate matches into shards (see :mod:`.repeats`; a window's anchor is its minimizer, the substring
with the smallest hash). Each shard's suffixes are ordered by external-memory induced sorting (see
:mod:`.induced_sorting`), which makes equal substrings adjacent. LCP values mark the boundaries between groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.llm.blocks import (
    Block,
    as_bytes,
    to_binary_array,
    iter_blocks,
    sliding_uint64,
    lengths_to_offsets,
    slice_block,
    expand_ranges,
    mark_run_starts,
)
from stridelake.llm.corpus import select_texts
from stridelake.llm.disk_queue import ScratchAllocator
from stridelake.llm.induced_sorting import iter_sorted_suffixes
from stridelake.llm.repeats import (
    Anchors,
    kept_byte_mask,
    merge_repeated_ranges,
    find_window_runs,
    with_duplicate_spans,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The region separator is not needed for correctness. It breaks up runs of a single byte, which are slow to sort.
_SEPARATOR = np.array([0xFF, 0xFE], np.uint8)
_MARKS_PER_CHUNK = 1 << 20
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 3 << 20,
    memory_bytes: int = 80 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` ranges and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_length`` bytes that also occurs in a
    document with a smaller id. Matches may overlap, never cross document boundaries, and are found in the original
    input, before any removal. Ranges are maximal and end-exclusive, and may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the maximum text, other
    columns are ignored, and empty input returns no rows. Shards hold ``shard_bytes`` of text, or up to 17 times
    that when a large amount of text must be co-located. The sort's queues are disk-backed, as is any of its arrays
    larger than ``memory_bytes``.
    """
    if min_length < 1:
        raise ValueError("A string needs at least one byte.")
    strategy = SuffixArrays(
        min_length, shard_bytes, 16 * shard_bytes, ScratchAllocator(memory_bytes)
    )
    return with_duplicate_spans(as_bytes(select_texts(docs)), strategy).mapInArrow(
        _without_repeats, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class SuffixArrays:
    """The :class:`~stridelake.llm.repeats.Method` for strings of ``width`` bytes."""

    width: int
    shard_bytes: int
    route_bytes: int
    scratch: ScratchAllocator
    order = ("doc_id",)

    def slices(self, block: Block, size: int) -> Iterator[tuple[int, Block]]:
        return (
            (offset, slice_block(block, offset, offset + size + self.width - 1))
            for offset in range(0, len(block.data), size)
        )

    def anchors(self, block: Block) -> Anchors:
        return self._anchored(block, max(self.width * 3 // 5, 1))

    def single_windows(self, block: Block) -> Anchors:
        return self._anchored(block, self.width)

    def match(self, shard: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        text, doc_ids, lengths, copy_counts, copy_starts = self._concatenate(shard)
        offsets = lengths_to_offsets(lengths + len(_SEPARATOR))[:-1]
        copy_offsets = lengths_to_offsets(copy_counts)
        duplicate_mask = self._later_strings(
            text, doc_ids, offsets, offsets + lengths - self.width
        )
        for chunk_start in range(0, len(text), _MARKS_PER_CHUNK):
            run_bounds = chunk_start + np.flatnonzero(
                np.diff(
                    duplicate_mask[chunk_start : chunk_start + _MARKS_PER_CHUNK],
                    prepend=False,
                    append=False,
                )
            )
            region_idx = np.searchsorted(offsets, run_bounds[::2], side="right") - 1
            span_idx = np.repeat(np.arange(len(region_idx)), copy_counts[region_idx])
            shift = (
                copy_starts[
                    expand_ranges(copy_offsets[region_idx], copy_counts[region_idx])
                ]
                - offsets[region_idx[span_idx]]
            )
            start = run_bounds[2 * span_idx] + shift
            end = run_bounds[2 * span_idx + 1] - 1 + self.width + shift
            yield pa.record_batch(
                {"doc_id": doc_ids[region_idx[span_idx]], "start": start, "end": end}
            )

    def _anchored(self, block: Block, length: int) -> Anchors:
        """Key each window by the minimum hash of its ``length``-byte substrings."""
        n_substrings = len(block.data) - length + 1
        if len(block.data) < self.width:
            return Anchors(np.empty(0, np.uint64), block.offsets[:0], block.offsets[:0])
        packed_bytes = sliding_uint64(block.data) << np.uint64(8 * max(8 - length, 0))
        keys = np.zeros(n_substrings, np.uint64)
        for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
            keys ^= keys >> np.uint64(29)
            keys += packed_bytes[offset : offset + n_substrings]
            keys *= _HASH_MULTIPLIER
        current_width = length
        while current_width < self.width:
            step = min(current_width - length + 1, self.width - current_width)
            keys = np.minimum(keys[:-step], keys[step:])
            current_width = current_width + step
        first, last = find_window_runs(mark_run_starts(keys), block.offsets, self.width)
        return Anchors(keys[first], first, last + self.width)

    def _concatenate(self, shard: Iterator[Block]) -> tuple[np.ndarray, ...]:
        """Return a shard's concatenated text, each region's doc id, length and copy count, and each copy's start."""
        text = self.scratch.array((self.shard_bytes,), np.uint8)
        size = 0
        regions = []
        for block in shard:
            ends = block.offsets[1:]
            chunk = np.insert(
                block.data,
                np.repeat(ends, len(_SEPARATOR)),
                np.tile(_SEPARATOR, len(ends)),
            )
            if size + len(chunk) > len(text):
                text, old_text = (
                    self.scratch.array((2 * (size + len(chunk)),), np.uint8),
                    text[:size],
                )
                text[:size] = old_text
            text[size : size + len(chunk)] = chunk
            size += len(chunk)
            copy_counts = block.rows["shifts"].value_lengths().to_numpy()
            copy_starts = (
                np.repeat(block.rows["start"].to_numpy(), copy_counts)
                + block.rows["shifts"].flatten().to_numpy()
            )
            regions.append(
                (block.ids.copy(), np.diff(block.offsets), copy_counts, copy_starts)
            )
        return text[:size], *map(np.concatenate, zip(*regions))

    def _later_strings(
        self,
        text: np.ndarray,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        last_starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of positions whose substring fits within a region and also occurs in an earlier document."""
        duplicate_mask = self.scratch.array((len(text),), np.bool_)
        pending = []
        for positions, lcp in iter_sorted_suffixes(text, self.scratch, self.width):
            # A group of equal substrings can span batches. Occurrences in the earliest document seen so far stay
            # pending, and one is carried over to represent them all.
            representative = pending[0][:1] if pending else positions[:0]
            group_ids = np.append(
                np.zeros_like(representative), np.cumsum(lcp < self.width)
            )
            positions = np.append(representative, positions)
            last_group = group_ids[-1]
            is_candidate = (np.bincount(group_ids)[group_ids] > 1) | (
                group_ids == last_group
            )
            positions = positions[is_candidate]
            group_ids = group_ids[is_candidate]
            region_idx = np.searchsorted(offsets, positions, side="right") - 1
            in_region = positions <= last_starts[region_idx]
            positions = positions[in_region]
            group_ids = group_ids[in_region]
            candidate_doc_ids = doc_ids[region_idx[in_region]]
            min_doc_ids = np.full(last_group + 1, np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, candidate_doc_ids)
            is_duplicate = candidate_doc_ids > min_doc_ids[group_ids]
            duplicate_mask[positions[is_duplicate]] = True
            found_earlier_doc = duplicate_mask[representative].any()
            for pending_positions in pending if found_earlier_doc else ():
                duplicate_mask[pending_positions] = True
            if found_earlier_doc or last_group:
                pending.clear()
            if len(
                pending_positions := positions[
                    ~is_duplicate & (group_ids == last_group)
                ]
            ):
                pending.append(pending_positions)
        return duplicate_mask


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        start, end = merge_repeated_ranges(block)
        span_offsets = np.searchsorted(start, block.offsets)
        cumulative_removed = lengths_to_offsets(end - start)[span_offsets]
        shift = np.repeat(block.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [start - shift, end - shift], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.offsets),
                "n_removed": np.diff(cumulative_removed),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": to_binary_array(
                    block.data[kept_byte_mask(block, start, end)],
                    block.offsets - cumulative_removed,
                ),
            }
        )
