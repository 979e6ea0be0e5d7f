"""Induced suffix sorting with priority queues, based on Bingmann, Fischer and Osipov (2013).

A suffix is *L-type* if it is greater than the next one, otherwise *S-type*; an *LMS* (leftmost S-type) suffix is an
S-type suffix that follows an L-type one. Given the sorted LMS suffixes, one ascending scan sorts all L-type suffixes:
each popped suffix pushes its predecessor in the text, keyed by the predecessor's first symbol and its own rank.
A symmetric descending scan sorts the S-type suffixes. The same two scans, seeded with unsorted LMS suffixes, name the
LMS substrings. The reduced string of names, at most half as long, is sorted recursively until all names are unique.

The tuples also carry the longest common prefix (LCP) length of a suffix and its neighbour, induced along with the
order. All tuples pass through :class:`~.disk_queue.DiskQueue`. The text and the reduced strings need random
access, and are memory-mapped if they are large.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stridelake.llm.blocks import expand_ranges, mark_run_starts
from stridelake.llm.disk_queue import DiskQueue, ScratchAllocator

MAX_LENGTH = 2**30
_CHUNK = 1 << 16
_GENERATIONS = 8
_COMPARED_AT_ONCE = 64

# A key packs a symbol, a bit that sorts seeds after induced suffixes, and a rank. A value packs a position and an LCP.
# Suffixes induced within the current step have no rank yet, and use placeholder ranks starting at _UNRANKED.
_LOW = 2**32 - 1
_UNRANKED = 2**31
_NO_TARGET = 2**31 - 1


class SuffixBatch(NamedTuple):
    """Consecutive suffixes from a scan. During naming, suffixes of equal rank are equal up to the next LMS position."""

    position: np.ndarray
    rank: np.ndarray
    lcp: np.ndarray
    is_seed: np.ndarray
    induces: np.ndarray


def iter_sorted_suffixes(
    text: np.ndarray, scratch: ScratchAllocator, lcp_limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes of a byte string in descending order, as batches of positions and LCP values.

    Each LCP value is the length of the prefix shared with the previously yielded suffix, capped at ``lcp_limit``.
    """
    if len(text) > MAX_LENGTH:
        raise ValueError(f"A text may have at most {MAX_LENGTH} bytes.")
    if len(text):
        for suffixes in _sort_suffixes(text, 256, scratch, lcp_limit):
            yield suffixes.position, suffixes.lcp


def compute_lcp(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP of each pair of suffixes by direct comparison, capped at ``limit``."""
    lcp = np.zeros(len(a), np.int64)
    max_lcp = np.minimum(len(text) - np.maximum(a, b), limit)
    for step in (min(limit, _COMPARED_AT_ONCE, len(text)), 1):
        windows = sliding_window_view(text, step)
        active = np.arange(len(a))
        while len(active := active[lcp[active] + step <= max_lcp[active]]):
            mismatches = (
                windows[a[active] + lcp[active]] != windows[b[active] + lcp[active]]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[active] += np.where(all_equal, step, first_mismatch)
            max_lcp[active[~all_equal]], active = 0, active[all_equal]
    return lcp


def _sort_suffixes(
    text: np.ndarray, alphabet_size: int, scratch: ScratchAllocator, lcp_limit: int
) -> Iterator[SuffixBatch]:
    lms_positions = _find_lms_positions(text, scratch)
    return _induce(
        text,
        alphabet_size,
        _sort_lms_suffixes(text, alphabet_size, lms_positions, scratch),
        scratch,
        lcp_limit,
    )


def _find_lms_positions(text: np.ndarray, scratch: ScratchAllocator) -> np.ndarray:
    """Return the LMS positions, where the symbol decreases and the next change is an increase."""
    lms_positions = scratch.array((len(text) // 2 + 1,), np.int32)
    count = 0
    change_positions = np.empty(0, np.int64)
    is_decrease = np.empty(0, bool)
    for start in range(0, len(text), _CHUNK):
        chunk = text[start : start + _CHUNK + 1]
        offsets = np.flatnonzero(chunk[1:] != chunk[:-1])
        change_positions = np.append(change_positions[-1:], start + offsets + 1)
        is_decrease = np.append(is_decrease[-1:], chunk[offsets + 1] < chunk[offsets])
        chunk_lms = change_positions[:-1][is_decrease[:-1] & ~is_decrease[1:]]
        lms_positions[count : count + len(chunk_lms)] = chunk_lms
        count += len(chunk_lms)
    return lms_positions[:count]


def _sort_lms_suffixes(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    scratch: ScratchAllocator,
) -> Iterator[np.ndarray]:
    """Yield batches of LMS positions in descending suffix order."""
    if not len(lms_positions):
        return
    name_table, num_names, last_rank = (
        scratch.array((len(text) // 2 + 1,), np.int32),
        0,
        -1,
    )
    for suffixes in _induce(
        text, alphabet_size, _batches(lms_positions), scratch, 0, naming=True
    ):
        is_lms = ~suffixes.is_seed & ~suffixes.induces & (suffixes.position > 0)
        if len(rank := suffixes.rank[is_lms]):
            names = num_names + np.cumsum(rank != np.append(last_rank, rank[:-1]))
            name_table[suffixes.position[is_lms] // 2] = names
            num_names, last_rank = int(names[-1]), rank[-1]
    reduced_text = scratch.array((len(lms_positions),), np.int32)
    for chunk, positions in zip(_batches(reduced_text), _batches(lms_positions)):
        chunk[:] = num_names - name_table[positions // 2]
    del name_table

    if num_names == len(reduced_text):
        index_by_name = scratch.array((num_names,), np.int32)
        for start in range(0, num_names, _CHUNK):
            chunk = reduced_text[start : start + _CHUNK]
            index_by_name[chunk] = start + np.arange(len(chunk))
        order = _batches(index_by_name[::-1])
    else:
        order = _rebatch(
            suffixes.position
            for suffixes in _sort_suffixes(reduced_text, num_names, scratch, 0)
        )
    for indices in order:
        yield lms_positions[indices]


def _induce(
    text: np.ndarray,
    alphabet_size: int,
    lms_batches: Iterable[np.ndarray],
    scratch: ScratchAllocator,
    lcp_limit: int,
    naming: bool = False,
) -> Iterator[SuffixBatch]:
    """Induce L-type suffixes from LMS suffixes in an ascending scan, then yield the descending scan they seed."""
    ascending_scan = _InductionScan(text, None, scratch, lcp_limit)
    count = 0
    prev_position = 0
    for batch in lms_batches:
        position = batch.astype(np.int64)
        lcp = (
            compute_lcp(
                text, position, np.append(prev_position, position[:-1]), lcp_limit
            )
            if lcp_limit
            else 0
        )
        ascending_scan.push(
            position,
            0 if naming else _LOW - count - np.arange(len(position)),
            lcp,
            seeds=True,
        )
        count = count + len(position)
        prev_position = position[-1]
    ascending_scan.push(np.array([len(text) - 1]), 0, 0, seeds=False)

    descending_scan = _InductionScan(text, alphabet_size - 1, scratch, lcp_limit)
    for suffixes in ascending_scan:
        seed_mask = (
            ~suffixes.is_seed & ~suffixes.induces if naming else ~suffixes.is_seed
        )
        descending_scan.push(
            suffixes.position[seed_mask],
            _LOW - suffixes.rank[seed_mask],
            suffixes.lcp[seed_mask],
            seeds=True,
        )
    del ascending_scan
    yield from descending_scan


class _InductionScan:
    """One pass over a suffix queue: ascending if ``top`` is None, otherwise descending by using ``top - symbol``.

    Seeds come from a pass in the opposite direction, so each carries its LCP with the next seed in this pass.
    """

    def __init__(
        self,
        text: np.ndarray,
        top: int | None,
        scratch: ScratchAllocator,
        lcp_limit: int,
    ):
        self.text = text
        self.top = top
        self.lcp_limit = lcp_limit
        self.queue = DiskQueue(scratch, len(text))
        # LCP values are induced row by row, and only for byte strings, whose few buckets give large batches anyway.
        self.run_lengths = (
            _compute_run_lengths(text, scratch) if text.itemsize > 1 else None
        )
        self.last_key = -1
        self.last_rank = 0
        self.last_position = 0
        self.last_carried = 0
        # For each byte value, the minimum LCP since a suffix starting with that byte was last induced.
        self.least_since = np.zeros(256, np.int64)

    def symbols(self, position: np.ndarray) -> np.ndarray:
        symbol = self.text.take(position).astype(np.int64)
        return symbol if self.top is None else self.top - symbol

    def push(
        self,
        position: np.ndarray,
        rank: np.ndarray | int,
        lcp: np.ndarray | int,
        seeds: bool,
    ) -> None:
        self.queue.push(
            (2 * self.symbols(position) + seeds) << 32 | rank, position << 32 | lcp
        )

    def __iter__(self) -> Iterator[SuffixBatch]:
        batch_size = 1024
        while len(rows := self.queue.peek(batch_size).view(np.int64)):
            key, position, target, is_new_rank, parents, children = (
                self._with_descendants(rows[:, 0], rows[:, 1] >> 32)
            )
            pending_key = np.maximum(target << 32 | _UNRANKED, key + 1)
            pending_key[parents] = _NO_TARGET << 32
            # Stop at the first row that could sort after a suffix induced by an earlier row but not in this batch.
            out_of_order = np.minimum.accumulate(pending_key)[:-1] <= key[1:]
            count = int(out_of_order.argmax()) + 1 if out_of_order.any() else len(key)
            batch_size = (
                2 * max(count, batch_size // 4, 64)
                if count < len(key)
                else max(2 * count, batch_size)
            )
            self.queue.pop(count - np.count_nonzero(children < count))
            position = position[:count]
            bucket = key[:count] >> 32
            induces = target[:count] < _NO_TARGET

            is_new_rank[0] = key[0] != self.last_key
            needs_push = induces.copy()
            needs_push[parents[children < count]] = False
            rank = self.last_rank + np.cumsum(is_new_rank[:count])
            sources = np.flatnonzero(needs_push)
            lcp, induced_lcp = np.zeros(count, np.int64), 0
            if self.lcp_limit:
                lcp = self._neighbour_lcp(position, bucket, rows[:count, 1] & _LOW)
                induced_lcp = self._induced_lcp(lcp, sources, target[sources] >> 1)
            self.last_key, self.last_rank, self.last_position = (
                key[count - 1],
                rank[-1],
                position[-1],
            )
            self.queue.push(
                target[sources] << 32 | rank[sources],
                position[sources] - 1 << 32 | induced_lcp,
            )
            yield SuffixBatch(position, rank, lcp, (bucket & 1).astype(bool), induces)

    def _targets(self, key: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the bucket into which each suffix induces its predecessor, or ``_NO_TARGET``, which sorts last."""
        target = 2 * self.symbols(position - 1)
        return np.where((target >= key >> 32) & (position > 0), target, _NO_TARGET)

    def _with_descendants(
        self, key: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend a batch from the queue with the suffixes it transitively induces within its own key range.

        Without this, the large alphabets at deeper recursion levels would limit each step to a few rows. Returns each
        row's key, position, target and whether it starts a new rank, then the parent and row indices of the new rows.
        """
        target = self._targets(key, position)
        num_roots = len(key)
        keys = [key]
        positions = [position]
        targets = [target]
        sources = []
        # Rows tied with the previous step's last key induce via the queue, so their children tie with that step's.
        expandable = (
            []
            if self.run_lengths is None
            else np.flatnonzero((target < key[-1] >> 32) & (key != self.last_key))
        )
        while len(expandable) and len(sources) < _GENERATIONS:
            # Induce each run of equal symbols at once. Runs are interleaved, with those continued from the queue first.
            start = positions[-1][expandable] - 1
            bucket = targets[-1][expandable]
            length = np.minimum(
                self.run_lengths[start], max(_CHUNK // len(expandable), 1)
            )
            depth = expand_ranges(np.zeros_like(start), length)
            continues_run = bucket == keys[-1][expandable] >> 32
            sources.append(np.repeat(expandable + sum(map(len, keys[:-1])), length))
            keys.append(
                np.repeat((bucket << 32 | _UNRANKED) + continues_run, length)
                + 2 * depth
            )
            positions.append(np.repeat(start, length) - depth)
            targets.append(self._targets(keys[-1], positions[-1]))
            expandable = np.flatnonzero(
                (targets[-1] < key[-1] >> 32) & (targets[-1] > keys[-1] >> 32)
            )
        if not sources:
            return (
                key,
                position,
                target,
                mark_run_starts(key),
                position[:0],
                position[:0],
            )

        # New suffixes sort after the queued ones in their bucket, with ties broken by their ancestors' keys.
        key, source = np.concatenate(keys), np.concatenate(
            [np.arange(num_roots), *sources]
        )
        lineage = [np.arange(num_roots, len(key))]
        parent = np.where(
            mark_run_starts(source[num_roots:]), source[num_roots:], lineage[0] - 1
        )
        for _ in sources:
            lineage.append(source[lineage[-1]])
        order = np.lexsort([key[generation] for generation in reversed(lineage)])
        new_rows = num_roots + order
        insert_indices = np.searchsorted(keys[0], key[new_rows])
        is_new_rank = np.insert(
            mark_run_starts(keys[0]),
            insert_indices,
            mark_run_starts(*(key[generation[order]] for generation in lineage)),
        )
        merged_order = np.insert(np.arange(num_roots), insert_indices, new_rows)
        inverse_order = np.empty(len(key), np.int64)
        inverse_order[merged_order] = np.arange(len(key))
        position = np.concatenate(positions)[merged_order]
        target = np.concatenate(targets)[merged_order]
        return (
            key[merged_order],
            position,
            target,
            is_new_rank,
            inverse_order[parent[order]],
            inverse_order[new_rows],
        )

    def _neighbour_lcp(
        self, position: np.ndarray, bucket: np.ndarray, carried_lcp: np.ndarray
    ) -> np.ndarray:
        """Return each LCP with the previously popped suffix. Only a bucket's first suffix needs direct comparison."""
        lcp = np.where(
            bucket & 1, np.append(self.last_carried, carried_lcp[:-1]), carried_lcp
        )
        bucket_starts = np.flatnonzero(
            bucket != np.append(self.last_key >> 32, bucket[:-1])
        )
        if len(bucket_starts):
            prev_position = np.where(
                bucket_starts > 0, position[bucket_starts - 1], self.last_position
            )
            lcp[bucket_starts] = compute_lcp(
                self.text, position[bucket_starts], prev_position, self.lcp_limit
            )
        if self.last_key < 0:
            lcp[0] = 0
        self.last_carried = carried_lcp[-1]
        return lcp

    def _induced_lcp(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of consecutive induced suffixes in a bucket as 1 + the minimum LCP between their sources."""
        order = np.argsort(symbols.astype(np.uint8), kind="stable")
        source, symbol = sources[order], symbols[order]
        is_run_start = mark_run_starts(symbol)
        is_run_end = np.roll(is_run_start, -1)
        min_lcp = _query_range_minima(
            lcp,
            np.where(is_run_start, 0, np.roll(source, 1) + 1),
            source + 1,
            self.lcp_limit,
        )
        min_lcp[is_run_start] = np.minimum(
            min_lcp[is_run_start], self.least_since[symbol[is_run_start]]
        )

        reverse_cummin = np.append(
            np.minimum.accumulate(lcp[::-1])[::-1], self.lcp_limit
        )
        np.minimum(self.least_since, reverse_cummin[0], out=self.least_since)
        self.least_since[symbol[is_run_end]] = reverse_cummin[source[is_run_end] + 1]
        induced_lcp = np.empty_like(min_lcp)
        induced_lcp[order] = np.minimum(min_lcp + 1, self.lcp_limit)
        return induced_lcp


def _compute_run_lengths(text: np.ndarray, scratch: ScratchAllocator) -> np.ndarray:
    """Return the length of the run of equal symbols ending at each position, resetting at chunk boundaries."""
    lengths = scratch.array((len(text),), np.int32)
    for chunk, symbols in zip(_batches(lengths), _batches(text)):
        offsets = np.arange(len(chunk), dtype=np.int32)
        chunk[:] = (
            offsets + 1 - np.maximum.accumulate(offsets * mark_run_starts(symbols))
        )
    return lengths


def _query_range_minima(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, limit: int
) -> np.ndarray:
    """Return the minimum of each range ``low:high`` using a sparse table. Ranges must be non-empty."""
    level = np.frexp(high - low)[1] - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), np.min_scalar_type(limit))
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    return np.minimum(table[level, low], table[level, high - (1 << level)]).astype(
        np.int64
    )


def _batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (values[start : start + _CHUNK] for start in range(0, len(values), _CHUNK))


def _rebatch(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small batches into larger ones to amortize the per-batch overhead."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (size := size + len(batch)) >= _CHUNK:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
