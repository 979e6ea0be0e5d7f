"""Deduplicate repeated word sequences using recompression (Jeż, 2015).

Each round has two steps: run compression replaces each run of equal symbols with one symbol, and pair compression
merges each adjacent left/right pair, with symbols reassigned to left or right every round. Symbol ids and sides
are derived from content hashes, so all tasks assign the same ids without a shuffle per round. Two copies of a
passage therefore have the same parse except near their boundaries.

Each symbol tracks its *context*, the range of words that determines it. Every occurrence of the context produces
the same symbol. A window's anchor is the highest symbol whose context fits inside it, so equal windows have the
same anchor. Spark finds the shared anchors (see :mod:`.repeats`) and co-locates the surrounding text.

That text is recompressed again with collision-free, dictionary-encoded ids. Candidate duplicates are verified
level by level: both copies must match on their few boundary symbols, and the interior is compared at the next
level. Verification therefore takes a few comparisons per level, regardless of the duplicate's length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count as count_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stridelake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    as_bytes,
    iter_blocks,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    slice_block,
    mark_run_starts,
    iter_slices,
    extract_words,
    find_word_bounds,
    hash_words,
)
from stridelake.llm.corpus import select_texts
from stridelake.llm.repeats import (
    Anchors,
    kept_byte_mask,
    merge_repeated_ranges,
    find_window_runs,
    with_duplicate_spans,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_RANK_BITS = np.uint64(8)
_NO_ANCHOR = np.iinfo(np.uint64).max


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 20, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window of
    ``window_words`` words that also occurs in a document with a smaller id or earlier in the same document.
    Windows are matched against the original input, before any removal. Remaining words are joined by single spaces.

    Null or empty text has no words. Rows with a null id are dropped, duplicate ids keep the maximum text, other
    columns are ignored, and empty input returns no rows. Each task matches ``shard_bytes`` of text at a time, or
    at most three times that amount.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    spans_df = with_duplicate_spans(
        as_bytes(select_texts(docs)),
        Recompression(window_words, shard_bytes, 2 * shard_bytes),
    )
    deduped_df = spans_df.mapInArrow(
        _without_repeats, "doc_id bigint, n_words bigint, n_removed bigint, text binary"
    )
    return deduped_df.withColumn("text", deduped_df["text"].cast("string"))


class Symbols(NamedTuple):
    """A parse of a block's words. Each symbol spans from ``start`` to the next symbol and has context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the parse after each round. Contexts that depend on words outside the block extend past its bounds."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions, positions + 1)
    padded_words = np.pad(words, 1)
    for round_idx in range(rounds):
        symbols = _compress_pairs(
            _compress_runs(symbols, padded_words), len(words), round_idx
        )
        yield symbols


def _compress_runs(symbols: Symbols, padded_words: np.ndarray) -> Symbols:
    count = len(padded_words) - 2
    is_run_start = mark_run_starts(symbols.name)
    if not is_run_start.all():
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(is_run_start)).astype(np.uint64)
        symbol_ids = symbols.name[run_starts]
        symbol_ids = np.where(
            run_lengths > 1, mix64(symbol_ids + run_lengths), symbol_ids
        )
        low = np.minimum.reduceat(symbols.low, run_starts)
        high = np.maximum.reduceat(symbols.high, run_starts)
        symbols = Symbols(symbol_ids, symbols.start[run_starts], low, high)
    # One word of context on each side determines the run boundary, unless it could be part of another repetition.
    start = symbols.start
    end = np.append(symbols.start[1:], np.int32(count))
    prev_word = padded_words[start]
    first_word = padded_words[start + 1]
    last_word = padded_words[end]
    next_word = padded_words[end + 1]
    low = np.where(
        prev_word == last_word, np.append(np.int32(-1), symbols.low[:-1]), start - 1
    )
    high = np.where(
        next_word == first_word,
        np.append(symbols.high[1:], np.int32(count + 1)),
        end + 1,
    )
    return symbols._replace(
        low=np.minimum(symbols.low, low), high=np.maximum(symbols.high, high)
    )


def _compress_pairs(symbols: Symbols, count: int, round_idx: int) -> Symbols:
    symbol_ids, start, low, high = symbols
    is_left = (symbol_ids >> np.uint64(round_idx % 64) & np.uint64(1)).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    keep_idx = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    # Pairing depends on the next symbol for a left symbol, and on the previous symbol for a right symbol.
    next_low = np.append(low[1:], low[-1])
    next_high = np.append(high[1:], np.int32(count + 1))
    prev_low = np.append(np.int32(-1), low[:-1])
    prev_high = np.append(high[0], high[:-1])
    low = np.minimum(low, np.where(is_left, next_low, prev_low))[keep_idx]
    high = np.maximum(high, np.where(is_left, next_high, prev_high))[keep_idx]
    new_ids = symbol_ids[keep_idx]
    pair_idx = np.flatnonzero(is_pair_start[keep_idx])
    new_ids[pair_idx] = mix64(
        new_ids[pair_idx] * _HASH_MULTIPLIER + symbol_ids[keep_idx[pair_idx] + 1]
    )
    return Symbols(new_ids, start[keep_idx], low, high)


@dataclass(frozen=True)
class Recompression:
    """The :class:`~stridelake.llm.repeats.Method` for windows of ``width`` words."""

    width: int
    shard_bytes: int
    route_bytes: int
    order = ("doc_id", "start")

    def slices(self, block: Block, size: int) -> Iterator[tuple[int, Block]]:
        start = 0
        for offset, chunk in iter_slices(block, size):
            overlapping_chunk = slice_block(block, start, offset + len(chunk.data))
            yield start, overlapping_chunk
            word_starts = np.append(
                find_word_bounds(overlapping_chunk)[0], len(overlapping_chunk.data)
            )
            start += int(word_starts[max(len(word_starts) - self.width, 0)])

    def anchors(self, block: Block) -> Anchors:
        return self._anchored(block, rounds=self.width.bit_length())

    def single_windows(self, block: Block) -> Anchors:
        return self._anchored(block, rounds=0)

    def match(self, shard: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches([block.rows for block in shard])
        block = Block(rows, *flatten_bytes(rows["text"]))
        starts, ends, offsets = find_word_bounds(block)
        row_idx = np.repeat(np.arange(len(rows)), np.diff(offsets))
        window_starts = np.flatnonzero(
            np.arange(len(row_idx)) + self.width <= offsets[row_idx + 1]
        )
        row_idx = row_idx[window_starts]
        shift = (rows["start"].to_numpy() - block.offsets[:-1])[row_idx]
        start = starts[window_starts] + shift
        end = ends[window_starts + self.width - 1] + shift

        words = (
            extract_words(block.data, starts, ends)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        duplicate_idx = self._later_windows(
            words,
            window_starts,
            np.unique(block.ids, return_inverse=True)[1][row_idx] << 32 | start,
        )
        is_run_start = mark_run_starts(
            window_starts[duplicate_idx] - np.arange(len(duplicate_idx)),
            row_idx[duplicate_idx],
        )
        first = duplicate_idx[is_run_start]
        last = duplicate_idx[np.roll(is_run_start, -1)]
        yield pa.record_batch(
            {
                "doc_id": block.ids[row_idx[first]],
                "start": start[first],
                "end": end[last],
            }
        )

    def _later_windows(
        self, words: np.ndarray, window_starts: np.ndarray, place: np.ndarray
    ) -> np.ndarray:
        """Return the indices of windows that duplicate a window with a smaller sort key (``place``).

        Windows are grouped by hash to find candidate first occurrences, and windows that are consecutive in both
        copies are merged into one span. A span that fails verification indicates a hash collision, so the search
        is retried with a new seed.
        """
        for seed in count_from():
            group_ids = np.unique(
                _window_hashes(words, self.width, seed)[window_starts],
                return_inverse=True,
            )[1]
            min_sort_key = np.full(len(window_starts), np.iinfo(np.int64).max)
            first_occurrence = np.empty(len(window_starts), np.int64)
            np.minimum.at(min_sort_key, group_ids, place)
            is_first = place == min_sort_key[group_ids]
            first_occurrence[group_ids[is_first]] = window_starts[is_first]
            duplicate_idx = np.flatnonzero(~is_first)
            copy_starts = window_starts[duplicate_idx]
            source_starts = first_occurrence[group_ids[duplicate_idx]]
            run_starts = np.flatnonzero(
                mark_run_starts(
                    copy_starts - np.arange(len(duplicate_idx)),
                    copy_starts - source_starts,
                )
            )
            lengths = np.diff(run_starts, append=len(duplicate_idx)) + self.width - 1
            if verify_repeats(
                words, copy_starts[run_starts], source_starts[run_starts], lengths
            ).all():
                return duplicate_idx

    def _anchored(self, block: Block, rounds: int) -> Anchors:
        starts, ends, offsets = find_word_bounds(block)
        if len(starts) < self.width:
            return Anchors(np.empty(0, np.uint64), starts[:0], ends[:0])
        keys, is_run_start = self._window_keys(
            hash_words(block.data, starts, ends), rounds
        )
        first, last = find_window_runs(is_run_start, offsets, self.width)
        return Anchors(keys[first], starts[first], ends[last + self.width - 1])

    def _window_keys(
        self, words: np.ndarray, rounds: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor key and a mask of the windows that start a run.

        The anchor is the longest symbol with a suitably sized context inside the window. Its key packs a rank (lower
        for longer symbols) into the high bits and the context hash into the low bits. Windows without an anchor
        fall back to a hash of all their words. A run starts when the key changes or another occurrence of it enters
        the window, which always happens between two equal windows.
        """
        hasher, count = _RangeHasher(words), len(words)
        candidates = [
            (np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.uint64))
        ]
        for symbols in recompress(words, rounds):
            context_sizes = symbols.high - symbols.low
            symbol_lengths = np.diff(symbols.start, append=count)
            eligible = (
                (context_sizes >= self.width * 2 // 5)
                & (context_sizes <= self.width * 3 // 4)
                & (symbols.low >= 0)
            )
            eligible = np.flatnonzero(eligible & (symbols.high <= count))
            low = symbols.low[eligible]
            rank = 254 - np.minimum(symbol_lengths[eligible], 254).astype(np.uint64)
            keys = (
                rank << (np.uint64(64) - _RANK_BITS)
                | hasher.of(low, symbols.high[eligible]) >> _RANK_BITS
            )
            candidates.append((low, context_sizes[eligible], keys))
        low, context_sizes, keys = map(np.concatenate, zip(*candidates))

        min_keys = np.full(count + 1, _NO_ANCHOR, np.uint64)
        for length in range(1, self.width + 1):
            min_keys = np.minimum(min_keys[:-1], min_keys[1:])
            candidate_idx = np.flatnonzero(context_sizes == length)
            np.minimum.at(min_keys, low[candidate_idx], keys[candidate_idx])
        unanchored_idx = np.flatnonzero(min_keys == _NO_ANCHOR)
        min_keys[unanchored_idx] = hasher.of(
            unanchored_idx, unanchored_idx + self.width
        )
        is_run_start = mark_run_starts(min_keys)
        first_window = np.maximum(low + context_sizes - self.width, 0)
        is_run_start[unanchored_idx] = is_run_start[
            first_window[min_keys[first_window] == keys]
        ] = True
        return min_keys, is_run_start


class _RangeHasher:
    """Polynomial rolling hash over arbitrary word ranges, computed from prefix sums."""

    def __init__(self, words: np.ndarray):
        self.sums = np.append(
            np.uint64(0),
            np.cumsum(words * np.cumprod(np.full(len(words), _HASH_MULTIPLIER))),
        )
        self.inverse_powers = np.cumprod(np.full(len(words), _HASH_MULTIPLIER_INVERSE))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix64((self.sums[high] - self.sums[low]) * self.inverse_powers[low])


def verify_repeats(
    words: np.ndarray, first: np.ndarray, second: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each pair of spans starting at ``first`` and ``second`` is equal. Lengths must be at least 1."""
    is_equal = np.ones(len(lengths), bool)
    active_idx = np.arange(len(lengths))
    low = np.stack([first, second])
    high = low + lengths - 1
    for symbol_ids, is_parent_start in _iter_exact_levels(words):
        if not len(active_idx):
            return is_equal
        parent = np.cumsum(is_parent_start) - 1
        bounds = np.append(np.flatnonzero(is_parent_start), len(is_parent_start))
        # A parent boundary depends only on a symbol and its predecessor, so equal spans split identically into
        # a head and a tail, each within one run or pair, with complete next-level symbols in between.
        head_end = np.minimum(bounds[parent[low] + 1] - 1, high)
        tail_start = np.maximum(bounds[parent[high]], low)
        endpoints = np.stack([low, head_end, tail_start, high])
        signatures = np.concatenate([endpoints - low, symbol_ids[endpoints]])
        is_equal[active_idx] = (signatures[:, 0] == signatures[:, 1]).all(axis=0)
        low, high = parent[low] + 1, parent[high] - 1
        is_active = is_equal[active_idx] & (low[0] <= high[0])
        active_idx = active_idx[is_active]
        low = low[:, is_active]
        high = high[:, is_active]


def _iter_exact_levels(
    symbol_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's collision-free symbol ids and a mask of the symbols that start a next-level symbol."""
    for round_idx in count_from():
        yield symbol_ids, (is_parent_start := mark_run_starts(symbol_ids))
        run_starts = np.flatnonzero(is_parent_start)
        symbol_ids = _assign_symbol_ids(
            symbol_ids[run_starts], np.diff(run_starts, append=len(symbol_ids)) - 1
        )
        is_left = (
            mix64(symbol_ids.view(np.uint64) + np.uint64(round_idx << 32))
            & np.uint64(1)
        ).astype(bool)
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        yield symbol_ids, (is_parent_start := ~np.roll(is_pair_start, 1))
        symbol_ids = _assign_symbol_ids(
            symbol_ids[is_parent_start],
            np.where(is_pair_start, np.roll(symbol_ids, -1) + 1, 0)[is_parent_start],
        )


def _assign_symbol_ids(symbol_ids: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Assign a new id to each distinct (id, suffix) pair in place. Unmerged symbols (suffix 0) keep their id."""
    merged_idx = np.flatnonzero(suffixes)
    symbol_ids[merged_idx] = (
        symbol_ids.max()
        + 1
        + np.unique(
            symbol_ids[merged_idx] << 32 | suffixes[merged_idx], return_inverse=True
        )[1]
    )
    return symbol_ids


def _window_hashes(words: np.ndarray, width: int, seed: int) -> np.ndarray:
    hashes = mix64(words.view(np.uint64) + np.uint64(seed << 32))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_width = current_width + step
    return hashes


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        byte_mask = kept_byte_mask(block, *merge_repeated_ranges(block))
        n_words = 0
        n_kept = 0
        texts = []
        for offset, chunk in iter_slices(block, BLOCK_BYTES // 4):
            starts, ends, offsets = find_word_bounds(chunk)
            word_mask = byte_mask[offset + starts]
            kept_offsets = lengths_to_offsets(word_mask)[offsets]
            n_words = n_words + np.diff(offsets)
            n_kept = n_kept + np.diff(kept_offsets)
            texts.append(
                _join_words(
                    extract_words(chunk.data, starts[word_mask], ends[word_mask]),
                    kept_offsets,
                )
            )
        text = pa.concat_arrays(texts)
        if len(texts) > 1:
            texts.clear()
            text = text.filter(pc.greater(pc.binary_length(text), 0))
            text = _join_words(text, np.array([0, len(text)]))
        yield pa.record_batch(
            {
                "doc_id": block.ids,
                "n_words": n_words,
                "n_removed": n_words - n_kept,
                "text": text,
            }
        )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words), b" "
    )
