"""Executor-side helpers for processing text as flat NumPy arrays in size-bounded blocks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BLOCK_BYTES = 1 << 20
# Lookup table of word separators, indexed by byte value.
IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_SEARCH_BYTES = 4096


class Block(NamedTuple):
    """A batch of complete documents. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; ``rows`` has all columns."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()


def as_bytes(texts: DataFrame) -> DataFrame:
    """Cast ``text`` to binary so that invalid UTF-8 cannot fail a Python task."""
    return texts.withColumn("text", col("text").cast("binary"))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Split batches with binary ``text`` into blocks of at most ``size`` bytes, or a single oversized document."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for start, end in iter_chunk_ranges(np.diff(offsets), size):
            block_offsets = offsets[start : end + 1]
            yield Block(
                batch.slice(start, end - start),
                data[block_offsets[0] : block_offsets[-1]],
                block_offsets - block_offsets[0],
            )


def iter_slices(
    block: Block, size: int, separators: np.ndarray = IS_WHITESPACE
) -> Iterator[tuple[int, Block]]:
    """Split a long single-document block into slices of about ``size`` bytes, yielding ``(offset, slice)`` pairs.

    Splits occur at ``separators`` to keep words intact. Any other block is yielded unchanged.
    """
    if len(block.offsets) > 2 or len(block.data) <= size:
        yield 0, block
        return
    start = 0
    while start < len(block.data):
        end = start + size
        while (
            len(lookahead := separators[block.data[end : end + _SEARCH_BYTES]])
            and not lookahead[0]
        ):
            end += int(lookahead.argmax()) or len(lookahead)
        yield start, slice_block(block, start, end)
        start = end


def slice_block(block: Block, start: int, end: int) -> Block:
    """Return a byte range of a single-document block as a standalone block."""
    data = block.data[start:end]
    return Block(block.rows, data, np.array([0, len(data)]))


def iter_chunk_ranges(
    weights: np.ndarray, max_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges, each totalling at most ``max_weight`` or holding one oversized element."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + max_weight, side="right"
                )
            )
            - 1,
        )
        yield start, end
        start = end


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and n + 1 offsets of an Arrow binary or string array, which must not contain nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offset_dtype = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        offset_dtype,
        len(values) + 1,
        values.offset * offset_dtype().itemsize,
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, inverting :func:`flatten_bytes`. ``offsets`` count ``data`` elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    raw_bytes = np.ascontiguousarray(data).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(raw_bytes)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, and each document's offset into those arrays.

    Words are separated by ASCII whitespace (space and bytes 9 to 13).
    """
    in_word = (block.data != 32) & (block.data - np.uint8(9) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[block.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, block.offsets),
    )


def extract_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the words as an Arrow binary array."""
    if not len(starts):
        return pa.array([], pa.binary())
    words_and_spaces = to_binary_array(data, np.stack([starts, ends], axis=1).ravel())
    return words_and_spaces.take(np.arange(0, 2 * len(starts), 2))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    windows = sliding_uint64(data)
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = (np.uint64(8) - np.minimum(lengths, np.uint64(8))) * np.uint64(8)
    prefix = windows[starts] << excess_bits
    suffix = windows[np.maximum(ends - 8, starts)] << excess_bits
    return mix64(mix64(prefix + lengths) ^ suffix)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
