"""Priority queues backed by a task's spill directory, and arrays that spill there when too large for memory."""

import math
import os
import tempfile
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np

_MIN_FRONT_ROWS = 8192


class ScratchAllocator(NamedTuple):
    """Allocates zeroed arrays, memory-mapping those larger than ``memory_bytes`` from a temporary file.

    The file is unnamed, lives in Spark's spill directory and is deleted with the array. It holds only task-local
    data, so losing an executor costs only that task.
    """

    memory_bytes: int

    def array(self, shape: tuple[int, ...], dtype: type) -> np.ndarray:
        fits_in_memory = (
            math.prod(shape) * np.dtype(dtype).itemsize <= self.memory_bytes
        )
        return np.zeros(shape, dtype) if fits_in_memory else self.on_disk(shape, dtype)

    def on_disk(self, shape: tuple[int, ...], dtype: type) -> np.ndarray:
        with tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        ) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


class DiskQueue:
    """An external-memory priority queue of uint64 (key, value) rows, pushed and popped in batches.

    Memory holds a sorted front of the smallest rows and an unsorted insert buffer. A full buffer is sorted and
    appended to a file as a run, and the front is refilled from the heads of all runs, so the file is written
    once and read once, sequentially within each run. ``capacity`` limits the total number of rows ever pushed.
    """

    def __init__(self, scratch: ScratchAllocator, capacity: int):
        self._store = scratch.on_disk((capacity, 2), np.uint64)
        self._stored = 0
        # This front size balances the cost of merging into the front against the cost of scanning the runs.
        self._block = max(
            min(_MIN_FRONT_ROWS, scratch.memory_bytes // 16),
            24 * math.isqrt(capacity),
            1,
        )
        self._runs: list[np.ndarray] = []
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        # Invariant: keys in the front are <= the bound, and all other keys are >= the bound.
        self._front = np.empty((0, 2), np.uint64)
        self._popped = 0
        self._bound = np.uint64(0)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        rows = np.empty((len(keys), 2), np.uint64)
        rows[:, 0], rows[:, 1] = keys, values
        below_bound = rows[:, 0] < self._bound
        if below_bound.any():
            self._merge_into_front(rows.compress(below_bound, axis=0))
            rows = rows.compress(~below_bound, axis=0)
        self._buffer.append(rows)
        self._buffered += len(rows)
        if self._buffered > 4 * self._block:
            self._flush()

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` smallest rows in order (more only if all keys tie). Empty only if the queue is."""
        if self._popped == len(self._front):
            self._refill()
        rows = self._front[self._popped :]
        if count >= len(rows):
            return rows
        return rows[
            : bisect_left(rows[:, 0], rows[count, 0], 0, count)
            or bisect_right(rows[:, 0], rows[count, 0])
        ]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` rows returned by :meth:`peek`. The next push may overwrite them."""
        self._popped += count

    def _merge_into_front(self, rows: np.ndarray) -> None:
        """Merge rows into the front. Pops usually free enough space that only rows preceding a new row must move."""
        if len(rows) > self._popped:
            self._front, self._popped = (
                _sort_rows([self._front[self._popped :], rows]),
                0,
            )
            return
        end = bisect_right(self._front[:, 0], rows[:, 0].max(), self._popped)
        self._front[self._popped - len(rows) : end] = _sort_rows(
            [self._front[self._popped : end], rows]
        )
        self._popped -= len(rows)

    def _flush(self) -> None:
        if self._buffered:
            run = self._store[self._stored : self._stored + self._buffered]
            run[:] = _sort_rows(self._buffer)
            self._runs.append(run)
            self._stored += len(run)
        self._buffer, self._buffered = [], 0

    def _refill(self) -> None:
        self._flush()
        if not self._runs:
            return
        stride = max(self._block // (2 * len(self._runs)), 1)
        heads = [run[: self._block, 0] for run in self._runs]
        sample = np.concatenate([head[stride - 1 :: stride] for head in heads])
        rank = self._block // stride - 1
        self._bound = (
            np.partition(sample, rank)[rank]
            if rank < len(sample)
            else max(head[-1] for head in heads)
        )
        front_parts, tie_budget = [], self._block
        for run_index, head in enumerate(heads):
            num_below = bisect_left(head, self._bound)
            num_equal = min(
                bisect_right(head, self._bound, num_below) - num_below, tie_budget
            )
            tie_budget -= num_equal
            front_parts.append(self._runs[run_index][: num_below + num_equal])
            self._runs[run_index] = self._runs[run_index][num_below + num_equal :]
        self._front, self._popped, self._runs = (
            _sort_rows(front_parts),
            0,
            [run for run in self._runs if len(run)],
        )


def _sort_rows(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate rows and sort by key. If key and index fit in 64 bits, a packed sort is faster than argsort."""
    rows = np.concatenate(parts)
    keys = rows[:, 0] - rows[:, 0].min()
    index_bits = len(rows).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        return rows.take(np.argsort(keys), axis=0)
    keys <<= np.uint64(index_bits)
    keys |= np.arange(len(rows), dtype=np.uint64)
    keys.sort()
    return rows.take(keys.view(np.int64) & (1 << index_bits) - 1, axis=0)
