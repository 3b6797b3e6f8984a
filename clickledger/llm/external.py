"""Arrays and priority queues that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files in Spark's local directory. They are deleted when the task
ends and a retried task starts from scratch, so they never hold data that another task needs.
"""

import os
import tempfile
from collections.abc import Iterator
from typing import IO

import numpy as np

_MAX_STORED_RUNS = 32
# Approximate working memory a caller needs per peeked pair. Small peeks ignore the memory budget.
_WORKING_BYTES = 64
_MIN_PAIRS = 64


def _create_spill_file() -> IO[bytes]:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_zeros(size: int, dtype: type, memory: int) -> np.ndarray:
    """Allocate a writable array of zeros, memory-mapped if it exceeds ``memory`` bytes."""
    if size * np.dtype(dtype).itemsize <= memory:
        return np.zeros(size, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillableArray:
    """An append-only array that spills to disk once it exceeds ``memory`` bytes."""

    def __init__(self, dtype: type, memory: int):
        self._dtype = np.dtype(dtype)
        self._memory = memory
        self._held = [np.zeros(0, dtype)]
        self._file = None
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._held.append(np.ascontiguousarray(values, self._dtype))
        self.size += len(values)
        if self.size * self._dtype.itemsize > self._memory:
            self._file = self._file or _create_spill_file()
            self._file.writelines(self._held)
            self._held = []

    def finish(self) -> np.ndarray:
        """Return all appended values. This instance cannot be used afterwards."""
        buffered, self._held = self._held, None
        if self._file is None:
            return np.concatenate(buffered)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class PriorityQueue:
    """A batched min-priority queue of 64-bit key-value pairs.

    The queue is a set of sorted runs. Small runs are merged in memory. A run that exceeds
    ``memory`` bytes is spilled to disk, and only its head is read back.
    """

    def __init__(self, memory: int):
        self._memory = memory
        self._stored: list[np.ndarray] = []
        self._held: list[np.ndarray] = []
        self._peeked = np.zeros(0, np.int64), []

    def __bool__(self) -> bool:
        return bool(self._stored or self._held)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add key-value pairs, which need not be sorted."""
        if not len(keys):
            return
        runs_to_merge = [np.column_stack([keys, values])]
        size = len(keys)
        while self._held and len(self._held[-1]) <= 2 * size:
            runs_to_merge.append(self._held.pop())
            size += len(runs_to_merge[-1])
        run = np.concatenate(runs_to_merge)
        run = run.take(run[:, 0].argsort(kind="stable"), axis=0)
        if run.nbytes <= self._memory:
            self._held.append(run)
            return
        self._stored.append(self._store([run]))
        if len(self._stored) > _MAX_STORED_RUNS:
            self._stored.sort(key=len)
            merge_queue = PriorityQueue(self._memory)
            fan_in = _MAX_STORED_RUNS // 2
            merge_queue._stored = self._stored[:fan_in]
            self._stored[:fan_in] = [
                self._store(merge_queue._drain(max(size // fan_in, 1)))
            ]

    def peek(self, count: int) -> np.ndarray:
        """Return the smallest pairs in key order: at least one, and at most ``count`` per run."""
        runs = self._stored + self._held
        while True:
            if cutoff_keys := [run[count - 1, 0] for run in runs if len(run) > count]:
                cutoff = min(cutoff_keys)
                runs = [
                    run[: run[:count, 0].searchsorted(cutoff, "right")] for run in runs
                ]
            if (
                count <= _MIN_PAIRS
                or sum(map(len, runs)) * _WORKING_BYTES <= self._memory
            ):
                break
            count //= 2
        heads = np.concatenate(runs)
        order = heads[:, 0].argsort(kind="stable")
        self._peeked = order, list(map(len, runs))
        return heads.take(order, axis=0)

    def discard(self, count: int) -> None:
        """Remove the first ``count`` pairs returned by the last ``peek``."""
        order, sizes = self._peeked
        run_indices = np.arange(len(sizes)).repeat(sizes).take(order[:count])
        discard_counts = iter(np.bincount(run_indices, minlength=len(sizes)).tolist())
        for runs in (self._stored, self._held):
            runs[:] = [run[n:] for run, n in zip(runs, discard_counts) if n < len(run)]

    def _drain(self, count: int) -> Iterator[np.ndarray]:
        while self:
            pairs = self.peek(count)
            self.discard(len(pairs))
            yield pairs

    @staticmethod
    def _store(batches: Iterator[np.ndarray]) -> np.ndarray:
        spilled_run = SpillableArray(np.int64, memory=0)
        for pairs in batches:
            spilled_run.append(pairs.reshape(-1))
        return spilled_run.finish().reshape(-1, 2)
