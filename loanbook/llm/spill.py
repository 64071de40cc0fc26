"""Task-local arrays and queues that spill to disk.

Spill files are anonymous temporary files in the executor's local directory. Only the task that
creates them reads them, so retrying the task on another executor is safe.
"""

import os
import tempfile
from collections import deque
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from loanbook.llm.arrays import mark_run_starts

ITEM_DTYPE = np.dtype(np.int64)


def create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def create_spill_array(size: int, dtype: DTypeLike, capacity: int) -> np.ndarray:
    """Return a zero-filled array, memory-mapped from a file if `size` exceeds `capacity`."""
    if size <= capacity:
        return np.zeros(size, dtype)
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillQueue:
    """A priority queue of 64-bit items that spills to disk beyond about `capacity` items.

    Priorities are small integers, and items of equal priority are popped in FIFO order.
    """

    def __init__(self, num_priorities: int, capacity: int):
        self.sizes = [0] * num_priorities
        self._capacity = capacity
        self._in_memory: list[list[np.ndarray]] = [[] for _ in range(num_priorities)]
        self._on_disk: list[deque[tuple[int, int]]] = [
            deque() for _ in range(num_priorities)
        ]
        self._held = 0
        self._file: BinaryIO | None = None

    def __enter__(self) -> "SpillQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue `items`, which should be grouped by priority."""
        run_bounds = [*np.flatnonzero(mark_run_starts(priorities)).tolist(), len(items)]
        for start, end in zip(run_bounds, run_bounds[1:]):
            self._in_memory[priorities[start]].append(items[start:end].copy())
            self.sizes[priorities[start]] += end - start
        self._held += len(items)
        if self._held > self._capacity:
            self._spill()

    def pop(self, priority: int, max_items: int) -> np.ndarray:
        """Dequeue up to `max_items` of the oldest items with the given priority."""
        remaining = min(max_items, self.sizes[priority])
        self.sizes[priority] -= remaining
        chunks = [np.empty(0, ITEM_DTYPE)]
        spilled_runs = self._on_disk[priority]
        while remaining and spilled_runs:
            offset, count = spilled_runs.popleft()
            if count > remaining:
                spilled_runs.appendleft(
                    (offset + remaining * ITEM_DTYPE.itemsize, count - remaining)
                )
            self._file.seek(offset)
            chunks.append(
                np.frombuffer(
                    self._file.read(min(count, remaining) * ITEM_DTYPE.itemsize),
                    ITEM_DTYPE,
                )
            )
            remaining -= len(chunks[-1])
        if remaining:
            buffered = np.concatenate(self._in_memory[priority])
            chunks.append(buffered[:remaining])
            self._in_memory[priority] = (
                [buffered[remaining:]] if remaining < len(buffered) else []
            )
            self._held -= remaining
        return np.concatenate(chunks)

    def _spill(self) -> None:
        self._file = self._file or create_spill_file()
        for chunks, spilled_runs in zip(self._in_memory, self._on_disk):
            if chunks:
                spilled_runs.append(
                    (self._file.seek(0, os.SEEK_END), sum(map(len, chunks)))
                )
                self._file.writelines(chunk.data for chunk in chunks)
                chunks.clear()
        self._held = 0
