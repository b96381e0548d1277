"""Vectorised reading of text columns inside tasks.

Arrow batches are cut into slices of a few megabytes, so that memory in a task
does not depend on how many long documents meet in one batch. Words are runs of
bytes other than ASCII white space, and each gets a 64-bit hash of its bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1_000_000

#: Size of the batches in which Spark hands texts to a task's process.
BATCH_BYTES = 4_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            inverse = np.uint64(pow(int(_FACTOR), -1, 2**64))
            size = max(count, 2 * len(self.up))
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, f, dtype=np.uint64)]))
                for f in (_FACTOR, inverse)
            )
        return self.up, self.down


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for every pair; equal runs have equal hashes."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it


#: What an operator remembers in a worker process from task to task. It goes when another one reads texts there.
KEPT: dict[str, object] = {}


def release_memory() -> None:
    """Return freed memory to the system.

    A worker process lives on for later tasks, and its allocators would keep the
    most that any task before them has needed. The same holds for the driver's
    process after it has put a model or a bitmap together.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def limit_batches(spark: SparkSession) -> None:
    """Have this session's tasks exchange batches of a few megabytes.

    Counted by rows alone, 10,000 documents meet in a batch however long they
    are, and both Spark and the worker process hold it in memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into slices of about ``limit`` bytes.

    Yields the index of the slice's first text, the bytes, and the bounds of
    the texts in them. Nulls are empty texts; a longer text is a slice alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")  # this copies all texts
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    if KEPT:
        KEPT.clear()
        release_memory()
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last
    if bounds[-1] - bounds[0] > limit:  # small batches leave little behind
        release_memory()


class Words(NamedTuple):
    """The words of some texts: hashes, byte positions, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left(self) -> np.ndarray:
        """How many words follow in the same text, each word itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words; ``lower`` reads A-Z as a-z."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    space = _SPACE[data]
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    hashes = span_hashes((_LOWER_BYTE if lower else _BYTE)[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))
