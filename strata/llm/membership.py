"""Small bitmaps of 64-bit hashes, by which tasks skip rows that no join needs.

A bitmap never misses a hash that it was made from. It lets a few others
through, the more the fuller it is, so an exact step always follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**27 bits are 16 MB, whatever the number of hashes.
BITS = 27

_BLOCK = 15  # Spark's bitmap aggregate fills blocks of 2**15 bits


def bitmap_of(hashes: DataFrame, column: str, bits: int = BITS) -> bytes:
    """Mark the lowest ``bits`` bits of every hash; the size depends on ``bits`` alone."""
    slot = F.col(column).bitwiseAND((1 << bits) - 1)
    blocks = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", _BLOCK).alias("block"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << _BLOCK) - 1)).alias("bits"))
    )
    marked = bytearray(1 << (bits - 3))
    size = 1 << (_BLOCK - 3)
    for block, part in blocks.toLocalIterator():
        marked[block * size : (block + 1) * size] = part
    return bytes(marked)


def held(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bitmap may hold."""
    slot = hashes.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    marks = np.frombuffer(bitmap, dtype=np.uint8)[slot >> np.uint64(3)]
    return (marks >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def split_rows(rows: DataFrame, key: Column, hashes: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key``, a hash, is surely not in ``hashes``, and those where it may be.

    An exact join of the second part with few keys then spares a shuffle of all texts.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bitmap_of(hashes, column, 25))

    def may(keys: pa.Array) -> pa.Array:
        return pa.array(held(shared.value, keys.to_numpy()))

    may.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    found = F.arrow_udf(may, "boolean")(key)
    return rows.where(~found), rows.where(found)


#: Hashes that a task gathers before it sends them on.
_GATHERED = 4_000_000


def repeats_of(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]], bits: int = BITS) -> tuple[bytes, bytes]:
    """Bitmaps of the hashes that ``texts`` have at least twice, and at least three times.

    ``hashes`` reads the only column of ``texts``. Slots are counted instead of
    whole hashes: that takes two bytes of shuffle for each hash, and may mark a
    few hashes too many but never one too few.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            for found in hashes(batch.column(0)):
                waiting.append((found.astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.uint32))
                count += len(found)
                if count >= _GATHERED:
                    yield by_block(np.concatenate(waiting))
                    waiting, count = [], 0
        if count:
            yield by_block(np.concatenate(waiting))

    def by_block(slots: np.ndarray) -> pa.RecordBatch:
        slots.sort()
        block = slots >> 16
        starts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1])
        bounds = (np.append(starts, len(slots)) * 2).astype(np.int32)
        data = (slots & 0xFFFF).astype(np.uint16)
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return pa.record_batch([pa.array(block[starts].astype(np.int32)), packed], ["block", "slots"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slots in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.bincount(np.frombuffer(slots.as_buffer(), dtype=np.uint16), minlength=1 << 16)
                counts[block] = np.minimum(found + counts.get(block, 0), 3).astype(np.uint8)
        marks = [[np.packbits(c >= least, bitorder="little").tobytes() for c in counts.values()] for least in (2, 3)]
        yield pa.record_batch([pa.array(list(counts), pa.int32()), *(pa.array(m, pa.binary()) for m in marks)], ["block", "twice", "often"])

    dealt = texts.mapInArrow(deal, "block int, slots binary").repartition("block")
    twice, often = bytearray(1 << (bits - 3)), bytearray(1 << (bits - 3))
    size = 1 << 13
    for block, two, three in dealt.mapInArrow(count, "block int, twice binary, often binary").collect():
        twice[block * size : (block + 1) * size] = two
        often[block * size : (block + 1) * size] = three
    return bytes(twice), bytes(often)
