"""Whole-number vectors and their sums, for operators that must be exact."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOTALS = "part int, position int, total decimal(38,0), n long"


def scaled(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)))


def usable(vector: Column, size: int, largest: float) -> Column:
    """Whether a vector has ``size`` components, all of them numbers from -largest to largest."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= largest, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column whose lists all have ``size`` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def totals(rows: DataFrame, size: int, parts_of) -> dict[int, tuple[int, list[int]]]:
    """Exact sums of groups of vectors: each part's number of rows, and its sum at every position.

    ``parts_of`` takes a matrix and gives the part of each row, and the matrix
    to sum. Every task sends one row for each part and position, so what is
    shuffled depends on the number of tasks, parts and positions only.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[int]] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            part, values = parts_of(matrix(batch.column(0), size))
            for one in np.unique(part):
                chosen = values[part == one]
                counts[one] = counts.get(one, 0) + len(chosen)
                old = sums.get(one, [0] * values.shape[1])
                sums[one] = [a + int(b) for a, b in zip(old, chosen.sum(axis=0), strict=True)]
        found = [(part, at, total, counts[part]) for part, row in sums.items() for at, total in enumerate(row)]
        part, at, total, n = zip(*found, strict=True) if found else ([], [], [], [])
        yield pa.record_batch(
            [pa.array(part, pa.int32()), pa.array(at, pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0)), pa.array(n, pa.int64())],
            ["part", "position", "total", "n"],
        )

    found = rows.mapInArrow(add, _TOTALS).groupBy("part", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    result: dict[int, tuple[int, dict[int, int]]] = {}
    for part, position, total, n in found.collect():
        result.setdefault(part, (n, {}))[1][position] = int(total)
    return {part: (n, [sums[at] for at in sorted(sums)]) for part, (n, sums) in result.items()}
