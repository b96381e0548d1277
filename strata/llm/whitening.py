"""Whitening directions of embeddings: uncorrelated components of variance one.

Every task reduces its share of the centred vectors to a small triangle by QR,
and triangles are stacked and reduced again until few are left, so no product
of vectors is ever summed and small variances keep their digits. The last
triangle has the singular values and directions of all vectors together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bidiagonal import principal_axes
from strata.llm.storage import written
from strata.llm.vectors import matrix, scaled, totals, usable

#: Triangles that are reduced in one task, and the most that go to the driver.
STACKED = 64

_TRIANGLE = "triangle binary"


@dataclass
class Whitening:
    """What vectors are projected on. Values are variances, largest first; the columns
    of ``axes`` are unit vectors. ``n`` different vectors add up to ``sums``."""

    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components, a row for each vector; NaN for a component without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            found = (vectors - self.mean) @ self.axes / np.sqrt(self.values)
        return np.where(self.values > 0, found, np.nan)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The exact sum of (n * x - sum) ** 2 of each vector; null where 64 bits don't hold it."""
        near = ((vectors - self.mean) ** 2).sum(axis=1) * float(self.n) ** 2
        apart = vectors.astype(np.uint64) * np.uint64(self.n) - np.array([s % 2**64 for s in self.sums], dtype=np.uint64)
        exact = (apart * apart).sum(axis=1).astype(np.int64)  # right modulo 2**64, so right if it fits
        return pa.array(exact, mask=near >= 2.0**63 * (1 - 1e-9))


def _triangle(rows: np.ndarray) -> np.ndarray:
    """R of a QR factorisation, filled with zeros to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def _reduced(blocks: DataFrame, size: int) -> DataFrame:
    """Stack the triangles of each task and reduce them to one."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((size, size))
        for batch in batches:
            for one in batch.column(0).to_pylist():
                r = _triangle(np.vstack([r, np.frombuffer(one).reshape(size, size)]))
        yield pa.record_batch([pa.array([r.tobytes()], pa.binary())], ["triangle"])

    return blocks.mapInArrow(reduce, _TRIANGLE)


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit on the single column of ``vectors``, which are whole numbers; None without rows."""
    found = totals(vectors, size, lambda values: (np.zeros(len(values), dtype=np.int64), values))
    if not found:
        return None
    n, sums = found[0]
    mean = np.array([total / n for total in sums])

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((size, size))
        for batch in batches:
            r = _triangle(np.vstack([r, matrix(batch.column(0), size) - mean]))
        yield pa.record_batch([pa.array([r.tobytes()], pa.binary())], ["triangle"])

    tasks = vectors.rdd.getNumPartitions()
    triangles = vectors.mapInArrow(factor, _TRIANGLE)
    while tasks > STACKED:
        tasks = -(-tasks // STACKED)
        triangles = _reduced(triangles.repartition(tasks), size)
    r = np.zeros((size, size))
    for row in triangles.collect():
        r = _triangle(np.vstack([r, np.frombuffer(row.triangle).reshape(size, size)]))
    values, axes = principal_axes(r, min(components, size))
    variance = float((r * r).sum())
    values = np.where(values > variance * size * np.finfo(float).eps ** 2 * n, values, 0.0)
    return Whitening(n, sums, values / n, axes, variance / n)


def identity_error(vectors: DataFrame, size: int, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all ``vectors``."""
    used = np.flatnonzero(fitted.values > 0)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used), len(used)))
        for batch in batches:
            white = fitted.project(matrix(batch.column(0), size))[:, used]
            total += white.T @ white
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["entry", "total"])

    if not len(used):
        return 0.0
    rows = vectors.mapInArrow(products, "entry int, total double").groupBy("entry").agg(F.sum("total")).collect()
    covariance = np.zeros(len(used) ** 2)
    for entry, total in rows:
        covariance[entry] = total / fitted.n
    return float(np.abs(covariance.reshape(len(used), -1) - np.eye(len(used))).max())


def whiten(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, components: int = 4, scale: int = 256
) -> DataFrame:
    """Whiten every vector: one row for each vector and component.

    Components of vectors are multiplied by ``scale`` and rounded down. The
    directions are fitted on each different vector once, and then applied to
    all rows, repeated ones included. The result has the id, ``component``
    (from 1), ``n`` (different vectors), ``deviation``, ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (see the functions above).

    Left out are vectors that are null, have another number of components than
    ``size``, or have one that is null, not finite or beyond 2**52 when scaled.
    A component without variance has a null ``whitened``; ``explained`` is null
    if no component has any. An empty table gives an empty result. Other
    columns are not read.
    """
    used = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable(F.col("vector"), size, 2.0**52 / scale))
    used = used.select("key", scaled(F.col("vector"), scale).alias("vector"))
    distinct = written(used.select("vector").distinct())
    fitted = fit_whitening(distinct, size, components)
    kind = used.schema["key"].dataType.simpleString()
    n = F.lit(fitted.n if fitted else 0).cast("long")
    shares = [float(v) / fitted.total_variance if fitted.total_variance else None for v in fitted.values] if fitted else []
    error = identity_error(distinct, size, fitted) if fitted else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), size)
            white = fitted.project(vectors)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel(), from_pandas=True), white.shape[1])
            yield pa.record_batch(
                [batch.column(0), fitted.deviations(vectors), lists.cast(pa.list_(pa.float64()))], ["key", "deviation", "whitened"]
            )

    found = used.mapInArrow(project, f"key {kind}, deviation long, whitened array<double>")
    return found.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
