"""Groups vectors around centroids, exactly.

Vectors are whole numbers, so sums, distances and ties do not depend on the
order in which tasks add them up. Each round builds a vantage-point tree over
the centroids and broadcasts it. A vector searches it best first: it visits the
branch that may hold the nearest centroid, and leaves out branches that lie
beyond the best distance so far. A branch at just that distance is still
visited, since an equally near centroid with a smaller number wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.llm.vectors import matrix, scaled, totals, usable

#: Branches with no more centroids than this are leaves.
LEAF = 2

_CELLS = 1 << 20  # bounds that a search holds at once
_FAR = np.iinfo(np.int64).max


@dataclass
class VantageTree:
    """A tree over centroids. An inner node has a centroid as its vantage point: of the
    rest, those within ``radius`` of it are in the first branch, the others in the second."""

    centroids: np.ndarray
    members: list[list[int]] = field(default_factory=list)
    radius: list[float] = field(default_factory=list)
    branches: list[tuple[int, int] | None] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._grow(list(range(len(self.centroids))))

    def _grow(self, members: list[int]) -> int:
        node = len(self.members)
        self.members.append(members)
        self.radius.append(0.0)
        self.branches.append(None)
        if len(members) > LEAF:
            vantage, rest = members[0], np.array(members[1:])
            away = _distances(self.centroids[rest], self.centroids[vantage])
            order = np.argsort(away, kind="stable")
            half = (len(rest) + 1) // 2
            self.members[node] = [vantage]
            self.radius[node] = float(np.sqrt(float(away[order[half - 1]])))
            self.branches[node] = (self._grow(rest[order[:half]].tolist()), self._grow(rest[order[half:]].tolist()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of equally near ones, and its squared distance."""
        found = np.empty(len(vectors), dtype=np.int64), np.empty(len(vectors), dtype=np.int64)
        step = max(1, _CELLS // len(self.members))
        for first in range(0, len(vectors), step):
            part = slice(first, first + step)
            found[0][part], found[1][part] = self._search(vectors[part])
        return found

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), _FAR)
        winner = np.full(len(vectors), len(self.centroids))
        # The least distance that a centroid below each node may have; infinite once visited.
        bound = np.full((len(vectors), len(self.members)), np.inf)
        bound[:, 0] = 0.0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bound[rows].argmin(axis=1)
            open_ = bound[rows, node] <= np.sqrt(best[rows].astype(float))
            rows, node = rows[open_], node[open_]
            for one in np.unique(node):
                at = rows[node == one]
                least = bound[at, one]
                bound[at, one] = np.inf
                for number in self.members[one]:
                    away = _distances(vectors[at], self.centroids[number])
                    wins = (away < best[at]) | ((away == best[at]) & (number < winner[at]))
                    best[at[wins]], winner[at[wins]] = away[wins], number
                if self.branches[one]:
                    inner, outer = self.branches[one]
                    gap = np.sqrt(away.astype(float)) - self.radius[one]
                    slack = 1e-12 * (np.abs(gap) + 2 * self.radius[one])  # of roots that were rounded
                    bound[at, inner] = np.maximum(least, gap - slack)
                    bound[at, outer] = np.maximum(least, -gap - slack)
        return winner, best


def _distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Clusters:
    """``rows`` has each vector's id, ``cluster`` and squared ``distance``; ``inertia`` sums the
    distances of each cluster. ``centroids`` are lists of whole numbers."""

    rows: DataFrame
    centroids: list[list[int]]
    inertia: dict[int, int]


def cluster_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    size: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clusters:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds.

    Components are multiplied by ``scale`` and rounded down. The first
    centroids are the vectors whose ids have the smallest hashes; a centroid
    without vectors stays where it is. Left out are vectors that are null, have
    another number of components than ``size``, or have a component that is
    null, not finite, or so large that a distance would not fit 64 bits (from
    about 185,000 for 64 components and a scale of 1024). With fewer vectors
    than ``clusters`` there are fewer centroids; an empty table gives an empty
    result. Repeated rows count each time. Other columns are not read.
    """
    largest = isqrt((2**63 - 1) // (4 * size)) - 1
    kept = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kept = written(kept.where(usable(F.col("vector"), size, largest / scale)).select("key", scaled(F.col("vector"), scale).alias("vector")))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = [list(row.vector) for row in first]
    if not centroids:
        return Clusters(kept.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], {})
    context = rows.sparkSession.sparkContext

    def tree_of(centroids: list[list[int]]):
        return context.broadcast(VantageTree(np.array(centroids, dtype=np.int64)))

    def assigned(tree):
        def parts_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cluster, distance = tree.value.nearest(vectors)
            return cluster, np.column_stack([vectors, distance])

        return parts_of

    for _ in range(rounds):
        for cluster, (n, sums) in totals(kept.select("vector"), size, assigned(tree_of(centroids))).items():
            centroids[cluster] = [total // n for total in sums[:size]]
    last = tree_of(centroids)
    inertia = {cluster: sums[size] for cluster, (_, sums) in totals(kept.select("vector"), size, assigned(last)).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = last.value.nearest(matrix(batch.column(1), size))
            yield pa.record_batch([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    kind = kept.schema["key"].dataType.simpleString()
    return Clusters(kept.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), centroids, inertia)
