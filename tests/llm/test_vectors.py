"""Clustering and whitening of vectors, against plain NumPy and Python over all rows."""

from __future__ import annotations

import hashlib
import math
import struct

import numpy as np
import pytest

from strata.llm.bidiagonal import principal_axes
from strata.llm.centroid_clustering import VantageTree, cluster_vectors
from strata.llm.jobs import vector_clusters, whitened_embeddings
from strata.llm.whitening import whiten

NAN = float("nan")
#: Vectors that are left out, then a repeated row and a null id.
ODD_VECTORS = [(90, None), (91, []), (92, [1.0]), (93, [0.5, None, 0.5]), (94, [0.5, NAN, 0.5]), (95, [math.inf, 0.5, 0.5])]
REPEATED = [(96, [0.25, -0.5, 0.125]), (96, [0.25, -0.5, 0.125]), (None, [0.25, 0.5, 0.0])]


def single(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def usable(rows, size):
    return [(key, v) for key, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]


@pytest.fixture
def embeddings(spark):
    """Turns ``(vec_id, vector)`` rows into a table with other columns whose names operators use too."""

    def make(rows):
        return spark.createDataFrame(
            [(key, v, -1, "clash") for key, v in rows], "vec_id long, embedding array<float>, cluster int, key string"
        )

    return make


def clustered(rows, size, clusters, rounds, scale):
    """Plain Python over whole numbers, all centroids compared."""
    vectors = [(key, tuple(math.floor(scale * x) for x in v)) for key, v in usable(rows, size)]
    hashed = lambda row: ("~" if row[0] is None else hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(vectors, key=hashed)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            centroids[i] = tuple(sum(column) // len(group) for column in zip(*group, strict=True))
    return centroids, sorted(((key, nearest(v)[1], nearest(v)[0]) for key, v in vectors), key=repr)


@pytest.mark.parametrize("clusters", [1, 5, 40])
def test_clusters_are_those_of_brute_force(embeddings, clusters):
    chance = np.random.default_rng(clusters)
    # Few different values, so that centroids tie and clusters become empty.
    rows = [(i, [single(x) for x in chance.integers(-4, 5, 3) / 8]) for i in range(200)] + ODD_VECTORS + REPEATED
    found = cluster_vectors(embeddings(rows), size=3, clusters=clusters, rounds=4, scale=8)
    centroids, expected = clustered(rows, 3, clusters, 4, 8)
    assert [tuple(c) for c in found.centroids] == centroids
    assert sorted(map(tuple, found.rows.collect()), key=repr) == expected
    assert sum(found.inertia.values()) == sum(distance for _, _, distance in expected)


def test_tree_search_compares_every_centroid_that_could_win():
    chance = np.random.default_rng(2)
    for count in (1, 2, 3, 8, 100):
        centroids = chance.integers(-3, 4, (count, 4)) * 1000
        vectors = chance.integers(-3, 4, (500, 4)) * 500
        away = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        winner, distance = VantageTree(centroids).nearest(vectors)
        assert (winner == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_whitening_agrees_with_an_eigendecomposition(embeddings):
    chance = np.random.default_rng(3)
    rows = [(i, [single(x) for x in chance.normal(size=3) * (1, 2, 4)]) for i in range(300)] + ODD_VECTORS + REPEATED
    kept = [(key, [math.floor(256 * single(x)) for x in v]) for key, v in usable(rows, 3)]
    fit = np.array(sorted({tuple(v) for _, v in kept}))
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = whiten(embeddings(rows), size=3, components=2).collect()
    assert len(found) == 2 * len(kept) and {r.n for r in found} == {n}
    assert all(r.identity_error < 1e-9 for r in found)
    for component in (1, 2):
        value, axis = values[-component], axes[:, -component]
        mine = sorted((r for r in found if r.component == component), key=lambda r: (repr(r.vec_id), r.deviation))
        theirs = sorted(
            ((repr(key), sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)), (v - fit.mean(axis=0)) @ axis / value**0.5) for key, v in kept),
            key=lambda r: r[:2],
        )
        assert [(repr(r.vec_id), r.deviation) for r in mine] == [r[:2] for r in theirs]
        white, expected = np.array([r.whitened for r in mine]), np.array([r[2] for r in theirs])
        assert min(abs(white - expected).max(), abs(white + expected).max()) < 1e-10
        assert all(abs(r.explained - value / values.sum()) < 1e-12 for r in mine)


def test_tables_without_variance_or_rows(embeddings):
    assert whiten(embeddings(ODD_VECTORS), size=3).count() == 0
    assert cluster_vectors(embeddings(ODD_VECTORS), size=3).rows.count() == 0
    same = whiten(embeddings([(1, [0.5, 1.0, 0.0]), (2, [0.5, 1.0, 0.0])]), size=3, components=2).collect()
    assert sorted((r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in same) == [
        (key, component, 0, None, None) for key in (1, 2) for component in (1, 2)
    ]


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([3.0, 3, 3, 1, 1, 2]),
        np.triu(np.ones((20, 20))),
        np.random.default_rng(0).normal(size=(40, 40)),
        np.random.default_rng(1).normal(size=(30, 3)) @ np.random.default_rng(2).normal(size=(3, 30)),
        np.diag(10.0 ** -np.arange(12)),
        np.zeros((4, 4)),
        np.ones((1, 1)),
    ],
)
def test_principal_axes_are_singular_vectors(matrix):
    values, axes = principal_axes(matrix, len(matrix))
    expected = np.linalg.svd(matrix)[1] ** 2
    size = max(expected[0], 1e-300)
    assert abs(values - expected).max() <= 1e-13 * size
    assert abs(axes.T @ axes - np.eye(len(matrix))).max() < 1e-12
    assert abs(matrix.T @ (matrix @ axes) - axes * values).max() <= 1e-13 * size


def test_jobs_over_odd_tables(spark, odd_dir):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    centroids, expected = clustered(rows, 64, 8, 10, 1024)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for _, c, d in expected if c == i) for i in range(8)]
    found = vector_clusters(spark, odd_dir).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        ((key, c, d, inertia[c], sum(inertia), digests[c]) for key, c, d in expected), key=repr
    )
    white = whitened_embeddings(spark, odd_dir).collect()
    assert len(white) == 4 * len(expected) and max(r.identity_error for r in white) < 1e-9
