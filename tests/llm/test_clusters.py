"""Clustering against a plain version that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from pageflow.llm.clusters import cluster_vectors, nearest_centroids, squared_distances


def plain(rows, k, rounds, size, scale):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        label = [nearest(v)[0] for _, v in kept]
        for n in range(len(centroids)):
            mine = [v for (_, v), m in zip(kept, label, strict=True) if m == n]
            if mine:
                centroids[n] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    return sorted((i, *nearest(v)) for i, v in kept), centroids


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(5)
    middle = [[rng.uniform(-2, 2) for _ in range(4)] for _ in range(7)]
    rows = [(i, [x + rng.gauss(0, .3) for x in rng.choice(middle)], i % 3) for i in range(600)]
    rows += [(600 + i, [0.5, 0.5, -0.5, 0.5], 0) for i in range(50)] + [(3, rows[3][1], 1), (3, rows[3][1], 1)]
    rows += [(700, None, 0), (701, [1.0, None, 1.0, 1.0], 0), (702, [1.0, float("nan"), 0.0, 0.0], 0),
             (703, [float("inf"), 0.0, 0.0, 0.0], 0), (704, [1.0] * 3, 0), (705, [], 0), (706, [900.0, -900.0, 0.0, 3.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(4)
    members, clusters = cluster_vectors(vectors, k=9, rounds=3, size=4, scale=64)
    want, centroids = plain(rows, 9, 3, 4, 64)
    assert sorted(map(tuple, members.collect())) == want
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[n].centroid for n in range(9)] == centroids
    assert [found[n].inertia for n in range(9)] == [sum(d for _, m, d in want if m == n) for n in range(9)]


def test_few_or_no_vectors(spark):
    rows = [(1, [0.1, 0.2]), (2, [0.3, -0.2]), (None, [0.3, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    members, _ = cluster_vectors(vectors, k=5, size=2)
    assert sorted(r.distance for r in members.collect()) == [0, 0, 0]
    members, clusters = cluster_vectors(vectors.limit(0), k=5, size=2)
    assert (members.count(), clusters.count()) == (0, 0)


def test_pivots_spare_no_nearest_centroid():
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(-40, 40, (500, 6)), rng.integers(-40, 40, (12, 6))
    pivots = centroids[:3]
    table = np.sqrt([squared_distances(points, p) for p in pivots]).T
    label, best = nearest_centroids(points, table, centroids, pivots)
    every = np.stack([squared_distances(points, c) for c in centroids], axis=1)
    assert (label == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
