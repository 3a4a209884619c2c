"""Clusters around centroids, against a plain version with Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from earshot.llm.centroids import MOST_VALUE, cluster_vectors, squared_distances

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, vector string"


def plainly(rows, k, rounds):
    """(vec_id, cluster, distance, centroid) by comparing every vector with every centroid."""
    whole = lambda x: max(-MOST_VALUE, min(MOST_VALUE, math.floor(256 * x)))
    vectors = {i: [whole(float(np.float32(x))) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda: {i: min(range(len(centroids)), key=lambda c: (gap(v, centroids[c]), c)) for i, v in vectors.items()}
    for _ in range(rounds):
        of = nearest()
        for c in range(len(centroids)):
            mine = [vectors[i] for i in of if of[i] == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, c, gap(vectors[i], centroids[c]), centroids[c]) for i, c in nearest().items())


def clustered(spark, rows, **args):
    vectors = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(3)
    found = cluster_vectors(vectors, dimensions=3, **args).collect()
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)
        assert r.inertia == sum(x.distance for x in found)
    return sorted((r.vec_id, r.cluster, r.distance, list(r.centroid)) for r in found)


def test_tables_give_the_squared_distances():
    rng = np.random.default_rng(2)
    for widest in (10, MOST_VALUE):
        a, b = rng.integers(-widest, widest, (50, 6)), rng.integers(-widest, widest, (4, 6))
        assert (squared_distances(a.astype(np.int32), b) == ((a[:, None] - b) ** 2).sum(2)).all()


def test_clusters(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-3, 0, 4]) + rng.gauss(0, 0.2) for _ in range(3)]) for i in range(200)]
    rows += [(300 + i, [1.0, 1.0, 1.0]) for i in range(40)] + [(400, [3e38, -3e38, 0.0])]
    for k, rounds in ((1, 2), (7, 0), (7, 4)):
        assert clustered(spark, rows, k=k, rounds=rounds) == plainly(rows, k, rounds)


def test_ties_and_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.0, 0.0, 0.0]), (2, [0.0, 0.0, 0.0]), (3, [1.0, 0.0, 0.0])]
    assert clustered(spark, rows, k=40, rounds=3) == plainly(rows, 40, 3)


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, 2.0], [1.0, 2.0, 3.0, 4.0], [1.0, None, 3.0], [1.0, float("nan"), 3.0], [1.0, float("-inf"), 3.0]]
    rows = [(i, v) for i, v in enumerate(odd)]
    assert clustered(spark, rows, k=2, rounds=1) == []
    assert clustered(spark, [*rows, (9, [1.0, 2.0, 3.0])], k=2, rounds=1) == [(9, 0, 0, [256, 512, 768])]
    assert clustered(spark, [(None, [1.0, 2.0, 3.0])], k=2, rounds=1) == [(None, 0, 0, [256, 512, 768])]
