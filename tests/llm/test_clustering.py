"""Clusters compared with a plain version in Python's own integers."""

from __future__ import annotations

import hashlib
import math
import random

from wakeline.llm.clustering import cluster_vectors, with_inertia

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, size):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [kept[i] for i, (_, c) in found.items() if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centroids


def test_equals_plain_version(spark):
    rng = random.Random(5)
    # Multiples of 1/4096 are exact as 32-bit floats.
    rows = [(i, [rng.randrange(-8192, 8192) / 4096 + i % 3 for _ in range(6)]) for i in range(300)]
    rows += [(1000, None), (1001, [1.0] * 5), (1002, [1.0, None] + [0.0] * 4), (1003, [math.nan] * 6), (1004, [math.inf] + [0.0] * 5)]
    rows += [(2000 + i, rows[7][1]) for i in range(40)]  # repeated vectors
    vectors = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA)
    clustered, centroids = cluster_vectors(vectors, clusters=8, rounds=10, dimensions=6)
    expected, expected_centroids = plain_clusters(rows, 8, 10, 6)
    assert centroids == expected_centroids
    found = with_inertia(clustered, centroids).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], ""), (3, [-9.0, 1e30], "")], SCHEMA)
    clustered, centroids = cluster_vectors(few, dimensions=2)
    assert len(centroids) == 3 and {r.vec_id: r.distance for r in clustered.collect()} == {1: 0, 2: 0, 3: 0}
    # Two equal vectors go to the smaller number, so one of the first centroids keeps no vector and stays.
    assert len({r.cluster for r in clustered.collect()}) == 2
    empty, centroids = cluster_vectors(few.limit(0), dimensions=2)
    assert centroids == [] and with_inertia(empty, centroids).collect() == []
