"""Clusters of vectors against plain k-means in whole numbers, on made-up vectors."""

import hashlib
import random

import pytest

from ebbtide.llm.centroids import LARGEST, cluster_vectors

SCHEMA = "vec_id long, vector array<long>, cluster string, rest int"


def plain_rounds(vectors, clusters, rounds):
    """{vec_id: (cluster, distance)} and the centroids."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [vectors[i] for i in vectors if near[i][1] == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (n, d) for i, (d, n) in assign().items()}, centroids


@pytest.mark.parametrize("dim,spread,clusters,rounds", [(12, 1, 5, 3), (12, 900, 7, 4), (3, 2, 4, 2), (40, LARGEST >> 4, 3, 1), (5, 3, 500, 2)])
def test_clusters_match_plain_rounds(spark, dim, spread, clusters, rounds):
    draw = random.Random(dim)
    vectors = {i: [draw.randint(-spread, spread) for _ in range(dim)] for i in range(0, 900, 3)}
    vectors |= {1: [0] * dim, 2: [0] * dim}
    rows = [(i, v, "own", None) for i, v in vectors.items()]
    rows += [(5000, None, None, 1), (5001, [1] * (dim - 1), None, 1), (5002, [None] * dim, None, 1), (5003, [LARGEST + 1] * dim, None, 1), (5004, [], None, 1)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dim, clusters, rounds).collect()
    expected, centroids = plain_rounds(vectors, clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for n, d in expected.values() if n == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_repeated_and_null_ids_count_as_rows(spark):
    rows = [(None, [9, 9], None, None), (4, [0, 0], None, None), (4, [0, 0], None, None), (4, [2, 0], None, None)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 2, clusters=1, rounds=1).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 98), (4, 4), (4, 8), (4, 8)]
    assert found[0].centroid == [2, 2]


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), 4).collect() == []
