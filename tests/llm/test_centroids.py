"""Centroid clustering against a direct computation. All rows are made up for the tests."""

import hashlib

import numpy as np

from rivulet.llm import centroids


def direct(vectors, clusters, rounds):
    """Cluster and distance by id, and the final centroids, from whole-number vectors by id."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    means = [vectors[i] for i in first]
    for last in [False] * rounds + [True]:
        found = {}
        for i, vector in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(vector, mean)) for mean in means]
            found[i] = (distances.index(min(distances)), min(distances))
        if not last:
            for number in range(len(means)):
                own = [vectors[i] for i, f in found.items() if f[0] == number]
                means[number] = [sum(column) // len(own) for column in zip(*own)] if own else means[number]
    return found, means


def test_clusters_match_a_direct_computation(spark):
    draws = np.random.default_rng(2)
    rows = [[float(x) for x in draws.normal(draws.integers(0, 5), 0.3, 6)] for _ in range(300)]
    rows += rows[:40] + [[0.0] * 6] * 5 + [[1e4, 0.0, 0.0, 0.0, 0.0, -1e4]]
    odd = [(900, None, 1), (901, [1.0] * 5, 1), (902, [float("nan")] * 6, 1), (903, [None] + [1.0] * 5, 1), (904, [float("inf")] * 6, 1), (905, [], 1)]
    table = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>, cluster int")
    expected, means = direct({i: [int(np.floor(64 * x)) for x in v] for i, v in enumerate(rows)}, 9, 3)
    found = {r.vec_id: r for r in centroids.clustered(table, clusters=9, width=6).collect()}
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == expected
    for r in found.values():
        assert r.centroid == means[r.cluster] and r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_few_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)] + [(9, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.distance) for r in centroids.clustered(table, width=2).collect()} == {(0, 0), (1, 0), (2, 0), (9, 0)}
    assert {r.cluster for r in centroids.clustered(table.where("vec_id < 3"), width=2).collect()} == {0}
    empty = centroids.clustered(table)
    assert empty.count() == 0 and empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_bounds_enclose_the_distance():
    draws = np.random.default_rng(4)
    points = draws.integers(-99, 99, (200, 12))
    simplex = centroids.Simplex(points[:20])
    apexes = simplex.apexes(centroids.squared_distances(points, simplex.pivots))
    true = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    apart = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(2)
    height = apexes[:, None, -1], apexes[None, :, -1]
    assert len(simplex.pivots) == centroids.PIVOTS
    assert (np.sqrt(apart + (height[0] - height[1]) ** 2) <= true + 1e-3).all() and (np.sqrt(apart + (height[0] + height[1]) ** 2) >= true - 1e-3).all()
