"""k-means in whole numbers against the same steps in plain Python."""

import hashlib
import math
import random

from farebox.llm import clustering


def test_clusters_equal_plain_python(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() for _ in range(4)]) for i in range(200)]
    rows += [(200 + i, rows[i][1]) for i in range(30)]  # repeated vectors
    odd = [(900, None), (901, [0.5] * 3), (902, [0.5, None, 0.5, 0.5]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(5)
    found = clustering.clusters(clustering.integer_vectors(table, size=4), k=5, rounds=6).collect()

    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), i) for i, c in enumerate(centroids))
    for _ in range(6):
        own = {i: nearest(p)[1] for i, p in points.items()}
        groups = [[points[i] for i, c in own.items() if c == k] for k in range(5)]
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    want = {i: nearest(p) for i, p in points.items()}
    assert len(found) == len(points)
    for r in found:
        assert (r.distance, r.cluster) == want[r.vec_id]
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_an_empty_cluster_keeps_its_centroid(spark):
    # Equal vectors all go to the first of equal centroids.
    same = spark.createDataFrame([(i, [1.0, -1.0]) for i in range(6)] + [(None, [1.0, -1.0])], "vec_id long, embedding array<double>")
    found = clustering.clusters(clustering.integer_vectors(same, size=2), k=3, rounds=2).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in found} == {(0, 0, 0)} and len(found) == 7
    none = clustering.clusters(clustering.integer_vectors(same, size=9))
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
