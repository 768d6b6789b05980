import hashlib
import math

import numpy as np
import pytest

from peerscope.llm import clustering


def plain_kmeans(rows, clusters, rounds, size, scale):
    """k-means by measuring every distance, on lists of Python integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {}
    for _, distance, n in found:
        inertia[n] = inertia.get(n, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, d, n in found)


@pytest.mark.parametrize("number", [3, 400])
def test_matches_plain_kmeans(spark, number):
    rng = np.random.default_rng(number)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) / 4).tolist()) for i in range(number)]
    # Ties, repeated rows and vectors that take no part.
    rows += [(1000, rows[0][1]), (1000, rows[0][1]), (1001, [0.0] * 8), (1002, None), (1003, []), (1004, [1.0] * 7),
             (1005, [None] + [1.0] * 7), (1006, [math.nan] + [1.0] * 7), (1007, [-math.inf] + [1.0] * 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("_x", clustering.F.lit("clash"))
    found = clustering.cluster_vectors(frame.repartition(4), clusters=5, rounds=3, size=8)
    assert sorted(map(tuple, found.collect())) == plain_kmeans(rows, 5, 3, 8, 64)
    assert clustering.cluster_vectors(frame.limit(0), size=8).count() == 0


def test_bounds_never_pass_the_distance_and_spare_work():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (16, 64))
    vectors = centroids[rng.integers(0, 16, 3000)] + rng.integers(-20, 20, (3000, 64))
    pivots = clustering.Pivots.among(centroids)
    moved = centroids + rng.integers(-3, 3, centroids.shape)
    far = clustering.to_points(vectors, moved)
    known = pivots.distances(vectors)
    assert (pivots.bounds(known, pivots.distances(moved)) <= far).all()
    chosen, best, measured = clustering.nearest_centroids(vectors, known, moved, pivots)
    assert (chosen == far.argmin(axis=1)).all() and (best == (far.min(axis=1) ** 2).round()).all()
    assert measured < 2 * len(vectors)


def test_components_too_large_are_an_error(spark):
    frame = spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="passes"):
        clustering.cluster_vectors(frame, size=1).count()
