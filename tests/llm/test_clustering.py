import hashlib
import math
import random

import numpy as np

from motionml.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string, n int"


def brute_force(vectors, clusters=8, rounds=10):
    """``vectors`` holds (id, components) pairs; every distance is computed in full."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())][:clusters]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, best) in zip(kept, nearest) if best == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    nearest = assign()
    inertia = [sum(d for d, best in nearest if best == k) for k in range(len(centroids))]
    return [(i, k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for (i, _), (d, k) in zip(kept, nearest)]


def found(spark, vectors, **settings):
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA).repartition(3)
    return [(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia,
             hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest())
            for r in clustering.cluster(rows, **settings).collect()]


def test_equals_brute_force(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.gauss(0.3 * (i % 5), 0.1) for _ in range(64)]) for i in range(150)]
    vectors += [(200 + i, vectors[7][1]) for i in range(60)]  # a large group of equal vectors
    odd = [None, [], [0.1] * 63, [0.1] * 65, [None] + [0.1] * 63, [math.nan] + [0.1] * 63, [0.1] * 63 + [math.inf]]
    vectors += [(400 + i, v) for i, v in enumerate(odd)] + [(500, [0.0] * 64), (501, [-1e-9] * 64), (502, [300.5] * 64)]
    assert sorted(found(spark, vectors)) == sorted(brute_force(vectors))


def test_few_vectors_ties_and_none(spark):
    few = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [0.25] * 64)]
    assert sorted(found(spark, few)) == sorted(brute_force(few))
    assert found(spark, [(1, None)]) == [] == found(spark, [])
    assert {r[:3] for r in found(spark, [(None, [0.5] * 64), (None, [0.5] * 64)])} == {(None, 0, 0)}


def test_left_out_centroids_are_never_the_nearest():
    rng = np.random.default_rng(2)
    vectors, centroids = (rng.integers(-9, 9, (n, 64)) for n in (400, 20))
    order = clustering.coarse_to_fine(64)
    best, distance = clustering.nearest(*(clustering.hadamard(m)[:, order] for m in (vectors, centroids)))
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_all_embeddings(spark, odd):
    table = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    rows = clustering.clustered_embeddings(spark, odd).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(brute_force(table))
