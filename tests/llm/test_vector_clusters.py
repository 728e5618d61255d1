"""Clusters of vectors against k-means over plain lists of whole numbers."""

import hashlib
import math
import random

import numpy as np

from gridmill.llm.vector_clusters import Blocks, cluster_vectors

SCHEMA = "vec_id long, cluster string, embedding array<float>, distance int"


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted((r for r in kept if r[0] is not None), key=key)[:clusters]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((square(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    final = [(i, *nearest(v)) for i, v in kept]
    inertia = lambda n: sum(d for _, d, m in final if m == n)
    name = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return [(i, n, d, inertia(n), sum(d for _, d, _ in final), name(n)) for i, d, n in final]


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 0.2), 2) for _ in range(5)]) for i in range(150)]
    # Odd rows: repeated vectors and rows, ties, missing or unusable vectors and a missing id.
    rows += [(200 + i, [0.0] * 5) for i in range(20)] + rows[:3]
    rows += [(300, None), (301, []), (302, [0.1] * 4), (303, [0.1, None, 0.1, 0.1, 0.1]), (304, [float("nan")] * 5),
             (305, [float("inf")] + [0.0] * 4), (None, [0.5] * 5)]
    df = spark.createDataFrame([(i, "c", v, 1) for i, v in rows], SCHEMA).repartition(3)
    got = cluster_vectors(df, dimensions=5, clusters=7, rounds=4).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_clusters(rows, 5, 7, 4), key=repr)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 0.5]), (2, [-0.5, 0.25])]
    df = spark.createDataFrame([(i, "c", v, 1) for i, v in rows], SCHEMA)
    got = cluster_vectors(df, dimensions=2, clusters=5).collect()
    assert sorted(map(tuple, got)) == sorted(plain_clusters(rows, 2, 5, 5))
    assert cluster_vectors(df.filter("false"), dimensions=2).collect() == []


def test_dictionaries_lose_nothing():
    vectors = np.random.default_rng(1).integers(-3, 3, (500, 7))
    entries, sizes, codes = Blocks.of(vectors).row()
    blocks = Blocks.from_row(entries, np.array(sizes), codes, 7)
    assert (np.concatenate([e[c] for e, c in zip(blocks.entries, blocks.codes)], axis=1) == vectors).all()
    assert max(sizes) <= 36
