"""Clusters against plain k-means that measures every distance."""

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm.pivot_clusters import cluster_vectors, lower_bounds, nearest, squared_distances


def plain(vectors, clusters, rounds):
    centres = vectors[:clusters].copy()
    for turn in range(rounds + 1):
        apart = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if turn == rounds:
            return cluster.tolist(), apart.min(axis=1).tolist(), centres.tolist()
        for c in np.unique(cluster):
            own = vectors[cluster == c]
            centres[c] = [int(total) // len(own) for total in own.sum(axis=0)]


def test_clusters_equal_those_of_plain_k_means(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-900, 900, 6) + rng.integers(-150, 150, (120, 6)) for _ in range(5)])
    vectors = np.concatenate([vectors[rng.permutation(600)], vectors[:40]])  # some vectors twice
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<long>")
    got, centres = cluster_vectors(rows, lambda r: r.orderBy("vec_id"), clusters=7, rounds=4)
    cluster, distance, expected = plain(vectors, 7, 4)
    assert [tuple(r) for r in got.orderBy("vec_id").collect()] == list(zip(range(len(vectors)), cluster, distance))
    assert centres.tolist() == expected


def test_bounds_never_exceed_distances_and_save_most_of_them():
    rng = np.random.default_rng(3)
    centres = rng.integers(-10_000, 10_000, (8, 5))
    vectors = centres[rng.integers(0, 8, 4000)] + rng.integers(-300, 300, (4000, 5))
    vectors[:8] = centres  # no distance at all
    pivots = np.concatenate([centres[:6], centres[:1], centres[:1]])  # the last pair is one point
    to_pivots = np.stack([np.sqrt(squared_distances(vectors, p)) for p in pivots], axis=1)
    exact = np.stack([squared_distances(vectors, c) for c in centres], axis=1)
    assert (lower_bounds(to_pivots, pivots, centres) ** 2 <= exact).all()
    cluster, distance, measured = nearest(vectors, to_pivots, pivots, centres)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert measured < 0.5 * exact.size


def test_ties_few_vectors_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (2, [2, 0]), (3, [1, 0]), (3, [1, 0])], "vec_id int, vector array<long>")
    ordered = lambda r: r.orderBy("vec_id")
    got, centres = cluster_vectors(rows.withColumn("cluster", F.lit("x")), ordered, clusters=2, rounds=0)
    assert [tuple(r) for r in got.orderBy("vec_id").collect()] == [(1, 0, 0), (2, 1, 0), (3, 0, 1), (3, 0, 1)]
    assert len(cluster_vectors(rows, ordered, clusters=9, rounds=2)[1]) == 4
    assert cluster_vectors(rows.limit(0), ordered, clusters=2, rounds=1)[0].count() == 0
