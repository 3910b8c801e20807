"""Centroid clustering against a plain version that compares all distances."""

import numpy as np

from candlewick.llm import centroids


def plain_clusters(vectors, starts, rounds):
    nearest = lambda: np.stack([((vectors - c) ** 2).sum(axis=1) for c in starts])
    for _ in range(rounds):
        own = nearest().argmin(axis=0)
        starts = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else starts[c] for c in range(len(starts))])
    return nearest().argmin(axis=0), nearest().min(axis=0), starts


def test_clusters_equal_a_plain_search(spark):
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(5, 6)) * 3
    rows = [(i, (middles[i % 5] + rng.normal(size=6)).tolist()) for i in range(600)]
    rows[40:60] = [(i, rows[0][1]) for i in range(40, 60)]  # ties
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    table = centroids.whole_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), 6)
    starts = table.filter("vec_id in (0, 41, 3, 100, 222, 333, 444)").orderBy("vec_id")  # 0 and 41 are the same vector
    got = {r["vec_id"]: r for r in centroids.cluster(table, starts, 4).collect()}
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    own, distance, centres = plain_clusters(whole, whole[[0, 3, 41, 100, 222, 333, 444]], 4)
    assert sorted(got) == list(range(600))
    for i in range(600):
        assert (got[i]["cluster"], got[i]["distance"], got[i]["centroid"]) == (own[i], distance[i], centres[own[i]].tolist())
        assert (got[i]["cluster_inertia"], got[i]["inertia"]) == (distance[own == own[i]].sum(), distance.sum())


def test_search_stops_only_beyond_twice_the_distance():
    rng = np.random.default_rng(1)
    for spread in (1, 3, 1000, 2 ** 27):  # small numbers give many ties
        points, middles = rng.integers(-spread, spread + 1, (400, 3)), rng.integers(-spread, spread + 1, (12, 3))
        every = np.stack([((points - c) ** 2).sum(axis=1) for c in middles])
        found, distance = centroids.Orchard(middles).nearest(points)
        assert (found == every.argmin(axis=0)).all() and (distance == every.min(axis=0)).all()


def test_few_huge_or_no_vectors(spark):
    make = lambda rows: centroids.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2)
    few = make([(1, [1e300, -1e300]), (1, [-1e300, 1e300]), (None, [0.5, 0.25])])
    got = sorted((r["cluster"], r["distance"]) for r in centroids.cluster(few, centroids.seeded_starts(few, 8, 3)).collect())
    assert got == [(0, 0), (1, 0), (2, 0)]
    none = make([])
    assert centroids.cluster(none, centroids.seeded_starts(none, 8, 3)).count() == 0
