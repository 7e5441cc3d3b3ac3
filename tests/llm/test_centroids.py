"""Clusters against the same steps in numpy."""

import hashlib
import math

import numpy as np

from pagepulse.llm.centroids import cluster_report, cluster_vectors
from tests.llm.rows import table


def plain_clusters(rows, clusters=40, rounds=5):
    """(vec_id, cluster, distance) of every usable vector, and the centroids."""
    usable = [r for r in rows if r[1] is not None and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    points = np.array([[math.floor(256 * x) for x in r[1]] for r in usable], np.int64)
    drawn = sorted(range(len(usable)), key=lambda i: hashlib.sha256(f"2:{usable[i][0]}".encode()).hexdigest())
    centroids = points[drawn[:clusters]].copy()
    for step in range(rounds + 1):
        away = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if step < rounds:
            for k in set(nearest.tolist()):
                own = points[nearest == k]
                centroids[k] = own.sum(axis=0) // len(own)
    return sorted((r[0], int(k), int(d)) for r, k, d in zip(usable, nearest, away.min(axis=1), strict=True)), centroids.tolist()


def test_clusters_equal_numpy(spark):
    for folder in ("sf0.01", "odd"):
        vectors = table(spark, "embeddings", folder)
        want, centroids = plain_clusters([(r["vec_id"], r["embedding"]) for r in vectors.collect()])
        found = cluster_report(vectors).collect()
        assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == want
        assert {r["inertia"] for r in found} == {sum(w[2] for w in want)}
        for r in found:
            assert r["cluster_inertia"] == sum(w[2] for w in want if w[1] == r["cluster"])
            assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_odd_vectors_ties_and_empty_tables(spark):
    kind = "vec_id long, embedding array<float>, cluster string"
    flat = lambda x: [x] * 64
    rows = [
        (1, flat(1.0), "own"), (2, flat(1.0), "own"), (2, flat(1.0), "own"), (3, flat(-3e38), "own"), (None, flat(2.0), None),
        (4, None, None), (5, [], None), (6, flat(0.5)[:63], None), (7, [None, *flat(1.0)[1:]], None),
        (8, [math.nan, *flat(1.0)[1:]], None), (9, [math.inf, *flat(1.0)[1:]], None),
    ]
    members, clusters = cluster_vectors(spark.createDataFrame(rows, kind))
    found = sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in members.collect())
    assert [f[0] for f in found] == [0, 1, 2, 2, 3] and all(f[2] == 0 for f in found)
    assert len({f[1] for f in found if f[0] in (1, 2)}) == 1  # of equal centroids, the first
    assert clusters.agg({"size": "sum"}).first()[0] == 5 and clusters.count() == 5
    assert cluster_report(spark.createDataFrame([], kind)).count() == 0
