"""Clusters against the plain rounds that measure every distance."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from leadlens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_rounds(ids, vectors, count, rounds):
    """Each vector's cluster and squared distance, and the centroids, in Python's whole numbers."""
    order = sorted(range(len(ids)), key=lambda k: (hashlib.sha256(f"3:{ids[k]}".encode()).hexdigest(), vectors[k]))
    places = [vectors[k] for k in order[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for step in range(rounds + 1):
        found = [min((apart(v, c), k) for k, c in enumerate(places)) for v in vectors]
        for k in range(len(places)):
            mine = [v for v, (_, cluster) in zip(vectors, found, strict=True) if cluster == k]
            if mine and step < rounds:
                places[k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return found, places


@pytest.mark.parametrize(("count", "rounds", "spread"), [(5, 6, 0.2), (30, 3, 0.2), (3, 4, 200_000)])
def test_clusters_equal_plain_rounds(spark, count, rounds, spread):
    chance = np.random.default_rng(count)
    points = (chance.normal(0, spread, (400, 4)) + chance.integers(0, 4, (400, 1)) * spread * 3).astype(np.float32)
    points[100:140] = points[3]  # repeated vectors
    ids = [*range(390), *[7] * 9, ""]  # repeated ids and a missing one
    odd = [(500, None), (501, [1.0] * 3), (502, [float("nan")] * 4), (503, [None] * 4), (504, [float("-inf")] * 4), (505, [])]
    rows = [(k if k != "" else None, v.tolist(), 1) for k, v in zip(ids, points, strict=True)] + [(*row, 1) for row in odd]
    got = centroids.clusters(spark.createDataFrame(rows, SCHEMA), count, rounds, length=4).collect()
    found, places = plain_rounds(ids, [np.floor(1024 * v.astype(float)).astype(int).tolist() for v in points], count, rounds)
    fits = lambda total: total if total < 2**63 else None
    inertia = [sum(d for d, cluster in found if cluster == k) for k in range(count)]
    expected = [(k if k != "" else -1, cluster, d, fits(inertia[cluster]), fits(sum(inertia)), tuple(places[cluster])) for k, (d, cluster) in zip(ids, found, strict=True)]
    assert sorted(((-1 if r.vec_id is None else r.vec_id, *r[1:5], tuple(r.centroid)) for r in got), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def test_few_vectors_none_and_far_ones(spark):
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert centroids.clusters(table([(1, None, 0)]), length=2).count() == 0
    pair = centroids.clusters(table([(1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0)]), length=2).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in pair) == [(1, 0, 0), (2, 0, 0)] and pair[0].cluster != pair[1].cluster
    far = centroids.clusters(table([(1, [-3e38, 0.0], 0), (2, [3e38, 0.0], 0), (3, [0.0, 0.0], 0)]), count=1, length=2).collect()
    assert {r.cluster for r in far} == {0} and max(r.distance for r in far) == 2**63 - 1


def test_bounds_spare_distances():
    chance = np.random.default_rng(1)
    centres = chance.integers(-9000, 9000, (6, 8))
    vectors = centres[chance.integers(0, 6, 500)] + chance.integers(-50, 50, (500, 8))
    places = np.stack([centres, centres + 40, centres + 3])
    measured, since = np.zeros((500, 6), np.float32), np.zeros((500, 6), np.int32)
    cluster = np.zeros(500, np.int64)
    for step in range(3):
        cluster = centroids.nearest(vectors, cluster, measured, since, places[: step + 1])
        assert (cluster == ((vectors[:, None] - places[step]) ** 2).sum(2).argmin(1)).all()
    assert (since == 0).all()  # no vector had to be measured again
