"""Vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadlens.llm import bit_slices, prefix_forest

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(4)
    points = chance.normal(0, 0.12, (700, 16)).astype(np.float32)
    points[50:90] = points[10]  # ties
    return points


def table(spark, vectors):
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [math.nan] * 16), (1060, [None] * 16), (1080, [math.inf] * 16), (None, [1.0] * 16)]
    return spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(k, v, 0) for k, v in odd], SCHEMA)


def best(scores, own, most):
    order = sorted((k for k in range(len(scores)) if k != own), key=lambda k: (-scores[k], k))
    return order[:most]


def test_top_products_are_exact(spark, vectors):
    whole = np.vstack([np.floor(64 * vectors.astype(float)), np.zeros((1, 16))]).astype(int)
    ids = [*range(700), 1020]
    got = {}
    for r in bit_slices.top_products(table(spark, vectors), every=20, most=20).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {k for k in ids if k % 20 == 0}
    for query, found in got.items():
        scores = whole @ whole[ids.index(query)]
        assert found == [(ids[k], scores[k]) for k in best(scores, ids.index(query), 20)]


@pytest.mark.parametrize(("scale", "slices"), [(30, 12), (100_000, 12), (5, 2), (0, 12)])
def test_bit_slices_with_dropped_digits(scale, slices):
    rows = np.random.default_rng(1).integers(-scale, scale + 1, (300, 8))
    index = bit_slices.BitSlicedIndex(rows, slices)
    for k in range(40):
        scores = rows @ rows[k]
        assert set(best(scores, k, 10)) <= set(index.best(rows[k], 10, k).tolist())


def test_nearest_vectors(spark, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    rows = prefix_forest.nearest(table(spark, vectors), every=50, most=5, share=0.5, least=100).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in rows} == set(range(0, 700, 50)) and len(rows) == 14 * 5
    hits = sum(r.vec_id in best((unit @ unit[r.query_id]).round(12), r.query_id, 5) for r in rows)
    assert hits / len(rows) >= 0.9
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 for r in rows)


def test_few_and_no_vectors(spark, vectors):
    few = table(spark, vectors[:3])
    assert [r.vec_id for r in prefix_forest.nearest(few, 50, 5).collect()].__len__() == 2
    assert bit_slices.top_products(few.limit(0), 20, 20).count() == 0 == prefix_forest.nearest(few.limit(0), 50, 5).count()


def test_products_of_large_components(spark):
    rows = [(0, [3e6, 0.0]), (1, [3e6, 1.0]), (2, [-3e6, 0.0]), (3, [1.0, 2.0]), (4, [-5.0, 1.0]), (20, [1.0, 1.0]), (21, [3e38, 0.0]), (22, [-1.0, 0.0])]
    whole = {k: [int(64 * x) for x in np.float32(v).astype(float)] for k, v in rows}
    got = {}
    for r in bit_slices.top_products(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), every=20, most=6).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (0, 20):
        scores = {k: sum(a * b for a, b in zip(v, whole[query], strict=True)) for k, v in whole.items() if k != query}
        scores[21] = min(scores[21], 2**62 * (64 if query == 20 else 2**63), 2**63 - 1)
        assert got[query] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:6]
