"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives a vector a long string of bits, the sides of random planes that it lies on, and keeps
the strings in a sorted array. A query descends in every tree to the strings with the longest prefix in
common with its own, then all trees ascend together, one bit at a time, until they hold enough
candidates between them. The candidates' cosines are then computed exactly.

How many are enough depends on the data. `share` suits vectors with hardly any structure, whose nearest
neighbours are little nearer than the rest; clustered vectors do with far less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.vector_blocks import embeddings, search_blocks

TREES, BITS = 64, 24
#: The trees ascend until their finds, repeats included, make up this share of a block's vectors,
#: and at least LEAST finds.
SHARE, LEAST = 0.42, 4_000
SEED = 7


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        self.vectors, self.bits = vectors, bits
        self.lengths = np.sqrt((vectors * vectors).sum(1))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits), np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One row per tree with the bit string of each vector."""
        scaled = (vectors / np.maximum(np.abs(vectors).max(1, keepdims=True), 1e-300)).astype(np.float32)
        places = 1 << np.arange(self.bits)[::-1]
        return np.stack([(scaled @ planes > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query the distinct rows that share its longest prefixes, `enough` if there are so many."""
        asked = self.strings(queries)
        low, high = np.zeros_like(asked), np.full_like(asked, self.sorted.shape[1])
        open_ = np.arange(len(queries))
        for bit in range(self.bits + 1):  # ascending: the last `bit` bits are free
            first = asked[:, open_] >> bit << bit
            for k, strings in enumerate(self.sorted):
                low[k, open_] = np.searchsorted(strings, first[k])
                high[k, open_] = np.searchsorted(strings, first[k] + (1 << bit))
            open_ = open_[(high - low)[:, open_].sum(0) < enough]
            if not len(open_):
                break
        found, seen = [], np.zeros(self.sorted.shape[1], bool)
        for k in range(len(queries)):
            seen[:] = False
            for rows, a, b in zip(self.order, low[:, k], high[:, k], strict=True):
                seen[rows[a:b]] = True
            found.append(np.flatnonzero(seen))
        return found


def nearest(vectors: DataFrame, every: int, most: int, share: float = SHARE, least: int = LEAST, trees: int = TREES) -> DataFrame:
    """The `most` nearest vectors found for each whose vec_id is divisible by `every`: query_id, rank,
    vec_id and score, the cosine in double precision. A vector is not its own neighbour, and null or zero
    vectors and those with null or non-finite components take no part."""

    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        forest, found = PrefixForest(rows, trees), []
        for own, query, near in zip(query_ids, queries, forest.candidates(queries, max(least, int(share * len(rows)))), strict=True):
            near = near[ids[near] != own]
            size = np.sqrt((query * query).sum())
            rough = forest.vectors[near] @ query / forest.lengths[near]
            if len(near) > most:  # equal vectors may differ in the last digits here
                near = near[rough >= np.partition(rough, -most)[-most] - 1e-9 * size]
            score = (forest.vectors[near] * query).sum(1) / (forest.lengths[near] * size)
            best = np.lexsort((ids[near], -score))[:most]
            found.append((ids[near[best]], score[best]))
        return found

    some = F.exists("embedding", lambda x: x != 0)
    return search_blocks(vectors.filter(some), every, most, search, "double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return nearest(embeddings(spark, folder), every=50, most=5)
