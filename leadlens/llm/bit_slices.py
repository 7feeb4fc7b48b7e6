"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to whole numbers. For each component the index holds one bitmap per binary
digit, with a bit for every row. A query's scores are then sums of those bitmaps, made for all rows at
once with carry-save adders, and come out as bitmaps too: one per binary digit of the score. Walking
them from the most significant digit downward gives the k-th largest score. Very wide numbers are sliced
without their lowest digits; all rows that could still reach the best k are then scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.vector_blocks import embeddings, search_blocks

SCALE = 64
#: Bitmaps a component has at most.
SLICES = 12
#: Vectors with quantised components beyond this are not indexed but scored one by one. Sums over 512 smaller
#: ones stay within 64 bits.
LIMIT = 2**27
LARGEST = np.iinfo(np.int64).max


def quantise(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -(2.0**62), 2.0**62).astype(np.int64)


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of any size; what 64 bits cannot hold becomes the largest or smallest number."""
    about = rows.astype(float) @ query.astype(float)
    return np.where(np.abs(about) < LARGEST, rows @ query, np.where(about > 0, LARGEST, -LARGEST))


class BitSlicedIndex:
    def __init__(self, rows: np.ndarray, slices: int = SLICES):
        self.rows, self.least = rows, int(rows.min())
        raised = rows - self.least  # no component below zero
        bits = max(1, int(raised.max()).bit_length())
        self.dropped = max(0, bits - slices)
        self.bits = bits - self.dropped
        words = -(-len(rows) // 64)
        raised = np.pad((raised >> self.dropped).T, ((0, 0), (0, words * 64 - len(rows))))
        digits = (raised[:, None, :] >> np.arange(self.bits)[:, None]) & 1
        self.planes = np.ascontiguousarray(np.packbits(digits.astype(np.uint8), axis=2, bitorder="little")).view(np.uint64)
        self.all = np.packbits(np.arange(words * 64) < len(rows), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of each row's score above the least possible one, lowest digit first. Where the query is
        below zero the digits count inverted, so that only sums remain."""
        planes: list[list[np.ndarray]] = [[] for _ in range(self.bits + 64)]
        weight = np.abs(query)
        for digit in range(int(weight.max()).bit_length()):
            has = (weight >> digit) & 1 == 1
            for sign, chosen in ((0, has & (query > 0)), (1, has & (query < 0))):
                if chosen.any():
                    part = self.planes[chosen]
                    for k in range(self.bits):
                        planes[digit + k].append(~part[:, k] if sign else part[:, k])
        out = []
        for k, column in enumerate(planes):
            if not column and not any(planes[k:]):
                break
            stack = np.concatenate(column) if column else np.zeros((1, len(self.all)), np.uint64)
            while len(stack) > 1:
                third = len(stack) // 3
                if third:
                    a, b, c, rest = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third], stack[3 * third :]
                    either = a ^ b
                    carry = (a & b) | (either & c)
                    stack = np.concatenate([either ^ c, rest]) if len(rest) else either ^ c
                else:
                    carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
                planes[k + 1].append(carry)
            out.append(stack[0])
        return out

    def best(self, query: np.ndarray, most: int, without: int | None = None) -> np.ndarray:
        """The rows that may be among the `most` best, ties and all, apart from the row `without`."""
        slices, among = self.scores(query), self.all.copy()
        if without is not None:
            among[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        everything, need, least = among, most, 0
        if int(np.bitwise_count(among).sum()) > most:
            for k in reversed(range(len(slices))):
                with_digit = among & slices[k]
                n = int(np.bitwise_count(with_digit).sum())
                if n >= need:
                    among, least = with_digit, least | 1 << k
                else:
                    among, need = among & ~slices[k], need - n
        # What the dropped digits may add or take: boundary rows within it are scored exactly.
        least -= int(np.abs(query).sum()) if self.dropped else 0
        above, equal = np.zeros_like(everything), everything
        if least > 0:
            for k in reversed(range(len(slices))):
                if least >> k & 1:
                    equal = equal & slices[k]
                else:
                    above, equal = above | (equal & slices[k]), equal & ~slices[k]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def top_products(vectors: DataFrame, every: int, most: int, scale: int = SCALE) -> DataFrame:
    """The `most` highest integer inner products of each vector whose vec_id is divisible by `every` with
    all other vectors: query_id, rank, vec_id, score. Components count as floor(scale * x). Ties go to the
    smaller vec_id; null vectors and those with null or non-finite components take no part."""

    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        rows, found = quantise(rows, scale), []
        large = np.abs(rows).max(1) > LIMIT
        usual, apart = np.flatnonzero(~large), np.flatnonzero(large)
        index = BitSlicedIndex(rows[usual]) if len(usual) else None
        for own, query in zip(query_ids, quantise(queries, scale), strict=True):
            at = int(np.searchsorted(ids, own))
            at = at if at < len(ids) and ids[at] == own else -1
            if index is None or np.abs(query).max() > LIMIT:
                near = np.arange(len(rows))
            else:
                near = usual[index.best(query, most, int(np.searchsorted(usual, at)) if at >= 0 and not large[at] else None)]
                near = np.sort(np.append(near, apart)) if len(apart) else near
            near = near[near != at]
            score = products(rows[near], query) if len(apart) or np.abs(query).max() > LIMIT else rows[near] @ query
            best = np.lexsort((near, -score))[:most]
            found.append((ids[near[best]], score[best]))
        return found

    return search_blocks(vectors, every, most, search, "long")


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return top_products(embeddings(spark, folder), every=20, most=20)
