"""Byte-level BPE encoding and decoding with a published rank file.

Texts are cut at single spaces, which no token crosses, and each distinct piece is encoded once
per task and kept in a bounded cache. Pieces are merged together as numpy matrices: one row per
piece, rows of like length in one matrix, and in every round each row merges its leftmost pair of
least rank. Finished rows leave the matrix. Merges are found in a hash table of id pairs.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.texts import SPACE, binary, by_runs, documents, gather, in_python, raw, runs, sign_cuts

#: How the rank file's vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longer pieces are merged one by one with a heap, whose time does not grow with the square of the length.
LONG_PIECE = 256
CACHED_PIECES = 300_000
NONE = np.int32(2**31 - 1)
#: A piece of ASCII letters, or of two-byte Latin ones, is one word of the pattern.
ONE_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        key = self._key(left, right)
        self.bits = max(4, int(len(key) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[free]
            placed = self.keys[slot] == key
            self.values[slot[placed]] = merged[placed]
            key, merged, slot = key[~placed], merged[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or NONE. Ids below zero are padding and pair with nothing."""
        found = np.full(left.shape, NONE, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        key = self._key(left.reshape(-1)[todo], right.reshape(-1)[todo])
        slot = self._slot(key)
        while len(todo):
            there = self.keys[slot]
            hit = there == key
            found.reshape(-1)[todo[hit]] = self.values[slot[hit]]
            on = ~hit & (there != -1)
            todo, key, slot = todo[on], key[on], (slot[on] + 1) & (len(self.keys) - 1)
        return found


class BytePairCodec:
    """Encodes and decodes whole texts with the ranks of one rank file."""

    def __init__(self, lines: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        names = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            names[i] = token
        self.names = pa.array(names, pa.large_binary())
        self.decimals = pa.array([b",%d" % i for i in range(len(names))], pa.large_binary())
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.pairs = PairTable(*np.array(pairs or np.empty((0, 3)), np.int32).T)
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and the n + 1 offsets of each text's ids."""
        data, bounds = raw(texts)
        cut = _safe_cuts(data)
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        pieces = binary(data, cuts).dictionary_encode()
        ids, ends = gather(self._known(pieces.dictionary.to_pylist()), pieces.indices, np.int32)
        return ids, ends[np.searchsorted(cuts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and the offsets of each text's bytes."""
        data, ends = gather(self.names, ids)
        return data, ends[bounds]

    def _known(self, pieces: list[bytes]) -> pa.Array:
        """Each piece's ids as bytes, from the cache or encoded now."""
        new = [p for p in pieces if p not in self.cache]
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache, new = {}, pieces
        whole = [p for p in new if ONE_WORD(p)]
        self.cache.update(zip(whole, self.encode_words(whole), strict=True))
        if len(whole) < len(new):
            mixed = {p: [w.encode() for w in self.pattern.findall(p.decode())] for p in new if p not in self.cache}
            words = list({w for ws in mixed.values() for w in ws})
            coded = dict(zip(words, self.encode_words(words), strict=True))
            self.cache.update((p, b"".join([coded[w] for w in ws])) for p, ws in mixed.items())
        return pa.array([self.cache[p] for p in pieces], pa.large_binary())

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers. A word that is itself a token is one id."""
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for k, w in enumerate(words):
            if (i := self.ranks.get(w)) is not None:
                out[k] = i.to_bytes(4, "little")
            elif len(w) > LONG_PIECE:
                out[k] = self._merge_long(w).tobytes()
            else:
                by_length.setdefault((len(w) + 3) // 4 * 4, []).append(k)
        for width, rows in by_length.items():
            step = max(1, (1 << 20) // width)
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                for k, ids in zip(part, self._merge_rows([words[k] for k in part], width), strict=True):
                    out[k] = ids
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        length = np.array([len(w) for w in words])
        ids = self.byte_ids[np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)].reshape(-1, width)
        ids[np.arange(width) >= length[:, None]] = -1
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = ranks.argmin(1)  # the first of equal ranks is the leftmost
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            for k, row, n in zip(rows[done], ids[done], length[done], strict=True):
                out[k] = row[:n].tobytes()
            on = ~done
            rows, ids, ranks, length, at, best = rows[on], ids[on], ranks[on], length[on] - 1, at[on], best[on]
            if not len(rows):
                break
            width = int(length.max())
            each, columns = np.arange(len(rows)), np.arange(width)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[each, at] = best
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NONE), columns + (columns >= at[:, None]), 1)
            for side in (at - 1, at):  # only the merged token's own pairs are new
                there = (side >= 0) & (side + 1 < width)
                ranks[each[there], side[there]] = self.pairs.find(ids[each[there], side[there]], ids[each[there], side[there] + 1])
            ranks[:, -1] = NONE
        return out

    def _merge_long(self, word: bytes) -> np.ndarray:
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        first = self.pairs.find(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), k, ids[k], ids[k + 1]) for k, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)

        def offer(k: int) -> None:
            if k >= 0 and after[k] >= 0:
                merged = self.ranks.get(self.names[ids[k]].as_py() + self.names[ids[after[k]]].as_py())
                if merged is not None:
                    heapq.heappush(heap, (merged, k, ids[k], ids[after[k]]))

        while heap:
            merged, k, left, right = heapq.heappop(heap)
            nxt = after[k]
            if ids[k] != left or nxt < 0 or ids[nxt] != right:
                continue  # one of the two has been merged since
            ids[k], ids[nxt], after[k] = merged, -1, after[nxt]
            if after[k] >= 0:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return np.array([i for i in ids if i >= 0], np.int32)


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks places that no token reaches across: before a single space between two characters that
    are not white space, and where an ASCII letter and an ASCII sign other than ' meet."""
    cut = sign_cuts(data)
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 0) & (at < len(data) - 1)]
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(3, np.uint8)])
    a, b, c = (padded[at + k] for k in (0, 1, 2))  # the three bytes before
    x, y, z = (padded[at + k] for k in (4, 5, 6))  # the three after
    cut[at[~(SPACE[c] | SPACE[x] | _wide_space(a, b, c, b, c) | _wide_space(x, y, z, x, y))]] = True
    return cut


def _wide_space(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Whether bytes a b c, or the two bytes d e, are a white-space character outside ASCII."""
    two = (d == 0xC2) & ((e == 0x85) | (e == 0xA0))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    return two | general | ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))


@functools.cache
def codec(lines: bytes) -> BytePairCodec:
    """One codec per Python process and rank file."""
    return BytePairCodec(lines)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's text: 800 KB that is sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_path: str | None = None, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """The rows with their text's token ids in a new column. Null and empty texts have no tokens."""
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        return by_runs(texts, listed)

    def listed(texts: pa.Array) -> pa.Array:
        ids, bounds = codec(lines.value).encode(texts)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    return in_python(docs).withColumn(tokens, to_ids(F.col(text)))


def decode(rows: DataFrame, rank_path: str | None = None, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """The rows with the bytes that their token ids stand for in a new binary column."""
    lines = rows.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([]) if ids.null_count else ids
        bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        return binary(*codec(lines.value).decode(ids.flatten().to_numpy(), bounds)).cast(pa.binary())

    return in_python(rows).withColumn(text, to_bytes(F.col(tokens)))


def round_trips(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids again, and give the digests of both.

    One row per document: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256. A null text counts as empty: no tokens, and the digests of nothing.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (run for batch in batches for run in runs(batch)):
            bpe = codec(lines.value)
            ids, bounds = bpe.encode(part.column("text"))
            listed, commas = gather(bpe.decimals, ids)
            back, ends = bpe.decode(ids, bounds)
            hashed = lambda data, cut, skip=0: [hashlib.sha256(data[a + skip * (b > a) : b]).hexdigest() for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_tokens": np.diff(bounds),
                "ids_sha256": hashed(listed, commas[bounds], 1), "decoded_sha256": hashed(back, ends),
            })

    rows = in_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    return round_trips(documents(spark, folder))
