"""Removing passages that an earlier document has too, by suffix arrays.

A byte goes if it lies in a string of LENGTH bytes that also begins in a document of smaller doc_id. To
compare every such string of the corpus with every other, texts are first cut into pieces: neighbouring
strings whose least hashed fragment (their anchor) is the same. Equal strings have equal anchors, so:

1. each run of documents lists its anchors, and those that two documents share are found;
2. pieces with shared anchors go to the bucket of their anchor, equal pieces of a run only once;
3. a bucket's pieces are compared by suffix arrays, one per shard, merged by binary search;
4. what is to be removed returns to the run, where the texts are cut.

Only anchors, pieces with shared anchors and positions move between tasks, apart from the texts, which
are dealt to their runs once. A passage that very many documents have is sent once per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.dealing import MISSING, by_bucket, deal, joined, ordered, packed
from leadlens.llm.suffix_arrays import least_owners, words_at
from leadlens.llm.texts import binary, documents, raw

LENGTH = 50
#: Bytes of an anchor's fragment.
FRAGMENT = 24
#: Bytes of text a run holds, and a shard's suffix array covers, about.
RUN, SHARD = 2 << 20, 2 << 20
#: Positions hashed at a time, few enough for the processor's cache.
BLOCK = 1 << 15


def anchors(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each position, the least hash of the fragments in the string of `length` bytes from there."""
    count, out = length - FRAGMENT + 1, []
    for at in range(0, len(data), BLOCK):
        part = np.pad(data[at : at + BLOCK + length], (0, max(0, at + BLOCK + length - len(data))))
        eight = words_at(part, "<")
        h = eight[:-16] * np.uint64(0x9E3779B97F4A7C15)
        for later in (eight[8:-8], eight[16:]):
            h = (h ^ (h >> np.uint64(29)) ^ later) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(31)
        span = 1
        while span * 2 <= count:
            h, span = np.minimum(h[:-span], h[span:]), span * 2
        if rest := count - span:
            h = np.minimum(h[:-rest], h[rest:])
        out.append(h[: min(BLOCK, len(data) - at)])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def pieces(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text number, first position, count, anchor."""
    anchor = anchors(data, length)
    new = np.ones(len(data), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    for end, size in zip(bounds[1:].tolist(), np.diff(bounds).tolist(), strict=True):
        new[end - min(size, length - 1) : end] = False  # no whole string before the text's end
    at = np.flatnonzero(new)
    text = np.searchsorted(bounds, at, "right") - 1
    stop = np.minimum(np.append(at[1:], len(data)), bounds[text + 1] - length + 1)
    return text.astype(np.int32), at, stop - at, anchor[at]


def cut_out(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of the data from `at` on, joined, with their bounds."""
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return data[np.repeat(at - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def earliest_copies(data: np.ndarray, bounds: np.ndarray, owners: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces, each piece's number among them, and each distinct one's least owner."""
    coded = binary(data, bounds).dictionary_encode()
    code = coded.indices.to_numpy()
    least = np.full(len(coded.dictionary), MISSING)
    np.minimum.at(least, code, owners)
    return coded.dictionary, code, least


def by_row(values: np.ndarray, row: np.ndarray, rows: int) -> list[bytes]:
    """The values that belong to each of a table's rows, packed; `row` ascends."""
    return packed(*np.split(values, np.searchsorted(row, np.arange(1, rows))))


def removals(texts: DataFrame, runs: int, length: int = LENGTH) -> DataFrame:
    """What is to be removed from each run's texts: run, and packed arrays of the text's number in the
    run, the first position in the text, and how many strings from there on are repeats."""
    key = pa.int64()

    def list_anchors(table: pa.Table) -> pa.Table:
        run, rows = table.column("run")[0].as_py(), ordered(table)
        ids = rows.column("doc_id").fill_null(MISSING).to_numpy()
        text, _, _, anchor = pieces(*raw(rows.column("text")), length)
        text, anchor = text[ids[text] < MISSING], anchor[ids[text] < MISSING]
        order = np.argsort(anchor)
        anchor, doc = anchor[order], ids[text[order]]
        first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
        often = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first) if len(first) else np.empty(0, bool)
        found = [(bucket, *packed(anchor[first[part]], often[part])) for bucket, part in by_bucket(anchor[first], runs)]
        return pa.table([pa.array([f[0] for f in found], key), pa.array([run] * len(found), key), pa.array([f[1] for f in found], pa.binary()), pa.array([f[2] for f in found], pa.binary())], ["bucket", "run", "anchors", "often"])

    def find_shared(table: pa.Table) -> pa.Table:
        anchor, often = joined(table, "anchors", np.uint64), joined(table, "often", bool)
        of = np.repeat(np.arange(len(table)), [len(x.as_buffer()) for x in table.column("often")])
        order = np.argsort(anchor)
        first = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]))
        size = np.diff(first, append=len(order))
        shared = np.zeros(len(order), bool)
        shared[order] = np.repeat((size > 1) | np.logical_or.reduceat(often[order], first), size)
        return pa.table([table.column("run"), pa.array(by_row(anchor[shared], of[shared], len(table)), pa.binary())], ["run", "shared"])

    def send_pieces(table: pa.Table, shared: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(shared):
            run, rows = table.column("run")[0].as_py(), ordered(table)
            ids = rows.column("doc_id").fill_null(MISSING).to_numpy()
            data, bounds = raw(rows.column("text"))
            text, at, count, anchor = pieces(data, bounds, length)
            on = np.isin(anchor, joined(shared, "shared", np.uint64)) & (ids[text] < MISSING)
            text, at, count, anchor = text[on], at[on], count[on], anchor[on]
            copied, cuts = cut_out(data, at, count + length - 1)
            _, code, least = earliest_copies(copied, cuts, ids[text])
            # A piece that an earlier document of the run has too is settled: only its place goes along.
            settled, at = least[code] < ids[text], at - bounds[text]
            for bucket, part in by_bucket(anchor, runs):
                done, sent = part[settled[part]], part[~settled[part]]
                chars, _ = cut_out(copied, cuts[sent], count[sent] + length - 1)
                found.append((bucket, run, *packed(text[sent], at[sent], count[sent], ids[text[sent]]), pa.compress(chars, "zstd", asbytes=True), *packed(text[done], at[done], count[done])))
        columns = list(zip(*found, strict=True)) or [[]] * 10
        return pa.table([pa.array(c, key if k < 2 else pa.binary()) for k, c in enumerate(columns)], PIECES)

    def compare(table: pa.Table) -> pa.Table:
        text, at, count, doc = (joined(table, n, k) for n, k in (("text", np.int32), ("at", np.int64), ("count", np.int64), ("doc", np.int64)))
        of = np.repeat(np.arange(len(table)), [len(x.as_buffer()) // 8 for x in table.column("at")])
        bounds = np.concatenate([[0], np.cumsum(count + length - 1)]).astype(np.int64)
        sizes = np.bincount(of, count + length - 1, len(table)).astype(int).tolist()
        chars = np.frombuffer(b"".join(pa.decompress(x.as_buffer(), n, "zstd", asbytes=True) for x, n in zip(table.column("chars"), sizes, strict=True)), np.uint8)
        distinct, code, least = earliest_copies(chars, bounds, doc)
        whole = least[code] < doc
        # Distinct pieces can only share strings if they have the same anchor.
        data, cuts = raw(distinct)
        heads, ends = cut_out(data, cuts[:-1], np.full(len(least), length))
        _, group, size = np.unique(anchors(heads, length)[ends[:-1]], return_inverse=True, return_counts=True)
        several = np.flatnonzero(size[group] > 1)
        several = several[np.argsort(group[several], kind="stable")]
        part, edges = cut_out(data, cuts[several], np.diff(cuts)[several])
        earlier = least_owners(part, edges, least[several], length, SHARD) < np.repeat(least[several], np.diff(edges))
        first = np.flatnonzero(earlier & ~np.concatenate([[False], earlier[:-1] & (np.diff(np.repeat(several, np.diff(edges))) == 0)])[: len(earlier)])
        last = np.flatnonzero(earlier & ~np.concatenate([earlier[1:] & (np.diff(np.repeat(several, np.diff(edges))) == 0), [False]])[: len(earlier)])
        piece = np.searchsorted(edges, first, "right") - 1
        # Stretches of repeated strings, by distinct piece, then for every piece that is equal to it.
        order = np.argsort(several[piece], kind="stable")
        owner, offset, length_ = several[piece][order], (first - edges[piece])[order], (last - first + 1)[order]
        low, high = np.searchsorted(owner, code), np.searchsorted(owner, code, "right")
        many = np.where(whole, 0, high - low)
        each = np.repeat(np.arange(len(code)), many)
        pick = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        out_of = np.concatenate([of[whole], of[each]])
        out = (np.concatenate([text[whole], text[each]]), np.concatenate([at[whole], at[each] + offset[pick]]), np.concatenate([count[whole], length_[pick]]))
        turn = np.argsort(out_of, kind="stable")
        results = [
            [found + settled.as_py() for found, settled in zip(by_row(values[turn], out_of[turn], len(table)), table.column(done), strict=True)]
            for values, done in zip(out, ("done_text", "done_at", "done_count"), strict=True)
        ]
        return pa.table([table.column("run"), *(pa.array(c, pa.binary()) for c in results)], ["run", "text", "at", "count"])

    listed = texts.groupBy("run").applyInArrow(list_anchors, "bucket long, run long, anchors binary, often binary")
    shared = listed.groupBy("bucket").applyInArrow(find_shared, "run long, shared binary")
    sent = texts.groupBy("run").cogroup(shared.groupBy("run")).applyInArrow(send_pieces, ", ".join(f"{n} {'long' if k < 2 else 'binary'}" for k, n in enumerate(PIECES)))
    return sent.groupBy("bucket").applyInArrow(compare, "run long, text binary, at binary, count binary")


PIECES = ["bucket", "run", "text", "at", "count", "doc", "chars", "done_text", "done_at", "done_count"]


def _cut(docs: DataFrame, finish: Callable[[pa.Table, list[tuple[bytes, int, int]]], pa.Table], schema: T.StructType | str, length: int) -> DataFrame:
    """Deal the texts to runs, find what repeats, and let `finish` make the result of each run from its
    rows and their texts' remaining bytes, removed bytes and removed stretches."""
    texts, runs = deal(docs, RUN)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        rows = ordered(table)
        data, bounds = raw(rows.column("text"))
        text, at, count = (joined(repeats, n, k) for n, k in (("text", np.int32), ("at", np.int64), ("count", np.int64)))
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, bounds[text] + at, 1)
        np.add.at(edge, bounds[text] + at + count + length - 1, -1)
        gone, out = np.cumsum(edge[:-1]) > 0, []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            lost = gone[a:b]
            out.append((data[a:b][~lost].tobytes(), int(lost.sum()), int((lost[1:] & ~lost[:-1]).sum() + lost[:1].sum())))
        return finish(rows, out)

    return texts.groupBy("run").cogroup(removals(texts, runs, length).groupBy("run")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of their texts, other columns as they were, apart
    from n_chars, which follows the text. Characters of which a cut leaves only some bytes go too.

    Null texts become empty. Documents without a doc_id are neither cut nor a reason to cut others, and
    rows that share a doc_id don't count as each other's repeats.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]

    def finish(rows: pa.Table, kept: list[tuple[bytes, int, int]]) -> pa.Table:
        texts = pa.array([k[0].decode(errors="ignore") for k in kept], pa.string())
        return pa.table({"doc_id": rows.column("doc_id"), "text": texts} | ({"rest": rows.column("rest")} if rest else {}))

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
    if rest:
        schema = schema.add("rest", T.StructType([docs.schema[c] for c in rest]))
    cut = _cut(docs, finish, schema, length)
    value = lambda c: F.length("text").cast(docs.schema[c].dataType) if c == "n_chars" else F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`")
    return cut.select(*(value(c).alias(c) for c in docs.columns))


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept_sha256."""

    def finish(rows: pa.Table, kept: list[tuple[bytes, int, int]]) -> pa.Table:
        column = lambda values, kind: pa.array(list(values), kind)
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_bytes": column((len(k[0]) + k[1] for k in kept), pa.int64()), "n_removed": column((k[1] for k in kept), pa.int64()),
            "n_spans": column((k[2] for k in kept), pa.int64()), "kept_sha256": column((hashlib.sha256(k[0]).hexdigest() for k in kept), pa.string()),
        })

    return _cut(docs.select("doc_id", "text"), finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", length)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_digests(documents(spark, folder))
