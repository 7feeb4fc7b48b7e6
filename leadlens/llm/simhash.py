"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits, each set if it is set in over half the hashes of the text's word
shingles, so that texts with few differences have fingerprints with few differing bits. Fingerprints
are cut into blocks, more than the bits that may differ, so that any two close ones agree in two blocks
at least; equal pairs of blocks are joined, and the differing bits of the joined pairs are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import components
from leadlens.llm.texts import documents, in_python, raw, runs, stored

SHINGLE, DISTANCE = 3, 2
#: Block pairs shared by more fingerprints than this are not joined pair by pair.
CROWDED = 64


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: ASCII letters count as lower case, and words stand between ASCII white
    space. A text of fewer words is one shingle; one without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size] + 1])
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    over = bits.sum(0, dtype=np.int32) * 2 > len(bits)
    return int.from_bytes(np.packbits(over).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, the fingerprint `bits` (as a signed long) of every whole text, and `text_key`, a hash that tells
    apart different texts of one id. Null texts are empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (run for batch in batches for run in runs(batch)):
            data, bounds = raw(part.column("text"))
            found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "bits": np.array(found, np.uint64).view(np.int64), "text_key": part.column("text_key")})

    rows = in_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_key())
    return rows.mapInArrow(each, "doc_id long, bits long, text_key long")


def text_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_key")


def close_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links a, b between distinct fingerprints (column bits) that join all within the distance.

    Crowded block pairs are not compared pair by pair: two fingerprints differ in two bits or fewer
    exactly if changing at most one bit of each can make them equal, so those are grouped by what one
    change makes of them. Such a group has 65 members at most, each linked to the least.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the distance may be 0, 1 or 2 bits")
    count = distance + 2
    edges = [64 * k // count for k in range(count + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    blocks = [F.struct(F.lit(k).alias("pair"), F.col("bits").bitwiseAND(F.lit(signed(a | b))).alias("value")) for k, (a, b) in enumerate(combinations(masks, 2))]
    keyed = distinct.select("bits", F.explode(F.array(*blocks)).alias("key"))
    shared = stored(keyed.join(keyed.groupBy("key").count().filter("count > 1"), "key"), "blocks")
    few, crowded = shared.filter(F.col("count") <= CROWDED), shared.filter(F.col("count") > CROWDED)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = few.select("key", F.col("bits").alias("a")).join(few.select("key", F.col("bits").alias("b")), "key").filter((F.col("a") < F.col("b")) & near)
    changed = F.array(F.col("bits"), *(F.col("bits").bitwiseXOR(F.lit(signed(1 << k))) for k in range(64)))
    met = crowded.select("bits").distinct().select("bits", F.explode(changed).alias("met"))
    groups = met.groupBy("met").agg(F.min("bits").alias("a"), F.collect_list("bits").alias("all")).filter(F.size("all") > 1)
    if distance < 2:  # a fingerprint is linked to those that one change makes of it
        groups = groups.filter(F.array_contains("all", F.col("met"))).select(F.col("met").alias("a"), "all")
    starred = groups.select("a", F.explode("all").alias("b")).filter((F.col("a") != F.col("b")) & near)
    return pairs.select("a", "b").union(starred)


def grouped(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The fingerprints with `first`, the smallest doc_id of the group and of its texts the one of smallest key.

    Equal fingerprints are one node of the graph, however many documents have them.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    document = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    classes = stored(marked.groupBy("bits").agg(F.min(document).alias("first")), "classes")
    roots = components(close_links(classes.select("bits"), distance))
    joined = classes.join(roots, classes.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = joined.groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(joined.drop("first").join(least, "root").drop("root"), "bits")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that links of at most `distance` differing bits lead to.

    Texts without words share fingerprint zero and are linked like any others. An empty table gives no rows.
    """
    return grouped(docs, shingle, distance).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents with only one left of each group, that of smallest doc_id. Different texts that share a
    doc_id are different documents; repeated rows are one. Rows without a doc_id stay."""
    groups = stored(grouped(docs, shingle, distance).filter("doc_id is not null"), "groups")
    key = ["doc_id", "text_key"]
    others = groups.filter((F.col("doc_id") != F.col("first.doc_id")) | (F.col("text_key") != F.col("first.text_key")))
    kept = docs.withColumns({"_id": F.col("doc_id").cast("long"), "_key": text_key()})
    same = lambda rows: (kept["_id"] == rows["doc_id"]) & (kept["_key"] == rows["text_key"])
    removed = others.select(*key).distinct()
    kept = kept.join(removed, same(removed), "left_anti")
    repeated = groups.join(others.select(*key).distinct(), key, "left_anti").groupBy(*key).count().filter("count > 1").select(*key)
    if not repeated.isEmpty():
        once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["_id", "_key"])
        kept = kept.join(repeated, same(repeated), "left_anti").union(once)
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(documents(spark, folder))
