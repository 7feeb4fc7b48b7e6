"""Dealing documents to runs of bounded size, and packing what runs send each other.

A run is a set of documents, chosen by id hash, that one task holds at a time. Runs send packed arrays to
buckets of a hashed key and get answers back, so that keys which very many documents have cost one
entry per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from leadlens.llm.texts import in_python

MISSING = np.iinfo(np.int64).max


def deal(docs: DataFrame, size: int, compress: bool = False) -> tuple[DataFrame, int]:
    """The documents with the number of their `run`, of about `size` bytes of text, and how many there are.
    Columns other than doc_id and text are in the struct `rest`. Plans that use the result several times
    share one shuffle of the texts, which takes a third less disk if they are compressed; `expanded` gives
    them back."""
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    runs = total // size + 1
    run = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(runs))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = in_python(docs).select(run.alias("run"), F.col("doc_id").cast("long"), text, *([F.struct(*rest).alias("rest")] if rest else []))
    if compress:
        rows = rows.mapInArrow(compressed, StructType([StructField(f.name, BinaryType() if f.name == "text" else f.dataType) for f in rows.schema]))
    return rows.repartition(runs, "run"), runs


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with each text compressed by itself, after its size in four bytes."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = (text.as_buffer() for text in batch.column("text").cast(pa.binary()))
        small = pa.array([text.size.to_bytes(4, "little") + codec.compress(text, asbytes=True) for text in texts], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", small)


def expanded(texts: pa.ChunkedArray) -> pa.Array:
    """The bytes of compressed texts."""
    codec = pa.Codec("zstd")
    small = (text.as_buffer() for text in texts)
    return pa.array([codec.decompress(text[4:], int.from_bytes(text[:4], "little"), asbytes=True) for text in small], pa.large_binary())


def packed(*columns: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(c).tobytes() for c in columns]


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def ordered(texts: pa.Table) -> pa.Table:
    """A run's rows in an order that is the same each time they are read."""
    return texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def by_bucket(anchor: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """The places of the anchors that belong to each bucket."""
    bucket = (anchor % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")  # short numbers sort ten times faster
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return [(int(bucket[part[0]]), part) for part in np.split(order, starts[1:]) if len(part)]
