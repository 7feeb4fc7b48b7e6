"""Arrow and numpy helpers that the text operators share inside their tasks."""

from __future__ import annotations

import functools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import leadlens
from leadlens.sources.tables import checkpoint_base, materialize

#: Texts are worked on in runs of whole documents of about this many bytes, so that a task's
#: memory follows this figure (or one very long document), not the size of its partition.
RUN_BYTES = 4 << 20
_ASCII = np.array([chr(b) if b < 128 else "" for b in range(256)])
LETTER, SPACE = np.char.isalpha(_ASCII), np.char.isspace(_ASCII)
SIGN = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F) & ~np.char.isalnum(_ASCII) & (_ASCII != "'")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read again, which cuts
    lineage and survives lost executors."""
    checkpoint_base(df.sparkSession)
    return materialize(df, label)


def in_python(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Prepare the session for Python tasks over the rows: the executors get this package, and
    Arrow batches stay small enough for whole texts. The setting holds for the session."""
    ship_package(df.sparkSession.sparkContext.applicationId)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


@functools.cache
def ship_package(application: str) -> None:
    """Send this package to the executors, once per application."""
    package = Path(leadlens.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='leadlens-')}/leadlens-code", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def hash_share(column: str | Column) -> Column:
    """crc32 of an id's decimal text: the number by which folds are dealt."""
    return F.crc32(F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0)).cast("string").cast("binary"))


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of their bounds. Nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow array of the byte strings between the bounds, without copying."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    )


def strings(texts: pa.Array) -> pa.Array:
    """The texts as an array that begins its own buffers, with empty texts for nulls: some of Arrow's
    string functions misread arrays that are slices of others."""
    data, bounds = raw(texts)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data))


def runs(batch: pa.RecordBatch, column: str = "text", size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that hold about `size` bytes of text each, or one longer document."""
    _, bounds = raw(batch.column(column))
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def by_runs(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """What `work` makes of the texts, done run by run."""
    parts = runs(pa.RecordBatch.from_arrays([texts], ["text"]))
    return pa.concat_arrays([work(part.column("text")) for part in parts] or [work(texts)])


def sign_cuts(data: np.ndarray) -> np.ndarray:
    """Marks the places where an ASCII letter and an ASCII sign other than ' meet, which no word of the
    public vocabularies reaches across. One longer than the data, for its end."""
    cut = np.zeros(len(data) + 1, bool)
    letter, sign = LETTER[data], SIGN[data]
    cut[1:-1] = (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
    return cut


def gather(pool: pa.Array, codes: np.ndarray | pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The pool's byte strings named by the codes, joined, with their bounds (both in items of dtype)."""
    data, bounds = raw(pool.take(codes if isinstance(codes, pa.Array) else pa.array(codes)))
    return data.view(dtype), bounds // np.dtype(dtype).itemsize
