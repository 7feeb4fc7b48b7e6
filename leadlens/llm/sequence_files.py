"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are laid end to end in doc_id order, each closed by an end id, and the stream is cut into
sequences of one length. A record batch holds them as fixed-size lists, so a trainer can memory-map a
file and take any sequence, and its masks, without copying or parsing. Every file holds one range of
doc_ids; only its last sequence is padded.

Columns of a file:
  tokens    fixed-size list of the smallest unsigned integers that hold the vocabulary
  filled    fixed-size list of booleans: false on padding
  last      fixed-size list of booleans: true on the final id of a document
  doc_ids   list of the documents whose final id lies in the sequence, in order
"""

from __future__ import annotations

import functools
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from leadlens.llm.texts import binary, documents, gather, in_python, raw, runs, sign_cuts, stored, strings
from leadlens.sources.tables import scratch_dir

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE = 2048
SEQUENCES_A_BATCH = 256
CACHED_WORDS = 500_000
WORDS_A_CALL = 10_000
#: Lower-case letters of one code point each: the normalizer leaves such words as they are, and they are never split.
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space, so that each distinct
    word is encoded once and kept in a bounded cache."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        model = self.tokenizer.model
        self.plain = Tokenizer(model)  # for words that need neither normalizing nor splitting
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)  # the ids that can only end a word
        self.closing[[i for token, i in vocabulary.items() if token.endswith(model.end_of_word_suffix)]] = True
        self.words = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and the n + 1 offsets of each text's ids. Nulls are empty."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(strings(texts)))
        data, bounds = raw(words.flatten())
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        begins = bounds[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        cut = sign_cuts(data)
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        coded = binary(data, cuts).dictionary_encode()
        ids, ends = gather(self._known(coded.dictionary), coded.indices, self.dtype)
        return ids, ends[np.searchsorted(cuts, begins)]

    def _known(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, each word's as one byte string."""
        places = pc.index_in(words, value_set=self.words)
        new, places = np.flatnonzero(places.is_null()), places.fill_null(0).to_numpy().copy()
        plain = pc.match_substring_regex(words.take(pa.array(new)).cast(pa.large_string()), PLAIN_WORD).to_numpy(zero_copy_only=False)
        new = np.concatenate([new[plain], new[~plain]])
        places[new] = len(self.words) + np.arange(len(new))
        added, n = words.take(pa.array(new)), int(plain.sum())
        coded = [*self._coded(added[:n], self._plain_ids), *self._coded(added[n:], self._any_ids)]
        self.words, self.ids = pa.concat_arrays([self.words, added]), pa.concat_arrays([self.ids, *coded])
        ids = self.ids.take(pa.array(places))
        if len(self.words) > CACHED_WORDS:  # the words in hand are the likeliest to come again
            self.words, self.ids = words, ids
        return ids

    def _coded(self, words: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.Array]:
        """The ids of the words, encoded some thousands at a time."""
        for at in range(0, len(words), WORDS_A_CALL):
            ids, ends = encode(words[at : at + WORDS_A_CALL].cast(pa.large_string()).to_pylist())
            yield binary(ids.view(np.uint8), np.concatenate([[0], ends]) * self.dtype.itemsize)

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and where each word's end."""
        ids = np.array(self.plain.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        return ids, np.flatnonzero(self.closing[ids]) + 1

    def _any_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        begins = np.array([a for a, _ in coded.offsets], np.int64)
        return np.array(coded.ids, self.dtype), np.searchsorted(begins, np.cumsum([len(w) + 1 for w in words]))


@functools.cache
def encoder(definition: str) -> WordEncoder:
    """One encoder per Python process and vocabulary."""
    return WordEncoder(definition)


class SequenceWriter:
    """Writes one file. Ids are held only until they fill a record batch."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.length, self.total = length, 0
        whole = lambda kind: pa.list_(kind, length)
        self.schema = pa.schema({"tokens": whole(pa.from_numpy_dtype(dtype)), "filled": whole(pa.bool_()), "last": whole(pa.bool_()), "doc_ids": pa.list_(pa.int64())})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.last, self.docs = np.empty(0, dtype), np.empty(0, bool), pa.array([], pa.int64())

    def add(self, ids: np.ndarray, last: np.ndarray, docs: pa.Array) -> None:
        self.total += len(ids)
        self.ids, self.last = np.concatenate([self.ids, ids]), np.concatenate([self.last, last])
        self.docs = pa.concat_arrays([self.docs, docs])
        step = self.length * SEQUENCES_A_BATCH
        while len(self.ids) >= step:
            self._write(step)

    def _write(self, n: int) -> None:
        ids, last = self.ids[:n], self.last[:n]
        self.ids, self.last = self.ids[n:], self.last[n:]
        pad = -n % self.length
        ids, last, filled = np.pad(ids, (0, pad)), np.pad(last, (0, pad)), np.arange(n + pad) < n
        ended = np.concatenate([[0], np.cumsum(last.reshape(-1, self.length).sum(1))])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, filled, last)]
        docs = pa.ListArray.from_arrays(pa.array(ended, pa.int32()), self.docs[: ended[-1]])
        self.file.write_batch(pa.record_batch([*columns, docs], schema=self.schema))
        self.docs = self.docs[ended[-1] :]

    def close(self) -> None:
        if len(self.ids):
            self._write(len(self.ids))
        self.file.close()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it, for a plain path or an address such as hdfs://."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), posixpath.normpath(path.removeprefix("file:")))


def write_sequences(docs: DataFrame, folder: str, end_id: int, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Encode every whole text and write the corpus to files in the folder, which all executors share.

    Returns one row per file: part (files in this order hold the doc_ids in order), path, n_tokens. A
    task that runs twice writes two files, of which only the one named in the result counts. Null and
    empty texts are a single end id; a null doc_id sorts first; repeated doc_ids are separate documents.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)) as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # 1.7 MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path = None, f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
        words = encoder(definition.value)
        store, name = _open(path)
        for part in (run for batch in batches for run in runs(batch)):
            if writer is None:
                store.create_dir(posixpath.dirname(name), recursive=True)
                sink = store.open_output_stream(name)
                writer = SequenceWriter(sink, words.dtype, length)
            ids, bounds = words.encode(part.column("text"))
            ends = bounds[1:] + np.arange(len(bounds) - 1)  # where each end id comes to stand
            last = np.zeros(len(ids) + len(ends), bool)
            last[ends] = True
            closed = np.full(len(last), end_id, words.dtype)
            closed[~last] = ids
            writer.add(closed, last, part.column("doc_id"))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [writer.total]})

    rows = in_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens with
    the end id, and ids_crc32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, name = _open(row["path"])
            with store.open_input_file(name) as source:
                file = pa.ipc.open_file(source)
                start, held, crc = row["start"], 0, 0  # of the document that goes on
                for k in range(file.num_record_batches):
                    batch = file.get_batch(k)
                    filled = int(batch.column("filled").flatten().true_count)
                    ids = batch.column("tokens").flatten().to_numpy()[:filled].astype("<u4")
                    ends = np.flatnonzero(batch.column("last").flatten().to_numpy(zero_copy_only=False)) + 1
                    sizes, crcs, at = np.diff(ends, prepend=0), [], 0
                    for end in ends.tolist():
                        crcs.append(zlib.crc32(ids[at:end], crc))
                        at, crc = end, 0
                    if len(ends):
                        sizes[0] += held
                        held = 0
                        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_ids").flatten(), "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": crcs})
                        start += int(sizes.sum())
                    held, crc = held + filled - at, zlib.crc32(ids[at:], crc)

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("start"))  # one row per file
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as sequences closed by id 2, and read back from the files."""
    return read_documents(write_sequences(documents(spark, folder), scratch_dir(spark, "sequences"), end_id=2))
