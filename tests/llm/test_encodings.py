"""Token ids against the public libraries, and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from leadlens.llm import byte_pairs, sequence_files
from leadlens.sources.tables import scratch_dir
from tests.llm.helpers import frame, made_up_texts, with_odd_rows


def odd_strings(count=3000):
    chance = random.Random(5)
    return ["".join(chance.choice(" \n\ta'sbéΣ　 \x1ć,.1日") for _ in range(chance.randint(0, 40))) for _ in range(count)]


def test_byte_pairs_equal_the_library():
    codec = byte_pairs.codec(byte_pairs.read_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [t or "" for t in made_up_texts()] + odd_strings() + ["abab" * 300, "<|endoftext|>"]
    ids, bounds = codec.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == library.encode_ordinary_batch(texts)


def test_byte_pair_digests_and_round_trip(spark):
    docs = frame(spark, made_up_texts())
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = byte_pairs.round_trips(docs).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {k: hashlib.sha256(t).hexdigest() for k, t in texts.items()}
    tokens = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs)).collect()}
    assert all(bytes(tokens[k].decoded) == t for k, t in texts.items())
    assert all(r.n_tokens == len(tokens[r.doc_id].tokens) for r in rows)
    assert all(r.ids_sha256 == hashlib.sha256(",".join(map(str, tokens[r.doc_id].tokens)).encode()).hexdigest() for r in rows)


def test_word_encoder_equals_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sequence_files.VOCABULARY_FILE)) as f:
        encoder = sequence_files.WordEncoder(f.read())
    texts = [t or "" for t in made_up_texts()] + odd_strings()
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected
    ids, bounds = encoder.encode(pa.array(texts)[20:900])  # a slice of a larger array
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected[20:900]


def test_plain_words_need_no_normalizing(monkeypatch):
    monkeypatch.setattr(sequence_files, "CACHED_WORDS", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sequence_files.VOCABULARY_FILE)) as f:
        encoder = sequence_files.WordEncoder(f.read())
    chance = random.Random(7)
    texts = [" ".join("".join(chance.choices("abesthionÿéß", k=chance.randint(1, 12))) for _ in range(30)) for _ in range(50)]
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder.tokenizer = None  # the full tokenizer, which normalizes and splits
    for start in range(0, 50, 5):
        ids, bounds = encoder.encode(pa.array(texts[start : start + 5]))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected[start : start + 5]


@pytest.mark.parametrize("length", [7, 2048])
def test_sequence_files_hold_every_document(spark, length):
    docs = frame(spark, made_up_texts())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], sequence_files.VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    files = sequence_files.write_sequences(docs, scratch_dir(spark, "test-sequences"), end_id=2, length=length)
    start, expected = 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, sequence_files.read_documents(files).collect())) == expected
    with pa.memory_map(files.first().path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.column("tokens").type.list_size == length and batch.column("filled")[0].as_py()[0]


def test_odd_and_empty_tables(spark):
    docs = frame(spark, made_up_texts()[:12])
    odd = with_odd_rows(docs)
    assert byte_pairs.round_trips(odd).count() == 25 and byte_pairs.round_trips(docs.limit(0)).count() == 0
    read = lambda d: sequence_files.read_documents(sequence_files.write_sequences(d, scratch_dir(spark, "test-sequences"), 2)).count()
    assert read(odd) == 25 and read(docs.limit(0)) == 0
