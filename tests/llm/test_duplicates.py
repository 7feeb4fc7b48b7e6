"""Near duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest

from leadlens.llm import repeated_passages, simhash, suffix_arrays
from leadlens.llm.components import components
from tests.llm.helpers import SCHEMA, frame, made_up_texts, with_odd_rows


def root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def brute_groups(texts):
    marks = [simhash.fingerprint((t or "").encode()) for t in texts]
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                x, y = sorted((root(parent, a), root(parent, b)))
                parent[y] = x
    return {k: (f"{marks[k]:016x}", root(parent, k)) for k in range(len(texts))}


@pytest.mark.parametrize("crowded", [64, 1])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    chance = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    texts = made_up_texts() + [" ".join(w if k != at else "changed" for k, w in enumerate(words)) for at in chance.sample(range(400), 40)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert got == brute_groups(texts)


def test_fingerprint_of_one_shingle_is_its_hash():
    assert simhash.fingerprint(b"A b\tC") == 16279264141015065720  # XXH64 of "a b c" with seed 42
    assert simhash.fingerprint(b" \n") == 0


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, ["same text here", "same text here", "quite another one", None, ""])
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == [0, 2, 3]
    odd = simhash.one_of_each(with_odd_rows(docs)).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in odd) == [-1, 0, 2, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_of_one_id_are_different_documents(spark):
    texts = [(1, "one text of its own"), (1, "something else entirely, with more words"), (2, "one text of its own"), (2, "third text, not like the others at all"), (2, "one text of its own"), (None, "one text of its own")]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts], SCHEMA)
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.one_of_each(docs).collect())
    assert kept == sorted([(1, texts[0][1]), (1, texts[1][1]), (2, texts[3][1]), (0, texts[5][1])])


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowded", [1, 64])
def test_links_join_all_close_fingerprints(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    chance = np.random.default_rng(distance)
    bits = [int(b) for b in chance.integers(-(2**63), 2**63 - 1, 12)]
    bits += [b ^ sum(1 << int(k) for k in chance.choice(60, chance.integers(1, 4), replace=False)) for b in bits for _ in range(12)]
    near = {b: {c for c in bits if (b ^ c).bit_count() <= distance} if b >= 0 else {c for c in bits if ((b ^ c) % 2**64).bit_count() <= distance} for b in set(bits)}
    expected, seen = [], set()
    for b in near:
        group, new = set(), {b} - seen
        while new:
            group |= new
            new = set().union(*(near[x] for x in new)) - group
        seen |= group
        expected += [group] if len(group) > 1 else []
    found = {}
    links = simhash.close_links(spark.createDataFrame([(b,) for b in set(bits)], "bits long"), distance)
    for r in components(links).collect():
        found.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(10, 40)] + [(5, 5), (1, 2), (2, 1)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{k: 100 for k in range(100, 161)}, 7: 7, **{k: 7 for k in range(10, 40)}, 1: 1, 2: 1}


@pytest.mark.parametrize("letters", [1, 2, 250])
@pytest.mark.parametrize("shard", [10**9, 300])
def test_least_owners_equal_brute_force(letters, shard):
    chance = np.random.default_rng(3)
    parts = [bytes(chance.integers(0, letters, chance.integers(1, 90)).astype(np.uint8)) for _ in range(50)]
    parts += parts[:10] + [parts[0] + parts[1]]
    data, bounds = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    owners, least = chance.integers(0, 40, len(parts)), {}
    for length in (3, 12, 50):
        least.clear()
        for part, owner in zip(parts, owners):
            for k in range(len(part) - length + 1):
                least[part[k : k + length]] = min(owner, least.get(part[k : k + length], 99))
        got = suffix_arrays.least_owners(data, bounds, owners, length, shard)
        for part, start in zip(parts, bounds):
            assert all(got[start + k] == least[part[k : k + length]] for k in range(len(part) - length + 1))


@pytest.mark.parametrize("stretch", [1, 7, 1024])
def test_long_pieces_are_compared_in_stretches(monkeypatch, stretch):
    monkeypatch.setattr(suffix_arrays, "STRETCH", stretch)
    parts = [b"a" * 300, b"ab" * 150, b"a" * 70 + b"b" * 70, b"", b"b"]
    data, bounds = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    got = suffix_arrays.least_owners(data, bounds, np.array([4, 3, 2, 1, 0]), 50, 10**9)
    for k, part in enumerate(parts):
        for at in range(len(part) - 49):
            least = min(4 - j for j, other in enumerate(parts) if part[at : at + 50] in other)
            assert got[bounds[k] + at] == least


def test_a_long_repeat_of_one_character_takes_no_longer_per_byte():
    data = np.full(1 << 20, ord("="), np.uint8)
    start = time.process_time()
    assert (suffix_arrays.least_owners(data, np.array([0, len(data)]), np.array([3]), 50, 10**9)[:-49] == 3).all()
    assert time.process_time() - start < 12


def brute_repeats(texts, length=50):
    first, out = {}, {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], k) < k:
                gone[at : at + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[k] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("run", [2 << 20, 3000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, run):
    monkeypatch.setattr(repeated_passages, "RUN", run)
    texts = made_up_texts()
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.repeat_digests(frame(spark, texts)).collect()}
    assert got == brute_repeats(texts)


def test_cut_texts_keep_their_columns(spark):
    docs = with_odd_rows(frame(spark, made_up_texts()[:34]))
    cut = repeated_passages.without_repeats(docs)
    assert cut.dtypes == docs.dtypes and cut.count() == docs.count()
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    assert repeated_passages.repeat_digests(docs.limit(0)).count() == 0
