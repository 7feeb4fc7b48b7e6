"""Periodic runs against a search along every lag, and the texts that are left without repeats."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from leadlens.llm import periodic_runs
from tests.llm.helpers import frame, made_up_texts, with_odd_rows


def every_lag(words, shortest=12):
    """(start, length, period) of all runs, by comparing the words at every distance."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(shortest, 2 * lag):
                found.setdefault((at, end + lag - at), lag)
            at = end + 1
    return sorted((a, n, lag) for (a, n), lag in found.items())


@pytest.mark.parametrize("shortest", [2, 7, 12])
def test_runs_of_random_words(shortest):
    chance = random.Random(shortest)
    for _ in range(400):
        kinds, words = chance.choice([1, 2, 3, 6]), []
        while len(words) < chance.randint(0, 150):
            words += [chance.randrange(kinds) for _ in range(chance.randint(1, 30))] * chance.randint(1, 4)
        got = periodic_runs.find_runs(np.array(words, np.int64), shortest)
        assert sorted(map(tuple, got.tolist())) == every_lag(words, shortest)


def test_collapsed_texts(spark):
    loop = "buy it now " * 5
    texts = [*made_up_texts(), f"first {loop}last", "a b " * 2000, " x " * 11, " x " * 12, loop + "\n\t" + "é " * 20]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.doc_id: r for r in periodic_runs.run_digests(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = every_lag(words)
        cut = {at for start, length, period in found for at in range(start + period, start + length)}
        start, length, period = min(found, key=lambda r: (-r[1], r[0], r[2])) if found else (None,) * 3
        expected = (k, len(found), start, length, period, found and 1000 * length // period or None)
        assert rows[k][:6] == expected
        assert rows[k].runs_sha256 == sha("".join(f"{a},{n},{lag}\n" for a, n, lag in found))
        assert rows[k].collapsed_sha256 == sha(" ".join(w for at, w in enumerate(words) if at not in cut))


def test_odd_rows_and_no_rows(spark):
    docs = with_odd_rows(frame(spark, ["go " * 12, None]))
    rows = sorted((r.doc_id is None, r.doc_id, r.n_words, r.collapsed) for r in periodic_runs.collapse(docs).collect())
    assert rows == [(False, 0, 12, "go")] * 2 + [(False, 1, 0, "")] * 2 + [(True, None, 0, "")]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
