"""Finding stretches of text that repeat themselves back to back, such as a looping line, and cutting the repeats.

A run is a stretch of words in which words one period apart are the same, over two periods at least, and
which no neighbouring word extends. A run of period q holds a seed twice, q words apart: k words in a row,
where k is what a run of that period must repeat at least. So seeds are indexed by their hash, pairs of
equal ones in a document give lags, and each is extended along its lag as far as the words agree.
Larger lags are sought with longer seeds, made of two shorter ones, so that few are left to pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.texts import in_python, runs, strings

#: Fewest words of a run.
SHORTEST = 12


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words of both are the same."""
    at, step, length = 0, 16, min(len(a), len(b))
    while at < length:
        differs = a[at : min(at + step, length)] != b[at : min(at + step, length)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return length


def seed_pairs(place: np.ndarray, chosen: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """For each chosen index, the indexes of places that lie `low` to `high` - 1 behind it."""
    first, last = np.searchsorted(place, place[chosen] + low), np.searchsorted(place, place[chosen] + high)
    count = last - first
    return np.repeat(chosen, count), np.arange(count.sum()) + np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count)


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and smallest period of every run in an array of word numbers, by period.

    Several documents may follow each other if numbers found nowhere else stand between them.
    """
    size, low = (shortest + 1) // 2, 1
    found: dict[tuple[int, int], int] = {}
    at = np.arange(max(0, len(words) - size + 1))
    factors = np.random.default_rng(0).integers(1 << 63, size=size + 64, dtype=np.uint64) * 2 + 1
    seed = np.zeros(len(words), np.uint64)
    for k in range(size):
        seed[: len(at)] += words[k : k + len(at)].astype(np.uint64) * factors[k]
    while len(at):
        at = at[np.argsort(seed[at], kind="stable")]
        new = np.append(True, np.diff(seed[at]) != 0)
        group = np.cumsum(new) - 1
        again = np.bincount(group)[group] > 1
        at, place = at[again], (group * (len(words) + 2 * size) + at)[again]
        # A seed that repeats within half its length lies in a run of a shorter period, found before. Of a
        # longer run's last pair of seeds, one at least does not go on like this.
        open_ended = np.diff(place, append=np.iinfo(np.int64).max) > size // 2 if low > 1 else np.ones(len(at), bool)
        chosen = np.flatnonzero(open_ended)
        later = seed_pairs(place, chosen, low, 2 * size)
        earlier = seed_pairs(place, chosen, 1 - 2 * size, 1 - low) if low > 1 else (chosen[:0], chosen[:0])
        start, end = at[np.append(later[0], earlier[1])], at[np.append(later[1], earlier[0])]
        reach = np.zeros(len(words) + 1, np.int64)  # the furthest end of the runs that start here or before
        for a, b in found:
            reach[a] = max(reach[a], b)
        inside = end + size <= np.maximum.accumulate(reach)[start]
        diagonals = np.unique((end - start)[~inside] * len(words) + start[~inside])
        heads = diagonals[np.diff(diagonals, prepend=-2) > 1]
        lag_before = covered = 0
        for lag, here in zip((heads // len(words)).tolist(), (heads % len(words)).tolist(), strict=True):
            if lag == lag_before and here < covered:
                continue
            lag_before, covered = lag, here + agreeing(words[here:], words[here + lag :])
            first = here - agreeing(words[:here][::-1], words[: here + lag][::-1])
            if covered - first >= max(lag, shortest - lag):
                found.setdefault((first, covered + lag), lag)  # a multiple of the period has the same bounds
        alive = np.zeros(len(words) + size, bool)
        alive[at] = True
        at = np.flatnonzero(alive[: len(words)] & alive[size:])
        seed[at] += seed[at + size] * factors[-(size.bit_length())]
        size *= 2
        low = size
    return np.array([(a, b - a, period) for (a, b), period in found.items()], np.int64).reshape(-1, 3)


def collapse(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per document: doc_id, n_words, `runs` (start, length and period of each, by start, then period) and
    `collapsed`, the words that are left if every run keeps its first period only, with single spaces.

    Words stand between ASCII white space, and all words of a text count. Null and empty texts have no
    words and no runs. Repeated rows give repeated results. Runs never reach across documents.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (run for batch in batches for run in runs(batch)):
            split = pc.ascii_split_whitespace(strings(part.column("text")))
            words = split.flatten()
            there = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # splitting leaves empty words at the edges
            text = np.repeat(np.arange(len(part)), pc.list_value_length(split).to_numpy(zero_copy_only=False))[there]
            words = words.filter(pa.array(there))
            count = np.bincount(text, minlength=len(part))
            bounds = np.append(0, np.cumsum(count))
            number = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            apart = np.insert(number, bounds[1:], -1 - np.arange(len(part)))
            found = find_runs(apart, shortest)
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            owner = np.searchsorted(bounds[1:] + np.arange(len(part)), found[:, 0], "right")
            change = np.zeros(len(words) + 1, np.int64)
            begin = found[:, 0] - owner  # without the numbers between documents
            np.add.at(change, begin + found[:, 2], 1)
            np.add.at(change, begin + found[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            left = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(np.bincount(text[kept], minlength=len(part)))), words.filter(pa.array(kept)))
            rows = pa.StructArray.from_arrays([pa.array(begin - bounds[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_words": pa.array(count),
                "runs": pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(owner, minlength=len(part)))).astype(np.int32), rows),
                "collapsed": pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            })

    rows = in_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per document: doc_id, n_runs, the longest run (start, length, period and exponent_milli, its length in
    thousandths of the period; null without runs) and SHA-256 digests of the list of runs and the collapsed text.
    Of runs equally long the first counts, then the one of smaller period."""
    line = lambda r: F.concat_ws(",", r.start, r.length, r.period)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("before"), (-r.period).alias("shorter"))))
    marked = collapse(docs, shortest).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return marked.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
