"""Toxicity scores of texts from a factorization machine over hashed terms.

Terms are the words of a text and the beginnings of longer words, hashed into buckets. Beside a weight
of its own, each bucket has a short vector, and the product of two buckets' vectors is the weight of
finding both in one text: an insult beside another, or beside the mention of a group, can count for more
than the two alone, and a single harsh word for less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.texts import by_runs, documents, hash_share, in_python, runs, stored, strings

BUCKETS = 1 << 22
#: At most so many labelled texts are learned from, those of least id hash.
SAMPLE = 10_000
#: Buckets that tell labels apart: at most so many, each in enough texts and with enough evidence (chi-squared).
CHOSEN, TEXTS, EVIDENCE = 20_000, 5, 20.0
FACTORS, STEPS, RATE, DECAY = 8, 150, 0.1, 2e-4
PREFIXES = (4, 5)
LETTERS = re.compile(r"[^\W\d_]+")


def buckets(piece: str) -> list[int]:
    """The hash buckets of the words in a piece of lower-case text and of their beginnings."""
    found = []
    for word in (piece,) if piece.isalpha() else LETTERS.findall(piece):
        found.append(xxhash.xxh32_intdigest(word) % BUCKETS)
        for n in PREFIXES:
            if len(word) >= n:
                found.append(xxhash.xxh32_intdigest(word[:n] + "*") % BUCKETS)
    return found


def text_buckets(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (text, bucket), or (text, place in known) for those of the sorted buckets `known`."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(strings(texts)))
    coded = pc.ascii_trim(words.flatten(), ".,;:!?\"()").dictionary_encode()
    each = [buckets(w) for w in coded.dictionary.to_pylist()]
    sizes = np.array([len(x) for x in each], np.int64)
    flat = np.array([b for x in each for b in x], np.int64)
    if known is not None:
        place = np.searchsorted(known, flat)
        there = np.zeros(len(flat), bool) if not len(known) else known[np.minimum(place, len(known) - 1)] == flat
        sizes = np.bincount(np.repeat(np.arange(len(each)), sizes)[there], minlength=len(each))
        flat = place[there]
    starts = np.cumsum(sizes) - sizes
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    text, code = np.repeat(np.arange(len(texts)), counts), coded.indices.to_numpy()
    some = sizes[code] > 0
    text, code = text[some], code[some]
    many = sizes[code]
    at = np.repeat(starts[code] - (np.cumsum(many) - many), many) + np.arange(many.sum())
    pairs = np.unique(np.repeat(text, many) * BUCKETS + flat[at])
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class FactorizationMachine:
    known: np.ndarray  #: the chosen buckets, sorted
    bias: float
    weights: np.ndarray
    factors: np.ndarray  #: one row per bucket

    def logits(self, text: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
        out = self.bias + np.bincount(text, self.weights[bucket], count)
        for column in self.factors.T:  # half of (sum squared less squares summed) is the sum over pairs
            value = column[bucket]
            out += (np.bincount(text, value, count) ** 2 - np.bincount(text, value * value, count)) / 2
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = self.logits(*text_buckets(texts, self.known), len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    @classmethod
    def learn(cls, known: np.ndarray, text: np.ndarray, bucket: np.ndarray, labels: np.ndarray, seed: int = 1) -> FactorizationMachine:
        """Logistic loss with weight decay, by Adam over all texts at once."""
        rate = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        model = cls(known, float(np.log(rate / (1 - rate))), np.zeros(len(known)), np.random.default_rng(seed).normal(0, 0.05, (len(known), FACTORS)))
        if not len(known):
            return model
        table = np.concatenate([model.weights[:, None], model.factors], 1)
        first, second, bias_grad = np.zeros_like(table), np.zeros_like(table), 0.0
        n, size = len(labels), len(known)
        for step in range(1, STEPS + 1):
            model.weights, model.factors = table[:, 0], table[:, 1:]
            error = 1 / (1 + np.exp(-np.clip(model.logits(text, bucket, n), -30, 30))) - labels
            bias_grad = 0.9 * bias_grad + 0.1 * error.mean()
            own = error[text]
            grad = np.empty_like(table)
            grad[:, 0] = np.bincount(bucket, own, size)
            for k, column in enumerate(model.factors.T):
                value = column[bucket]
                grad[:, k + 1] = np.bincount(bucket, own * (np.bincount(text, value, n)[text] - value), size)
            grad = grad / n + DECAY * table
            first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad * grad
            table = table - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            model.bias -= RATE * bias_grad
        model.weights, model.factors = table[:, 0], table[:, 1:]
        return model


def learn(docs: DataFrame, labels: DataFrame, learned: Column | None = None, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit the machine on a sample of the labelled documents (columns doc_id, toxic) for which `learned` holds.

    The texts stay on the executors; the driver gets the chosen buckets and, for each sampled text,
    which of them it has. Without labels of both kinds every text scores the share of ones.
    """
    rows = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if learned is None else learned))
    picked = rows.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (run for batch in batches for run in runs(batch)):
            text, bucket = text_buckets(part.column("text"))
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "toxic": part.column("toxic"), "buckets": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bucket, pa.int32()))})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")  # `sample` rows of 12 bytes
    terms = stored(in_python(texts).select(F.col("doc_id").cast("long"), "toxic", "text").mapInArrow(each, "doc_id long, toxic int, buckets array<int>"), "terms")
    ones, total = terms.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    a, n = F.sum("toxic"), F.count("*")
    counted = terms.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(a.cast("double").alias("a"), n.cast("double").alias("n")).filter(F.col("n") >= TEXTS)
    expected = F.col("n") * (ones / max(total, 1))
    evidence = (F.col("a") - expected) ** 2 / (expected * (1 - ones / max(total, 1)) * (1 - F.col("n") / (total + 1)))
    chosen = counted.withColumn("evidence", evidence).filter(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "bucket").limit(CHOSEN)
    known = np.array(sorted(r.bucket for r in chosen.select("bucket").collect()) if 0 < ones < total else [], np.int64)
    return _fit(terms, known)


def _fit(terms: DataFrame, known: np.ndarray) -> FactorizationMachine:
    """Bring the chosen buckets of each sampled text to the driver and learn from them."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("buckets").flatten().to_numpy()
            text = np.repeat(np.arange(batch.num_rows), batch.column("buckets").value_lengths().to_numpy(zero_copy_only=False))
            there = np.isin(flat, known)
            cuts = np.searchsorted(text[there], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "places": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.searchsorted(known, flat[there]), pa.int32()))})

    table = terms.mapInArrow(places, "doc_id long, toxic int, places array<int>").orderBy("doc_id").toArrow()
    if not table.num_rows:
        return FactorizationMachine.learn(known, np.empty(0, int), np.empty(0, int), np.empty(0))
    listed = table.column("places").combine_chunks()
    text = np.repeat(np.arange(table.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
    return FactorizationMachine.learn(known, text, listed.flatten().to_numpy(), table.column("toxic").to_numpy().astype(float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text. Null and empty texts score as no terms do."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # at most CHOSEN rows of numbers

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (run for batch in batches for run in runs(batch)):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": sent.value.scores(part.column("text"))})

    rows = in_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, score double")


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under one half, with all their columns. Rows without a doc_id are
    judged by their text like any others."""
    sent = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        return by_runs(texts, lambda part: pa.array(sent.value.scores(part)))

    return in_python(docs).filter(toxic(F.col("text").cast("string")) < 0.5)


def held_out() -> Column:
    """One fold of five, by the hash of the doc_id."""
    return hash_share("doc_id") % 5 == 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fold."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = score(docs, learn(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
