"""Scoring texts with a hierarchical Pitman-Yor language model.

A word is drawn from the restaurant of its context, the word before it in the text or the text's start. All
context restaurants order their new tables from one parent, the restaurant of all words, and that one from
an even choice among the words known and one unknown. How many tables serve each word is sampled by Gibbs
sweeps that seat all customers anew, given the tables of the sweep before in the whole corpus; the tables
are averaged over sweeps.

Every word and every pair of words of the corpus counts. Words and pairs are dealt to buckets by hash. In a
sweep, the buckets of pairs tell the buckets of words how many tables were opened, and get back what the next
sweep needs. Only pairs seen twice or more take part: one customer has one table. To score, runs of
documents ask buckets once for each of their words and pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.dealing import by_bucket, deal, expanded, joined, ordered, packed
from leadlens.llm.texts import documents, hash_share, in_python, runs, stored, strings
from leadlens.sources.tables import scratch_dir

RUN = 12 << 20
#: Discount and strength of the context restaurants and of their parent.
OWN, PARENT = (0.75, 5.0), (0.6, 10.0)
BURN_IN, SAMPLES = 3, 4
#: Stands for the end of a text, and as a context for its start; no word contains it.
END = b"\n"
#: What buckets tell about the words and pairs of a run, and in which precision.
TOLD = {"seen": np.float64, "lift": np.float32, "parent": np.float32, "rest": np.float32}
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class Tokens:
    """The distinct words of some texts and, token by token, the text, word and context."""

    words: np.ndarray  #: hashes
    text: np.ndarray
    word: np.ndarray
    context: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        split = pc.ascii_split_whitespace(pc.ascii_lower(strings(texts)))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.array([xxhash.xxh3_64_intdigest(END), *map(xxhash.xxh3_64_intdigest, words)], np.uint64)
        size = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)
        word = coded.indices.to_numpy() + 1
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        there = np.append(True, size > 0)[word]  # splitting leaves empty words at the edges
        at = np.searchsorted(text[there], np.arange(len(texts)), "right")
        text, word = np.insert(text[there], at, np.arange(len(texts))), np.insert(word[there], at, 0).astype(np.int64)
        return cls(hashes, text, word, np.append(0, word)[:-1])  # each text ends with END, which the next one starts from

    def pairs(self, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Contexts and words of the distinct pairs, the sum of their tokens' weights, and each token's pair."""
        key, pair = np.unique(self.context * len(self.words) + self.word, return_inverse=True)
        return key // len(self.words), key % len(self.words), np.bincount(pair, weights, len(key)), pair


def seat(customers: np.ndarray, appeal: np.ndarray, discount: float, chance: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each dish end up. A newcomer opens one with a chance in proportion
    to its appeal, strength and tables so far times the parent's probability. The more are seated, the more
    come in at once, an eighth at most, over which the chance hardly changes."""
    tables = np.minimum(customers, 1).astype(float)
    seated = tables.copy()
    on = np.flatnonzero(customers > 1)
    while len(on):
        block = np.minimum(customers[on] - seated[on], np.maximum(1, seated[on] // 8))
        tables[on] += chance.binomial(block.astype(np.int64), appeal[on] / (appeal[on] + seated[on] - discount * tables[on]))
        seated[on] += block
        on = on[seated[on] < customers[on]]
    return tables


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Stores tables that are needed for a while only: they are removed at the end. Tables written meanwhile
    leave no shuffle files behind."""
    folder, before = scratch_dir(spark, "language-model"), spark.conf.get(CLEAN_UP)

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    spark.conf.set(CLEAN_UP, "true")
    try:
        yield keep
    finally:
        spark.conf.set(CLEAN_UP, before)
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return word ^ (context << np.uint64(1) | context >> np.uint64(63))


def short(keys: np.ndarray) -> np.ndarray:
    """The upper 48 bits, which tell the pairs of one bucket apart: it holds about a million."""
    return keys.view(np.uint16).reshape(-1, 4)[:, 1:].ravel()


def long(parts: np.ndarray) -> np.ndarray:
    return np.pad(parts.reshape(-1, 3), ((0, 0), (1, 0))).view(np.uint64).ravel()


def placed(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of pairs, and the places there of each pair's context and word."""
    names, at = np.unique(np.concatenate([context, word]), return_inverse=True)
    return names, at[: len(context)], at[len(context) :]


def buckets_of(keys: np.ndarray, count: int) -> list[tuple[int, np.ndarray]]:
    return by_bucket(keys >> np.uint64(1), count)


def planes(values: np.ndarray) -> bytes:
    """The first byte of all values, then the second and so on: like bytes in a row compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def in_place(table: pa.Table, name: str, kind: type, parts: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The values that buckets sent, in the order of the buckets, for the places that each was asked about."""
    places = [part for _, part in parts]
    values = np.empty(sum(map(len, places)))
    if places:
        values[np.concatenate(places)] = np.concatenate([from_planes(x.as_buffer(), kind) for x in table.column(name)])
    return values


def columns(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    return [joined(table, name, kind) for name, kind in kinds.items()]


@dataclass
class Parent:
    """The restaurant of all words after a sweep."""

    customers: float
    tables: float
    distinct: int

    @property
    def appeal(self) -> float:
        """Of a new table there."""
        return (PARENT[1] + PARENT[0] * self.tables) / (self.distinct + 1)

    def share(self, served: np.ndarray | float, tables: np.ndarray | float) -> np.ndarray | float:
        """Probability of a word with so many customers and tables there."""
        return (served - PARENT[0] * tables + self.appeal) / (PARENT[1] + self.customers)


@dataclass
class Pairs:
    """A bucket's pairs seen twice or more: their distinct words, and the places there of each pair's context and word."""

    names: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Pairs:
        return cls(*columns(table, words=np.uint64, context=np.uint32, word=np.uint32, customers=np.uint32))

    def seated(self, told: pa.Table, parent: Parent, count: int, seed: list[int]) -> np.ndarray:
        """The tables of each pair, given those of the sweep before as told by the words' buckets."""
        told, parts = told.sort_by("sender"), buckets_of(self.names, count)
        own, served, tables = (in_place(told, name, np.uint32, parts) for name in ("own", "served", "tables"))
        appeal = (OWN[1] + OWN[0] * own)[self.context] * parent.share(served, tables)[self.word]
        return seat(self.customers, appeal, OWN[0], np.random.default_rng(seed))


@dataclass
class Model:
    """What the texts learned from leave behind, in buckets of packed arrays.

    words: words, seen, lift (weight of the parent in the word's restaurant) and parent (its probability there).
    pairs: contexts, words and `rest`, customers less discounts, of pairs seen twice or more.
    """

    packed_words: DataFrame
    packed_pairs: DataFrame
    size: int
    distinct: int
    unknown: float  #: the parent's probability of a word never seen

    @property
    def words(self) -> DataFrame:
        """One row per word."""
        return unpacked(self.packed_words, {"words": "word long", "seen": "seen double", "lift": "lift double", "parent": "parent double"})

    @property
    def pairs(self) -> DataFrame:
        """One row per pair."""
        return unpacked(self.packed_pairs, {"contexts": "context long", "words": "word long", "rest": "rest double"})


def unpacked(packed_rows: DataFrame, names: dict[str, str]) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [joined(pa.Table.from_batches([batch]), c, np.int64 if kind.endswith("long") else np.float64) for c, kind in names.items()]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [kind.split()[0] for kind in names.values()])

    return packed_rows.mapInArrow(each, ", ".join(names.values()))


def rows(names: str, values: list[tuple]) -> pa.Table:
    """A table whose columns are numbers or, where their type is binary, packed arrays."""
    fields = [f.split() for f in names.split(", ")]
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.table([pa.array([v[k] for v in values], kinds[kind]) for k, (_, kind) in enumerate(fields)], [name for name, _ in fields])


COUNTED = "bucket long, contexts binary, words binary, customers binary"
MERGED = "bucket long, words binary, context binary, word binary, customers binary, seen binary, own binary, served binary"
WORDS = "bucket long, words binary, seen binary, own binary, served binary, size long, distinct long"
TABLES = "bucket long, sender long, words binary, own binary, served binary"
KEYED = "bucket long, pairs binary, rest binary"
STATE = "bucket long, sender long, own binary, served binary, tables binary, all_served double, all_tables double"


def learn(docs: DataFrame, learned: Column, count: int = 1) -> Model:
    """A model of the texts for which `learned` holds, in `count` buckets of words and of pairs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in gathered(batches):
            tokens = Tokens.of(texts)
            context, word, customers, _ = tokens.pairs()
            context, word, customers = tokens.words[context], tokens.words[word], customers.astype(np.uint32)
            parts = buckets_of(pair_keys(context, word), count)
            yield from rows(COUNTED, [(n, *packed(context[p], word[p], customers[p])) for n, p in parts]).to_batches()

    def merged(table: pa.Table) -> pa.Table:
        """The bucket's pairs seen twice or more; and for the buckets of their words, how often each word was seen
        and how many pairs seen once it is the context or the word of."""
        context, word, customers = columns(table, contexts=np.uint64, words=np.uint64, customers=np.uint32)
        _, first, pair = np.unique(pair_keys(context, word), return_index=True, return_inverse=True)
        context, word, customers = context[first], word[first], np.bincount(pair, customers).astype(np.uint32)
        several = customers > 1
        names, of_context, of_word = placed(context, word)
        seen = np.bincount(of_word, customers, len(names)).astype(np.uint32)
        own, served = (np.bincount(x, ~several, len(names)).astype(np.uint32) for x in (of_context, of_word))
        sent = [(n, *packed(names[p]), None, None, None, *packed(seen[p], own[p], served[p])) for n, p in buckets_of(names, count)]
        names, of_context, of_word = placed(context[several], word[several])
        pairs = packed(names, of_context.astype(np.uint32), of_word.astype(np.uint32), customers[several])
        return rows(MERGED, [(table.column("bucket")[0].as_py(), *pairs, None, None, None), *sent])

    def summed(table: pa.Table) -> pa.Table:
        names, at = np.unique(joined(table, "words", np.uint64), return_inverse=True)
        seen, own, served = (np.bincount(at, joined(table, c, np.uint32), len(names)) for c in ("seen", "own", "served"))
        return rows(WORDS, [(table.column("bucket")[0].as_py(), *packed(names, seen, own.astype(np.uint32), served.astype(np.uint32)), int(seen.sum()), len(names))])

    def sent(table: pa.Table, pairs: Pairs, tables: np.ndarray) -> pa.Table:
        """To the buckets of the pairs' words: at how many tables each is the context, and for how many the word."""
        own, served = (np.bincount(x, tables, len(pairs.names)).astype(np.uint32) for x in (pairs.context, pairs.word))
        sender = table.column("bucket")[0].as_py()
        return rows(TABLES, [(n, sender, *packed(pairs.names[p], own[p], served[p])) for n, p in buckets_of(pairs.names, count)])

    def opened(table: pa.Table) -> pa.Table:
        pairs = Pairs.of(table)
        return sent(table, pairs, np.ones(len(pairs.word)))

    def seated(sweep: int, parent: Parent) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def each(table: pa.Table, told: pa.Table) -> pa.Table:
            pairs = Pairs.of(table)
            return sent(table, pairs, pairs.seated(told, parent, count, [sweep, table.column("bucket")[0].as_py()]))

        return each

    def served(sweep: int, appeal: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Seat the parent's customers, and tell the buckets of the pairs. The row without a receiver has all words."""

        def each(words: pa.Table, tables: pa.Table) -> pa.Table:
            names, own, customers = columns(words, words=np.uint64, own=np.uint32, served=np.uint32)
            at = np.searchsorted(names, joined(tables, "words", np.uint64))
            own, customers = (x + np.bincount(at, joined(tables, c, np.uint32), len(names)) for x, c in ((own, "own"), (customers, "served")))
            sender = words.column("bucket")[0].as_py()
            seats = seat(customers, np.full(len(names), appeal), PARENT[0], np.random.default_rng([sweep, sender, 1]))
            state = [x.astype(np.uint32) for x in (own, customers, seats)]
            ends = np.cumsum([len(x.as_buffer()) // 8 for x in tables.column("words")])[:-1].astype(int)
            told = [(n, sender, *(planes(x[p]) for x in state), None, None) for n, p in zip(tables.column("sender").to_pylist(), np.split(at, ends))]
            return rows(STATE, [(None, sender, *(packed(*state) if sweep > BURN_IN else [None] * 3), customers.sum(), seats.sum()), *told])

        return each

    sampled, parents, states = range(BURN_IN + 1, BURN_IN + SAMPLES + 1), [], []

    def rest(table: pa.Table, told: pa.Table) -> pa.Table:
        """The sampled sweeps seat the pairs as they did before, as their seeds are the same."""
        pairs, bucket = Pairs.of(table), table.column("bucket")[0].as_py()
        tables = sum(pairs.seated(told.filter(pc.equal(told.column("sweep"), k - 1)), parents[k - 1], count, [k, bucket]) for k in sampled)
        return rows("bucket long, contexts binary, words binary, rest binary", [(bucket, *packed(pairs.names[pairs.context], pairs.names[pairs.word], pairs.customers - OWN[0] * tables / SAMPLES))])

    def means(table: pa.Table, told: pa.Table) -> pa.Table:
        names, seen = columns(table, words=np.uint64, seen=np.float64)
        own, parent = np.zeros(len(names)), np.zeros(len(names))
        for k in sampled:
            mine, customers, tables = columns(told.filter(pc.equal(told.column("sweep"), k)), own=np.uint32, served=np.uint32, tables=np.uint32)
            own, parent = own + mine / SAMPLES, parent + parents[k].share(customers, tables) / SAMPLES
        lift = (OWN[1] + OWN[0] * own) / (OWN[1] + seen)
        return rows("bucket long, words binary, seen binary, lift binary, parent binary", [(table.column("bucket")[0].as_py(), *packed(names, seen, lift, parent))])

    with passing(docs.sparkSession) as keep:
        texts = in_python(docs).filter(learned).select(F.col("text").cast("string"))
        found = keep(texts.mapInArrow(counted, COUNTED).groupBy("bucket").applyInArrow(merged, MERGED), "pairs")
        pairs = found.filter("customers is not null").select("bucket", "words", "context", "word", "customers")
        words = keep(found.filter("customers is null").groupBy("bucket").applyInArrow(summed, WORDS), "words")
        size, distinct = words.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
        by_pair, by_word = pairs.groupBy("bucket"), words.groupBy("bucket")

        before = Parent(0.0, float(distinct), distinct)
        for sweep in range(BURN_IN + SAMPLES + 1):
            told = by_pair.cogroup(states[-1].filter("bucket is not null").groupBy("bucket")).applyInArrow(seated(sweep, before), TABLES) if sweep else by_pair.applyInArrow(opened, TABLES)
            states.append(keep(by_word.cogroup(told.groupBy("bucket")).applyInArrow(served(sweep, before.appeal), STATE), f"tables-{sweep}"))
            before = Parent(*(x or 0.0 for x in states[-1].agg(F.sum("all_served"), F.sum("all_tables")).first()), distinct)
            parents.append(before)
        all_told = lambda numbers, receiver: reduce(DataFrame.union, [states[k].filter(receiver).withColumn("sweep", F.lit(k)) for k in numbers])
        return Model(
            stored(by_word.cogroup(all_told(sampled, "bucket is null").groupBy("sender")).applyInArrow(means, "bucket long, words binary, seen binary, lift binary, parent binary"), "language-model-words"),
            stored(by_pair.cogroup(all_told([k - 1 for k in sampled], "bucket is not null").groupBy("bucket")).applyInArrow(rest, "bucket long, contexts binary, words binary, rest binary"), "language-model-pairs"),
            size, distinct, sum(parents[k].share(0.0, 0.0) for k in sampled) / SAMPLES,
        )


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The batches' texts in arrays of about RUN bytes, or one longer text."""
    held, size = [], 0
    for part in (run for batch in batches for run in runs(batch)):
        held.append(part.column("text"))
        size += part.nbytes
        if size >= RUN:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all texts by a model of those that are not held out.

    One row per document: doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in the
    texts learned from), train_tokens (all tokens there), base_score (by smoothed word counts alone) and
    score (by the model); both are sums of log10 probabilities. Null texts are empty: just an end. With
    nothing to learn from, all is unknown and every token has probability one.
    """
    texts, count = deal(docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held_out")), RUN, compress=True)
    model = learn(docs, ~held_out, count)
    size, distinct, unknown, (d, strength) = model.size, model.distinct, model.unknown, OWN
    texts = texts.select("run", "doc_id", "text", "rest.held_out")

    def questions(rows: pa.Table) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """A run's tokens and the pair of each; keys of the pairs and their customers from here; and for each
        bucket the places of the words and of the pairs that it is asked for."""
        tokens = Tokens.of(expanded(rows.column("text")))
        context, word, customers, pair = tokens.pairs(~rows.column("held_out").to_numpy()[tokens.text])
        keys, first = pair_keys(tokens.words[context], tokens.words[word]), len(tokens.words)
        parts = buckets_of(np.append(tokens.words, keys), count)
        return tokens, pair, keys, np.minimum(customers, 2).astype(np.uint8), [(n, part[part < first], part[part >= first] - first) for n, part in parts]

    def ask(table: pa.Table) -> pa.Table:
        tokens, _, keys, customers, parts = questions(ordered(table))
        sent = [packed(tokens.words[words], short(keys[pairs]), customers[pairs]) for _, words, pairs in parts]
        run = table.column("run")[0].as_py()
        return pa.table([pa.array([n for n, _, _ in parts], pa.int64()), pa.array([run] * len(parts), pa.int64()), *(pa.array([m[k] for m in sent], pa.binary()) for k in range(3))], ["bucket", "run", "words", "pairs", "customers"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in (pa.Table.from_batches([batch.slice(k, 1)]) for k in range(len(batch))):
                keys = pair_keys(*columns(pairs, contexts=np.uint64, words=np.uint64))
                yield from rows(KEYED, [(pairs.column("bucket")[0].as_py(), *packed(keys), pairs.column("rest")[0].as_py())]).to_batches()

    def answer(table: pa.Table, known: pa.Table) -> pa.Table:
        def found(asked: np.ndarray, names: np.ndarray, *values: tuple[np.ndarray, np.ndarray | float]) -> list[np.ndarray]:
            """Of each column of values, those of the names asked for, or else what stands beside it."""
            if not len(names):
                return [np.full(len(asked), otherwise, float) for _, otherwise in values]
            order = np.argsort(names)
            at = order[np.minimum(np.searchsorted(names, asked, sorter=order), len(names) - 1)]
            return [np.where(names[at] == asked, column[at], otherwise) for column, otherwise in values]

        words = joined(table, "words", np.uint64)
        pairs, same = np.unique(long(joined(table, "pairs", np.uint16)), return_inverse=True)
        once = np.bincount(same, joined(table, "customers", np.uint8)) == 1
        of_words, of_pairs = (known.filter(pc.is_valid(known.column(c))) for c in ("words", "pairs"))
        names, seen, lift, parent = columns(of_words, words=np.uint64, seen=np.float64, lift=np.float64, parent=np.float64)
        keys, rest = columns(of_pairs, pairs=np.uint64, rest=np.float64)
        told = [(x, "words") for x in found(words, names, (seen, 0.0), (lift, 1.0), (parent, unknown))]
        told += [(x[same], "pairs") for x in found(pairs, long(short(keys)), (rest, np.where(once, 1 - d, 0.0)))]
        ends = {name: np.cumsum([len(x.as_buffer()) // size for x in table.column(column)])[:-1] for name, column, size in (("words", "words", 8), ("pairs", "customers", 1))}
        sent = [pa.array([planes(p.astype(kind)) for p in np.split(x, ends[name])], pa.binary()) for (x, name), kind in zip(told, TOLD.values())]
        return pa.table([table.column("run"), table.column("bucket"), *sent], ["run", "bucket", *TOLD])

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, answers = ordered(table), answers.sort_by("bucket")
        tokens, pair, _, _, parts = questions(rows)
        places = {"rest": [(n, p) for n, _, p in parts]}
        seen, lift, parent, rest = (in_place(answers, c, kind, places.get(c) or [(n, w) for n, w, _ in parts]) for c, kind in TOLD.items())
        known, context = seen[tokens.word], tokens.context
        likely = np.log10(rest[pair] / (strength + seen[context]) + lift[context] * parent[tokens.word])
        sums = lambda values=None: np.bincount(tokens.text, values, len(rows))
        base = np.log10((known + 0.5) / (size + 0.5 * (distinct + 1)))
        return pa.table({
            "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"), "n_tokens": sums().astype(np.int64), "n_known": sums(known > 0).astype(np.int64),
            "train_tokens": np.full(len(rows), size), "base_score": sums(base), "score": sums(likely),
        })

    known = model.packed_words.unionByName(model.packed_pairs.mapInArrow(keyed, KEYED), allowMissingColumns=True)
    asked = in_python(texts).groupBy("run").applyInArrow(ask, "bucket long, run long, words binary, pairs binary, customers binary")
    answers = asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(answer, "run long, bucket long, seen binary, lift binary, parent binary, rest binary")
    return texts.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    return score(documents(spark, folder), hash_share("doc_id") % 5 == 1)
