"""Mixing, page texts, toxicity and the language model."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from leadlens.llm import language_model, mixing, toxicity
from leadlens.llm.dealing import deal, expanded
from leadlens.llm.main_text import extract, main_text
from leadlens.sources import tables
from tests.llm.helpers import SCHEMA, frame, made_up_texts, with_odd_rows


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    chance = random.Random(3)
    names = ["a", "b", "c", "d", None, "Z", "é"]
    rows = [(k, " ".join("w" * chance.randint(1, 30)), "en", chance.choice([*names, "a", "a", "d"]), 0) for k in range(3000)]
    rows += [(5000, "tiny", "en", "small", 0), (5001, None, "en", "a", 0)]
    got = mixing.mix_sizes(spark.createDataFrame(rows, SCHEMA)).collect()
    source, size = {r[0]: r[3] for r in rows}, {r[0]: len((r[1] or "").split()) for r in rows}
    assert {r.doc_id: r["size"] for r in got} == size and all(r.taken <= 3 * r["size"] for r in got)
    totals, taken = Counter(), Counter()
    for r in got:
        totals[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    targets = brute_targets(totals)
    for r in got:
        assert r.source_size == totals[source[r.doc_id]] and math.isclose(r.target, targets[source[r.doc_id]])
    assert all(abs(taken[s] - targets[s]) <= 15 for s in targets)
    copies = Counter(r.doc_id for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect())
    assert all(copies[r.doc_id] == r.taken // r["size"] for r in got if r["size"])


def test_mix_of_odd_rows(spark):
    docs = with_odd_rows(frame(spark, made_up_texts()))
    assert mixing.mix_sizes(docs).count() == docs.count() and mixing.mix(docs).dtypes == docs.dtypes
    assert mixing.mix_sizes(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    ("<body><nav><a href=x>Home</a></nav><article><h1>Head</h1><p><b>One, &eacute;<br>two<p>three &lt;b&gt;</article><footer>f</footer>", "Head\nOne, é two\nthree <b>"),
    ("<div id=menu><a href=x>Home</a></div><div id=content><h2>H</h2><div><p>Long enough, with commas, to count.</p></div></div><div class='comments'><p>I, for one, think, this, is, bad</p></div>", "H\nLong enough, with commas, to count."),
    ("<p>A <span class=ad>buy</span>b<script>var t='</p>'</script> c", "A b c"),
    ("<article><p title='a hidden gem'>One</p><p data-id=menu>two</p><div data-role='banner'>three</div></article>", "One\ntwo\nthree"),
    ("<article><p><a href='x''>One</a> two</p><p title=it's>three</p><p>don't</p></article>", "One two\nthree\ndon't"),
    ("<main><article><p>One, first.</p></article><article><p>Two, second.</p></article></main>", "One, first.\nTwo, second."),
    ("<article><div class=post-header><h1>Head</h1></div><p>One</p><div class='post-footer'>By us</div></article>", "Head\nOne"),
    ("<div>" * 3000 + "</i></p>" * 100_000 + "deep", "deep"),
    ("<article><p>cut off in a ta", "cut off in a ta"), ("", ""), (None, ""), ("<nav>only a menu</nav>", ""), ("plain", "plain"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<article><p>One</p><section id=discussion><h2 id=related-work>Two</h2><p>Three</p></section><h2 id='social-policy'>Four</h2><section id=cookie-recipes><p>Five</p></section><div class='related-posts'>x</div><div id=comments>y</div></article>",
    "<div id=content><p>One</p><h2 id=menu>Two</h2><p>Three</p><h3 id=share>Four</h3><p id=banner-years>Five</p><div class='share-buttons'>x</div></div>",
])
def test_parts_named_after_their_headings_stay(page):
    assert main_text(page) == "One\nTwo\nThree\nFour\nFive"


@pytest.mark.parametrize(("page", "text"), [
    ("<div><div><p>A</p></div></div><div><div><p>B</p></div></div>", "A\nB"),
    ("<div><ul><li><a href=x>Home</a></ul><div><div><p>Long, with commas, and more, of it</p><p>Two, three, four</p></div></div><div><p>End.</p></div></div>", "Long, with commas, and more, of it\nTwo, three, four\nEnd."),
    ("<div><div><p>Text, as found in</p><ul><li><a href=x>Source</a></ul></div></div>", "Text, as found in\nSource"),
    ("<article><p>Text</p><ul><li><a href=x>Source</a></ul></article>", "Text\nSource"),
])
def test_all_containers_of_the_text_stay(page, text):
    assert main_text(page) == text


def test_deep_and_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<div>" * 5000 + "deep"), (2, None, None), (None, "u", "<" * 500), (1, "u", "<p>x")], "page_id long, url string, html string")
    assert {(r.page_id, r.n_chars) for r in extract(pages).collect()} == {(1, 4), (2, 0), (None, 500), (1, 1)}
    assert extract(pages.limit(0)).count() == 0


def insults(count=900):
    """Made-up documents: two of the made-up insults in one text make it toxic, one alone does not."""
    chance, rows, labels = random.Random(8), [], []
    for k in range(count):
        words = [f"w{chance.randint(0, 300)}" for _ in range(60)]
        harsh = chance.choice([0, 0, 0, 1, 2, 3])
        for word in chance.sample(["grobnik", "snarvel", "plunkard", "drossel"], harsh):
            words.insert(chance.randint(0, 60), word)
        rows.append((k, " ".join(words), "en", "s", 0))
        labels.append((k, 1, int(harsh > 1)))
    return rows, labels


def test_toxicity_on_held_out_texts(spark):
    rows, labels = insults()
    docs, marked = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.learn(docs, marked, F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(scores[k] >= 0.5) == bool(toxic) for k, _, toxic in labels if k % 5 == 0]
    assert sum(held) / len(held) >= 0.95
    odd = with_odd_rows(frame(spark, made_up_texts()))
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.clean_documents(odd, marked).columns == odd.columns
    assert toxicity.score(odd, toxicity.learn(docs, marked.limit(0))).count() == odd.count()


def test_language_model_counts_and_gain(spark):
    chance = random.Random(6)
    words = {"x": [f"x{k}" for k in range(60)], "y": [f"y{k}" for k in range(60)]}
    mixed = lambda kind: " ".join([f"{'to' if kind == 'x' else 'de'} {chance.choice(words[kind])}" for _ in range(80)])
    texts = [mixed(chance.choice("xy")) for _ in range(200)] + made_up_texts()
    got = language_model.score(frame(spark, texts), F.col("doc_id") % 5 == 1).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for k, t in enumerate(texts) if k % 5 != 1 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    unseen = [r for r in got if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen) / 2


def test_language_model_of_odd_rows(spark):
    docs = with_odd_rows(frame(spark, made_up_texts()))
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    assert language_model.score(docs, held).count() == docs.count()
    assert language_model.score(docs.limit(0), held).count() == 0
    assert all(r.score <= 0 for r in language_model.score(docs, F.lit(True)).collect())


def test_language_model_knows_the_order_of_words(spark):
    chance = random.Random(4)
    follows = {f"word{k}": [f"word{(7 * k + j) % 40}" for j in (1, 2)] for k in range(40)}
    texts = []
    for _ in range(150):
        words = [f"word{chance.randint(0, 39)}"]
        while len(words) < 50:
            words.append(chance.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    held = texts[:20]
    texts += [" ".join(chance.sample(t.split(), 50)) for t in held]
    got = {r.doc_id: r.score for r in language_model.score(frame(spark, texts), (F.col("doc_id") < 20) | (F.col("doc_id") >= 150)).collect()}
    assert all(got[k] > got[150 + k] + 20 for k in range(20))


def test_language_model_sums_to_one(spark):
    chance = random.Random(5)
    texts = [" ".join(chance.choice("abcdefgh") * chance.randint(1, 3) for _ in range(40)) for _ in range(200)]
    model = language_model.learn(frame(spark, texts), F.lit(True))
    words, rest = {r.word: r for r in model.words.collect()}, Counter()
    for r in model.pairs.collect():
        rest[r.context] += r.rest
    assert math.isclose(sum(r.parent for r in words.values()) + model.unknown, 1, rel_tol=1e-9)
    discount, strength = language_model.OWN
    code = lambda w: int.from_bytes(xxhash.xxh3_64_digest(w), "big", signed=True)
    pairs = Counter(p for t in texts for p in zip(["\n", *t.split()], [*t.split(), "\n"]))
    for context in {c for c, _ in pairs}:
        once, r = sum(n == 1 for (c, _), n in pairs.items() if c == context), words[code(context)]
        assert math.isclose((rest[r.word] + once * (1 - discount)) / (strength + r.seen) + r.lift, 1, rel_tol=1e-9)


def test_dealt_texts_are_small_and_whole(spark):
    chance = random.Random(7)
    words = ["".join(chance.choice("abcdefghij") for _ in range(7)) for _ in range(300)]
    texts = [" ".join(chance.choice(words) for _ in range(400)) for _ in range(40)] + made_up_texts()
    dealt, runs = deal(with_odd_rows(frame(spark, texts)).select("doc_id", "text"), 20_000, compress=True)
    rows = dealt.toArrow()
    back = [t.decode() for t in expanded(rows.column("text")).to_pylist()]
    assert runs > 5 and Counter(zip(rows.column("doc_id").to_pylist(), back)) == Counter([*enumerate(t or "" for t in texts)] * 2 + [(None, "")])
    assert sum(map(len, rows.column("text").to_pylist())) < 0.6 * sum(len(t.encode()) for t in back)


def test_language_model_leaves_no_tables_of_its_sweeps(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "RUN", 3000)  # many runs and buckets
    monkeypatch.setattr(tables, "checkpoint_base", lambda spark: str(tmp_path))
    docs = frame(spark, made_up_texts())
    got = language_model.score(docs, F.col("doc_id") % 5 == 1)
    assert got.count() == docs.count()
    left = {p.name.rsplit("-", 1)[0] for p in (tmp_path / "leadlens").iterdir()}
    assert left == {"stage-language-model-words", "stage-language-model-pairs"}
    monkeypatch.undo()
    whole = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 5 == 1).collect()}
    for r in got.collect():
        one = whole[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (one.n_tokens, one.n_known, one.train_tokens)
        assert math.isclose(r.base_score, one.base_score)
    # Buckets draw other tables, so only sums are near each other.
    assert math.isclose(sum(r.score for r in got.collect()), sum(r.score for r in whole.values()), rel_tol=0.02)
