"""Small made-up documents for the text operators' tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int = 1) -> list[str | None]:
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcdeéß日") for _ in range(chance.randint(1, 9)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, page = line(30), line(120)
    texts = [line(chance.randint(1, 60)) for _ in range(25)]
    texts += [f"{line(9)} {shared} {line(5)}" for _ in range(6)] + [page, page, page + " more", shared[:60]]
    texts += ["", None, " ", "one", "Two words", "a" * 3000, "- " * 400, "x\x00y\x00" * 40, " \n\t a b  c　d\n\n", line(4000)]
    return texts


def frame(spark, texts, sources=("s1", "s2", None), start=0):
    rows = [(start + k, t, "en", sources[k % len(sources)], len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_rows(docs):
    """The documents with every row twice, a row of nulls, and columns whose names operators use inside."""
    from pyspark.sql import functions as F

    nulls = docs.sparkSession.createDataFrame([(None, None, None, None, None)], SCHEMA)
    return docs.union(docs).union(nulls).withColumns({c: F.lit(1) for c in ("run", "rest", "bits", "hash", "size", "tokens_", "toxic", "row")})
