"""Finding short licence notices in texts, also with typing errors or small changes of wording.

A notice that may differ by k edits is cut into k + 1 pieces: one piece at least stands unchanged in every
match. One automaton finds the pieces of all notices in a single pass, and only around them does bounded-error
matching look for the notice itself. What is found has its place, its words and its number of edits.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.texts import documents, in_python, raw, runs

#: Names of licences. They count wherever their words stand, unchanged.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices by which licences are told, small changes included.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
}
#: One edit may be made per so many characters of a notice, MOST_EDITS at most.
PER_EDIT, MOST_EDITS = 12, 3
#: Lower-cases A-Z and turns all ASCII characters but letters and digits into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Scanner:
    """Finds phrases and notices in texts of plain words with a space before, between and after them."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.notices = list(notices)
        self.edits = [min(MOST_EDITS, len(n) // PER_EDIT) for n in self.notices]
        self.patterns = [regex.compile(rf"(?<= )(?:{regex.escape(n)}){{e<={k}}}(?= )", regex.BESTMATCH) for n, k in zip(self.notices, self.edits, strict=True)]
        sought = defaultdict(list)
        for phrase in phrases:
            sought[f" {phrase} "].append((-1, 0))
        for number, (notice, most) in enumerate(zip(self.notices, self.edits, strict=True)):
            bounds = [len(notice) * k // (most + 1) for k in range(most + 2)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sought[notice[a:b]].append((number, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in sought.items():
            self.automaton.add_word(piece, (piece, places))
        self.automaton.make_automaton()
        self.match = functools.lru_cache(100_000)(self._match)

    def _match(self, number: int, around: str) -> tuple[int, int, int] | None:
        found = self.patterns[number].search(around)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def scan(self, text: str) -> Iterator[tuple[str, int, int, int]]:
        """What was found, its first and its last character, and the number of edits (-1: a phrase)."""
        done = [0] * len(self.notices)
        for last, (piece, places) in self.automaton.iter(text):
            for number, offset in places:
                if number < 0:
                    yield piece[1:-1], last - len(piece) + 2, last - 1, -1
                    continue
                start, most = last + 1 - len(piece) - offset, self.edits[number]
                if last < done[number]:
                    continue
                first = text.rfind(" ", 0, max(1, start - most))
                end = text.find(" ", start + len(self.notices[number]) + most)
                first, end = max(first, 0), end if end >= 0 else len(text) - 1
                if match := self.match(number, text[first : end + 1]):
                    done[number] = first + match[1]
                    yield self.notices[number], first + match[0], first + match[1] - 1, match[2]


def notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, known: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words and `places`, what was found: its label and notice, its first word
    (numbered from 0) and number of words in the text, and its edits (null for phrases, which stand unchanged).

    Words are made of letters and digits, and of all characters beyond ASCII; A-Z count as lower case. Whole
    texts are searched. Null and empty texts have no words and no places. Repeated rows give repeated results.
    """

    def located(scanner: Scanner, text: str) -> Iterable[dict]:
        word = at = 0
        for notice, first, last, edits in sorted(scanner.scan(text), key=lambda x: x[1]):
            word, at = word + text.count(" ", at, first), first
            label = phrases[notice] if edits < 0 else known[notice]
            yield {"label": label, "notice": notice, "first_word": word - 1, "words": text.count(" ", first, last) + 1, "edits": None if edits < 0 else edits}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, known)
        for part in (run for batch in batches for run in runs(batch)):
            data, bounds = raw(part.column("text"))
            count, found = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                words = data[a:b].tobytes().translate(PLAIN).split()
                count.append(len(words))
                found.append(list(located(scanner, f" {b' '.join(words).decode()} ")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(count, pa.int64()), pa.array(found, places)], ["doc_id", "n_words", "places"])

    places = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64())]))
    rows = in_python(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, n_words long, places array<struct<label: string, notice: string, first_word: long, words: long, edits: long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the documents table: labels of the phrases that stand unchanged (base_labels), with those told by
    notices (labels), and a score, the share of the closest find that is unchanged (0 without any)."""
    named = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    base = F.filter("places", lambda p: p.edits.isNull())
    likeness = F.transform("places", lambda p: 1 - F.coalesce(p.edits, F.lit(0)) / F.length(p.notice))
    return notices(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p.first_word)).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p.first_word)).alias("last_word"),
        named(base).alias("base_labels"),
        named(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
