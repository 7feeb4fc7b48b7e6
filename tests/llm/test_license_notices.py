"""Licence notices, unchanged and with edits, against a search by words and an edit distance."""

from __future__ import annotations

import re

from leadlens.llm import license_notices
from tests.llm.helpers import frame, made_up_texts, with_odd_rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_phrases_and_changed_notices(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy"
    texts = [
        *made_up_texts(),
        "Under the MIT-License, the mit\nlicense and the XMIT License.",
        "cc by CC-BY cc by",
        "GNU Generall Public Licence, version 3",
        "Permission is herby granted, free of charge, to any persons obtaining a copy",
        "x " * 5000 + "Apache License",
        "the general public has a license",
    ]
    texts += [notice[:at] + "z" + notice[at + 1 :] for at in range(1, len(notice), 7)]
    rows = {r.doc_id: r for r in license_notices.notices(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert rows[k].n_words == len(words)
        unchanged = []
        for phrase, label in license_notices.PHRASES.items():
            sought = phrase.split()
            unchanged += [(at, label) for at in range(len(words)) if words[at : at + len(sought)] == sought]
        assert sorted((p.first_word, p.label) for p in rows[k].places if p.edits is None) == sorted(unchanged)
        for p in rows[k].places:  # what is told by a notice is as close to it as it says
            found = " ".join(words[p.first_word : p.first_word + p.words])
            assert distance(found, p.notice) == (p.edits or 0) <= license_notices.MOST_EDITS
    labels = [{p.label for p in rows[k].places} for k in range(len(made_up_texts()), len(texts))]
    assert labels == [{"mit"}, {"cc-by"}, {"gpl"}, {"mit"}, {"apache"}, set(), *[{"mit"}] * (len(labels) - 6)]


def test_odd_rows_and_no_rows(spark, tmp_path):
    docs = with_odd_rows(frame(spark, ["Apache License", None]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted((r.doc_id is None, *r) for r in license_notices.document_licenses(spark, str(tmp_path)).collect())
    found, none = (2, 1, 0, 0, "apache", "apache", 1.0), (0, 0, None, None, "", "", 0.0)
    assert rows == [(False, 0, *found)] * 2 + [(False, 1, *none)] * 2 + [(True, None, *none)]
    assert license_notices.notices(docs.limit(0)).count() == 0
