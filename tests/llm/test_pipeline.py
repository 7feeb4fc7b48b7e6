"""The whole corpus pipeline over a small folder with repeated ids and odd texts."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import SCHEMA


def test_pipeline_keeps_clean_documents_and_loses_no_text(spark, tmp_path):
    # Made-up texts: toxic ones share an insult; two different documents have one id, and one has an exact copy.
    clean = [f"number {k} has words of its own like w{k * 7} v{k * 13} and u{k * 29}" for k in range(60)]
    rows = [(k, text) for k, text in enumerate(clean)] + [(100 + k, f"you blockhead w{k} go away v{k * 3}") for k in range(40)]
    rows += [(5, "quite another text under the same id, with many other words"), (90, clean[7]), (91, None), (92, "")]
    spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k >= 100)) for k, _ in rows[:100]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, _ in rows if k < 100}
    single = corpus_pipeline.drop_near_duplicates(spark, kept, str(tmp_path))
    found = {(r.doc_id, r.text) for r in single.collect()}
    assert {(5, clean[5]), (5, rows[100][1]), (7, clean[7])} <= found and (90, clean[7]) not in found
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and all(r.decodes for r in tokens) and {r.doc_id for r in tokens} <= {k for k, _ in found}
