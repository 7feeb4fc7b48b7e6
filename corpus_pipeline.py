"""From raw documents to training tokens, in five stages.

Each stage takes the documents that its predecessor kept, written as Parquet and read again, and all
but the last return the columns of the documents table:

1. toxicity: documents that score as toxic go;
2. near duplicates: one document of each group of near copies stays;
3. repeated passages: what an earlier document has too is cut out of a text;
4. mixing: documents are taken as often as their source's target asks, some several times, some not at all;
5. tokens: texts are encoded, and decoded again as proof that nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import byte_pairs, mixing, repeated_passages, simhash, toxicity
from leadlens.llm.texts import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.clean_documents(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeated_passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, lang, tokens, and whether the tokens decode to the very text (null counts as empty)."""
    rows = byte_pairs.decode(byte_pairs.encode(docs))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return rows.select("doc_id", "source", "lang", "tokens", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixing", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder; returns the last one's rows."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
