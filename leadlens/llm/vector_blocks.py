"""Searches of a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.texts import in_python

#: Vectors that one task indexes, and queries it answers. Every block of rows meets every block of
#: queries once, so a vector is sent as often as there are query blocks.
ROWS, QUERIES = 32_768, 1_024

#: (ids, vectors, query ids, query vectors) to one triple of arrays a query: ids, scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def search_blocks(vectors: DataFrame, every: int, most: int, search: Search, score: str) -> DataFrame:
    """The best `most` finds of each query: query_id, rank from 1, vec_id, score.

    Queries are the vectors whose vec_id is divisible by `every`. A higher score is better, and ties go
    to the smaller vec_id. Vectors meet only those of their own length. Of rows that share a vec_id
    one counts, and rows without one take no part.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("length")).dropDuplicates(["vec_id"])
    queries = rows.filter(F.col("vec_id") % every == 0)
    count = rows.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    row_blocks, query_blocks = -(-count[0] // ROWS) or 1, -(-count[1] // QUERIES) or 1
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    copied = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    keys = ["length", "row_block", "query_block"]
    left = rows.withColumn("row_block", dealt(row_blocks)).withColumn("query_block", copied(query_blocks))
    right = queries.withColumn("query_block", dealt(query_blocks)).withColumn("row_block", copied(row_blocks))

    def block(these: pa.Table, asked: pa.Table) -> pa.Table:
        ids, found = asked.column("vec_id").to_numpy(), []
        if len(these) and len(asked):
            order = np.argsort(these.column("vec_id").to_numpy())  # so that earlier rows have smaller ids
            found = search(these.column("vec_id").to_numpy()[order], _matrix(these)[order], ids, _matrix(asked))
        sizes = [len(x[0]) for x in found]
        join = lambda k, kind: np.concatenate([x[k] for x in found]).astype(kind) if found else np.empty(0, kind)
        return pa.table({"query_id": np.repeat(ids[: len(found)], sizes), "vec_id": join(0, np.int64), "score": join(1, np.int64 if score == "long" else np.float64)})

    tasks = row_blocks * query_blocks
    spread = lambda df: in_python(df).repartition(tasks, *keys).groupBy(*keys)
    found = spread(left).cogroup(spread(right)).applyInArrow(block, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    return column.flatten().to_numpy().reshape(len(table), -1)
