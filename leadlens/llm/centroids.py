"""Clustering vectors around centroids, exactly, while measuring few distances.

Every vector keeps its distance to each centroid as last measured, and the round in which that was. A
centroid cannot have come nearer since by more than the length of its whole way from where it was then to
where it is now. All former places of the centroids are kept for that; the whole way is often much shorter
than the sum of its steps, so that bounds stay tight. Where bounds leave a doubt, distances are measured anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.texts import in_python
from leadlens.llm.vector_blocks import embeddings, usable
from leadlens.sources.tables import scratch_dir

SCALE, CLUSTERS, ROUNDS, LENGTH, SEED = 1024, 8, 10, 64, 3
#: Scaled components stop here: distances are beyond 64 bits long before.
LIMIT = 2**40
FARTHEST = np.iinfo(np.int64).max
#: Vectors that a task holds at a time.
ROWS = 10_000
#: Bounds are stored in single precision and loosened by this share.
SLACK = 1e-6


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to its centroid (or all to one), FARTHEST if 64 bits cannot hold it."""
    apart = vectors - centroids
    exact = np.einsum("ij,ij->i", apart, apart)
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= FARTHEST:
        exact[(apart.astype(float) ** 2).sum(1) >= FARTHEST] = FARTHEST
    return exact


def nearest(vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, since: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, of equally near ones the first. `places` has the centroids of
    all rounds, the present ones last. Updates `measured` and `since` where it measures anew."""
    now, count = len(places) - 1, places.shape[1]
    way = np.sqrt(((places[now] - places).astype(float) ** 2).sum(2))[since, np.arange(count)]
    closest = measured * (1 - SLACK) - way * (1 + SLACK)
    rows = np.arange(len(vectors))
    farthest_own = (measured * (1 + SLACK) + way * (1 + SLACK))[rows, cluster]
    others = np.arange(count) != cluster[:, None]
    doubtful = np.flatnonzero(((closest <= farthest_own[:, None]) & others).any(1))
    best, cluster = squared(vectors[doubtful], places[now, cluster[doubtful]]), cluster.copy()
    own = cluster[doubtful]
    measured[doubtful, own], since[doubtful, own] = np.sqrt(best), now
    again = (closest[doubtful] <= np.sqrt(best)[:, None] * (1 + SLACK)) & others[doubtful]
    for k in range(count):
        at = np.flatnonzero(again[:, k])
        distance = squared(vectors[doubtful[at]], places[now, k])
        measured[doubtful[at], k], since[doubtful[at], k] = np.sqrt(distance), now
        nearer = (distance < best[at]) | ((distance == best[at]) & (k < own[at]))
        best[at[nearer]], own[at[nearer]] = distance[nearer], k
    cluster[doubtful] = own
    return cluster


def assigned(rows: DataFrame, places: np.ndarray) -> DataFrame:
    """The rows (vec_id, vector and, after the first round, what this function added before) with their
    `cluster`, the one `before`, the exact `distance` and the bounds."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = lambda name, width: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            vectors, count = matrix("vector", places.shape[2]), places.shape[1]
            if "cluster" in batch.schema.names:
                before = batch.column("cluster").to_numpy()
                measured, since = matrix("measured", count).copy(), matrix("since", count).copy()
            else:
                before = np.full(len(batch), -1, np.int32)
                measured, since = np.zeros((len(batch), count), np.float32), np.zeros((len(batch), count), np.int32)
            cluster = nearest(vectors, np.maximum(before, 0), measured, since, places)
            lists = lambda values: pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * count, pa.array(values.ravel()))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "before": pa.array(before), "cluster": pa.array(cluster.astype(np.int32)),
                "distance": pa.array(squared(vectors, places[-1][cluster])), "measured": lists(measured), "since": lists(since),
            })

    schema = "vec_id long, vector array<long>, before int, cluster int, distance long, measured array<float>, since array<int>"
    return in_python(rows, ROWS).mapInArrow(each, schema)


def moved(rows: DataFrame, count: int, length: int) -> np.ndarray:
    """What each cluster gained and lost since the round before: the number of vectors, then their sum."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, length)
            vectors = np.insert(vectors, 0, 1, axis=1)  # counts each vector
            now, before = batch.column("cluster").to_numpy(), batch.column("before").to_numpy()
            sums = np.array([vectors[now == k].sum(0) - vectors[before == k].sum(0) for k in range(count)])
            yield pa.RecordBatch.from_pydict({"cluster": np.repeat(np.arange(count), length + 1), "at": np.tile(np.arange(length + 1), count), "value": sums.ravel()})

    parts = in_python(rows.filter("cluster <> before").select("vector", "cluster", "before"), ROWS).mapInArrow(summed, "cluster long, at long, value long")
    total = np.zeros((count, length + 1), object)
    for cluster, at, value in parts.groupBy("cluster", "at").agg(F.sum("value")).collect():  # one row a component
        total[cluster, at] = value
    return total


def clusters(vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all; null beyond 64 bits) and centroid, the final one's components.

    Components count as floor(scale * x). Only vectors of `length` components take part, none of them null or
    not finite. The first centroids are the vectors whose seeded id hashes are smallest; a missing id counts as
    empty text. Each round moves every centroid that has vectors to the floor of their mean. Equal
    vectors share a cluster, repeated rows count each, and an empty table gives no rows. Rounds write
    their rows to the shared checkpoint folder and remove those of the round before.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(scale * x.cast("double")), F.lit(LIMIT)), F.lit(-LIMIT)))
    rows = vectors.filter(usable() & (F.size("embedding") == length)).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r.vector for r in rows.orderBy(order, "vector").limit(count).collect()]
    places = np.array(first, np.int64).reshape(1, len(first), length)
    totals, folder = np.zeros((len(first), length + 1), object), scratch_dir(spark, "clusters")
    for step in range(rounds + 1):
        found = assigned(rows, places) if first else rows.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")})
        found.write.parquet(f"{folder}/{step}")
        rows = spark.read.schema(found.schema).parquet(f"{folder}/{step}")
        if step:
            discard(spark, f"{folder}/{step - 1}")
        change = moved(rows, len(first), length) if first and step < rounds else None
        if change is None or not change.any():
            break  # nothing will move any more
        totals = totals + change
        centroids = [[v // n for v in sums] if n else old.tolist() for (n, *sums), old in zip(totals, places[-1], strict=True)]
        places = np.append(places, [np.array(centroids, np.int64)], 0)
    exact = lambda total: total.try_cast("long")
    sums = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()  # one row a cluster
    described = spark.createDataFrame([(r.cluster, r["sum"], sum(s["sum"] for s in sums), places[-1][r.cluster].tolist()) for r in sums], "cluster int, own decimal(38,0), every decimal(38,0), centroid array<long>")
    return rows.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", exact(F.col("own")).alias("cluster_inertia"), exact(F.col("every")).alias("inertia"), "centroid")


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run wrote and needs no more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the embeddings table, with a digest of each centroid."""
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",").cast("binary"), 256)
    return clusters(embeddings(spark, folder)).withColumn("centroid_sha256", digest).drop("centroid")
