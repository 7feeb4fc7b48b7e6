"""Positions of rows within a key when one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.sources.tables import materialize


def numbered(df: DataFrame, key: str, order: list[str], name: str, label: str,
             counts: dict[str, Column] | None = None) -> DataFrame:
    """Adds `name`, the 1-based position of each row within its `key` by `order`, and for each
    entry of `counts` how many rows up to and including this one meet its condition.

    A window partitioned by the key alone would put every row of a busy key in one task.
    Instead rows are range-partitioned on (key, *order), so a busy key is cut into ordered
    slices on several tasks; each slice is numbered locally, the numbered rows are written
    once, and each slice's offset is the size of the key's earlier slices (a table with one
    row per slice and key).
    """
    tallies = {name: F.lit(True), **(counts or {})}
    slices = df.repartitionByRange(key, *order).withColumn("_slice", F.spark_partition_id())
    so_far = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = materialize(
        slices.select("*", *[F.count_if(met).over(so_far).alias(f"_{c}") for c, met in tallies.items()]), label
    )
    sizes = local.groupBy("_slice", key).agg(*[F.max(f"_{c}").alias(f"_{c}") for c in tallies])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_slice", key, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_before") for c in tallies]
    )
    return local.join(offsets, ["_slice", key]).select(
        *df.columns, *[(F.col(f"_{c}") + F.col(f"_{c}_before")).cast("int").alias(c) for c in tallies]
    )
