"""Incremental ad load as a Structured Streaming job.

Each micro-batch holds one or more loads (account, fetched_at) that restate a window of
days. A ledger of every load applied so far decides, per account and day, which load is the
newest covering one; a batch rewrites exactly the (account, day) slices its own loads win.
Landed rows are kept, so a load that arrives in several batches is rebuilt from all its parts.
A late load that is older than one already applied changes nothing, and a retried batch
rewrites the same slices with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import amounts, dates, text
from leadlens.operators import ads
from leadlens.sources import sinks
from leadlens.sources.schemas import AD_INSIGHTS
from leadlens.sources.tables import materialize, prepare_session, scratch_dir
from leadlens.streaming.landed import read_landed

STORED_COLUMNS = ["start_date", "account_id", "ad_id", "spend", "messages", "comments", "clicks", "impressions"]


def fact_rows(batch: DataFrame) -> DataFrame:
    """Plain insight rows of a batch transformed to stored fact columns, with their load."""
    plain = batch.filter(F.col("breakdown_type").isNull()).distinct()
    counters = ads.action_counters()
    rows = plain.select(
        "fetched_at",
        F.coalesce(dates.iso_date("date_start"), F.col("run_start")).alias("start_date"),
        "account_id",
        text.clean_ad_id("ad_id", keep_text=True).alias("ad_id"),
        amounts.number("spend").alias("_spend"),
        counters["messages"].alias("messages"),
        counters["comments"].alias("comments"),
        *[F.coalesce(amounts.integer(c), F.lit(0).cast("bigint")).alias(c) for c in ("clicks", "impressions")],
    )
    return rows.filter((F.col("ad_id") != "") & (F.coalesce(F.col("_spend"), F.lit(0)) > 0)).select(
        "fetched_at", "start_date", "account_id", "ad_id", F.col("_spend").cast("double").alias("spend"),
        "messages", "comments", "clicks", "impressions",
    )


class Restater:
    """Applies micro-batches of insight loads to a stored fact table under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger = f"{root}/ledger"
        self.landed = f"{root}/landed"
        self.table = f"{root}/facts"

    def apply(self, batch: DataFrame, batch_id: int) -> list:
        """Apply one batch; returns the days whose stored rows were rewritten."""
        spark = self.spark
        plain = batch.filter(F.col("breakdown_type").isNull())
        if plain.isEmpty():
            return []
        # Every query over the batch itself reads all its columns from the source again, so its rows are
        # stored first, and the loads are read from there.
        landed = f"{self.landed}/batch={batch_id}"
        plain.write.mode("overwrite").parquet(landed)
        loads = spark.read.schema(plain.schema).parquet(landed).select("account_id", "fetched_at", "run_start", "run_end").distinct()
        loads.write.mode("overwrite").parquet(f"{self.ledger}/batch={batch_id}")
        loads = spark.read.schema(loads.schema).parquet(f"{self.ledger}/batch={batch_id}")
        ledger = spark.read.parquet(self.ledger).filter(F.col("batch") <= batch_id).drop("batch")
        cover = ledger.select(
            "account_id", "fetched_at", F.explode(F.sequence("run_start", "run_end")).alias("start_date")
        )
        winners = cover.groupBy("account_id", "start_date").agg(F.max("fetched_at").alias("fetched_at"))
        mine = loads.select(
            "account_id", "fetched_at", F.explode(F.sequence("run_start", "run_end")).alias("start_date")
        )
        won = materialize(mine.join(winners, ["account_id", "start_date", "fetched_at"], "left_semi"), "won-days")
        # A load may have come in parts; only the batches that brought some of it are read.
        same = spark.read.parquet(self.ledger).join(loads.select("account_id", "fetched_at").distinct(), ["account_id", "fetched_at"], "left_semi")
        batches = [r[0] for r in same.filter(F.col("batch") <= batch_id).select("batch").distinct().collect()]
        parts = spark.read.parquet(self.landed).filter(F.col("batch").isin(batches)).drop("batch")
        parts = parts.join(loads.select("account_id", "fetched_at").distinct(), ["account_id", "fetched_at"], "left_semi")
        new_rows = fact_rows(parts).join(won, ["account_id", "start_date", "fetched_at"], "left_semi")
        keys = won.select("account_id", "start_date").distinct()
        sinks.replace_keys(spark, self.table, new_rows.select(*STORED_COLUMNS), keys, "start_date")
        return [r[0] for r in keys.select("start_date").distinct().collect()]

    def stored(self) -> DataFrame:
        return self.spark.read.parquet(self.table).select(*STORED_COLUMNS)


def run(spark: SparkSession, path: str, root: str | None = None, pattern: str = "ad_insights.parquet") -> DataFrame:
    """Stream the insight loads landed in `path` through the restater; return the stored table."""
    prepare_session(spark)
    root = root or scratch_dir(spark, "restatements")
    restater = Restater(spark, root)
    query = (
        read_landed(spark, AD_INSIGHTS, path, pattern)
        .writeStream.foreachBatch(lambda df, bid: restater.apply(df, bid))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return restater.stored()
