"""Streaming daily rollup: ad loads and sheet rows arrive as streams; each micro-batch
recomputes the days it touches and upserts those whole rows into the keyed rollup table.

No watermark drops anything: a row counts on its day however late it arrives. Ads are stored as
facts and leads as daily totals, so an ad batch reads no sheet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.plans import reports
from leadlens.sources import sinks
from leadlens.sources.schemas import AD_INSIGHTS, SHEET_ROWS
from leadlens.sources.tables import Tables, materialize, prepare_session, scratch_dir
from leadlens.streaming.landed import read_landed
from leadlens.streaming.lead_days import LeadDays
from leadlens.streaming.restatements import Restater

ROLLUP_COLUMNS = reports.DAILY_COLUMNS
ROLLUP_SCHEMA = (
    "date date, spend double, messages bigint, revenue double, phones bigint, customers bigint, "
    "spend_per_revenue double, phone_rate double, close_rate double, revenue_per_customer double"
)


class DailyRollup:
    def __init__(self, spark: SparkSession, path: str, root: str):
        self.spark = spark
        self.restater = Restater(spark, f"{root}/ads")
        self.leads = LeadDays(spark, Tables(spark, path), f"{root}/leads")
        self.rollup = f"{root}/rollup"

    def refresh(self, days: list) -> None:
        """Recompute the given days from the stored facts and lead totals, and upsert them."""
        if not days:
            return
        wanted = self.spark.createDataFrame([(d,) for d in sorted(set(days))], "date date")
        ad_side = (
            reports.daily_ad_side(self.restater.stored().filter(F.col("start_date").between(min(days), max(days))))
            if sinks.exists(self.spark, self.restater.table)
            else self.spark.createDataFrame([], "date date, spend decimal(30,4), messages bigint")
        )
        rows = reports.daily_funnel_from_sides(ad_side.join(wanted, "date", "left_semi"), self.leads.totals().join(wanted, "date", "left_semi"))
        rows = materialize(rows.select(*ROLLUP_COLUMNS), "refreshed-days")
        # Every refreshed day is replaced; a day left without ad or lead rows is removed.
        sinks.upsert_by_key(self.spark, self.rollup, rows, ["date"], scope=wanted)

    def on_ads(self, batch: DataFrame, batch_id: int) -> None:
        self.refresh(self.restater.apply(batch, batch_id))

    def on_sheets(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.refresh(self.leads.apply(batch, batch_id))

    def table(self) -> DataFrame:
        return sinks.read_current(self.spark, self.rollup, ROLLUP_SCHEMA)


def run(spark: SparkSession, path: str, root: str | None = None, ad_folder: str | None = None,
        sheet_folder: str | None = None, ad_pattern: str = "ad_insights.parquet",
        sheet_pattern: str = "sheet_rows.parquet") -> DataFrame:
    """Stream ad loads, then sheet rows, landed under `path` (or the given folders) into the
    daily rollup; rule tables are read from `path`. Returns the rollup table."""
    prepare_session(spark)
    root = root or scratch_dir(spark, "daily_rollup")
    rollup = DailyRollup(spark, path, root)
    streams = [
        (AD_INSIGHTS, ad_folder or path, ad_pattern, rollup.on_ads, "ads"),
        (SHEET_ROWS, sheet_folder or path, sheet_pattern, rollup.on_sheets, "sheets"),
    ]
    for schema, folder, pattern, handler, label in streams:
        q = (
            read_landed(spark, schema, folder, pattern)
            .writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{root}/checkpoint-{label}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return rollup.table()
