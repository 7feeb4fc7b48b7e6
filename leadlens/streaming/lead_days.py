"""Daily lead totals, kept up to date as sheet rows land.

Most leads count on their day and never change. A centre lead also has the revenue of its customer's visits in
the 30 days after it, so a new visit changes earlier days, and an earlier row of a visit that was counted already
takes its place. Each batch therefore works out what changed for the phones it touches, and writes only the
difference it makes to each day. A batch that is tried again writes the same difference again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import amounts
from leadlens.operators import leads
from leadlens.sources import sinks
from leadlens.sources.tables import Tables, materialize

#: Stored leads and visits are dealt to so many folders by phone; a batch reads those of its phones.
PHONE_FOLDERS = 16
DAYS = f"date date, leads bigint, phones bigint, customers bigint, revenue {amounts.MONEY_SUM}"
LEADS = "source_id string, tab string, row_no bigint, phone string, lead_date date"
VISITS = f"phone string, visit_date date, revenue {amounts.MONEY_SUM}"


class LeadDays:
    def __init__(self, spark: SparkSession, tables: Tables, root: str):
        self.spark, self.tables, self.root = spark, tables, root

    def _stored(self, name: str, schema: str, until: int) -> DataFrame:
        """What the batches up to `until` wrote, with the number of the batch."""
        path = f"{self.root}/{name}"
        schema = f"{schema}, folder int, batch int"
        rows = self.spark.read.schema(schema).parquet(path) if sinks.exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return rows.filter(F.col("batch") <= until)

    def _store(self, name: str, rows: DataFrame, batch_id: int) -> None:
        by_phone = "phone" in rows.columns
        rows = rows.withColumn("folder", F.pmod(F.xxhash64("phone"), F.lit(PHONE_FOLDERS)).cast("int")) if by_phone else rows
        rows.write.mode("overwrite").partitionBy(*(["folder"] if by_phone else [])).parquet(f"{self.root}/{name}/batch={batch_id}")

    def apply(self, batch: DataFrame, batch_id: int) -> list:
        """Add a batch of sheet rows; returns the days whose totals changed."""
        t = self.tables
        grid = materialize(leads.layout_rows(batch, t.sources, include_header=True), "landed-grid")
        status = leads.StatusRules(t.match_rules)
        found = leads.stacked_lead_rows(grid, t.sources, status).select("layout", *leads.LEAD_KEY, "phone", "lead_date", "revenue")
        found = materialize(found, "landed-leads")
        centre = F.col("layout") == "centre"
        self._store("leads", found.filter(centre).drop("layout", "revenue"), batch_id)
        self._store("visits", self._visit_changes(grid, batch_id), batch_id)
        fixed = self._totals(found.filter(~centre), 1)
        self._store("days", self._sum(fixed.unionByName(self._centre_changes(batch_id))), batch_id)
        return [r[0] for r in self._stored("days", DAYS, batch_id).filter(F.col("batch") == batch_id).select("date").distinct().collect()]

    def _visit_changes(self, grid: DataFrame, batch_id: int) -> DataFrame:
        """Revenue per phone and day that the batch's visit rows add, less what they replace: a visit counts by
        its first row, and a header that lands late says anew which cells of its tab to read."""
        sources, key = self.tables.sources, ["source_id", "tab"]
        landed = grid.filter(F.col("layout").isin(*leads.VISIT_LAYOUTS)).withColumn("visit_code", leads.visit_code())
        landed.write.mode("overwrite").parquet(f"{self.root}/visit-rows/batch={batch_id}")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in landed.schema)
        stored = self._stored("visit-rows", schema, batch_id)
        new = stored.filter(F.col("batch") == batch_id)
        again = new.select(*key, "visit_code", F.lit(True).alias("_again")).distinct()
        reread = new.filter("row_no = 1").select(*key, F.lit(True).alias("_reread")).distinct()
        marked = stored.join(again, [*key, "visit_code"], "left").join(reread, key, "left")
        touched = materialize(marked.filter("_again or _reread or row_no = 1").drop("_again", "_reread"), "touched-visits")
        visits = lambda rows, sign: leads.all_visits(rows.drop("visit_code", "folder", "batch"), sources).select("phone", "visit_date", (F.col("revenue") * sign).alias("revenue"))
        changes = visits(touched, 1).unionByName(visits(touched.filter(F.col("batch") < batch_id), -1))
        return changes.filter("visit_date is not null").groupBy("phone", "visit_date").agg(amounts.money_sum("revenue").alias("revenue")).filter("revenue <> 0")

    def _centre_changes(self, batch_id: int) -> DataFrame:
        """What the phones that the batch touches add to each day now, less what they added before it."""
        stored_leads, stored_visits = self._stored("leads", LEADS, batch_id), self._stored("visits", VISITS, batch_id)
        mine = F.col("batch") == batch_id
        phones = materialize(stored_leads.filter(mine).select("phone", "folder").union(stored_visits.filter(mine).select("phone", "folder")).distinct(), "touched-phones")
        folders = [r[0] for r in phones.select("folder").distinct().collect()]
        of_phones = lambda rows: rows.filter(F.col("folder").isin(folders)).join(phones.select("phone"), "phone", "left_semi")
        rows, visits = of_phones(stored_leads), of_phones(stored_visits)

        def totals(until: int, sign: int) -> DataFrame:
            known = rows.filter(F.col("batch") <= until)
            matched = leads.match_visits(known, visits.filter(F.col("batch") <= until)).select(*leads.LEAD_KEY, "revenue")
            return self._totals(known.join(matched, leads.LEAD_KEY), sign)

        return totals(batch_id, 1).unionByName(totals(batch_id - 1, -1))

    def _totals(self, rows: DataFrame, sign: int) -> DataFrame:
        count = lambda condition: (sign * F.count_if(F.coalesce(condition, F.lit(False)))).cast("bigint")
        return rows.groupBy(F.col("lead_date").alias("date")).agg(
            (sign * F.count("*")).cast("bigint").alias("leads"),
            count(F.col("phone") != "").alias("phones"),
            count(F.col("revenue") > 0).alias("customers"),
            (amounts.money_sum("revenue") * sign).cast(amounts.MONEY_SUM).alias("revenue"),
        )

    def _sum(self, rows: DataFrame) -> DataFrame:
        counts = [F.sum(c).cast("bigint").alias(c) for c in ("leads", "phones", "customers")]
        summed = rows.groupBy("date").agg(*counts, F.sum("revenue").cast(amounts.MONEY_SUM).alias("revenue"))
        return summed.filter("leads <> 0 or phones <> 0 or customers <> 0 or revenue <> 0")

    def totals(self) -> DataFrame:
        """revenue, phones and customers of every day that has leads."""
        schema = f"{DAYS}, batch int"
        path = f"{self.root}/days"
        rows = self.spark.read.schema(schema).parquet(path) if sinks.exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return self._sum(rows).filter("leads > 0").select("date", "revenue", "phones", "customers")
