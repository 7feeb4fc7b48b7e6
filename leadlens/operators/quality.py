"""Data-quality jobs that return tables: row audits, value profiles, reconciliation, census."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import amounts, dates, text
from leadlens.operators import leads as lead_ops

AUDIT_START, AUDIT_END = "2026-01-01", "2026-03-31"
PROFILE_BUCKETS = 64


def audit_rows(sheet_rows: DataFrame, sources: DataFrame, start: str = AUDIT_START, end: str = AUDIT_END) -> DataFrame:
    """Per lead tab: data rows by outcome. Each row counts once: empty, else bad_date, else
    before, within or after the inclusive date range."""
    rows = lead_ops.layout_rows(sheet_rows, sources, lead_ops.LEAD_LAYOUTS)
    empty = F.forall(F.coalesce("cells", F.array()), lambda c: text.strip(F.coalesce(c, F.lit(""))) == "")
    d = dates.cell_date(F.when(F.col("layout") == "owner_page", lead_ops.cell(7)).otherwise(lead_ops.cell(1)))
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    outcome = (
        F.when(empty, "empty").when(d.isNull(), "bad_date").when(d < lo, "before").when(d > hi, "after")
        .otherwise("within")
    )
    r = rows.select("source_id", "tab", outcome.alias("o"))
    return r.groupBy("source_id", "tab").agg(
        F.count("*").cast("bigint").alias("total"),
        *[F.count_if(F.col("o") == k).cast("bigint").alias(k) for k in ("empty", "bad_date", "before", "within", "after")],
    )


def profile_values(sheet_rows: DataFrame, sources: DataFrame, layout: str = "owner_page", k: int = 15,
                   buckets: int = PROFILE_BUCKETS) -> DataFrame:
    """The k most frequent trimmed values of each cell position of one layout.

    A position can hold billions of distinct values (phones), so the top k is found in two
    steps: the top k within each of `buckets` hash buckets of values, then the top k of
    those candidates. The global top k is always among the bucket winners, so this is exact
    while no single task ranks a whole position.
    """
    rows = lead_ops.layout_rows(sheet_rows, sources, (layout,))
    cells = rows.select(F.posexplode("cells").alias("position", "value")).select(
        F.col("position").cast("int").alias("position"), text.strip(F.coalesce("value", F.lit(""))).alias("value")
    )
    counts = cells.groupBy("position", "value").agg(F.count("*").alias("count"))
    order = [F.desc("count"), F.asc("value")]
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    w1 = Window.partitionBy("position", "_b").orderBy(*order)
    cands = counts.withColumn("_b", bucket).withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy("position").orderBy(*order)
    return cands.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k).select(
        "position", "rank", "value", F.col("count").cast("bigint").alias("count")
    )


def reconcile_leads(pages: DataFrame, visits: DataFrame, leads: DataFrame, owner: str, month: str) -> DataFrame:
    """Recount one owner's month from raw owner-page rows (visit revenue matched by phone,
    any date, no dedup) beside the loaded lead totals."""
    in_month = F.date_format("lead_date", "yyyy-MM") == month
    raw = pages.filter((F.col("tab_owner") == owner) & F.col("lead_date").isNotNull() & in_month)
    per_phone = visits.filter(F.col("phone") != "").groupBy("phone").agg(amounts.money_sum("revenue").alias("_vrev"))
    raw = raw.join(per_phone, "phone", "left")
    raw_side = raw.agg(
        F.count("*").cast("bigint").alias("raw_leads"),
        F.count_if("is_booking").cast("bigint").alias("raw_bookings"),
        F.coalesce(F.sum("_vrev"), F.lit(0)).cast("double").alias("raw_revenue"),
    )
    loaded = leads.filter((F.col("owner") == owner) & in_month).agg(
        F.count("*").cast("bigint").alias("loaded_leads"),
        F.count_if("is_booking").cast("bigint").alias("loaded_bookings"),
        amounts.money_sum("revenue").cast("double").alias("loaded_revenue"),
    )
    # Both sides are single-row aggregates; pair them on a constant key.
    key = F.lit(1).alias("_k")
    return (
        raw_side.select(key, "*")
        .join(loaded.select(key, "*"), "_k")
        .select(F.lit(owner).alias("owner"), F.lit(month).alias("month"), "raw_leads", "raw_bookings", "raw_revenue",
                "loaded_leads", "loaded_bookings", "loaded_revenue")
    )


def busiest_owner_month(leads: DataFrame) -> tuple[str, str]:
    """The owner with the most loaded lead rows and that owner's latest month (scalars)."""
    top = (
        leads.filter(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(F.count("*").alias("n"), F.max(F.date_format("lead_date", "yyyy-MM")).alias("month"))
        .orderBy(F.desc("n"), F.asc("owner"))
        .first()
    )
    return (top["owner"], top["month"]) if top else ("", "")


def row_census(facts: DataFrame, leads: DataFrame) -> DataFrame:
    a = facts.groupBy(F.lit("ad_facts").alias("table"), "owner", "segment_code").agg(F.count("*").alias("rows"))
    b = leads.groupBy(F.lit("leads").alias("table"), "owner", "segment_code").agg(F.count("*").alias("rows"))
    return a.unionByName(b).withColumn("rows", F.col("rows").cast("bigint"))


def distinct_members(facts: DataFrame, leads: DataFrame) -> DataFrame:
    a = facts.select("owner", "segment_code", F.lit(True).alias("_ad"), F.lit(False).alias("_lead"))
    b = leads.select("owner", "segment_code", F.lit(False).alias("_ad"), F.lit(True).alias("_lead"))
    per = a.unionByName(b).groupBy("owner", "segment_code").agg(F.bool_or("_ad").alias("a"), F.bool_or("_lead").alias("l"))
    return per.select(
        "owner", "segment_code",
        F.when(F.col("a") & F.col("l"), "both").when(F.col("a"), "ads").otherwise("leads").alias("from"),
    )
