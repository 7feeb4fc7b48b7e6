"""Funnel reports: ad delivery set against the leads, bookings, arrivals and revenue it earned.

Both sides are aggregated on the join keys before they meet, so full outer joins never
multiply rows and each side shuffles once on its own keys. Money is summed exactly as
decimals and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import amounts, kpis
from leadlens.operators import ads as ad_ops
from leadlens.operators import leads as lead_ops
from leadlens.sources.tables import materialize

ORGANIC = "organic"
ORGANIC_LABEL = "Organic"
UNMAPPED_CAMPAIGN = "Unmapped Campaign"
UNKNOWN_STATE = "UNKNOWN"
ORDER_ORGANIC_SEGMENT = "BA"

AD_MEASURES = ("clicks", "impressions", "reach", "messages", "comments")
LEAD_MEASURES = ("leads", "phones", "bookings", "arrivals", "customers")


def _zero(c: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)


# ---------------------------------------------------------------------------
# The two sides
# ---------------------------------------------------------------------------


def ad_totals(facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sums of ad delivery per key (default: day, segment, owner); spend stays exact."""
    keys = keys or ["date", "segment_code", "owner"]
    f = facts.withColumnRenamed("start_date", "date") if "date" in keys else facts
    return f.groupBy(*keys).agg(
        amounts.money_sum("spend").alias("spend"),
        *[F.sum(c).cast("bigint").alias(c) for c in AD_MEASURES],
        (F.sum("messages") + F.sum("comments")).cast("bigint").alias("engagements"),
        F.count_distinct("ad_id").cast("bigint").alias("ads"),
    )


def lead_totals(leads: DataFrame, keys: list[str] | None = None, picked: tuple[str, ...] = ()) -> DataFrame:
    """Per key (default: day, segment, owner): lead rows, distinct non-empty phones,
    booking and arrival rows, paying phones and revenue, and the greatest value of each
    `picked` column.

    Leads are first reduced to one row per (key, phone), which turns both distinct counts
    into plain counts and gives a map-side combine for phones that recur.
    """
    keys = keys or ["date", "segment_code", "owner"]
    f = leads.withColumnRenamed("lead_date", "date") if "date" in keys else leads
    per_phone = f.groupBy(*keys, "phone").agg(
        F.count("*").alias("n"),
        F.count_if("is_booking").alias("b"),
        F.count_if("is_arrival").alias("a"),
        amounts.money_sum("revenue").alias("rev"),
        F.bool_or(F.coalesce(F.col("revenue") > 0, F.lit(False))).alias("paid"),
        *[F.max(c).alias(c) for c in picked],
    )
    has_phone = F.coalesce(F.col("phone") != "", F.lit(False))
    return per_phone.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("leads"),
        F.count_if(has_phone).cast("bigint").alias("phones"),
        F.sum("b").cast("bigint").alias("bookings"),
        F.sum("a").cast("bigint").alias("arrivals"),
        F.count_if(has_phone & F.col("paid")).cast("bigint").alias("customers"),
        F.sum("rev").alias("revenue"),
        *[F.max(c).alias(c) for c in picked],
    )


def _segment_names(segments: DataFrame) -> DataFrame:
    return (
        segments.select(F.col("segment_code").alias("_sc"), F.col("segment_name").alias("_sn")).dropDuplicates(["_sc"])
    )


def with_segment_name(df: DataFrame, segments: DataFrame) -> DataFrame:
    return (
        df.join(_segment_names(segments), F.col("segment_code") == F.col("_sc"), "left")
        .withColumn("segment_name", F.coalesce("_sn", "segment_code"))
        .drop("_sc", "_sn")
    )


def funnel_join(ad_side: DataFrame, lead_side: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on plain equality (null keys never match); keys coalesce and
    missing measures become 0."""
    j = ad_side.join(lead_side, keys, "full")
    fill = {c: 0 for c in j.columns if c not in keys and c not in ("spend", "revenue")}
    j = j.na.fill(fill)
    money0 = F.lit(0).cast(amounts.MONEY_SUM)
    return j.withColumn("spend", F.coalesce("spend", money0)).withColumn("revenue", F.coalesce("revenue", money0))


# ---------------------------------------------------------------------------
# Owner funnels
# ---------------------------------------------------------------------------

OWNER_FUNNEL_COLUMNS = [
    "date", "segment_code", "segment_name", "owner", "spend", "revenue", "messages", "comments", "engagements",
    "phones", "bookings", "arrivals", "customers", "cpm", "cpc", "ctr", "cp_mes_cmt", "cp_lead",
]


def owner_funnel(facts: DataFrame, leads: DataFrame, segments: DataFrame) -> DataFrame:
    """Clinic spend against leads per day, segment and owner, with the standard KPIs."""
    keys = ["date", "segment_code", "owner"]
    ad_side = ad_totals(ad_ops.ads_for_line(facts, "clinic")).drop("ads", "reach")
    lead_side = lead_totals(lead_ops.leads_for_line(leads, "clinic")).drop("leads")
    j = with_segment_name(funnel_join(ad_side, lead_side, keys), segments)
    return j.select(
        *keys[:2], "segment_name", "owner",
        F.col("spend").cast("double").alias("spend"), F.col("revenue").cast("double").alias("revenue"),
        "messages", "comments", "engagements", "phones", "bookings", "arrivals", "customers",
        kpis.rounded_ratio("spend", "impressions", 0, scale=1000).alias("cpm"),
        kpis.rounded_ratio("spend", "clicks", 0).alias("cpc"),
        kpis.rounded_ratio("clicks", "impressions", 4).alias("ctr"),
        kpis.rounded_ratio("spend", "engagements", 0).alias("cp_mes_cmt"),
        kpis.rounded_ratio("spend", "phones", 0).alias("cp_lead"),
    ).select(*OWNER_FUNNEL_COLUMNS)


def clinic_segment_codes(segments: DataFrame) -> list[str]:
    return sorted(r["segment_code"] for r in segments.filter(F.col("line") == "clinic").select("segment_code").collect())


def owner_funnel_roi(facts: DataFrame, leads: DataFrame, segments: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """The owner funnel over allowed segments with the owner spelling fixed, every clinic
    lead counted (with or without phone), and return on spend."""
    allowed = allowed if allowed is not None else clinic_segment_codes(segments)
    keys = ["date", "segment_code", "owner"]
    f = ad_ops.ads_for_line(facts, "clinic").filter(F.col("segment_code").isin(allowed))
    f = f.withColumn("owner", ad_ops.fix_owner(F.col("owner")))
    ad_side = ad_totals(f).drop("ads")
    clinic_leads = leads.filter((F.col("line") == "clinic") & F.col("segment_code").isin(allowed))
    lead_side = lead_totals(clinic_leads).drop("leads")
    j = with_segment_name(funnel_join(ad_side, lead_side, keys), segments)
    return j.select(
        "date", "segment_code", "segment_name", "owner",
        F.col("spend").cast("double").alias("spend"), F.col("revenue").cast("double").alias("revenue"),
        "clicks", "impressions", "reach", "messages", "comments", "phones", "bookings", "arrivals", "customers",
        kpis.rounded_ratio("spend", "messages", 0).alias("cp_mes"),
        kpis.money_ratio("revenue", "spend", 2, scale=100).alias("roi_percent"),
        kpis.rounded_ratio("revenue", "customers", 0).alias("arpu"),
    )


def product_funnel(facts: DataFrame, leads: DataFrame, segments: DataFrame) -> DataFrame:
    """Retail spend against retail leads per day and product segment."""
    keys = ["date", "segment_code"]
    ad_side = ad_totals(ad_ops.ads_for_line(facts, "retail"), keys).drop("ads")
    lead_side = lead_totals(lead_ops.leads_for_line(leads, "retail").drop("owner"), keys)
    j = with_segment_name(funnel_join(ad_side, lead_side, keys), segments)
    return j.select(
        "date", "segment_code", "segment_name",
        F.col("spend").cast("double").alias("spend"), F.col("revenue").cast("double").alias("revenue"),
        "clicks", "impressions", "messages", "phones", F.col("phones").alias("leads"), "customers",
        kpis.rounded_ratio("spend", "impressions", 0, scale=1000).alias("cpm"),
        kpis.rounded_ratio("spend", "clicks", 0).alias("cpc"),
        kpis.rounded_ratio("clicks", "impressions", 4).alias("ctr"),
        kpis.rounded_ratio("spend", "phones", 0).alias("cp_lead"),
        kpis.money_ratio("revenue", "spend", 2, scale=100).alias("roi_percent"),
        kpis.rounded_ratio("revenue", "customers", 0).alias("arpu"),
    )


def add_kpis(facts: DataFrame, leads: DataFrame) -> DataFrame:
    """Daily ad and lead totals per segment with the standard ratio-of-sums measures."""
    keys = ["date", "segment_code"]
    j = funnel_join(ad_totals(facts, keys).drop("ads"), lead_totals(leads, keys), keys)
    return j.select(
        "date", "segment_code",
        kpis.rounded_ratio("spend", "impressions", 0, scale=1000).alias("cpm"),
        kpis.rounded_ratio("spend", "clicks", 0).alias("cpc"),
        kpis.rounded_ratio("clicks", "impressions", 4).alias("ctr"),
        kpis.rounded_ratio("spend", "messages", 0).alias("cp_mes"),
        kpis.rounded_ratio("spend", "phones", 0).alias("cp_lead"),
        kpis.money_ratio("revenue", "spend", 2, scale=100).alias("roi_percent"),
        kpis.rounded_ratio("revenue", "customers", 0).alias("arpu"),
        kpis.truncated_ratio("spend", "phones").alias("spend_per_sdt"),
        kpis.truncated_ratio("spend", "customers").alias("spend_per_kh"),
    )


def period_totals(funnel: DataFrame, start=None, end=None) -> DataFrame:
    rows = funnel
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(str(end)).cast("date"))
    per = rows.groupBy("segment_code", "owner").agg(
        amounts.money_sum("spend").alias("spend"),
        amounts.money_sum("revenue").alias("revenue"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("phones", "bookings", "arrivals", "customers")],
    )
    roi = kpis.plain_ratio(F.col("revenue"), F.col("spend"), zero=0.0) * F.lit(100.0)
    return per.select(
        "segment_code", "owner", F.col("spend").cast("double").alias("spend"),
        F.col("revenue").cast("double").alias("revenue"), "phones", "bookings", "arrivals", "customers",
        F.when(F.col("spend") > 0, roi).otherwise(F.lit(0.0)).alias("roi_percent"),
    )


def report_slice(funnel: DataFrame, start=None, end=None, segment_code: str | None = None) -> DataFrame:
    rows = funnel
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(str(end)).cast("date"))
    if segment_code is not None:
        rows = rows.filter(F.col("segment_code") == segment_code)
    return rows.select(
        "date", "segment_code", "owner", "spend", "revenue", "phones", "bookings", "arrivals", "customers"
    ).orderBy(F.desc_nulls_last("date"), F.desc_nulls_last("spend"), F.asc_nulls_last("segment_code"),
              F.asc_nulls_last("owner"))


# ---------------------------------------------------------------------------
# Per-ad and per-post reports
# ---------------------------------------------------------------------------

AD_FUNNEL_COLUMNS = [
    "date", "ad_id", "ad_name", "campaign_name", "segment_code", "owner", "run_state", "spend", "impressions",
    "clicks", "messages", "comments", "phones", "bookings", "arrivals", "customers", "revenue", "cpm", "cpc", "ctr",
    "cp_mes_cmt", "cp_lead",
]


def _ad_kpis() -> list[Column]:
    eng = F.col("messages") + F.col("comments")
    return [
        kpis.rounded_ratio("spend", "impressions", 0, scale=1000).alias("cpm"),
        kpis.rounded_ratio("spend", "clicks", 0).alias("cpc"),
        kpis.rounded_ratio("clicks", "impressions", 4).alias("ctr"),
        kpis.rounded_ratio(F.col("spend"), eng, 0).alias("cp_mes_cmt"),
        kpis.rounded_ratio("spend", "phones", 0).alias("cp_lead"),
    ]


def organic_lead_rows(clinic_leads: DataFrame) -> DataFrame:
    """Lead totals per day, segment and owner of leads without an ad, labelled organic."""
    t = lead_totals(clinic_leads.filter(F.col("ad_id") == ""))
    return t.select(
        "date", F.lit(ORGANIC).alias("ad_id"), F.lit(ORGANIC_LABEL).alias("ad_name"),
        F.lit(ORGANIC_LABEL).alias("campaign_name"), "segment_code", "owner", F.lit(UNKNOWN_STATE).alias("run_state"),
        F.lit(0).cast(amounts.MONEY_SUM).alias("spend"), *[F.lit(0).cast("bigint").alias(c) for c in
                                                         ("impressions", "clicks", "messages", "comments")],
        "phones", "bookings", "arrivals", "customers", "revenue",
    )


def ad_funnel(facts: DataFrame, leads: DataFrame) -> DataFrame:
    """Clinic report per day and ad, plus organic lead rows per day, segment and owner."""
    days = ad_ops.collapse_ad_days(ad_ops.ads_for_line(facts, "clinic"))
    clinic = lead_ops.leads_for_line(leads, "clinic")
    lead_side = (
        lead_totals(clinic.filter(F.col("ad_id") != ""), ["date", "ad_id"], ("segment_code", "owner"))
        .withColumnsRenamed({"segment_code": "_l_segment", "owner": "_l_owner"})
        .withColumn("_main", F.lit(True))
    )
    # An ad with several owners on one day has several rows; its leads go to the one that spent most.
    by_spend = Window.partitionBy("date", "ad_id").orderBy(F.desc("spend"), F.asc_nulls_last("owner"))
    ad_side = days.select(
        "date", "ad_id", "ad_name", "campaign_name", F.col("segment_code").alias("_a_segment"),
        F.col("owner").alias("_a_owner"), "is_active", F.col("spend").cast(amounts.MONEY_SUM).alias("spend"),
        "impressions", "clicks", "messages", "comments", F.lit(True).alias("_has_ad"),
        (F.row_number().over(by_spend) == 1).alias("_main"),
    )
    j = ad_side.join(lead_side.drop("leads"), ["date", "ad_id", "_main"], "full")
    has_ad = F.coalesce("_has_ad", F.lit(False))
    paid = j.select(
        "date", "ad_id",
        F.when(has_ad, F.col("ad_name")).otherwise(F.concat(F.lit("Ad ID: "), F.col("ad_id"))).alias("ad_name"),
        F.when(has_ad, F.col("campaign_name")).otherwise(F.lit(UNMAPPED_CAMPAIGN)).alias("campaign_name"),
        F.when(has_ad, F.col("_a_segment")).otherwise(F.col("_l_segment")).alias("segment_code"),
        F.when(has_ad, F.col("_a_owner")).otherwise(F.col("_l_owner")).alias("owner"),
        F.when(~has_ad, F.lit(UNKNOWN_STATE)).when(F.col("is_active"), F.lit("running")).otherwise(F.lit("off"))
        .alias("run_state"),
        F.coalesce("spend", F.lit(0).cast(amounts.MONEY_SUM)).alias("spend"),
        *[_zero(c) for c in ("impressions", "clicks", "messages", "comments")],
        *[_zero(c).alias(c) for c in ("phones", "bookings", "arrivals", "customers")],
        F.coalesce("revenue", F.lit(0).cast(amounts.MONEY_SUM)).alias("revenue"),
    )
    both = paid.unionByName(organic_lead_rows(clinic))
    return both.select(
        *[c for c in AD_FUNNEL_COLUMNS[:7]],
        F.col("spend").cast("double").alias("spend"),
        "impressions", "clicks", "messages", "comments", "phones", "bookings", "arrivals", "customers",
        F.col("revenue").cast("double").alias("revenue"),
        *_ad_kpis(),
    )


def with_organic_rows(funnel_rows: DataFrame, leads: DataFrame) -> DataFrame:
    """Paid ad rows with organic lead rows appended, padded with labels and zero ad measures."""
    cols = ["date", "ad_id", "ad_name", "campaign_name", "segment_code", "owner", "spend", "impressions", "clicks",
            "phones", "revenue"]
    paid = funnel_rows.filter(F.col("ad_id") != ORGANIC).select(*cols)
    organic = organic_lead_rows(lead_ops.leads_for_line(leads, "clinic")).select(
        *cols[:6], F.col("spend").cast("double").alias("spend"), "impressions", "clicks", "phones",
        F.col("revenue").cast("double").alias("revenue"),
    )
    return paid.unionByName(organic)


def post_ad_days(posts: DataFrame) -> DataFrame:
    """Each post flight expanded to its ads and days, so that leads join on (ad_id, date)."""
    flight = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    return posts.select(*ad_ops.POST_KEYS, F.explode(F.split("ad_ids", ", ")).alias("ad_id"), flight.alias("_days")).select(
        *ad_ops.POST_KEYS, "ad_id", F.explode_outer("_days").alias("date")
    )


def leads_per_post(posts: DataFrame, leads: DataFrame) -> DataFrame:
    """Lead totals of each post's ads summed over the days of its flight.

    A lead counts for every flight of its ad that runs on its day, so the totals of several
    posts must not be added up.
    """
    clinic = lead_ops.leads_for_line(leads, "clinic").filter(F.col("ad_id") != "")
    j = post_ad_days(posts).join(lead_totals(clinic, ["date", "ad_id"]), ["ad_id", "date"], "left")
    return j.groupBy(*ad_ops.POST_KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("phones", "bookings", "arrivals", "customers")],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def unmapped_leads(posts: DataFrame, leads: DataFrame) -> DataFrame:
    """Funnel totals of clinic leads that no spending post covers on their date."""
    clinic = lead_ops.leads_for_line(leads, "clinic")
    covered = post_ad_days(posts).select("ad_id", F.col("date").alias("lead_date")).distinct()
    # Leads without an ad, often the largest group, need no look at the posts.
    unmapped = clinic.filter(F.col("ad_id") != "").join(covered, ["ad_id", "lead_date"], "left_anti").unionByName(
        clinic.filter(F.col("ad_id") == "")
    )
    t = lead_totals(unmapped, ["date", "owner", "segment_code"])
    return t.select("date", "owner", "segment_code", "leads", "phones", "bookings", "arrivals", "customers",
                    F.col("revenue").cast("double").alias("revenue"))


VIDEO_RATES = {
    "rate_25": "video_25", "rate_50": "video_50", "rate_75": "video_75", "rate_95": "video_95",
    "rate_100": "video_100", "rate_thruplay": "thruplay",
}


def post_funnel(facts: DataFrame, leads: DataFrame) -> DataFrame:
    """Per post flight: post totals with the leads of its ads in the flight, plus unmapped
    lead rows per day, owner and segment. Lead columns of several posts must not be added up
    (see `leads_per_post`)."""
    posts = materialize(ad_ops.post_totals(facts, with_video=True), "posts")
    earned = leads_per_post(posts, leads).withColumnsRenamed({k: f"_{k}" for k in ad_ops.POST_KEYS})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ad_ops.POST_KEYS]
    j = posts.join(earned, same, "left")
    eng = F.col("messages") + F.col("comments")
    measures = [
        kpis.rounded_ratio(F.col("spend"), eng, 0).alias("cp_mes_cmt"),
        kpis.rounded_ratio("spend", "messages", 0).alias("cp_mes"),
        kpis.rounded_ratio("spend", "impressions", 0, scale=1000).alias("cpm"),
        kpis.rounded_ratio("spend", "clicks", 0).alias("cpc"),
        kpis.rounded_ratio("clicks", "impressions", 4).alias("ctr"),
        *[kpis.rounded_ratio(v, "video_views", 4).alias(k) for k, v in VIDEO_RATES.items()],
        kpis.rounded_ratio("revenue", "customers", 0).alias("arpu"),
    ]
    base_cols = [
        *ad_ops.POST_KEYS, "ad_ids", "ad_names", "campaigns", "contents", "thumbnail_url", "active_ads",
        "paused_ads", "total_ads", "is_on", "spend", "impressions", "clicks", "messages", "comments",
        "video_views", *VIDEO_RATES.values(),
        "phones", "bookings", "arrivals", "customers", "revenue",
    ]
    paid = j.select(*base_cols)
    un = unmapped_leads(posts, leads)
    organic = un.select(
        F.col("date").alias("start_date"), F.col("date").alias("end_date"), "segment_code", "owner",
        F.lit(ORGANIC).alias("post_id"), F.lit("").alias("post_link"), F.lit("").alias("ad_ids"),
        F.lit(ORGANIC_LABEL).alias("ad_names"), F.lit(ORGANIC_LABEL).alias("campaigns"), F.lit("").alias("contents"),
        F.lit("").alias("thumbnail_url"), *[F.lit(0).cast("bigint").alias(c) for c in ("active_ads", "paused_ads", "total_ads")],
        F.lit(False).alias("is_on"), F.lit(0.0).alias("spend"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("impressions", "clicks", "messages", "comments", "video_views",
                                                     *VIDEO_RATES.values())],
        "phones", "bookings", "arrivals", "customers", "revenue",
    )
    return paid.unionByName(organic).select(*[c for c in base_cols if c not in VIDEO_RATES.values()], *measures)


# ---------------------------------------------------------------------------
# Retail ad report
# ---------------------------------------------------------------------------


def product_ad_funnel(facts: DataFrame, totals: DataFrame, organic: DataFrame) -> DataFrame:
    """Retail delivery per ad and day full-joined to attributed order totals, plus organic
    order rows booked to one segment."""
    days = ad_ops.collapse_ad_days(ad_ops.ads_for_line(facts, "retail")).groupBy("date", "ad_id").agg(
        F.max("ad_name").alias("ad_name"), F.max("campaign_name").alias("campaign_name"),
        F.max("segment_code").alias("_a_segment"), F.bool_or("is_active").alias("is_active"),
        amounts.money_sum("spend").alias("spend"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "messages")],
        F.lit(True).alias("_has_ad"),
    )
    # Orders whose phone was never seen with an ad id are among the organic ones.
    orders = totals.filter(F.coalesce("ad_id", F.lit("")) != "").groupBy("date", "ad_id").agg(
        F.max("segment_code").alias("_o_segment"),
        F.sum("phones").cast("bigint").alias("phones"), F.sum("buyers").cast("bigint").alias("buyers"),
        amounts.money_sum("revenue").alias("revenue"),
    )
    j = days.join(orders, ["date", "ad_id"], "full")
    has_ad = F.coalesce("_has_ad", F.lit(False))
    paid = j.select(
        "date", "ad_id",
        F.when(has_ad, F.col("ad_name")).otherwise(F.concat(F.lit("Ad ID: "), F.coalesce("ad_id", F.lit(""))))
        .alias("ad_name"),
        F.when(has_ad, F.col("campaign_name")).otherwise(F.lit(UNMAPPED_CAMPAIGN)).alias("campaign_name"),
        F.coalesce("_a_segment", "_o_segment").alias("segment_code"),
        F.when(~has_ad, F.lit(UNKNOWN_STATE)).when(F.col("is_active"), F.lit("running")).otherwise(F.lit("off"))
        .alias("run_state"),
        F.coalesce("spend", F.lit(0).cast(amounts.MONEY_SUM)).alias("spend"),
        *[_zero(c).alias(c) for c in ("impressions", "clicks", "messages", "phones", "buyers")],
        F.coalesce("revenue", F.lit(0).cast(amounts.MONEY_SUM)).alias("revenue"),
    )
    org = organic.select(
        F.col("order_date").alias("date"), F.lit(ORGANIC).alias("ad_id"), F.lit(ORGANIC_LABEL).alias("ad_name"),
        F.lit(ORGANIC_LABEL).alias("campaign_name"), F.lit(ORDER_ORGANIC_SEGMENT).alias("segment_code"),
        F.lit(UNKNOWN_STATE).alias("run_state"), F.lit(0).cast(amounts.MONEY_SUM).alias("spend"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("impressions", "clicks", "messages")],
        "phones", "buyers", F.col("revenue").cast(amounts.MONEY_SUM).alias("revenue"),
    )
    both = paid.unionByName(org)
    return both.select(
        "date", "ad_id", "ad_name", "campaign_name", "segment_code", "run_state",
        F.col("spend").cast("double").alias("spend"), "impressions", "clicks", "messages", "phones", "buyers",
        F.col("revenue").cast("double").alias("revenue"),
        kpis.rounded_ratio("spend", "impressions", 0, scale=1000).alias("cpm"),
        kpis.rounded_ratio("spend", "clicks", 0).alias("cpc"),
        kpis.rounded_ratio("clicks", "impressions", 4).alias("ctr"),
        kpis.truncated_ratio("spend", "phones").alias("spend_per_sdt"),
        kpis.truncated_ratio("spend", "buyers").alias("spend_per_kh"),
        kpis.money_ratio("spend", "revenue", 2).alias("spend_per_revenue"),
        kpis.rounded_ratio("spend", "messages", 2).alias("spend_per_mess"),
    )


# ---------------------------------------------------------------------------
# Daily rollup, audiences, monthly leads, content evaluation
# ---------------------------------------------------------------------------

DAILY_COLUMNS = [
    "date", "spend", "messages", "revenue", "phones", "customers", "spend_per_revenue", "phone_rate",
    "close_rate", "revenue_per_customer",
]


def daily_ad_side(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("start_date").alias("date")).agg(
        amounts.money_sum("spend").alias("spend"), F.sum("messages").cast("bigint").alias("messages")
    )


def daily_lead_side(leads: DataFrame) -> DataFrame:
    return leads.groupBy(F.col("lead_date").alias("date")).agg(
        amounts.money_sum("revenue").alias("revenue"),
        F.count_if(F.coalesce(F.col("phone") != "", F.lit(False))).cast("bigint").alias("phones"),
        F.count_if(F.coalesce(F.col("revenue") > 0, F.lit(False))).cast("bigint").alias("customers"),
    )


def daily_funnel_from_sides(ad_side: DataFrame, lead_side: DataFrame) -> DataFrame:
    j = funnel_join(ad_side, lead_side, ["date"])
    spend, revenue = F.col("spend").cast("double"), F.col("revenue").cast("double")
    return j.select(
        "date", spend.alias("spend"), "messages", revenue.alias("revenue"), "phones", "customers",
        kpis.plain_ratio(spend, revenue).alias("spend_per_revenue"),
        kpis.plain_ratio("phones", "messages").alias("phone_rate"),
        kpis.plain_ratio("customers", "phones").alias("close_rate"),
        kpis.plain_ratio(revenue, F.col("customers")).alias("revenue_per_customer"),
    )


def daily_funnel(facts: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per day: spend and messages against lead rows, paying rows and revenue."""
    return daily_funnel_from_sides(daily_ad_side(facts), daily_lead_side(leads))


def ad_spend_by_audience(breakdowns: DataFrame) -> DataFrame:
    """Spend and messages per breakdown type, segment and audience slice, with the slice's
    share of its type and segment's spend. Types are never summed together."""
    sl = F.when(
        F.col("breakdown_type") == "age_gender",
        F.concat(F.coalesce("age", F.lit("")), F.lit(" "), F.coalesce("gender", F.lit(""))),
    ).otherwise(F.coalesce("region", F.lit("")))
    per = breakdowns.groupBy("breakdown_type", "segment_code", sl.alias("slice")).agg(
        amounts.money_sum("spend").alias("spend"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "clicks", "impressions")],
    )
    total = F.sum("spend").over(Window.partitionBy("breakdown_type", "segment_code"))
    return per.select(
        "breakdown_type", "segment_code", "slice", F.col("spend").cast("double").alias("spend"),
        "messages", "clicks", "impressions",
        kpis.plain_ratio(F.col("spend"), total).alias("share"),
    )


def monthly_leads(leads: DataFrame) -> DataFrame:
    per = leads.groupBy(F.date_format("lead_date", "yyyy-MM").alias("month"), "line", "owner").agg(
        F.count("*").cast("bigint").alias("leads"),
        F.count_if("is_booking").cast("bigint").alias("bookings"),
        F.count_if("is_arrival").cast("bigint").alias("arrivals"),
        amounts.money_sum("revenue").cast("double").alias("revenue"),
    )
    return per.orderBy(F.desc_nulls_last("month"), F.asc_nulls_last("line"), F.asc_nulls_last("owner"))


EVALUATION_COLUMNS = [
    "date", "ad_id", "owner", "segment_name", "ad_name", "angle", "post_name", "ad_format", "spend", "impressions",
    "clicks", "messages", "comments", "thruplay", "video_views", "chats", "chat_comments", "leads", "phones",
    "replies", "prospects", "bookings", "ctr", "thruplay_rate", "phone_rate", "booking_rate", "cost_per_lead",
    "cost_per_booking",
]


def content_evaluation(ad_days: DataFrame, chat_totals: DataFrame, sources: DataFrame, segments: DataFrame) -> DataFrame:
    """Per day, ad and owner: ad delivery joined with chat outcomes and creative labels."""
    keys = ["date", "ad_id", "owner"]
    a = ad_days.select(*keys, F.col("segment_name").alias("_a_segment_name"), F.col("ad_name").alias("_ad_name"),
                       "spend", "impressions", "clicks", "messages", "comments", "thruplay", "video_views",
                       F.lit(True).alias("_has_ad"))
    c = chat_totals.withColumn("_has_chat", F.lit(True))
    j = a.join(c, keys, "full")
    seg_names = _segment_names(segments)
    owner_default = (
        segments.filter(F.col("default_owner").isNotNull()).groupBy("default_owner").agg(
            F.min("segment_name").alias("_o_segment_name")
        )
    )
    page_segment = (
        sources.filter((F.col("kind") == "page") & F.col("owner").isNotNull()).groupBy("owner").agg(
            F.min(F.struct("priority", "segment_code"))["segment_code"].alias("_p_code")
        )
    )
    j = (
        j.join(page_segment, "owner", "left")
        .join(seg_names, F.col("_p_code") == F.col("_sc"), "left")
        .join(owner_default, F.col("owner") == F.col("default_owner"), "left")
    )
    has_ad, has_chat = F.coalesce("_has_ad", F.lit(False)), F.coalesce("_has_chat", F.lit(False))
    name = F.coalesce(
        F.when(F.col("_ad_name") != "", F.col("_ad_name")),
        F.when(F.col("ad_id") == ORGANIC, F.lit(ORGANIC_LABEL)),
        F.concat(F.lit("Unknown_Ad_"), F.col("ad_id")),
    )
    out = j.select(
        *keys,
        F.coalesce(F.when(has_ad, F.col("_a_segment_name")), F.col("_sn"), F.col("_o_segment_name")).alias("segment_name"),
        name.alias("ad_name"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        *[_zero(c) for c in ("impressions", "clicks", "messages", "comments", "thruplay", "video_views")],
        F.when(has_chat, F.col("chats")).otherwise(_zero("messages")).alias("chats"),
        F.when(has_chat, F.col("chat_comments")).otherwise(_zero("comments")).alias("chat_comments"),
        *[_zero(c) for c in ("phones", "replies", "prospects", "bookings")],
    )
    out = out.select("*", *ad_ops.name_dimension_columns(F.col("ad_name"))).withColumn(
        "leads", F.col("chats") + F.col("chat_comments")
    )
    return out.select(
        *EVALUATION_COLUMNS[:22],
        kpis.plain_ratio("clicks", "impressions", zero=0.0).alias("ctr"),
        kpis.plain_ratio("thruplay", "video_views", zero=0.0).alias("thruplay_rate"),
        kpis.plain_ratio("phones", "leads", zero=0.0).alias("phone_rate"),
        kpis.plain_ratio("bookings", "leads", zero=0.0).alias("booking_rate"),
        kpis.plain_ratio("spend", "leads", zero=0.0).alias("cost_per_lead"),
        kpis.plain_ratio("spend", "bookings", zero=0.0).alias("cost_per_booking"),
    )


# ---------------------------------------------------------------------------
# Audience check and customer value
# ---------------------------------------------------------------------------


def ad_breakdown_totals(breakdowns: DataFrame, facts: DataFrame) -> DataFrame:
    """Delivery per day, breakdown type, segment and audience slice, beside the spend that the plain
    ad rows show for the same day and segment. Both breakdown types describe the same spend."""
    group, slices = ["date", "breakdown_type", "segment_code"], ["age", "gender", "region"]
    counters = ["impressions", "clicks", "messages"]
    per_slice = breakdowns.withColumnRenamed("start_date", "date").groupBy(*group, *slices).agg(
        amounts.money_sum("spend").alias("spend"), *[F.sum(c).cast("bigint").alias(c) for c in counters]
    )
    plain = facts.groupBy(F.col("start_date").alias("date"), "segment_code").agg(amounts.money_sum("spend").alias("_fact"))
    plain = plain.select("date", "segment_code", "_fact", F.explode(F.array(*map(F.lit, ad_ops.BREAKDOWN_TYPES)))
                         .alias("breakdown_type"))
    # Grouping the stacked sides, not joining them, lets null segments meet.
    sides = per_slice.select(*group, "spend").unionByName(plain, allowMissingColumns=True)
    none = F.lit(0).cast(amounts.MONEY_SUM)
    checked = sides.groupBy(*group).agg(
        F.coalesce(F.sum("_fact"), none).alias("_fact"), F.coalesce(F.sum("spend"), none).alias("_sliced")
    ).withColumnsRenamed({k: f"_{k}" for k in group})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in group]
    gap = F.round(F.col("_sliced") - F.col("_fact"), 2)
    # A day and segment without any slice keeps a row, so that its gap shows.
    return checked.join(per_slice, same, "left").select(
        *[F.col(f"_{k}").alias(k) for k in group], *slices,
        F.coalesce("spend", none).cast("double").alias("spend"), *[_zero(c) for c in counters],
        F.col("_fact").cast("double").alias("fact_spend"), gap.cast("double").alias("spend_gap"),
        (gap == 0).alias("adds_up"),
    )


def customer_value(leads: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per phone: its leads, clinic visits and retail orders, with what they brought in.
    `leads` are rows of `assemble_leads`. Every visit counts once, however many leads it follows."""
    with_ad = F.when(F.col("ad_id") != "", F.struct("lead_date", "ad_id"))
    asked = leads.filter(F.col("phone") != "").groupBy("phone").agg(
        F.min("lead_date").alias("first_lead_date"), F.max("lead_date").alias("last_lead_date"),
        F.min(with_ad)["ad_id"].alias("first_ad_id"), F.count("*").alias("leads"),
        F.count_if("is_booking").alias("bookings"),
        amounts.money_sum(F.when(F.col("layout") == "retail", F.col("revenue"))).alias("retail"),
    )
    came = visits.filter(F.col("phone") != "").groupBy("phone").agg(
        F.count("*").alias("visits"), amounts.money_sum("revenue").alias("clinic")
    )
    none = F.lit(0).cast(amounts.MONEY_SUM)
    clinic, retail = F.coalesce("clinic", none), F.coalesce("retail", none)
    return asked.join(came, "phone", "full").select(
        "phone", "first_lead_date", "last_lead_date", "first_ad_id", *[_zero(c) for c in ("leads", "bookings", "visits")],
        clinic.cast("double").alias("clinic_revenue"), retail.cast("double").alias("retail_revenue"),
        (clinic + retail).cast("double").alias("revenue"),
    )
