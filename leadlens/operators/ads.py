"""Ad delivery: typed insight rows, the per-ad dimension, the restated ad-day fact and its rollups.

The fact load keeps, for each account and day, only the rows of the newest load whose
requested window covers that day (each daily load restates a trailing window). That is the
state a sequence of scoped replaces ends in, expressed as one declarative plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import amounts, dates, text
from leadlens.sources.schemas import VIDEO_ARRAYS

MESSAGE_TYPES = ("messaging_first_reply", "onsite_conversion.messaging_first_reply")
COMMENT_TYPES = ("comment",)
VIDEO_VIEW_TYPES = ("video_view",)
POST_LINK_PREFIX = "https://facebook.com/"

# Segment codes of the retail line, and the codes that are outside the clinic line.
RETAIL_CODES = ("VT", "BA")
NON_CLINIC_CODES = ("Brand", "BA", "VT")

VIDEO_COUNTERS = {
    "video_25": "video_p25_watched_actions",
    "video_50": "video_p50_watched_actions",
    "video_75": "video_p75_watched_actions",
    "video_95": "video_p95_watched_actions",
    "video_100": "video_p100_watched_actions",
    "thruplay": "video_thruplay_watched_actions",
}


# ---------------------------------------------------------------------------
# Typed reads
# ---------------------------------------------------------------------------


def read_ad_insights(insights: DataFrame) -> DataFrame:
    """Every landed insight row with text numbers and dates typed; repeats kept."""
    return insights.select(
        "account_id",
        "fetched_at",
        "breakdown_type",
        "ad_id",
        dates.iso_date("date_start").alias("date_start"),
        dates.iso_date("date_stop").alias("date_stop"),
        amounts.number("spend").cast("double").alias("spend"),
        amounts.integer("impressions").alias("impressions"),
        amounts.integer("clicks").alias("clicks"),
        amounts.integer("reach").alias("reach"),
        F.when(F.col("actions").isNull(), 0).otherwise(F.size("actions")).cast("bigint").alias("n_actions"),
        "age",
        "gender",
        "region",
    )


def flat_ad_details(details: DataFrame) -> DataFrame:
    """One row per ad detail object with the creative's fields flattened."""
    cr = F.col("creative")
    spec = cr["object_story_spec"]
    return details.select(
        F.coalesce("ad_id", F.lit("")).alias("ad_id"),
        F.coalesce("status", F.lit("")).alias("status"),
        F.coalesce("effective_status", F.lit("")).alias("effective_status"),
        cr["body"].alias("body"),
        cr["title"].alias("title"),
        cr["effective_object_story_id"].alias("story_id"),
        cr["thumbnail_url"].alias("thumbnail_url"),
        cr["image_url"].alias("image_url"),
        spec["link_data"]["picture"].alias("picture_link"),
        spec["photo_data"]["url"].alias("photo_url"),
        spec["video_data"]["image_url"].alias("video_image"),
        spec["template_data"]["picture"].alias("template_picture"),
    )


def select_run_scope(insights: DataFrame, accounts: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """Insight rows of one run: configured accounts, date_start within an inclusive window
    (by default the 8 dates from as_of - 7 to as_of)."""
    as_of_d = F.lit(str(as_of)).cast("date")
    lo = F.lit(str(start)).cast("date") if start is not None else F.date_sub(as_of_d, 7)
    hi = F.lit(str(end)).cast("date") if end is not None else as_of_d
    d = dates.iso_date("date_start")
    known = accounts.select("account_id").distinct()
    return (
        insights.join(known, "account_id", "left_semi")
        .select("account_id", "fetched_at", "ad_id", d.alias("date_start"), "spend")
        .filter(F.col("date_start").between(lo, hi))
    )


# ---------------------------------------------------------------------------
# Actions and counters
# ---------------------------------------------------------------------------


def _truncated(value: Column) -> Column:
    return F.coalesce(amounts.integer(value), F.lit(0).cast("bigint"))


def action_sum(arr: Column, types: Iterable[str] | None) -> Column:
    """Sum of the action values of the given types (all types when None), each truncated to
    an integer before summing; unreadable values and missing arrays count 0."""
    picked = arr if types is None else F.filter(arr, lambda a: a["action_type"].isin(list(types)))
    total = F.aggregate(picked, F.lit(0).cast("bigint"), lambda acc, a: acc + _truncated(a["value"]))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def action_counters() -> dict[str, Column]:
    out = {
        "messages": action_sum(F.col("actions"), MESSAGE_TYPES),
        "comments": action_sum(F.col("actions"), COMMENT_TYPES),
        "video_views": action_sum(F.col("actions"), VIDEO_VIEW_TYPES),
    }
    for name, arr in VIDEO_COUNTERS.items():
        out[name] = action_sum(F.col(arr), None)
    return out


def action_metrics(insights: DataFrame) -> DataFrame:
    """Message, comment and video counters per insight row (repeats kept)."""
    counters = action_counters()
    return insights.select(
        "account_id",
        "fetched_at",
        "ad_id",
        "date_start",
        "breakdown_type",
        *[c.alias(n) for n, c in counters.items()],
    )


# ---------------------------------------------------------------------------
# Campaign names, segments and owners
# ---------------------------------------------------------------------------


def campaign_parts(name: Column) -> dict[str, Column]:
    parts = text.split_parts(name, keep_empty=False)
    owner = text.part_or_blank(parts, 1)
    return {
        "segment_code": text.part_or_blank(parts, 0),
        "owner": owner,
        "campaign_date": text.part_or_blank(parts, 2),
        "owner_fixed": fix_owner(owner),
    }


def fix_owner(owner: Column) -> Column:
    """'Bs ' at the start of an owner name becomes 'BS '."""
    return F.regexp_replace(owner, r"^Bs ", "BS ")


def campaign_dimensions(insights: DataFrame) -> DataFrame:
    names = insights.select(F.coalesce("campaign_name", F.lit("")).alias("campaign_name")).distinct()
    p = campaign_parts(F.col("campaign_name"))
    return names.select("campaign_name", *[p[k].alias(k) for k in ("segment_code", "owner", "campaign_date", "owner_fixed")])


def with_segment(df: DataFrame, accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Adds segment_code, segment_name and owner from campaign_name and the account."""
    acct = (
        accounts.select("account_id", F.col("segment_code").alias("_acct_code")).dropDuplicates(["account_id"])
    )
    segs = (
        segments.select(F.col("segment_code").alias("_seg_code"), F.col("segment_name").alias("_seg_name"))
        .dropDuplicates(["_seg_code"])
    )
    p = campaign_parts(F.coalesce(F.col("campaign_name"), F.lit("")))
    code = F.coalesce(
        F.when(p["segment_code"] != "", p["segment_code"]),
        F.when(F.col("_acct_code") != "", F.col("_acct_code")),
        F.lit(""),
    )
    out = (
        df.join(acct, "account_id", "left")
        .withColumn("segment_code", code)
        .withColumn("owner", p["owner"])
        .join(segs, F.col("segment_code") == F.col("_seg_code"), "left")
        .withColumn("segment_name", F.coalesce("_seg_name", "segment_code"))
    )
    return out.drop("_acct_code", "_seg_code", "_seg_name")


def resolve_segment(insights: DataFrame, accounts: DataFrame, segments: DataFrame) -> DataFrame:
    pairs = insights.select("account_id", F.coalesce("campaign_name", F.lit("")).alias("campaign_name")).distinct()
    return with_segment(pairs, accounts, segments).select(
        "account_id", "campaign_name", "segment_code", "segment_name", "owner"
    )


# ---------------------------------------------------------------------------
# The per-ad dimension: creative fields and delivery status
# ---------------------------------------------------------------------------


def _nonblank(c: Column) -> Column:
    return F.when(c != "", c)


def post_id_expr(story_id: Column, ad_name: Column) -> Column:
    sid = _nonblank(story_id)
    from_story = F.when(F.contains(sid, F.lit("_")), F.get(F.split(sid, "_"), 1)).otherwise(sid)
    name = text.strip(F.coalesce(ad_name, F.lit("")))
    runs = F.regexp_extract_all(name, F.lit(r"([0-9]{6,})"), 1)
    longest = F.aggregate(runs, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))
    from_name = F.when(name.rlike(r"^[0-9]+$"), name).when(longest != "", longest).otherwise(name)
    return F.coalesce(from_story, from_name)


def content_expr(body: Column, title: Column) -> Column:
    t = text.strip(F.coalesce(F.when(body != "", body), title, F.lit("")))
    return F.when(F.length(t) > 100, F.concat(F.substring(t, 1, 100), F.lit("..."))).otherwise(t)


def thumbnail_expr() -> Column:
    fields = ["thumbnail_url", "image_url", "picture_link", "photo_url", "video_image", "template_picture"]
    return F.coalesce(*[_nonblank(F.col(f)) for f in fields], F.lit(""))


def creative_fields(insights: DataFrame, details: DataFrame) -> DataFrame:
    dim = ad_dimension(insights, details)
    return dim.select("ad_id", "post_id", "post_link", "content", "thumbnail_url")


def attach_ad_details(insights: DataFrame, details: DataFrame) -> DataFrame:
    dim = ad_dimension(insights, details)
    return dim.select("ad_id", "status", "effective_status", "is_active", "has_details")


def ad_dimension(insights: DataFrame, details: DataFrame) -> DataFrame:
    """One row per cleaned ad id seen in the insights, with creative fields from its
    details row (if any) and its latest non-null name, and its delivery status."""
    ads = (
        insights.select(
            text.clean_ad_id("ad_id", keep_text=True).alias("ad_id"),
            F.when(F.col("ad_name").isNotNull(), F.struct("fetched_at", "ad_name")).alias("_named"),
        )
        .filter(F.col("ad_id") != "")
        .groupBy("ad_id")
        .agg(F.max("_named")["ad_name"].alias("latest_name"))
    )
    det = flat_ad_details(details).withColumn("ad_id", text.clean_ad_id("ad_id", keep_text=True))
    det = det.dropDuplicates(["ad_id"]).withColumn("has_details", F.lit(True))
    j = ads.join(det, "ad_id", "left")
    post_id = post_id_expr(F.col("story_id"), F.col("latest_name"))
    return j.select(
        "ad_id",
        "latest_name",
        post_id.alias("post_id"),
        F.when(post_id != "", F.concat(F.lit(POST_LINK_PREFIX), post_id)).otherwise(F.lit("")).alias("post_link"),
        content_expr(F.col("body"), F.col("title")).alias("content"),
        thumbnail_expr().alias("thumbnail_url"),
        F.coalesce("status", F.lit("")).alias("status"),
        F.coalesce("effective_status", F.lit("")).alias("effective_status"),
        F.coalesce((F.col("status") == "ACTIVE") & (F.col("effective_status") == "ACTIVE"), F.lit(False)).alias(
            "is_active"
        ),
        F.coalesce("has_details", F.lit(False)).alias("has_details"),
    )


# ---------------------------------------------------------------------------
# Load selection and the fact tables
# ---------------------------------------------------------------------------


def latest_load_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose load is the newest load (per `keys`) whose requested window covers the
    row's start_date. Exact repeated rows count once.

    The coverage table has one row per key and day, so it stays small next to the rows.
    """
    loads = rows.select(*keys, "fetched_at", "run_start", "run_end").distinct()
    cover = (
        loads.select(*keys, "fetched_at", F.explode(F.sequence("run_start", "run_end")).alias("start_date"))
        .groupBy(*keys, "start_date")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    return rows.join(cover, [*keys, "start_date", "fetched_at"], "left_semi").distinct()


def ad_fact_rows(insights: DataFrame) -> DataFrame:
    """Plain ad-day rows surviving load selection, with dates resolved, spend typed and
    empty ads and non-spending rows dropped. Columns are still raw otherwise."""
    plain = insights.filter(F.col("breakdown_type").isNull()).withColumn(
        "start_date", F.coalesce(dates.iso_date("date_start"), F.col("run_start"))
    )
    kept = latest_load_rows(plain, ["account_id"])
    return (
        kept.withColumn("end_date", F.coalesce(dates.iso_date("date_stop"), F.col("run_end")))
        .withColumn("ad_id", text.clean_ad_id("ad_id", keep_text=True))
        .withColumn("_spend", amounts.number("spend"))
        .filter((F.col("ad_id") != "") & (F.coalesce(F.col("_spend"), F.lit(0)) > 0))
    )


FACT_COLUMNS = [
    "start_date", "end_date", "account_id", "ad_id", "ad_name", "campaign_name", "segment_code",
    "segment_name", "owner", "post_id", "post_link", "thumbnail_url", "content", "status",
    "effective_status", "is_active", "spend", "messages", "comments", "clicks", "impressions", "reach",
    "video_views", "video_25", "video_50", "video_75", "video_95", "video_100", "thruplay",
]


def ad_facts(insights: DataFrame, details: DataFrame, accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """The stored ad-day fact: one row per surviving plain insight row."""
    rows = ad_fact_rows(insights)
    counters = action_counters()
    rows = rows.select(
        "start_date",
        "end_date",
        "account_id",
        "ad_id",
        F.coalesce("ad_name", F.lit("")).alias("ad_name"),
        F.coalesce("campaign_name", F.lit("")).alias("campaign_name"),
        F.col("_spend").cast("double").alias("spend"),
        *[counters[k].alias(k) for k in ("messages", "comments")],
        *[F.coalesce(amounts.integer(k), F.lit(0).cast("bigint")).alias(k) for k in ("clicks", "impressions", "reach")],
        *[counters[k].alias(k) for k in ("video_views", *VIDEO_COUNTERS)],
    )
    rows = with_segment(rows, accounts, segments)
    dim = ad_dimension(insights, details).drop("latest_name", "has_details")
    return rows.join(dim, "ad_id", "left").select(*FACT_COLUMNS)


BREAKDOWN_TYPES = ("age_gender", "region")

BREAKDOWN_COLUMNS = [
    "start_date", "end_date", "account_id", "ad_id", "breakdown_type", "ad_name", "campaign_name",
    "segment_code", "segment_name", "owner", "age", "gender", "region", "spend", "clicks",
    "impressions", "reach", "messages",
]


def ad_breakdown_rows(insights: DataFrame, accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Audience breakdown rows after load selection, before the required-field check."""
    rows = insights.filter(F.col("breakdown_type").isin(*BREAKDOWN_TYPES)).withColumn(
        "start_date", dates.iso_date("date_start")
    )
    loads = rows.select("account_id", "breakdown_type", "fetched_at", "run_start", "run_end").distinct()
    cover = (
        loads.select(
            "account_id", "breakdown_type", "fetched_at", F.explode(F.sequence("run_start", "run_end")).alias("start_date")
        )
        .groupBy("account_id", "breakdown_type", "start_date")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    # No load covers a row without a day; it stays, for the required-field check to reject.
    kept = rows.join(cover, ["account_id", "breakdown_type", "start_date", "fetched_at"], "left_semi").unionByName(
        rows.filter(F.col("start_date").isNull())
    ).distinct()
    is_ag = F.col("breakdown_type") == "age_gender"
    is_rg = F.col("breakdown_type") == "region"
    out = kept.select(
        "start_date",
        dates.iso_date("date_stop").alias("end_date"),
        "account_id",
        text.clean_ad_id("ad_id", keep_text=True).alias("ad_id"),
        "breakdown_type",
        F.coalesce("ad_name", F.lit("")).alias("ad_name"),
        F.coalesce("campaign_name", F.lit("")).alias("campaign_name"),
        F.when(is_ag, F.col("age")).alias("age"),
        F.when(is_ag, F.col("gender")).alias("gender"),
        F.when(is_rg, F.col("region")).alias("region"),
        amounts.number("spend").alias("_spend"),
        *[F.coalesce(amounts.integer(k), F.lit(0).cast("bigint")).alias(k) for k in ("clicks", "impressions", "reach")],
        action_counters()["messages"].alias("messages"),
    )
    out = out.filter((F.col("ad_id") != "") & (F.coalesce(F.col("_spend"), F.lit(0)) > 0))
    out = out.withColumn("spend", F.col("_spend").cast("double")).drop("_spend")
    return with_segment(out, accounts, segments).select(*BREAKDOWN_COLUMNS)


def ad_breakdowns(insights: DataFrame, accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """The stored breakdown fact: rows lacking their dates are dropped."""
    rows = ad_breakdown_rows(insights, accounts, segments)
    return rows.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


# ---------------------------------------------------------------------------
# Line splits, search and rollups over the fact
# ---------------------------------------------------------------------------


def line_filter(line: str) -> Column:
    code = F.col("segment_code")
    if line == "retail":
        return F.coalesce(code.isin(*RETAIL_CODES), F.lit(False))
    if line == "clinic":
        return code.isNull() | (code == "") | ~code.isin(*NON_CLINIC_CODES)
    raise ValueError(f"unknown line {line!r}")


def ads_for_line(facts: DataFrame, line: str) -> DataFrame:
    return facts.filter(line_filter(line))


def search_ads(facts: DataFrame, terms: dict[str, list[str]], accounts: Iterable[str] = ()) -> DataFrame:
    """Fact rows where a listed column, lower-cased, contains one of its terms, or whose
    account is listed. Accents are significant."""
    cond = F.lit(False)
    for column, words in terms.items():
        cond = cond | text.contains_any(F.lower(F.coalesce(F.col(column), F.lit(""))), [w.lower() for w in words])
    accounts = list(accounts)
    if accounts:
        cond = cond | F.col("account_id").isin(accounts)
    return facts.filter(cond).select("start_date", "account_id", "ad_id", "ad_name", "spend")


def collapse_ad_days(facts: DataFrame) -> DataFrame:
    """One row per (day, ad, owner): counters summed, attributes picked."""
    named = F.when(F.col("ad_name") != "", F.struct("end_date", "ad_name"))
    return (
        facts.groupBy(F.col("start_date").alias("date"), "ad_id", "owner")
        .agg(
            F.coalesce(F.max(named)["ad_name"], F.lit("")).alias("ad_name"),
            *[F.max(c).alias(c) for c in ("campaign_name", "segment_code", "segment_name", "post_id", "thumbnail_url", "content")],
            F.bool_or("is_active").alias("is_active"),
            amounts.money_sum("spend").cast("double").alias("spend"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "reach", "messages", "comments", "video_views", "thruplay")],
        )
    )


def ad_name_dimensions(insights: DataFrame) -> DataFrame:
    """Creative angle, post name and format from each distinct ad name."""
    names = insights.select(
        F.coalesce(
            F.col("ad_name"), F.concat(F.lit("Unknown_Ad_"), text.clean_ad_id("ad_id", keep_text=True))
        ).alias("ad_name")
    ).distinct()
    return names.select("ad_name", *name_dimension_columns(F.col("ad_name")))


def name_dimension_columns(name: Column) -> list[Column]:
    parts = F.split(name, "_")
    has_sep = F.size(parts) >= 2
    lowered = F.lower(name)
    angle = (
        F.when(name == "Organic", F.lit("Organic"))
        .when(has_sep, text.strip(F.get(parts, 0)))
        .when(F.contains(lowered, F.lit("feedback")), F.lit("Feedback"))
        .otherwise(F.lit("Unknown"))
    )
    post = F.when(name == "Organic", F.lit("Organic")).when(has_sep, text.strip(F.get(parts, 1))).otherwise(name)
    fmt = F.when(F.contains(lowered, F.lit("video")), F.lit("Video")).otherwise(F.lit("Image"))
    return [angle.alias("angle"), post.alias("post_name"), fmt.alias("ad_format")]


def creative_catalog(facts: DataFrame) -> DataFrame:
    """One row per post link: thumbnail and content of its largest single-row spend."""
    best = F.max(F.struct("spend", "start_date", "ad_id", "thumbnail_url", "content"))
    return (
        facts.filter(F.col("post_link") != "")
        .groupBy("post_link")
        .agg(best.alias("_b"), F.count_distinct("ad_id").alias("ads"))
        .select(
            "post_link",
            F.col("_b.thumbnail_url").alias("thumbnail_url"),
            F.col("_b.content").alias("content"),
            F.col("_b.spend").alias("spend"),
            "ads",
        )
    )


POST_KEYS = ["start_date", "end_date", "segment_code", "owner", "post_id", "post_link"]


def _sorted_join(c: Column, sep: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))), sep)


VIDEO_SUMS = ("video_views", "video_25", "video_50", "video_75", "video_95", "video_100", "thruplay")


def post_totals(facts: DataFrame, with_video: bool = False) -> DataFrame:
    """Per post flight and owner, over clinic fact rows that spent: lists of ads, names,
    campaigns and contents, ad status counts, spend and counters.

    Ads are collapsed first so each distinct count is a plain count of the second level,
    with no row expansion for several distinct aggregates.
    """
    rows = ads_for_line(facts, "clinic").filter(F.col("spend") > 0)
    per_ad = rows.groupBy(*POST_KEYS, "ad_id").agg(
        F.collect_set("ad_name").alias("names"),
        F.collect_set("campaign_name").alias("campaigns"),
        F.collect_set("content").alias("contents"),
        F.max("thumbnail_url").alias("thumbnail_url"),
        F.max("status").alias("status"),
        F.bool_or("is_active").alias("is_active"),
        amounts.money_sum("spend").alias("spend"),
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "messages", "comments")],
        *([F.sum(c).alias(c) for c in VIDEO_SUMS] if with_video else []),
    )
    return per_ad.groupBy(*POST_KEYS).agg(
        F.array_join(F.array_sort(F.collect_list("ad_id")), ", ").alias("ad_ids"),
        _sorted_join(F.col("names"), ", ").alias("ad_names"),
        _sorted_join(F.col("campaigns"), ", ").alias("campaigns"),
        _sorted_join(F.col("contents"), " | ").alias("contents"),
        F.max("thumbnail_url").alias("thumbnail_url"),
        F.count_if(F.col("status") == "ACTIVE").cast("bigint").alias("active_ads"),
        F.count_if(F.col("status") == "PAUSED").cast("bigint").alias("paused_ads"),
        F.count("*").cast("bigint").alias("total_ads"),
        F.bool_or("is_active").alias("is_on"),
        F.round(F.sum("spend"), 0).cast("double").alias("spend"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "messages", "comments")],
        *([F.sum(c).cast("bigint").alias(c) for c in VIDEO_SUMS] if with_video else []),
    )


def pending_thumbnails(details: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ads with an image URL and no stored copy at 'thumbnails/<ad_id>.jpg' in the manifest
    (a table of stored object keys in column `object_key`)."""
    d = flat_ad_details(details)
    url = F.coalesce(_nonblank(F.col("thumbnail_url")), _nonblank(F.col("image_url")))
    wanted = d.select("ad_id", url.alias("url")).filter(F.col("url").isNotNull())
    wanted = wanted.withColumn("object_key", F.concat(F.lit("thumbnails/"), F.col("ad_id"), F.lit(".jpg")))
    return wanted.join(manifest.select("object_key"), "object_key", "left_anti").select("ad_id", "url")


def infer_account_segment(insights: DataFrame) -> DataFrame:
    """Each account's most frequent upper-cased campaign prefix over distinct campaigns;
    ties to the prefix seen first (by fetched_at), then the smaller prefix."""
    camps = (
        insights.filter(F.col("campaign_name").isNotNull() & (F.col("campaign_name") != ""))
        .groupBy("account_id", "campaign_name")
        .agg(F.min("fetched_at").alias("first_at"))
        .withColumn("prefix", F.upper(campaign_parts(F.col("campaign_name"))["segment_code"]))
        .filter(F.col("prefix") != "")
    )
    per = camps.groupBy("account_id", "prefix").agg(
        F.count("*").cast("bigint").alias("campaigns"), F.min("first_at").alias("first_at")
    )
    w = Window.partitionBy("account_id").orderBy(F.desc("campaigns"), F.asc("first_at"), F.asc("prefix"))
    return (
        per.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("account_id", F.col("prefix").alias("segment_code"), "campaigns")
    )


def restatement_lag(insights: DataFrame) -> DataFrame:
    """Per account and days since the day itself: how many reports of an ad's day had its final numbers already,
    and what share of the final spend they showed. Tells whether the reload window is long enough.

    A report is what one load says of one ad and day; the newest one is final.
    """
    ad_day = ["account_id", "ad_id", "day"]
    rows = insights.filter(F.col("breakdown_type").isNull()).distinct().select(
        "account_id", text.clean_ad_id("ad_id", keep_text=True).alias("ad_id"), dates.iso_date("date_start").alias("day"), "fetched_at",
        amounts.number("spend").alias("spend"), action_counters()["messages"].alias("messages"))
    reports = rows.filter("ad_id <> '' and day is not null").groupBy(*ad_day, "fetched_at").agg(amounts.money_sum("spend").alias("spend"), F.sum("messages").alias("messages"))
    # As many rows as loads cover a day.
    final = F.max_by(F.struct("spend", "messages"), "fetched_at").over(Window.partitionBy(*ad_day))
    lag = F.date_diff(F.to_date(F.col("fetched_at") + F.expr("interval 7 hours")), F.col("day"))
    same = (F.round("spend", 2) == F.round("final.spend", 2)) & (F.col("messages") == F.col("final.messages"))
    return reports.withColumn("final", final).groupBy("account_id", lag.alias("lag_days")).agg(
        F.count("*").alias("reports"), F.count_if(same).alias("settled"),
        F.sum("spend").cast("double").alias("spend"), F.sum("final.spend").cast("double").alias("final_spend"),
    ).withColumn("spend_share", F.try_divide("spend", "final_spend"))
