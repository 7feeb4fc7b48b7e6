"""Trend tracking over polled feeds and charts: classification, first sightings, lifecycle,
rank momentum and the dashboard lists."""

from __future__ import annotations

import functools

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import dates, rules, text

SOUND_LINK_PREFIX = "https://www.tiktok.com/music/x-"
OTHER_TOPIC = "other"
MIN_HASHTAG_KEYWORD = 4
LOCAL_OFFSET_HOURS = 7

# Lifecycle bounds: keywords are aged in hours, hashtags in days.
KEYWORD_SHORT_HOURS, KEYWORD_MEDIUM_HOURS = 24, 168
HASHTAG_SHORT_DAYS, HASHTAG_MEDIUM_DAYS = 3, 14


def fold_text(s: str) -> str:
    """Python twin of `text.fold` for rule keywords read on the driver."""
    s = unicodedata.normalize("NFD", s.lower())
    return "".join(c for c in s if unicodedata.category(c) != "Mn").replace("đ", "d")


def traffic_number(c: Column | str) -> Column:
    """Feed traffic text ('500+', '1K+', '100.000+') as a number; null when unreadable."""
    s = F.regexp_replace(F.upper(text.strip(text.as_col(c))), r"[+.,]", "")
    return (
        F.when(s.rlike(r"^[0-9]+K$"), F.try_multiply(F.regexp_replace(s, "K$", "").try_cast("bigint"), F.lit(1000)))
        .when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
    )


def lifecycle(age: Column, short_below: int, medium_below: int) -> Column:
    return F.when(age < short_below, "short").when(age < medium_below, "medium").otherwise("long")


# ---------------------------------------------------------------------------
# Readers
# ---------------------------------------------------------------------------


def read_trend_feed(items: DataFrame) -> DataFrame:
    """Keyword items of successful polls with a title; first news item's fields or ''."""
    first = F.get(F.col("news"), 0)
    return items.filter(
        (F.col("kind") == "keyword") & (F.col("code") == 0) & text.blank_to_null("title").isNotNull()
    ).select(
        "market",
        "polled_at",
        text.strip("title").alias("keyword"),
        "approx_traffic",
        F.coalesce(first["title"], F.lit("")).alias("headline"),
        F.coalesce(first["source"], F.lit("")).alias("source"),
        F.coalesce(first["url"], F.lit("")).alias("link"),
    )


def read_trend_charts(items: DataFrame, sound_link_prefix: str = SOUND_LINK_PREFIX) -> DataFrame:
    kind = F.col("kind")
    is_tag, is_sound, is_creator = kind == "hashtag", kind == "sound", kind == "creator"
    sound_link = F.coalesce(
        text.blank_to_null("link"),
        F.when(F.col("clip_id").isNotNull(), F.concat(F.lit(sound_link_prefix), F.col("clip_id"))),
    )
    return items.filter(kind.isin("hashtag", "sound", "creator") & (F.col("code") == 0)).select(
        "market",
        "polled_at",
        "kind",
        "rank",
        F.when(is_tag, F.col("hashtag_name")).when(is_sound, F.col("title"))
        .otherwise(F.coalesce("nick_name", "nickname")).alias("name"),
        F.when(is_sound, F.col("author")).alias("author"),
        F.when(is_creator, F.coalesce("tt_link", "link")).when(is_sound, sound_link).alias("link"),
        F.when(is_tag, F.col("video_views")).when(is_creator, F.col("follower_cnt")).alias("metric_1"),
        F.when(is_tag, F.col("publish_cnt")).when(is_creator, F.col("liked_cnt")).alias("metric_2"),
    )


def local_calendar(instants: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Distinct instants (column `ts`) with their business-calendar parts in UTC+offset."""
    d = dates.local_date("ts", offset_hours)
    start = dates.day_start_ms(d, offset_hours)
    return instants.select("ts").filter(F.col("ts").isNotNull()).distinct().select(
        "ts",
        d.alias("local_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dates.local_hour("ts", offset_hours).alias("hour"),
        start.alias("day_start_ms"),
        (start + F.lit(86_400_000 - 1)).alias("day_end_ms"),
    )


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------


class TopicRules:
    """Keyword and hashtag topic rules, compiled once from the rule table."""

    def __init__(self, match_rules: DataFrame):
        self.keyword_rows = rules.rule_rows(match_rules, "keyword_topic", ("topic", "value_class"))
        tag_rows = rules.rule_rows(match_rules, "hashtag_topic", ("topic", "value_class"))
        compact = []
        for r in tag_rows:
            k = "".join(fold_text(r["keyword"]).split())
            if len(k) >= MIN_HASHTAG_KEYWORD:
                compact.append({**r, "keyword": k})
        self.hashtag_rows = compact
        self.blocklist = ["".join(fold_text(k).split()) for k in rules.keywords(match_rules, "hashtag_block")]
        self.topics = sorted({r["topic"] for r in self.keyword_rows if r["topic"]}) + [OTHER_TOPIC]

    def keyword_topic(self, keyword: Column, headline: Column) -> Column:
        folded = text.fold(F.concat_ws(" ", keyword, F.coalesce(headline, F.lit(""))))
        return rules.first_match(folded, self.keyword_rows, ("topic", "value_class"))

    def hashtag_topic(self, name: Column) -> Column:
        s = F.regexp_replace(text.fold(name), r"(?U)\s+", "")
        for b in self.blocklist:
            s = F.replace(s, F.lit(b), F.lit(" "))
        return rules.first_match(s, self.hashtag_rows, ("topic", "value_class"))


def classify_topics(feed: DataFrame, topic_rules: TopicRules) -> DataFrame:
    hit = topic_rules.keyword_topic(F.col("keyword"), F.col("headline"))
    return feed.select("keyword", "headline").distinct().select(
        "keyword", "headline",
        F.coalesce(hit["topic"], F.lit(OTHER_TOPIC)).alias("topic"), hit["value_class"].alias("value_class"),
    )


def classify_hashtags(items: DataFrame, topic_rules: TopicRules) -> DataFrame:
    names = items.filter(F.col("hashtag_name").isNotNull()).select(F.col("hashtag_name").alias("hashtag")).distinct()
    hit = topic_rules.hashtag_topic(F.col("hashtag"))
    return names.select(
        "hashtag", F.coalesce(hit["topic"], F.lit(OTHER_TOPIC)).alias("topic"), hit["value_class"].alias("value_class")
    )


# ---------------------------------------------------------------------------
# Sightings, first sightings and ages
# ---------------------------------------------------------------------------


def keyword_sightings(items: DataFrame, topic_rules: TopicRules) -> DataFrame:
    """Each keyword row with its folded key, minute time, traffic and topic."""
    feed = read_trend_feed(items)
    hit = topic_rules.keyword_topic(F.col("keyword"), F.col("headline"))
    return feed.select(
        "market",
        dates.to_minute("polled_at").alias("polled_at"),
        "keyword",
        text.strip(text.fold("keyword")).alias("key"),
        traffic_number("approx_traffic").alias("traffic"),
        "headline",
        "link",
        F.coalesce(hit["topic"], F.lit(OTHER_TOPIC)).alias("topic"),
        hit["value_class"].alias("value_class"),
    )


def first_seen(sightings: DataFrame) -> DataFrame:
    """Earliest time per (market, key); a partial aggregate, so hot keys stay cheap."""
    return sightings.groupBy("market", "key").agg(F.min("polled_at").alias("first_seen"))


def age_keywords(sightings: DataFrame, seen: DataFrame) -> DataFrame:
    age = dates.age_in_units(F.col("polled_at"), F.col("first_seen"), 60)
    return sightings.join(seen, ["market", "key"], "inner").select(
        "market", "polled_at", "keyword", "key", "traffic", "topic", "value_class", "first_seen",
        age.alias("age_hours"),
        lifecycle(age, KEYWORD_SHORT_HOURS, KEYWORD_MEDIUM_HOURS).alias("lifecycle"),
        "headline", "link",
    )


KEYWORD_TREND_COLUMNS = [
    "market", "polled_at", "keyword", "key", "traffic", "topic", "value_class", "first_seen", "age_hours", "lifecycle",
]


def keyword_trends(items: DataFrame, topic_rules: TopicRules) -> DataFrame:
    """Every keyword sighting with topic, first sighting in its market, age and lifecycle.
    Includes headline and link for the published snapshot."""
    s = keyword_sightings(items, topic_rules)
    return age_keywords(s, first_seen(s))


def hashtag_sightings(items: DataFrame, topic_rules: TopicRules) -> DataFrame:
    rows = items.filter((F.col("kind") == "hashtag") & (F.col("code") == 0) & F.col("hashtag_name").isNotNull())
    hit = topic_rules.hashtag_topic(F.col("hashtag_name"))
    return rows.select(
        "market",
        dates.to_minute("polled_at").alias("polled_at"),
        F.col("hashtag_name").alias("hashtag"),
        text.strip(text.fold("hashtag_name")).alias("key"),
        "rank",
        "rank_diff",
        "video_views",
        F.col("publish_cnt").alias("posts"),
        F.coalesce(hit["topic"], F.lit(OTHER_TOPIC)).alias("topic"),
        hit["value_class"].alias("value_class"),
    )


def chart_polls(items: DataFrame) -> DataFrame:
    """Successful hashtag chart polls per market, each with the poll before it."""
    polls = (
        items.filter((F.col("kind") == "hashtag") & (F.col("code") == 0))
        .select("market", dates.to_minute("polled_at").alias("polled_at"))
        .distinct()
    )
    w = Window.partitionBy("market").orderBy("polled_at")
    return polls.withColumn("prev_poll", F.lag("polled_at").over(w))


def rank_momentum_rows(sightings: DataFrame, polls: DataFrame) -> DataFrame:
    """Adds prev_rank (the key's best rank in the market's previous poll) and momentum."""
    best = sightings.groupBy("market", "polled_at", "key").agg(F.min("rank").alias("prev_rank")).withColumnRenamed(
        "polled_at", "prev_poll"
    )
    seen_prev = best.withColumn("_present", F.lit(True))
    j = sightings.join(polls, ["market", "polled_at"], "left").join(seen_prev, ["market", "prev_poll", "key"], "left")
    momentum = (
        F.when(F.col("_present").isNull() | F.col("prev_rank").isNull(), "new")
        .when(F.col("rank") < F.col("prev_rank"), "rising")
        .when(F.col("rank") > F.col("prev_rank"), "falling")
        .otherwise("stable")
    )
    return j.withColumn("momentum", momentum).drop("_present", "prev_poll")


def rank_momentum(items: DataFrame, topic_rules: TopicRules) -> DataFrame:
    s = hashtag_sightings(items, topic_rules)
    return rank_momentum_rows(s, chart_polls(items)).select("market", "polled_at", "key", "rank", "prev_rank", "momentum")


HASHTAG_TREND_COLUMNS = [
    "market", "polled_at", "hashtag", "rank", "rank_diff", "video_views", "posts", "topic", "value_class",
    "first_seen", "age_days", "lifecycle", "momentum",
]


def hashtag_trends(items: DataFrame, topic_rules: TopicRules) -> DataFrame:
    s = hashtag_sightings(items, topic_rules)
    seen = first_seen(s)
    age = dates.age_in_units(F.col("polled_at"), F.col("first_seen"), 24 * 60)
    m = rank_momentum_rows(s, chart_polls(items))
    return m.join(seen, ["market", "key"], "inner").select(
        *HASHTAG_TREND_COLUMNS[:10], age.alias("age_days"),
        lifecycle(age, HASHTAG_SHORT_DAYS, HASHTAG_MEDIUM_DAYS).alias("lifecycle"), "momentum",
    )


def trend_lifecycle(trends: DataFrame) -> DataFrame:
    """Per (market, key): first and last sighting, sightings, polls, and age and lifecycle
    of the last sighting."""
    return trends.groupBy("market", "key").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count("*").cast("bigint").alias("sightings"),
        F.count_distinct("polled_at").cast("bigint").alias("polls"),
        F.max("age_hours").alias("age_hours"),
    ).withColumn("lifecycle", lifecycle(F.col("age_hours"), KEYWORD_SHORT_HOURS, KEYWORD_MEDIUM_HOURS))


# ---------------------------------------------------------------------------
# Dashboard lists
# ---------------------------------------------------------------------------


def latest_local_day(trends: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS):
    """The latest business day in the data (a single scalar)."""
    return trends.agg(F.max(dates.local_date("polled_at", offset_hours)).alias("d")).first()["d"]


def on_day(df: DataFrame, day, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    return df.filter(dates.local_date("polled_at", offset_hours) == F.lit(str(day)).cast("date"))


def topic_counts(trends: DataFrame, topic_rules: TopicRules, day) -> DataFrame:
    spark = trends.sparkSession
    topics = spark.createDataFrame([(t,) for t in topic_rules.topics], "topic string")
    counts = on_day(trends, day).groupBy("topic").agg(F.count("*").alias("sightings"))
    return topics.join(counts, "topic", "left").select(
        "topic", F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings")
    )


def top_in_topic(trends: DataFrame, topic: str, k: int = 15, start=None, end=None) -> DataFrame:
    rows = trends.filter(F.col("topic") == topic)
    if start is not None:
        rows = rows.filter(F.col("polled_at") >= F.lit(str(start)).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("polled_at") <= F.lit(str(end)).cast("timestamp"))
    per = rows.groupBy("market", "key").agg(F.max("age_hours").alias("age_hours"), F.max("traffic").alias("traffic"))
    return per.orderBy(F.desc("age_hours"), F.desc_nulls_last("traffic"), F.asc("key"), F.asc("market")).limit(k)


def top_long_lived(trends: DataFrame, k: int = 15) -> DataFrame:
    per = trends.filter(F.col("lifecycle") == "long").groupBy("key", "topic").agg(F.max("age_hours").alias("age_hours"))
    return per.orderBy(F.desc("age_hours"), F.asc("key"), F.asc("topic")).limit(k)


def fresh_trends(trends: DataFrame, day, k: int = 20) -> DataFrame:
    rows = on_day(trends, day).filter(F.col("lifecycle") == "short").select("key", "topic", "traffic").distinct()
    return rows.orderBy(F.asc("key"), F.asc("topic"), F.desc_nulls_last("traffic")).limit(k)


def top_ranked(rows: DataFrame, kind: str, day, k: int) -> DataFrame:
    """One day's k best-ranked entries of one chart kind (`name`, `rank`, `polled_at`)."""
    r = on_day(rows, day).select(F.lit(kind).alias("kind"), "polled_at", "name", "rank")
    return r.orderBy(F.asc_nulls_last("rank"), F.desc("polled_at"), F.asc("name")).limit(k)


def chart_dashboard(hashtags: DataFrame, charts: DataFrame, topic: str, day=None) -> DataFrame:
    """Per market, four ranked lists: the longest-lived hashtags of one topic ('topic') and of all
    ('long'), and on one day (default: the market's latest) the rising hashtags ('rising') and the
    top sounds ('sounds'). Columns that a list does not show are null."""
    tags = hashtags.withColumn("name", text.strip(text.fold("hashtag"))).drop("hashtag")
    sounds = charts.filter(F.col("kind") == "sound")
    local = dates.local_date("polled_at", LOCAL_OFFSET_HOURS)
    if day is None:
        seen = tags.select("market", "polled_at").unionByName(sounds.select("market", "polled_at"))
        last = seen.groupBy(F.col("market").alias("_market")).agg(F.max(local).alias("_day"))
        same = F.col("market").eqNullSafe(F.col("_market")) & (local == F.col("_day"))
        tags_today, sounds_today = tags.join(last, same, "left_semi"), sounds.join(last, same, "left_semi")
    else:
        tags_today, sounds_today = on_day(tags, day), on_day(sounds, day)
    oldest_first = F.desc_nulls_last("age_days")
    best_first = F.asc_nulls_last("rank")
    lists = {
        "topic": (15, oldest_first, tags.filter(F.col("topic") == topic).groupBy("market", "name").agg(
            *[F.max(c).alias(c) for c in ("rank", "video_views", "age_days")]
        )),
        "rising": (15, best_first, tags_today.filter(F.col("momentum") == "rising").select(
            "market", "name", "topic", "rank", "video_views"
        )),
        "long": (15, oldest_first, tags.filter(F.col("lifecycle") == "long").groupBy("market", "name", "topic").agg(
            F.max("age_days").alias("age_days")
        )),
        "sounds": (10, best_first, sounds_today.select("market", "name", "author", "rank")),
    }
    shape = tags.sparkSession.createDataFrame(
        [], "market string, name string, topic string, author string, rank bigint, video_views bigint, age_days bigint"
    )
    ties = [F.desc_nulls_last("video_views"), *map(F.asc_nulls_last, ("name", "topic", "author"))]
    panels = []
    for panel, (k, first, rows) in lists.items():
        place = F.row_number().over(Window.partitionBy("market").orderBy(first, *ties))
        full = shape.unionByName(rows, allowMissingColumns=True)
        panels.append(full.select("market", F.lit(panel).alias("panel"), place.alias("position"), *shape.columns[1:])
                      .filter(F.col("position") <= k))
    return functools.reduce(DataFrame.unionByName, panels).select(
        "market", "panel", "position", "name", "topic", "author", "rank", "video_views", "age_days"
    )


SNAPSHOT_COLUMNS = [
    "market", "keyword", "traffic", "headline", "link", "topic", "value_class", "first_seen", "age_hours", "lifecycle",
]


def latest_snapshot(trends: DataFrame) -> DataFrame:
    """Per market, the keyword rows of its latest poll."""
    latest = trends.groupBy("market").agg(F.max("polled_at").alias("polled_at"))
    return trends.join(latest, ["market", "polled_at"], "left_semi").select(*SNAPSHOT_COLUMNS)
