"""Declared schemas of every landed input table. Inputs are never read with inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


ACTION = StructType(_s("action_type", "value"))
ACTIONS = ArrayType(ACTION)

VIDEO_ARRAYS = (
    "video_p25_watched_actions",
    "video_p50_watched_actions",
    "video_p75_watched_actions",
    "video_p95_watched_actions",
    "video_p100_watched_actions",
    "video_thruplay_watched_actions",
)

AD_INSIGHTS = StructType(
    [
        StructField("account_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("run_start", DateType()),
        StructField("run_end", DateType()),
        *_s("breakdown_type", "ad_id", "ad_name", "campaign_name", "date_start", "date_stop"),
        *_s("spend", "impressions", "clicks", "reach"),
        StructField("actions", ACTIONS),
        *[StructField(n, ACTIONS) for n in VIDEO_ARRAYS],
        *_s("age", "gender", "region"),
    ]
)

STORY_SPEC = StructType(
    [
        StructField("link_data", StructType(_s("picture"))),
        StructField("photo_data", StructType(_s("url"))),
        StructField("video_data", StructType(_s("image_url"))),
        StructField("template_data", StructType(_s("picture"))),
    ]
)

CREATIVE = StructType(
    [
        *_s("body", "title", "effective_object_story_id", "thumbnail_url", "image_url"),
        StructField("object_story_spec", STORY_SPEC),
    ]
)

AD_DETAILS = StructType(
    [
        *_s("ad_id", "status", "effective_status"),
        StructField("creative", CREATIVE),
        StructField("fetched_at", TimestampType()),
    ]
)

SHEET_ROWS = StructType(
    [
        *_s("source_id", "tab"),
        StructField("row_no", LongType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

CHAT_THREADS = StructType(
    [
        *_s("conversation_id", "page_id", "type", "inserted_at", "updated_at"),
        StructField("messages_count", LongType()),
        StructField("has_phone", BooleanType()),
        StructField("customer", StructType(_s("id", "name"))),
        StructField("last_sent_by", StructType(_s("id", "admin_name"))),
        StructField("ads", ArrayType(StructType(_s("ad_id")))),
        StructField("bookings", ArrayType(StructType(_s("status")))),
        # Union-typed fields stay raw JSON text and are parsed by shape later.
        *_s("recent_phone_numbers", "tags"),
        StructField("fetched_at", TimestampType()),
    ]
)

CHAT_MESSAGES = StructType(
    [
        *_s("conversation_id", "message_id"),
        StructField("created_at", TimestampType()),
        *_s("sender_id", "sender_name", "content"),
    ]
)

TREND_ITEMS = StructType(
    [
        StructField("polled_at", TimestampType()),
        *_s("market", "kind"),
        StructField("code", LongType()),
        *_s("title", "approx_traffic"),
        StructField("news", ArrayType(StructType(_s("title", "source", "url")))),
        StructField("rank", LongType()),
        StructField("rank_diff", LongType()),
        *_s("hashtag_name", "author", "nick_name", "nickname", "link", "tt_link", "clip_id"),
        StructField("video_views", LongType()),
        StructField("publish_cnt", LongType()),
        StructField("follower_cnt", LongType()),
        StructField("liked_cnt", LongType()),
    ]
)

RETAIL_ORDERS = StructType(
    [StructField("order_date", DateType()), *_s("phone", "contact_result", "amount_text", "channel")]
)

PHONE_ADS = StructType(_s("phone", "ad_id", "segment_code"))

AD_ACCOUNTS = StructType(_s("account_id", "segment_code", "account_name"))

SEGMENTS = StructType(_s("segment_code", "segment_name", "line", "default_owner"))

SOURCES = StructType(
    [
        *_s("source_id", "kind", "tab", "layout"),
        StructField("year", LongType()),
        StructField("priority", LongType()),
        *_s("page_id", "page_name", "owner", "segment_code", "line"),
    ]
)

MATCH_RULES = StructType(
    [
        StructField("rule_set", StringType()),
        StructField("priority", LongType()),
        *_s("keyword", "topic", "value_class", "owner", "segment_code"),
    ]
)

INPUTS: dict[str, StructType] = {
    "ad_insights": AD_INSIGHTS,
    "ad_details": AD_DETAILS,
    "sheet_rows": SHEET_ROWS,
    "chat_threads": CHAT_THREADS,
    "chat_messages": CHAT_MESSAGES,
    "trend_items": TREND_ITEMS,
    "retail_orders": RETAIL_ORDERS,
    "phone_ads": PHONE_ADS,
    "ad_accounts": AD_ACCOUNTS,
    "segments": SEGMENTS,
    "sources": SOURCES,
    "match_rules": MATCH_RULES,
}
