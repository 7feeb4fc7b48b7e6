"""Conversations and transcripts: current snapshots, outcome flags, totals and signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import dates, kpis, rules, text
from leadlens.operators.ordering import numbered

# A recent phone in conversation metadata counts when it starts like a mobile or landline
# number; in message text only a mobile number anywhere counts.
METADATA_PHONE = r"^(0[35789][0-9]{8}|0[24][0-9]{8,9})"
MESSAGE_MOBILE = r"0[35789][0-9]{8}"
ORGANIC_AD = "organic"
DEFAULT_TYPE = "inbox"
PROSPECT_MIN_MESSAGES = 3
CANCELLED = "cancelled"
EARLY_CUSTOMER_MESSAGES = 2
LOCAL_OFFSET_HOURS = 7


def json_strings(raw: Column) -> Column:
    """Raw JSON holding a string or a list of strings/objects, as an array of strings.

    A bare JSON string is wrapped into a one-element list; objects stay as JSON text.
    """
    s = text.strip(raw)
    listed = F.when(s.startswith("["), s).otherwise(F.concat(F.lit("["), s, F.lit("]")))
    return F.from_json(listed, "array<string>")


def current_threads(threads: DataFrame) -> DataFrame:
    """The snapshot with the greatest fetched_at per conversation (exact repeats count once;
    ties go to the later update time, the larger message count, then the more complete copy).

    `max_by` aggregates partially on each task, so a conversation fetched many times never
    gathers its snapshots in one place.
    """
    cols = [c for c in threads.columns if c != "conversation_id"]
    # Snapshots fetched at the same instant are ordered by their update time and size; a copy
    # that lost fields ranks below the complete one; then the text fields decide.
    filled = sum(
        (F.when(F.col(c).isNotNull() & ((F.col(c) != "") if c == "inserted_at" else F.lit(True)), 1).otherwise(0)
         for c in cols),
        F.lit(0),
    )
    order = F.struct(
        "fetched_at", dates.parse_instant(F.col("updated_at")).alias("_u"), F.col("updated_at").alias("_ut"),
        "messages_count", filled.alias("_filled"), "inserted_at", "type", "recent_phone_numbers", "tags", "page_id",
    )
    return threads.groupBy("conversation_id").agg(F.max_by(F.struct(*cols), order).alias("_s")).select(
        "conversation_id", "_s.*"
    )


def conversations(threads: DataFrame, sources: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Current conversations with their page's owner, local date and every snapshot field.
    Conversations without an insert time are dropped."""
    pages = (
        sources.filter(F.col("kind") == "page")
        .select("page_id", F.col("owner").alias("_owner"), F.col("segment_code").alias("_segment"))
        .dropDuplicates(["page_id"])
    )
    cur = current_threads(threads).filter(text.blank_to_null("inserted_at").isNotNull())
    ts = dates.parse_instant(F.col("inserted_at"))
    fallback = dates.iso_date(F.substring_index(text.strip("inserted_at"), "T", 1))
    return cur.join(pages, "page_id", "left").select(
        "*",
        F.col("_owner").alias("owner"),
        F.col("_segment").alias("segment_code"),
        F.coalesce(dates.local_date(ts, offset_hours), fallback).alias("local_date"),
        F.coalesce("type", F.lit(DEFAULT_TYPE)).alias("conv_type"),
        F.when(F.col("ads").isNull(), 0).otherwise(F.size("ads")).cast("bigint").alias("n_ads"),
    ).drop("_owner", "_segment")


def read_conversations(threads: DataFrame, sources: DataFrame) -> DataFrame:
    return conversations(threads, sources).select(
        "conversation_id", "page_id", "owner", "segment_code", F.col("conv_type").alias("type"),
        "local_date", "messages_count", "n_ads",
    )


def flag_columns(booking_tags: list[str]) -> dict[str, Column]:
    phones = json_strings(F.col("recent_phone_numbers"))
    has_phone = F.coalesce(F.col("has_phone"), F.lit(False)) | F.coalesce(
        F.exists(phones, lambda p: p.rlike(METADATA_PHONE)), F.lit(False)
    )
    replied = F.coalesce(F.col("last_sent_by.id") == F.col("page_id"), F.lit(False)) | F.coalesce(
        F.col("last_sent_by.admin_name") != "", F.lit(False)
    )
    prospect = (F.col("conv_type") == DEFAULT_TYPE) & F.coalesce(
        F.col("messages_count") >= PROSPECT_MIN_MESSAGES, F.lit(False)
    )
    tags = F.transform(
        json_strings(F.col("tags")),
        lambda t: F.when(t.startswith("{"), F.get_json_object(t, "$.name")).otherwise(t),
    )
    lowered_tags = [k.lower() for k in booking_tags]
    tag_hit = F.exists(tags, lambda t: text.contains_any(F.lower(F.coalesce(t, F.lit(""))), lowered_tags))
    booking_hit = F.exists(F.col("bookings"), lambda b: b["status"].isNull() | (b["status"] != CANCELLED))
    booked = F.coalesce(booking_hit, F.lit(False)) | F.coalesce(tag_hit, F.lit(False))
    return {"has_phone_flag": has_phone, "replied": replied, "prospect": prospect, "booked": booked}


def flagged_conversations(threads: DataFrame, sources: DataFrame, match_rules: DataFrame) -> DataFrame:
    conv = conversations(threads, sources)
    flags = flag_columns(rules.keywords(match_rules, "booking_tag"))
    return conv.select("*", *[c.alias(n) for n, c in flags.items()])


def flag_conversations(threads: DataFrame, sources: DataFrame, match_rules: DataFrame) -> DataFrame:
    return flagged_conversations(threads, sources, match_rules).select(
        "conversation_id", "has_phone_flag", "replied", "prospect", "booked"
    )


def per_ad(flagged: DataFrame) -> DataFrame:
    """One row per conversation and entry of its ads; no ads means the 'organic' ad."""
    ids = F.when(F.size(F.coalesce("ads", F.array())) > 0, F.transform("ads", lambda a: text.strip(a["ad_id"])))
    return flagged.withColumn("ad_id", F.explode(F.coalesce(ids, F.array(F.lit(ORGANIC_AD)))))


def conversation_totals(flagged: DataFrame) -> DataFrame:
    return (
        per_ad(flagged)
        .groupBy(F.col("local_date").alias("date"), "ad_id", "owner")
        .agg(
            F.count_if(F.col("conv_type") != "comment").cast("bigint").alias("chats"),
            F.count_if(F.col("conv_type") == "comment").cast("bigint").alias("chat_comments"),
            F.count_if("has_phone_flag").cast("bigint").alias("phones"),
            F.count_if("replied").cast("bigint").alias("replies"),
            F.count_if("prospect").cast("bigint").alias("prospects"),
            F.count_if("booked").cast("bigint").alias("bookings"),
        )
    )


# ---------------------------------------------------------------------------
# Transcripts
# ---------------------------------------------------------------------------


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once, with whether the page sent it; a missing text reads ''."""
    page_id = F.substring_index("conversation_id", "_", 1)
    return messages.dropDuplicates(["message_id"]).select(
        "conversation_id", "message_id", "created_at",
        F.coalesce(F.col("sender_id") == page_id, F.lit(False)).alias("from_page"),
        F.coalesce("content", F.lit("")).alias("content"),
    )


TRANSCRIPT_COLUMNS = ["conversation_id", "message_id", "turn", "created_at", "from_page", "content"]


def read_transcripts(messages: DataFrame) -> DataFrame:
    """One row per distinct message with its 1-based turn in the conversation, and
    `customer_turn`, the number of customer messages up to and including it.

    `numbered` splits a busy conversation over several tasks.
    """
    return numbered(
        distinct_messages(messages), "conversation_id", ["created_at", "message_id"], "turn", "transcript-turns",
        {"customer_turn": ~F.col("from_page")},
    ).select(*TRANSCRIPT_COLUMNS, "customer_turn")


def assemble_transcripts(transcript: DataFrame) -> DataFrame:
    """One row per conversation with its messages nested in turn order."""
    msg = F.struct(
        "turn",
        F.when(F.col("from_page"), F.lit("page")).otherwise(F.lit("customer")).alias("sender"),
        "content",
    )
    return transcript.groupBy("conversation_id").agg(
        F.count("*").cast("bigint").alias("n_messages"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.array_sort(F.collect_list(msg)).alias("messages"),
    )


def conversation_signals(transcript: DataFrame, match_rules: DataFrame,
                         first_n: int = EARLY_CUSTOMER_MESSAGES) -> DataFrame:
    """Per conversation: a price term in one of the first customer messages, a mobile number
    in any customer message, and whether the page sent the last message."""
    terms = [k.lower() for k in rules.keywords(match_rules, "price_term")]
    customer = ~F.col("from_page")
    asks_price = text.contains_any(F.lower("content"), terms)
    return transcript.groupBy("conversation_id").agg(
        F.bool_or(customer & (F.col("customer_turn") <= first_n) & asks_price).alias("asked_price"),
        F.bool_or(customer & F.col("content").rlike(MESSAGE_MOBILE)).alias("left_phone"),
        F.max_by("from_page", "turn").alias("page_last"),
    )


# An unbroken run of this many page messages or more is a burst.
BURST_MESSAGES = 4


def chat_bottlenecks(transcript: DataFrame, burst: int = BURST_MESSAGES) -> DataFrame:
    """Per page: how long customers wait for an answer, how often none comes, and bursts of page
    messages.

    Customer messages with the same number of page messages before them form one run, and the
    other way round, so runs are groups of plain aggregates and no conversation has to fit one task.
    """
    page = F.substring_index("conversation_id", "_", 1).alias("page_id")
    page_turn = F.col("turn") - F.col("customer_turn")
    rows = transcript.select("conversation_id", "from_page", "customer_turn", page_turn.alias("page_turn"), "created_at")
    waits = rows.filter(~F.col("from_page")).groupBy("conversation_id", "page_turn").agg(
        F.min("created_at").alias("asked_at")
    )
    answers = rows.filter("from_page").select(
        "conversation_id", (F.col("page_turn") - 1).alias("page_turn"), F.col("created_at").alias("answered_at")
    )
    seconds = (F.unix_micros("answered_at") - F.unix_micros("asked_at")) / 1e6
    waits = waits.join(answers, ["conversation_id", "page_turn"], "left").select(
        page, "conversation_id", "page_turn", seconds.alias("seconds")
    )
    waits = numbered(waits, "page_id", ["seconds", "conversation_id", "page_turn"], "place", "waits", {
        "answered": F.col("seconds").isNotNull()
    })
    per_page = waits.groupBy("page_id").agg(
        F.count("*").alias("waits"), F.count("seconds").alias("n_answered"), F.max("seconds").alias("longest_wait")
    )
    # The middle one of the ordered waits, or the middle two.
    middle = waits.filter(F.col("seconds").isNotNull()).join(per_page, "page_id").filter(
        F.abs(2 * F.col("answered") - F.col("n_answered") - 1) <= 1
    ).groupBy("page_id").agg(F.avg("seconds").alias("median_wait"))
    per_page = per_page.join(middle, "page_id", "left").withColumn("unanswered", F.col("waits") - F.col("n_answered"))
    runs = rows.filter("from_page").groupBy("conversation_id", "customer_turn").agg(F.count("*").alias("length"))
    per_chat = runs.groupBy("conversation_id").agg(F.count_if(F.col("length") >= burst).alias("bursts"))
    chats = rows.select("conversation_id").distinct().join(per_chat, "conversation_id", "left").groupBy(page).agg(
        F.count("*").alias("conversations"),
        F.coalesce(F.sum("bursts"), F.lit(0)).alias("bursts"),
        F.count_if(F.col("bursts") > 0).alias("burst_chats"),
    )
    none = F.lit(0).cast("bigint")
    return chats.join(per_page, "page_id", "left").select(
        "page_id", "conversations", F.coalesce("waits", none).alias("waits"),
        F.coalesce("unanswered", none).alias("unanswered"), "median_wait", "longest_wait", "bursts", "burst_chats",
    )


def reply_templates(transcript: DataFrame) -> DataFrame:
    """Per page and text that it sends: messages, conversations, and how often the customer then stays silent or
    answers with a mobile number.

    The customer messages up to a page message are counted, so the next one is found by its number, and
    every message of a burst has the same outcome.
    """
    sent = transcript.filter("from_page").withColumn("text", text.lower_collapsed("content")).filter("text <> ''")
    sent = sent.groupBy("conversation_id", "text", (F.col("customer_turn") + 1).alias("customer_turn")).agg(F.count("*").alias("sent"))
    answers = transcript.filter("not from_page").select("conversation_id", "customer_turn", F.col("content").rlike(MESSAGE_MOBILE).alias("phone"))
    outcomes = sent.join(answers, ["conversation_id", "customer_turn"], "left")
    when = lambda condition: F.sum(F.when(condition, F.col("sent")).otherwise(0))
    per_chat = outcomes.groupBy("conversation_id", "text").agg(
        F.sum("sent").alias("sent"), when(F.col("phone").isNull()).alias("silent"), when(F.col("phone")).alias("phones"))
    totals = per_chat.groupBy(F.substring_index("conversation_id", "_", 1).alias("page_id"), "text").agg(
        F.sum("sent").alias("sent"), F.count("*").alias("chats"), F.sum("silent").alias("silent"), F.sum("phones").alias("phones"))
    return totals.select("*", (F.col("silent") / F.col("sent")).alias("silent_rate"), (F.col("phones") / F.col("sent")).alias("phone_rate"))


def price_inquiry_funnel(signals: DataFrame) -> DataFrame:
    asked = F.col("asked_price")
    return signals.agg(
        F.count("*").cast("bigint").alias("conversations"),
        F.count_if(asked).cast("bigint").alias("price_askers"),
        F.count_if(asked & F.col("left_phone")).cast("bigint").alias("askers_with_phone"),
        F.count_if(asked & ~F.col("left_phone") & F.col("page_last")).cast("bigint").alias("askers_lost"),
    )


def ad_chat_scorecard(flagged: DataFrame, ad_days: DataFrame, min_chats: int = 1) -> DataFrame:
    """Per ad (organic excluded): chats, phones and bookings with rates, name and copy."""
    per = (
        per_ad(flagged)
        .filter(F.col("ad_id") != ORGANIC_AD)
        .groupBy("ad_id")
        .agg(
            F.count("*").cast("bigint").alias("chats"),
            F.count_if("has_phone_flag").cast("bigint").alias("phones"),
            F.count_if("booked").cast("bigint").alias("bookings"),
        )
        .filter(F.col("chats") >= min_chats)
    )
    names = ad_days.groupBy("ad_id").agg(F.max("ad_name").alias("ad_name"), F.max("content").alias("content"))
    return per.join(names, "ad_id", "left").select(
        "ad_id", "ad_name", "content", "chats", "phones", "bookings",
        kpis.rounded_ratio("phones", "chats", 1, scale=100).alias("phone_pct"),
        kpis.rounded_ratio("bookings", "chats", 1, scale=100).alias("booking_pct"),
    )


# Verdict thresholds for ad_topic_fit: an ad whose chats rarely describe a symptom reaches
# the wrong audience; a good ad converts chats to phones and bookings.
SYMPTOM_SHARE_MIN = 0.5
GOOD_PHONE_SHARE = 0.5
GOOD_BOOKING_SHARE = 0.25


def ad_topic_fit(flagged: DataFrame, messages: DataFrame, match_rules: DataFrame,
                 symptom_concern: str = "symptom", symptom_min: float = SYMPTOM_SHARE_MIN,
                 good_phone: float = GOOD_PHONE_SHARE, good_booking: float = GOOD_BOOKING_SHARE) -> DataFrame:
    """Per ad: the share of its chats whose customer messages raise each concern, and a
    verdict: 'wrong audience' when few chats describe a symptom, 'good' when phones and
    bookings are both frequent, else 'average'."""
    concern_rows = rules.rule_rows(match_rules, "concern", ("topic",))
    concerns = sorted({r["topic"] for r in concern_rows if r["topic"]})
    lowered = F.lower(F.col("content"))
    customer = ~F.col("from_page")
    hits = [
        F.coalesce(
            F.bool_or(customer & text.contains_any(lowered, [r["keyword"].lower() for r in concern_rows if r["topic"] == c])),
            F.lit(False),
        ).alias(c)
        for c in concerns
    ]
    per_conv = distinct_messages(messages).groupBy("conversation_id").agg(*hits)
    chats = per_ad(flagged).filter(F.col("ad_id") != ORGANIC_AD).select("conversation_id", "ad_id", "has_phone_flag", "booked")
    j = chats.join(per_conv, "conversation_id", "left")
    shares = [F.avg(F.coalesce(F.col(c), F.lit(False)).cast("double")).alias(f"{c}_share") for c in concerns]
    per = j.groupBy("ad_id").agg(
        F.count("*").cast("bigint").alias("chats"),
        *shares,
        F.avg(F.col("has_phone_flag").cast("double")).alias("phone_share"),
        F.avg(F.col("booked").cast("double")).alias("booking_share"),
    )
    symptom = F.col(f"{symptom_concern}_share") if symptom_concern in concerns else F.lit(1.0)
    verdict = (
        F.when(symptom < symptom_min, F.lit("wrong audience"))
        .when((F.col("phone_share") >= good_phone) & (F.col("booking_share") >= good_booking), F.lit("good"))
        .otherwise(F.lit("average"))
    )
    return per.withColumn("verdict", verdict)
