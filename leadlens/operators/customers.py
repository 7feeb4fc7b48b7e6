"""Customers over all sources: who is the same person, which ads earned their visits, whom to call back, and
what to report to the ad platform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import amounts, rules, text
from leadlens.operators.chats import MESSAGE_MOBILE, json_strings
from leadlens.sources.tables import materialize

#: A touch this many days before a visit, or fewer, has a share in it.
CREDIT_DAYS = 90
ORGANIC_AD = "organic"
#: Events in one request to the ad platform, about.
REQUEST_EVENTS = 500
LOCAL_OFFSET_SECONDS = 7 * 3600
REQUEST = """data array<struct<event_name: string, event_time: bigint, event_id: string, user_data: struct<ph: string>,
    custom_data: struct<value: double, currency: string>>>"""


def visit_credit(visits: DataFrame, touches: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Per ad: the visits that belong to it, their customers, its share of their revenue, and the revenue of
    visits that are its alone.

    A visit belongs to every ad that its phone touched in the `days` before it, in equal shares, and to
    'organic' without one. Visits of one phone and day share their ads, so they are summed first, and
    time is cut into bins so that a day meets the touches of two bins only.
    """
    bin_of = lambda day: F.floor(F.unix_date(day) / (days + 1))
    came = materialize(visits.groupBy("phone", "visit_date").agg(F.count("*").alias("visits"), amounts.money_sum("revenue").cast("double").alias("revenue")), "visit-days")
    window = came.select("phone", "visit_date", F.explode(F.sequence(bin_of(F.date_sub("visit_date", days)), bin_of(F.col("visit_date")))).alias("bin"))
    touched = touches.select("phone", "ad_id", F.col("lead_date").alias("touch_date"), bin_of(F.col("lead_date")).alias("bin")).distinct()
    in_window = F.col("touch_date").between(F.date_sub("visit_date", days), F.col("visit_date"))
    credited = materialize(window.join(touched, ["phone", "bin"]).filter(in_window).select("phone", "visit_date", "ad_id").distinct(), "credited-ads")
    ads = credited.groupBy("phone", "visit_date").agg(F.count("*").alias("ads"))
    shares = came.join(credited.join(ads, ["phone", "visit_date"]), ["phone", "visit_date"], "left").select(
        F.coalesce("ad_id", F.lit(ORGANIC_AD)).alias("ad_id"), "phone", "visits", "revenue", F.coalesce("ads", F.lit(1)).alias("ads"))
    of_phones = shares.groupBy("ad_id", "phone").agg(
        F.sum("visits").alias("visits"), F.sum(F.col("revenue") / F.col("ads")).alias("revenue"),
        F.sum(F.when(F.col("ads") == 1, F.col("revenue")).otherwise(0.0)).alias("sole_revenue"))
    return of_phones.groupBy("ad_id").agg(
        F.sum("visits").alias("visits"), F.count("*").alias("customers"), F.sum("revenue").alias("revenue"), F.sum("sole_revenue").alias("sole_revenue"))


def lost_chats(conversations: DataFrame, transcript: DataFrame, match_rules: DataFrame, customers: DataFrame) -> DataFrame:
    """Conversations to call back: the customer asked for a price or left a mobile number, but has neither booked
    in the chat nor, by any of these numbers, booked or come elsewhere (`customers`, as of customer_value)."""
    terms = [k.lower() for k in rules.keywords(match_rules, "price_term")]
    customer = ~F.col("from_page")
    rows = transcript.select(
        "conversation_id", "turn", "from_page", F.when(customer, F.col("created_at")).alias("asked_at"),
        (customer & text.contains_any(F.lower("content"), terms)).alias("asked_price"),
        F.when(customer, F.regexp_extract_all("content", F.lit(MESSAGE_MOBILE), F.lit(0))).alias("mobiles"))
    # The transcript is summed once, per conversation and number; both the conversations and their numbers come from there.
    numbers = rows.select("*", F.explode_outer(F.array_distinct("mobiles")).alias("number")).groupBy("conversation_id", "number").agg(
        F.bool_or("asked_price").alias("asked_price"), F.max("asked_at").alias("asked_at"), F.max(F.struct("turn", "from_page")).alias("last"),
        F.max(F.when(F.size("mobiles") > 0, F.struct("turn", F.get("mobiles", F.size("mobiles") - 1).alias("phone")))).alias("called"))
    numbers = materialize(numbers, "chat-numbers")
    chats = numbers.groupBy("conversation_id").agg(
        F.bool_or("asked_price").alias("asked_price"), F.max("called")["phone"].alias("phone"),
        F.max("asked_at").alias("last_customer_at"), (~F.max("last")["from_page"]).alias("waiting"))
    won = customers.filter("bookings > 0 or visits > 0").select(F.col("phone").alias("number"))
    known = numbers.select("conversation_id", "number").join(won, "number", "left_semi")
    lost = conversations.filter("not booked").select("conversation_id", "page_id", "owner").join(chats, "conversation_id")
    return lost.filter("asked_price or phone is not null").join(known, "conversation_id", "left_anti").select(
        "conversation_id", "page_id", "owner", "phone", "asked_price", "last_customer_at", "waiting")


def conversion_events(leads: DataFrame) -> DataFrame:
    """Clinic bookings and paid retail orders as events of the ad platform, with the phone as a digest only.

    The event id is the lead's place in its sheet, so an event that is sent again counts once.
    """
    name = F.when((F.col("line") == "clinic") & F.col("is_booking"), "Lead").when((F.col("line") == "retail") & (F.col("revenue") > 0), "Purchase")
    return leads.filter(F.col("phone") != "").select(
        F.concat_ws(":", "source_id", "tab", "row_no").alias("event_id"), name.alias("event_name"),
        (F.unix_date("lead_date").cast("long") * 86400 - LOCAL_OFFSET_SECONDS).alias("event_time"),
        F.sha2(F.regexp_replace("phone", "^0", "84").cast("binary"), 256).alias("ph"), F.col("revenue").alias("value"), F.lit("VND").alias("currency"),
    ).filter("event_name is not null")


def write_requests(events: DataFrame, folder: str, size: int = REQUEST_EVENTS) -> DataFrame:
    """Write events as JSON request bodies, one per line with about `size` events under `data`, and read them back."""
    spark, rows = events.sparkSession, materialize(events, "events")
    event = F.struct("event_name", "event_time", "event_id", F.struct("ph").alias("user_data"), F.struct("value", "currency").alias("custom_data"))
    request = F.pmod(F.xxhash64("event_id", F.monotonically_increasing_id()), F.lit(rows.count() // size + 1)).alias("request")
    rows.select(request, event.alias("event")).groupBy("request").agg(F.collect_list("event").alias("data")).drop("request").write.json(folder)
    back = spark.read.schema(REQUEST).json(folder)
    return back.select(F.explode("data").alias("e")).select("e.event_id", "e.event_name", "e.event_time", "e.user_data.ph", "e.custom_data.value", "e.custom_data.currency")


def _mobile(raw: Column) -> Column:
    """The clean phone number if it is exactly a mobile number, else null."""
    phone = text.clean_phone(raw)
    return F.when(phone.rlike(f"^{MESSAGE_MOBILE}$"), phone)


def identifier_links(page_rows: DataFrame, threads: DataFrame, messages: DataFrame) -> DataFrame:
    """Pairs of identifiers of one person, each written as kind and value: subscribers, chat accounts and phones that
    stand in one sheet row, one chat's metadata or one customer's messages. An identifier without any other is
    paired with itself."""
    named = lambda kind, value: F.when(value != "", F.concat(F.lit(f"{kind}:"), value))
    cell = lambda k: F.coalesce(F.get("cells", k), F.lit(""))
    sheet = page_rows.select(F.array(named("subscriber", text.strip(cell(0))), *(named("phone", _mobile(cell(k))) for k in (3, 4, 10))).alias("ids"))
    recent = F.transform(json_strings(F.col("recent_phone_numbers")), lambda p: named("phone", _mobile(p)))
    chats = threads.select(F.concat(F.array(named("chat", F.col("customer.id"))), F.coalesce(recent, F.array().cast("array<string>"))).alias("ids"))
    customer = messages.filter(~F.coalesce(F.col("sender_id") == F.substring_index("conversation_id", "_", 1), F.lit(False)))
    numbers = F.transform(F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(MESSAGE_MOBILE), F.lit(0)), lambda p: named("phone", p))
    said = customer.select(F.concat(F.array(named("chat", F.col("sender_id"))), numbers).alias("ids"))
    ids = sheet.union(chats).union(said).select(F.array_compact("ids").alias("ids")).filter(F.size("ids") > 0)
    return ids.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """node and the smallest node that links lead to, for every node of the pairs a, b.

    Each round ties all neighbours of a node to the smallest of them, first the larger ones, then the smaller ones, until
    only stars are left. The number of rounds grows with the logarithm of the graph, and no group has to fit a task.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges, before = materialize(links.filter("a <> b"), "links"), None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").union(least)
        edges = materialize(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("least"))
        before = now


def customer_groups(page_rows: DataFrame, threads: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per identifier: its kind and value, the person it belongs to (the smallest identifier that links lead
    to) and how many identifiers that person has."""
    found = materialize(connected(materialize(identifier_links(page_rows, threads, messages), "identifiers")), "people")
    members = found.groupBy("least").agg(F.count("*").alias("members"))
    kind = F.substring_index("node", ":", 1)
    return found.join(members, "least").select(kind.alias("kind"), F.expr("substr(node, instr(node, ':') + 1)").alias("value"), F.col("least").alias("person_id"), "members")
