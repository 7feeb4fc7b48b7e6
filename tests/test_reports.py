"""Values of the reports on small hand-built facts, leads and chats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadlens.operators import ads, chats, leads
from leadlens.plans import reports
from leadlens.sources.schemas import INPUTS

D = dt.date
TEXTS = {"account_id": "a", "ad_name": "ad", "campaign_name": "c", "segment_code": "NK", "segment_name": "NK", "owner": "An",
         "post_id": "p", "post_link": "l", "thumbnail_url": "", "content": "", "status": "ACTIVE", "effective_status": "ACTIVE"}
LEADS = "lead_date date, phone string, owner string, segment_code string, ad_id string, revenue double, line string"


def _facts(spark, rows):
    """Ad facts from (start, end, ad, spend, changes of the text columns)."""
    out = [{"start_date": a, "end_date": b, "ad_id": ad, "spend": spend, **TEXTS, **other} for a, b, ad, spend, other in rows]
    schema = "start_date date, end_date date, ad_id string, spend double, " + ", ".join(f"{c} string" for c in TEXTS)
    known = ("start_date", "end_date", "ad_id", "spend", "is_active", *TEXTS)
    df = spark.createDataFrame(out, schema).withColumn("is_active", F.lit(True))
    return df.select("*", *[F.lit(10).cast("bigint").alias(c) for c in ads.FACT_COLUMNS if c not in known])


def _leads(spark, rows):
    df = spark.createDataFrame([(*r, "clinic") for r in rows], LEADS)
    return df.withColumns({"segment_name": F.col("segment_code"), "is_booking": F.lit(True), "is_arrival": F.lit(False)})


def test_leads_of_an_ad_with_two_owners_count_once(spark):
    day = D(2026, 3, 1)
    facts = _facts(spark, [(day, day, "1", 5.0, {"owner": "An"}), (day, day, "1", 9.0, {"owner": "Binh"})])
    rows = _leads(spark, [(day, "0900000001", "An", "NK", "1", 70.0), (day, "0900000002", "An", "NK", "", 30.0),
                          (day, "0900000003", "An", "NK", "8", 1.0)])
    got = {(r.ad_id, r.owner): (r.spend, r.phones, r.revenue) for r in reports.ad_funnel(facts, rows).collect()}
    assert got == {("1", "An"): (5.0, 0, 0.0), ("1", "Binh"): (9.0, 1, 70.0), ("organic", "An"): (0.0, 1, 30.0),
                   ("8", "An"): (0.0, 1, 1.0)}


def test_post_funnel_takes_leads_within_the_flight(spark):
    first, last = D(2026, 3, 1), D(2026, 3, 3)
    facts = _facts(spark, [(first, last, "1", 8.0, {}), (first, last, "2", 4.0, {"segment_code": None, "post_id": "q"})])
    rows = _leads(spark, [
        (first, "0900000001", "An", "NK", "1", 50.0), (last, "0900000002", "An", "NK", "1", 0.0),
        (D(2026, 3, 4), "0900000003", "An", "NK", "1", 7.0),  # a day after the flight
        (last, "0900000004", "An", "NK", "", 2.0), (last, "0900000005", "An", "NK", "2", 3.0),
    ])
    got = sorted((r.post_id, r.end_date, r.spend, r.phones, r.customers, r.revenue)
                 for r in reports.post_funnel(facts, rows).collect())
    # The post without a segment gets its lead too.
    assert got == [("organic", last, 0.0, 1, 1, 2.0), ("organic", D(2026, 3, 4), 0.0, 1, 1, 7.0),
                   ("p", last, 8.0, 2, 1, 50.0), ("q", last, 4.0, 1, 1, 3.0)]


def test_product_funnels_keep_the_revenue_of_orders(spark):
    day = D(2026, 3, 1)
    facts = _facts(spark, [(day, day, "1", 8.0, {"segment_code": "BA"})])
    totals = spark.createDataFrame(
        [(day, "1", "BA", 1, 1, 40.0), (day, None, "BA", 1, 1, 5.0)],
        "date date, ad_id string, segment_code string, phones long, buyers long, revenue double")
    organic = spark.createDataFrame([(day, 1, 1, 5.0)], "order_date date, phones long, buyers long, revenue double")
    got = {r.ad_id: r.revenue for r in reports.product_ad_funnel(facts, totals, organic).collect()}
    # The order whose phone has no ad is organic, and only that.
    assert got == {"1": 40.0, "organic": 5.0}


def test_product_funnel_sets_retail_spend_against_retail_leads(spark):
    day = D(2026, 3, 1)
    facts = _facts(spark, [(day, day, "1", 8.0, {"segment_code": "BA"}), (day, day, "2", 3.0, {"segment_code": "NK"})])
    rows = _leads(spark, [(day, "0900000001", "An", "BA", "", 40.0), (day, "0900000002", "An", "BA", "", 0.0)])
    segments = spark.createDataFrame([("BA", "Bone")], "segment_code string, segment_name string")
    (row,) = reports.product_funnel(facts, rows.withColumn("line", F.lit("retail")), segments).collect()
    assert (row.segment_code, row.spend, row.revenue) == ("BA", 8.0, 40.0)


# Chat turns made up for these tests: (conversation, message, minute, sender, text).
TURNS = [
    ("9_a", "m1", 0, "u", "how much"), ("9_a", "m2", 1, "u", ""), ("9_a", "m3", 5, "9", "hello"),
    ("9_a", "m4", 6, "9", ""), ("9_a", "m5", 7, "9", ""), ("9_a", "m6", 8, "9", ""), ("9_a", "m7", 10, "u", "0912345678"),
    ("9_b", "m8", 0, "9", "hi"), ("9_b", "m9", 2, "u", "it hurts"), ("9_b", "m10", 3, "9", "come by"),
    ("8_c", "m11", 0, "8", "news"),
]


def _messages(spark):
    df = spark.createDataFrame(TURNS, "conversation_id string, message_id string, minute int, sender_id string, content string")
    return df.withColumn("created_at", F.timestamp_seconds(F.col("minute") * 60))


def test_chat_bottlenecks_measure_each_run(spark):
    got = {r.page_id: tuple(r)[1:] for r in chats.chat_bottlenecks(chats.read_transcripts(_messages(spark))).collect()}
    # Page 9: waits of 300 and 60 seconds, one wait without an answer, one burst of four.
    assert got == {"9": (2, 3, 1, 180.0, 300.0, 1, 1), "8": (1, 0, 0, None, None, 0, 0)}


def test_ad_topic_fit_judges_by_what_customers_say(spark):
    rules = spark.createDataFrame([("concern", 1, "hurts", "symptom", None, None, None),
                                   ("concern", 2, "how much", "price", None, None, None)], INPUTS["match_rules"])
    flagged = spark.createDataFrame(
        [("9_a", [("1",)], True, True), ("9_b", [("2",)], True, True)],
        "conversation_id string, ads array<struct<ad_id:string>>, has_phone_flag boolean, booked boolean")
    got = {r.ad_id: (r.chats, r.symptom_share, r.price_share, r.verdict)
           for r in chats.ad_topic_fit(flagged, _messages(spark), rules).collect()}
    assert got == {"1": (1, 0.0, 1.0, "wrong audience"), "2": (1, 1.0, 0.0, "good")}


def test_lead_rows_and_rejects_share_out_the_sheets(spark, small_dir):
    from leadlens.sources.tables import Tables

    t = Tables(spark, small_dir)
    rejects = leads.lead_rejects(t.sheet_rows, t.sources)
    kept = leads.stack_sources(t.sheet_rows, t.sources, t.match_rules)
    rows = leads.layout_rows(t.sheet_rows, t.sources, leads.LEAD_LAYOUTS)
    assert rejects.count() + kept.count() == rows.count() and rejects.count() > 0
    assert leads.reject_counts(rejects).agg(F.sum("rows")).first()[0] == rejects.count()


def test_rows_without_a_day_reach_the_required_field_check(spark, data_root):
    from leadlens.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.01")
    rows = ads.ad_breakdown_rows(t.ad_insights, t.ad_accounts, t.segments)
    assert rows.filter("start_date IS NULL").count() > 0
