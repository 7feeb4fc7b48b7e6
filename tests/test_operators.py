"""Operators on small hand-built rows: load selection, the 30-day visit window, the winning
touch, rank momentum across polls, hot-key positions, sheet parsing, retail orders,
conversation flags, and partition-count independence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from leadlens.operators import ads, leads, trends
from leadlens.plans import jobs
from leadlens.sources.schemas import INPUTS

D = dt.date


def test_newest_covering_load_wins(spark):
    # Two daily loads restate overlapping windows; a backfill fetched earlier covers a wider
    # range. Rows are (fetched_at, run_start, run_end, start_date, value).
    rows = [
        ("2026-03-10 00:00:00", D(2026, 3, 3), D(2026, 3, 10), D(2026, 3, 9), "old"),
        ("2026-03-10 00:00:00", D(2026, 3, 3), D(2026, 3, 10), D(2026, 3, 3), "only-old"),
        ("2026-03-11 00:00:00", D(2026, 3, 4), D(2026, 3, 11), D(2026, 3, 9), "new"),
        ("2026-03-11 00:00:00", D(2026, 3, 4), D(2026, 3, 11), D(2026, 3, 9), "new"),
        ("2026-03-01 00:00:00", D(2026, 2, 1), D(2026, 3, 1), D(2026, 2, 15), "backfill"),
        # Outside its own load's window: never kept.
        ("2026-03-11 00:00:00", D(2026, 3, 4), D(2026, 3, 11), D(2026, 3, 20), "stray"),
    ]
    df = spark.createDataFrame(rows, "fetched_at string, run_start date, run_end date, start_date date, v string")
    df = df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).withColumn("account_id", F.lit("a"))
    kept = sorted((r["start_date"], r["v"]) for r in ads.latest_load_rows(df, ["account_id"]).collect())
    assert kept == [(D(2026, 2, 15), "backfill"), (D(2026, 3, 3), "only-old"), (D(2026, 3, 9), "new")]


def test_visit_window_is_inclusive_thirty_days(spark):
    lead_rows = [("s", "t", 1, "0900000001", D(2026, 1, 1)), ("s", "t", 2, "0900000001", D(2026, 1, 20)),
                 ("s", "t", 3, "0900000002", D(2026, 1, 1)), ("s", "t", 4, "", D(2026, 1, 1))]
    visit_rows = [("0900000001", D(2026, 1, 1), 100.0), ("0900000001", D(2026, 1, 31), 50.0),
                  ("0900000001", D(2026, 2, 1), 7.0), ("0900000002", None, 9.0), ("0900000002", D(2026, 1, 31), 0.0),
                  ("", D(2026, 1, 1), 1.0)]
    lead_df = spark.createDataFrame(lead_rows, "source_id string, tab string, row_no long, phone string, lead_date date")
    visit_df = spark.createDataFrame(visit_rows, "phone string, visit_date date, revenue double")
    got = {r["row_no"]: (r["is_arrival"], r["n_visits"], r["revenue"])
           for r in leads.match_visits(lead_df, visit_df).collect()}
    # Day 0 and day 30 match, day 31 does not; one visit credits every lead in range; a
    # visit of zero revenue is still an arrival; undated visits and blank phones never match.
    assert got == {1: (True, 2, 150.0), 2: (True, 2, 57.0), 3: (True, 1, 0.0), 4: (False, 0, 0.0)}


def test_last_touch_follows_reading_order(spark):
    rows = [("0900000001", 2, 5, "ad-b", "sub-b", "src2"), ("0900000001", 1, 99, "ad-a", "sub-a", "src1"),
            ("0900000001", 2, 4, "ad-c", "sub-c", "src2"), ("0900000002", 1, 1, "ad-d", "sub-d", "src1")]
    df = spark.createDataFrame(rows, "phone string, priority long, row_no long, ad_id string, subscriber_id string, "
                                     "source_id string")
    got = {r["phone"]: r["ad_id"] for r in leads.last_touch(df).collect()}
    assert got == {"0900000001": "ad-b", "0900000002": "ad-d"}


def _chart(spark, rows):
    schema = INPUTS["trend_items"]
    base = {f.name: None for f in schema.fields}
    data = []
    for polled, code, name, rank in rows:
        r = dict(base, polled_at=dt.datetime.fromisoformat(polled), market="VN", kind="hashtag", code=code,
                 hashtag_name=name, rank=rank)
        data.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def test_rank_momentum_against_previous_poll(spark):
    items = _chart(spark, [
        ("2026-01-01 00:00:00", 0, "#a", 3), ("2026-01-01 00:00:00", 0, "#b", 1), ("2026-01-01 00:00:00", 0, "#c", 2),
        ("2026-01-01 06:00:00", 0, "#a", 1), ("2026-01-01 06:00:00", 0, "#b", 2),
        ("2026-01-01 06:00:00", 0, "#d", None),
        ("2026-01-01 12:00:00", 7, None, None),  # a failed poll: no items, not a previous poll
        ("2026-01-01 18:00:00", 0, "#a", 1), ("2026-01-01 18:00:00", 0, "#c", 5), ("2026-01-01 18:00:00", 0, "#d", 4),
        ("2026-01-01 18:00:00", 0, "#A ", 9),
    ])
    sightings = items.filter(F.col("hashtag_name").isNotNull()).select(
        "market", "polled_at", F.trim(F.lower("hashtag_name")).alias("key"), "rank"
    )
    got = {(r["polled_at"].hour, r["key"], r["rank"]): r["momentum"]
           for r in trends.rank_momentum_rows(sightings, trends.chart_polls(items)).collect()}
    assert got == {
        (0, "#a", 3): "new", (0, "#b", 1): "new", (0, "#c", 2): "new",
        (6, "#a", 1): "rising", (6, "#b", 2): "falling", (6, "#d", None): "new",
        # '#c' skipped the 06:00 poll, so it is new again; '#d' had no rank there.
        (18, "#a", 1): "stable", (18, "#a", 9): "falling", (18, "#c", 5): "new", (18, "#d", 4): "new",
    }


def test_owner_funnel_does_not_depend_on_partition_count(spark, small_dir):
    from leadlens.plans import jobs
    from tests.helpers import rows_of

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(jobs.run_owner_funnel(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of(jobs.run_owner_funnel(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven and sum(one.values()) > 0


def test_positions_split_a_hot_key(spark):
    from leadlens.operators.ordering import numbered

    # One key holds most rows; ties in time are broken by the id.
    rows = [("hot", i // 3, f"m{i:04d}") for i in range(600)] + [("cold", i, f"c{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, id string").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        # Keep the six range slices apart so the hot key really spans several of them.
        spark.conf.set("spark.sql.shuffle.partitions", "6")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        out = numbered(df, "k", ["t", "id"], "pos", "test-positions")
        got = out.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    by_key: dict[str, list] = {}
    for r in got:
        by_key.setdefault(r["k"], []).append((r["pos"], r["t"], r["id"]))
    for k, items in by_key.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1))
        assert [(t, i) for _, t, i in items] == sorted((t, i) for _, t, i in items)
    assert len(by_key["hot"]) == 600 and len(by_key["cold"]) == 5


def test_lead_views_keep_only_the_line_with_phones(spark):
    cols = ["lead_date", "phone", "booking_status", "arrival_status", "is_booking", "is_arrival", "revenue", "owner",
            "segment_code", "segment_name", "page_id", "ad_id", "subscriber_id", "touch_source", "line"]
    rows = [
        (D(2026, 1, 1), "0900000001", "", "", False, False, 10.0, "o", "VT", "Viên tinh", "p", "", None, None, "retail"),
        (D(2026, 1, 1), "", "", "", False, False, 5.0, "o", "VT", "Viên tinh", "p", "", None, None, "retail"),
        (D(2026, 1, 1), "0900000002", "", "", False, False, 0.0, "o", "DL", "Da liễu", "p", "", None, None, "clinic"),
    ]
    schema = ("lead_date date, phone string, booking_status string, arrival_status string, is_booking boolean, "
              "is_arrival boolean, revenue double, owner string, segment_code string, segment_name string, "
              "page_id string, ad_id string, subscriber_id string, touch_source string, line string")
    df = spark.createDataFrame(rows, schema)
    got = leads.lead_view(df, "retail", "purchases").collect()
    assert [(r["phone"], r["product_name"], r["revenue"]) for r in got] == [("0900000001", "Viên tinh", 10.0)]
    assert leads.lead_view(df, "clinic", "contacts").columns == leads.LEAD_VIEWS["contacts"]
    assert cols[:-1] == leads.LEAD_VIEWS["crm"]


def test_shifted_visits_keep_first_code_row_and_repair_columns(spark):
    from leadlens.sources.schemas import INPUTS

    sources = spark.createDataFrame(
        [("wb", "sheet", "Old", "visits_shifted", None, 51, None, None, None, None, "clinic")], INPUTS["sources"]
    )
    # Made-up visit rows: code in cell 1, then phone and amount, sometimes one cell to the right.
    rows = [
        ("wb", "Old", 1, ["stt", "ma", "sdt", "tien", "x"]),
        ("wb", "Old", 2, ["1", "A_BA260105", "", "100.000"]),           # first row of A has no phone
        ("wb", "Old", 3, ["2", "A_BA260105", "0912345678", "200.000"]),  # later row of A: ignored
        ("wb", "Old", 4, ["3", " ", "0912345670", "50.000"]),            # blank code: dropped
        ("wb", "Old", 5, ["4", "B_BA260110", "", "0912345671", "300.000"]),       # shifted right
        ("wb", "Old", 6, ["5", "C_BA261340", "912345672", "912345672", "1,5"]),   # p3 equals p2
        ("wb", "Old", 7, ["6", "D_BA260111", "0912345673", "abc"]),
    ]
    grid = spark.createDataFrame(rows, INPUTS["sheet_rows"])
    firsts = {r["visit_code"]: r["row_no"] for r in leads.dedupe_visits(grid, sources).collect()}
    assert firsts == {"A_BA260105": 2, "B_BA260110": 5, "C_BA261340": 6, "D_BA260111": 7}
    got = {r["visit_code"]: (r["phone"], r["visit_date"], r["revenue"])
           for r in leads.repair_shifted_visits(grid, sources).collect()}
    assert got == {
        # With cell 2 blank, the phone falls back to cell 3 cleaned, even when it holds an amount.
        "A_BA260105": ("100000", D(2026, 1, 5), 100000.0),
        "B_BA260110": ("0912345671", D(2026, 1, 10), 300000.0),
        "C_BA261340": ("0912345672", None, 15.0),
        "D_BA260111": ("0912345673", D(2026, 1, 11), 0.0),
    }


def test_owner_page_leads_dates_phones_and_statuses(spark):
    from leadlens.sources.schemas import INPUTS

    sources = spark.createDataFrame(
        [("wb", "sheet", "Data", "owner_page", None, 20, "p1", None, "O", "DL", "clinic")], INPUTS["sources"]
    )
    rules = spark.createDataFrame(
        [("booking_status", 1, "dat lich", None, None, None, None), ("arrival_status", 1, "da den", None, None, None, None)],
        INPUTS["match_rules"],
    )

    def row(n, phone4="", phone3="", ad6="", d7="", m8="", d9="", phone10="", book="", arrive=""):
        return ("wb", "Data", n, ["sub%d" % n, "", "", phone3, phone4, "", ad6, d7, m8, d9, phone10, book, arrive, ""])

    # Made-up sheet rows: cells 3, 4 and 10 hold phones, 6 the ad id, 7 to 9 the date parts.
    rows = [
        ("wb", "Data", 1, ["header"] * 14),
        row(2, phone4="0912 345 678", ad6="'120200000000000001", d7="5/3/2026", book="Chưa  ĐẶT lịch"),
        row(3, phone3="912345679", m8="3", d9="15", arrive=" Đã đến "),
        row(4, phone10="84912345670", d7="31/02/2026", d9="46000"),
        row(5, d7=""),                                   # no date at all: dropped
        row(6, ad6="abc", d7="2026-03-07"),              # no phone: kept as a lead with phone ''
    ]
    grid = spark.createDataFrame(rows, INPUTS["sheet_rows"])
    got = {r["row_no"]: (r["phone"], r["ad_id"], r["lead_date"], r["is_booking"], r["is_arrival"])
           for r in leads.page_leads(grid, sources, rules).collect()}
    serial = D(1899, 12, 30) + dt.timedelta(46000)
    assert got == {
        2: ("0912345678", "120200000000000001", D(2026, 3, 5), True, False),  # negation still books
        3: ("0912345679", "", D(2026, 3, 15), False, True),
        4: ("0912345670", "", serial, False, False),
        6: ("", "", D(2026, 3, 7), False, False),
    }


def test_retail_orders_attribution_and_organic(spark):
    from leadlens.operators import orders
    from leadlens.sources.schemas import INPUTS

    # Made-up orders and phone-to-ad pairs; phones are written in several dirty forms.
    order_rows = [
        (D(2026, 1, 1), "0912.345.678", "Đặt đơn", "1.350.000 đ", "Shop A"),
        (D(2026, 1, 1), "0912345678", "gọi lại", "", "Shop A"),
        (D(2026, 1, 2), "0900000009", "ĐẶT ĐƠN", "miễn phí", "Shop B"),
        (None, "0912345678", "Đặt đơn", "500.000", "Shop A"),
        (D(2026, 1, 3), "0955555555", "", "200,000", "Shop A"),
        (D(2026, 1, 3), "", "", "100.000", "Shop A"),
    ]
    pair_rows = [("0912 345 678", "111111", "VT"), ("0912345678", "222222", ""), ("0900000009", "", None),
                 ("0977777777", "333333", "BA")]
    rules = spark.createDataFrame([("channel_segment", 1, "Shop B", None, None, None, "BA")], INPUTS["match_rules"])
    o = spark.createDataFrame(order_rows, INPUTS["retail_orders"])
    pa = spark.createDataFrame(pair_rows, INPUTS["phone_ads"])
    got = Counter((r["order_date"], r["phone_digits"], r["ad_id"], r["segment_code"], r["amount"], r["is_buyer"])
                  for r in orders.attribute_orders(o, pa, rules).collect())
    # Raw phones sharing the digits pool their greatest ad and segment; a missing segment falls
    # back to the channel rule; an order without a date is dropped.
    assert got == Counter([
        (D(2026, 1, 1), "0912345678", "222222", "VT", None, False),
        (D(2026, 1, 1), "0912345678", "222222", "VT", 1350000.0, True),
        (D(2026, 1, 2), "0900000009", None, "BA", None, True),
    ])
    organic = [(r["order_date"], r["phones"], r["orders"], r["revenue"])
               for r in orders.organic_orders(o, pa).collect()]
    assert organic == [(D(2026, 1, 3), 1, 1, 200000.0)]


def test_conversation_flags_read_union_fields(spark):
    from leadlens.operators import chats
    from leadlens.sources.schemas import INPUTS

    sources = spark.createDataFrame(
        [("p1", "page", None, None, None, 1, "p1", "Page", "O", "DL", "clinic")], INPUTS["sources"]
    )
    rules = spark.createDataFrame([("booking_tag", 1, "đặt lịch", None, None, None, None)], INPUTS["match_rules"])
    t0 = dt.datetime(2026, 1, 2, 3, 0)

    def thread(cid, typ="inbox", n=3, has_phone=False, sent=None, bookings=(), phones=None, tags=None,
               inserted="2026-01-01T20:00:00Z"):
        return (cid, "p1", typ, inserted, "2026-01-02T00:00:00", n, has_phone, {"id": "c", "name": "x"}, sent,
                [], [{"status": b} for b in bookings], phones, tags, t0)

    # Made-up conversation snapshots; phones and tags arrive as raw JSON of either shape.
    rows = [
        thread("p1_1", phones='"0912345678"', tags='[{"id": 1, "name": "ĐẶT LỊCH khám"}]'),
        thread("p1_2", phones='["12345", "0241234567"]', bookings=("cancelled",), sent={"id": "p1", "admin_name": None}),
        thread("p1_3", typ=None, n=2, phones="[]", bookings=(None,), sent={"id": "c", "admin_name": "CSKH"}),
        thread("p1_4", typ="INBOX", tags='["Spam"]', bookings=("cancelled",)),
        thread("p1_5", inserted=""),  # no insert time: not a conversation row
    ]
    threads = spark.createDataFrame(rows, INPUTS["chat_threads"])
    got = {r["conversation_id"]: (r["has_phone_flag"], r["replied"], r["prospect"], r["booked"])
           for r in chats.flag_conversations(threads, sources, rules).collect()}
    assert got == {
        "p1_1": (True, False, True, True),
        "p1_2": (True, True, True, False),
        "p1_3": (False, True, False, True),
        "p1_4": (False, False, False, False),
    }


def test_trend_traffic_and_ordered_topic_rules(spark):
    from leadlens.sources.schemas import INPUTS

    traffic = spark.createDataFrame([("500+",), ("1K+",), ("100.000+",), ("2,000",), ("nhiều",), (None,)], "t string")
    assert [r[0] for r in traffic.select(trends.traffic_number("t")).collect()] == [500, 1000, 100000, 2000, None, None]
    rules = spark.createDataFrame([
        ("keyword_topic", 2, "bong da", "sport", "low", None, None),
        ("keyword_topic", 1, "ai ", "tech", "high", None, None),
        ("keyword_topic", 3, "gia vang", "money", "high", None, None),
    ], INPUTS["match_rules"])
    topic_rules = trends.TopicRules(rules)
    feed = spark.createDataFrame(
        [("Bóng đá Thái Lan", ""), ("Giá vàng hôm nay", "Ai cũng hỏi"), ("thời tiết", None), ("AI", "")],
        "keyword string, headline string",
    )
    got = {r["keyword"]: (r["topic"], r["value_class"]) for r in trends.classify_topics(feed, topic_rules).collect()}
    # 'ai ' (lowest priority number) wins inside 'thai ' and before 'gia vang'; keyword and headline
    # are joined with a space, so a bare 'AI' with an empty headline still ends in 'ai '.
    assert got == {"Bóng đá Thái Lan": ("tech", "high"), "Giá vàng hôm nay": ("tech", "high"),
                   "thời tiết": ("other", None), "AI": ("tech", "high")}


def test_campaign_names_and_post_ids(spark):
    names = spark.createDataFrame(
        [("NK_BS Quốc Bảo_2026-05-10_mess",), ("_BA__Kho Bình yên_2026-05-16",), ("SP BS Ngọc Ánh 2026-05-25",),
         ("dl_Bs Lan Chi",), (None,)], "c string")
    p = ads.campaign_parts(F.coalesce(F.col("c"), F.lit("")))
    got = [tuple(r) for r in names.select(p["segment_code"], p["owner"], p["campaign_date"], p["owner_fixed"]).collect()]
    # Empty parts are dropped; spaces are not separators; case is kept; only 'Bs ' is fixed.
    assert got == [("NK", "BS Quốc Bảo", "2026-05-10", "BS Quốc Bảo"), ("BA", "Kho Bình yên", "2026-05-16", "Kho Bình yên"),
                   ("SP BS Ngọc Ánh 2026-05-25", "", "", ""), ("dl", "Bs Lan Chi", "", "BS Lan Chi"), ("", "", "", "")]
    posts = spark.createDataFrame([
        ("111_222", "x"), ("333", "x"), (None, "Ad 1234567 v2 12345678"), ("", "  987654  "), (None, "Organic"), (None, None),
    ], "story string, name string")
    got = [r[0] for r in posts.select(ads.post_id_expr(F.col("story"), F.col("name"))).collect()]
    assert got == ["222", "333", "12345678", "987654", "Organic", ""]


def test_action_counters_truncate_each_value(spark):
    schema = "actions array<struct<action_type:string,value:string>>"
    rows = [
        ([("messaging_first_reply", "12.9"), ("onsite_conversion.messaging_first_reply", "3"), ("comment", "x"),
          ("Comment", "5"), ("comment", "2.5")],),
        (None,),
        ([],),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in df.select(
        ads.action_sum(F.col("actions"), ads.MESSAGE_TYPES), ads.action_sum(F.col("actions"), ads.COMMENT_TYPES),
        ads.action_sum(F.col("actions"), None),
    ).collect()]
    # 12.9 counts 12 and 2.5 counts 2 (each value truncated before summing); 'Comment' is another type.
    assert got == [(15, 2, 22), (0, 0, 0), (0, 0, 0)]


def test_contact_and_purchase_lists_hold_the_leads_with_a_phone(spark, small_dir):
    stored = jobs.run_load_leads(spark, small_dir).filter("phone <> ''").toPandas()
    for line, job in (("clinic", jobs.run_contact_list), ("retail", jobs.run_purchase_list)):
        listed = job(spark, small_dir).toPandas()
        assert sorted(listed.phone) == sorted(stored[stored.line == line].phone) and len(listed) > 0
    assert listed.product_name.notna().all() and set(listed.segment_code) <= set(stored.segment_code)


def test_only_centre_leads_look_for_an_owner(spark):
    sources = spark.createDataFrame([
        ("p", "sheet", "Data", "owner_page", None, 1, "page-p", None, "Paula", "DL", "clinic"),
        ("r", "sheet", "Orders", "retail", None, 2, "page-r", None, "Shop", "VT", "retail"),
        ("c", "sheet", "T1", "centre", 2026, 3, "page-c", None, "Centre", "BS", "clinic"),
    ], INPUTS["sources"])
    alias = spark.createDataFrame([("owner_alias", 1, "zalo", None, None, "Alias", "DL")], INPUTS["match_rules"])
    names = spark.createDataFrame([("VT", "Vitamins", "retail", "Shop")], INPUTS["segments"])
    blank = lambda n, **cells: [cells.get(f"c{k}", "") for k in range(n)]
    # Made-up sheet rows: a touch of one phone, then retail and centre leads with and without it.
    grid = spark.createDataFrame([
        ("p", "Data", 2, blank(14, c4="0912345678", c6="120200000000000001", c7="2026-03-01")),
        ("r", "Orders", 2, blank(34, c1="2026-03-02", c3="0912345678", c7="zalo", c19="1", c22="1.350")),
        ("r", "Orders", 3, blank(34, c1="2026-03-02", c3="0912345679", c7="zalo", c22="20")),
        ("c", "T1", 2, blank(13, c1="2026-03-02", c3="0912345678", c6="zalo")),
        ("c", "T1", 3, blank(13, c1="2026-03-02", c3="0912345670", c6="zalo")),
    ], INPUTS["sheet_rows"])
    rows = leads.assemble_leads(grid, sources, alias, names).collect()
    got = {(r.source_id, r.row_no): (r.page_id, r.owner, r.segment_code, r.owner_from, r.subscriber_id) for r in rows}
    assert got == {
        ("p", 2): ("page-p", "Paula", "DL", "tab", ""),
        ("r", 2): ("page-r", "Shop", "VT", "tab", ""),
        ("r", 3): ("page-r", "Shop", "BA", "tab", ""),
        ("c", 2): ("page-p", "Paula", "DL", "touch", ""),
        ("c", 3): (None, "Alias", "DL", "alias", ""),
    }
