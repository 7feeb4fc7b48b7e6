"""Groups of identifiers against union-find over the same tables, and request bodies without phone numbers."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from leadlens.operators import customers
from leadlens.plans import jobs
from leadlens.sources.schemas import INPUTS
from leadlens.sources.tables import scratch_dir

MOBILE = "0[35789][0-9]{8}"


def clean_phone(raw):
    digits = re.sub("[^0-9]", "", re.sub(r"\.0$", "", (raw or "").strip()))
    digits = "0" + digits if re.fullmatch("[1-9][0-9]{8}", digits) else digits
    digits = "0" + digits[2:] if re.fullmatch("84[0-9]{9}", digits) else digits
    return digits if re.fullmatch(MOBILE, digits) else None


def people(folder):
    """kind, value, person and members by union-find."""
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def link(kind, value, phones):
        found = [(kind, value)] * bool(value) + [("phone", p) for p in phones if p]
        for other in found:
            parent[find(other)] = find(found[0])

    tabs = {(s["source_id"], s["tab"]) for s in read("sources") if s["kind"] == "sheet" and s["layout"] == "owner_page"}
    for row in read("sheet_rows"):
        if (row["source_id"], row["tab"]) in tabs and row["row_no"] > 1:
            cells = dict(enumerate(row["cells"]))
            link("subscriber", (cells.get(0) or "").strip(), [clean_phone(cells.get(k)) for k in (3, 4, 10)])
    for chat in read("chat_threads"):
        recent = json.loads(chat["recent_phone_numbers"] or "[]")
        link("chat", chat["customer"]["id"], map(clean_phone, recent if isinstance(recent, list) else [recent]))
    for message in read("chat_messages"):
        if message["sender_id"] != message["conversation_id"].split("_")[0]:
            link("chat", message["sender_id"], re.findall(MOBILE, message["content"] or ""))
    least, size = {}, Counter()
    for node in parent:
        least[find(node)] = min(least.get(find(node), "~"), ":".join(node))
        size[find(node)] += 1
    return sorted((*node, least[find(node)], size[find(node)]) for node in list(parent))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_customer_groups_equal_union_find(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert sorted(map(tuple, jobs.run_customer_groups(spark, folder).collect())) == people(folder)


def test_long_chains_and_single_nodes(spark):
    links = [(f"n{k:03}", f"n{k + 1:03}") for k in range(150)] + [("z", "z"), ("y", "x"), ("x", "y")]
    got = dict(map(tuple, customers.connected(spark.createDataFrame(links, "a string, b string")).collect()))
    assert got == {**{f"n{k:03}": "n000" for k in range(151)}, "z": "z", "x": "x", "y": "x"}


def test_lost_chats_read_the_transcript_once(spark):
    # Made-up chats: numbers said twice, in one message, by the page only, or of a known customer; prices asked for; empty texts.
    said = {
        "a": [(False, "0912345678 or 0912345679"), (False, "0912345678"), (True, "0912345670")],
        "b": [(True, "call 0912345670"), (False, "")],
        "c": [(False, "GIÁ?"), (True, ""), (False, "")],
        "d": [(False, "0912345671, 0987654321"), (False, "giá 0912345672")],
        "e": [(False, "0912345673 0912345674")],
        None: [(False, "0912345675")],
    }
    at = lambda turn: dt.datetime(2026, 1, turn)
    rows = [(chat, k, at(k), page, content) for chat, turns in said.items() for k, (page, content) in enumerate(turns, 1)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    transcript = spark.createDataFrame(
        spark.sparkContext.parallelize(rows).map(counted), "conversation_id string, turn int, created_at timestamp, from_page boolean, content string")
    chats = spark.createDataFrame([(c, "page", "Owner", c == "e") for c in said], "conversation_id string, page_id string, owner string, booked boolean")
    prices = spark.createDataFrame([("price_term", 1, "giá", None, None, None, None)], INPUTS["match_rules"])
    known = spark.createDataFrame([("0987654321", 0, 1), ("0912345678", 0, 0), (None, 1, 1)], "phone string, bookings long, visits long")
    got = sorted(map(tuple, customers.lost_chats(chats, transcript, prices, known).collect()))
    assert got == [("a", "page", "Owner", "0912345678", False, at(2), False), ("c", "page", "Owner", None, True, at(3), True)]
    assert read.value == len(rows)


def test_request_bodies_hold_no_phone_number(spark):
    # Made-up leads: one customer written in one way, a booking, an order, and rows that are no events.
    rows = [("s", "t", k, dt.date(2026, 1, 1), phone, line, booked, revenue) for k, (phone, line, booked, revenue) in enumerate([
        ("0912345678", "clinic", True, 0.0), ("0912345678", "retail", False, 1350.5), ("0912345678", "retail", False, 0.0), ("", "clinic", True, 0.0), ("0912345679", "clinic", False, 9.0)])]
    leads = spark.createDataFrame(rows, "source_id string, tab string, row_no long, lead_date date, phone string, line string, is_booking boolean, revenue double")
    folder = f"{scratch_dir(spark, 'test-requests')}/requests"
    got = sorted(map(tuple, customers.write_requests(customers.conversion_events(leads), folder, size=1).collect()))
    digest = hashlib.sha256(b"84912345678").hexdigest()
    assert got == [("s:t:0", "Lead", 1767200400, digest, 0.0, "VND"), ("s:t:1", "Purchase", 1767200400, digest, 1350.5, "VND")]
    written = "".join(r.value for r in spark.read.text(folder).collect())
    assert "912345678" not in written and json.loads(spark.read.text(folder).first().value)["data"]
