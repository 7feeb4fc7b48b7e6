"""Payload files written by hand, broken ones included, and loads that arrive in any order."""

from __future__ import annotations

import csv
import datetime as dt
import json
from pathlib import Path

from leadlens.plans import jobs
from leadlens.sources.schemas import INPUTS
from leadlens.sources.tables import scratch_dir
from tests.helpers import rows_of


def write(folder, place, content):
    path = Path(folder, place)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def test_ad_loads_in_any_order_and_failed_ones(spark):
    accounts = spark.createDataFrame([("a", "DL", "A"), ("b", "DL", "B")], INPUTS["ad_accounts"])
    segments = spark.createDataFrame([("DL", "Derma", "clinic", "O")], INPUTS["segments"])

    def land(folder, account, day, pages):
        for number, page in enumerate(pages):
            write(folder, f"account_id={account}/fetched_at=2026-01-{day:02} 05%3A00%3A00/run_start=2026-01-01/run_end=2026-01-{day - 1:02}/page={number}/p.txt", page)

    page = lambda *spent: json.dumps({"data": [{"ad_id": f"12000000000000000{k}", "ad_name": 'Say "đ"\nnow', "date_start": "2026-01-01", "date_stop": "2026-01-01", "spend": str(s)} for k, s in enumerate(spent)]})
    table, objects = scratch_dir(spark, "test-ad-pages"), scratch_dir(spark, "test-ad-objects")
    write(objects, "o.txt", json.dumps({"120000000000000000": {"status": "ACTIVE"}}))

    def load(*landed):
        folder = scratch_dir(spark, "test-pages")
        for one in landed:
            land(folder, *one)
        rows = jobs.load_ad_pages(spark, folder, objects, accounts, segments, table).collect()
        return sorted((r.account_id, r.spend) for r in rows)

    assert load(("a", 3, [page(1, 2), page(4)]), ("b", 3, [page(7)])) == [("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", 7.0)]
    newer = [("a", 9.0), ("b", 7.0)]
    assert load(("a", 5, [page(9)]), ("b", 5, [page(8), '{"error": {"message": "Request limit reached"}}'])) == newer
    assert [r.message for r in spark.read.parquet(f"{table}_failed/*").collect()] == ["Request limit reached"]
    assert load(("a", 4, [page(3)])) == newer  # an older load comes late
    assert load(("a", 6, [page(5), "not a page"])) == newer
    assert load(("a", 5, [page(9)])) == newer


def test_an_older_batch_does_not_replace_a_newer_one(spark, small_dir):
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table, folder = scratch_dir(spark, "test-facts"), scratch_dir(spark, "test-older")
    newest = rows_of(jobs.run_load_ad_facts(spark, small_dir, table=table))
    for name in ("ad_details", "ad_accounts", "segments"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    rows = pq.read_table(f"{small_dir}/ad_insights.parquet")
    times = sorted(set(rows.column("fetched_at").to_pylist()))
    pq.write_table(rows.filter(pc.less(rows.column("fetched_at"), times[len(times) // 2])), f"{folder}/ad_insights.parquet")
    columns = ["start_date", "account_id", "ad_id", "spend", "messages", "clicks"]
    stored = jobs.run_load_ad_facts(spark, folder, table=table).select(*columns)
    assert rows_of(stored) == rows_of(jobs.run_load_ad_facts(spark, small_dir).select(*columns)) and newest
