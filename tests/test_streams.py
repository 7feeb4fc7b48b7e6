"""Streams: a restart from the same checkpoint resumes after the last committed batch and
leaves the stored tables as they were; the final table equals the batch job."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from leadlens.operators import ads
from leadlens.plans import jobs
from leadlens.sources.schemas import INPUTS
from leadlens.sources.tables import Tables, scratch_dir
from leadlens.streaming import daily, restatements
from leadlens.streaming.lead_days import LeadDays
from tests.helpers import rows_of


def test_restatement_stream_restarts_and_equals_batch(spark, small_dir):
    root = scratch_dir(spark, "test-restate")
    first = rows_of(restatements.run(spark, small_dir, root=root))
    again = rows_of(restatements.run(spark, small_dir, root=root))
    t = Tables(spark, small_dir)
    batch = ads.ad_facts(t.ad_insights, t.ad_details, t.ad_accounts, t.segments).select(*restatements.STORED_COLUMNS)
    assert first == again == rows_of(batch)


@pytest.fixture(scope="module")
def tables_in_parts(spark, small_dir):
    """The small tables, each a folder of several files."""
    folder = scratch_dir(spark, "test-tables")
    for name in ("ad_insights", "trend_items", "sheet_rows", "match_rules", "sources", "segments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_restatement_stream_reads_tables_of_several_files(spark, small_dir, tables_in_parts):
    got = rows_of(restatements.run(spark, tables_in_parts))
    assert got == rows_of(restatements.run(spark, small_dir)) and got


def test_late_older_loads_do_not_overwrite_newer_rows(spark, small_dir):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small_dir}/ad_insights.parquet")
    times = sorted({t for t in table.column("fetched_at").to_pylist()})
    cut = times[len(times) // 2]
    newer = table.filter(pc.greater_equal(table.column("fetched_at"), cut))
    older = table.filter(pc.less(table.column("fetched_at"), cut))
    landed, root = scratch_dir(spark, "test-landed"), scratch_dir(spark, "test-late")
    # The newer half of the loads lands first; the older half arrives later, after a restart.
    pq.write_table(newer, f"{landed}/loads-1.parquet")
    restatements.run(spark, landed, root=root, pattern="*.parquet")
    pq.write_table(older, f"{landed}/loads-2.parquet")
    final = restatements.run(spark, landed, root=root, pattern="*.parquet")
    t = Tables(spark, small_dir)
    batch = ads.ad_facts(t.ad_insights, t.ad_details, t.ad_accounts, t.segments).select(*restatements.STORED_COLUMNS)
    assert rows_of(final) == rows_of(batch)


def test_a_load_that_lands_in_parts_is_stored_whole(spark, small_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small_dir}/ad_insights.parquet")
    landed, root = scratch_dir(spark, "test-landed"), scratch_dir(spark, "test-parts")
    for part in range(2):  # every other row: all loads are split
        pq.write_table(table.take(list(range(part, len(table), 2))), f"{landed}/part-{part}.parquet")
        final = restatements.run(spark, landed, root=root, pattern="*.parquet")
    t = Tables(spark, small_dir)
    batch = ads.ad_facts(t.ad_insights, t.ad_details, t.ad_accounts, t.segments).select(*restatements.STORED_COLUMNS)
    assert rows_of(final) == rows_of(batch)


def test_daily_rollup_over_mixed_batches_equals_the_batch_job(spark, small_dir):
    import numpy as np
    import pyarrow.parquet as pq

    landed, root = scratch_dir(spark, "test-landed"), scratch_dir(spark, "test-daily")
    tables = {name: pq.read_table(f"{small_dir}/{name}.parquet") for name in ("ad_insights", "sheet_rows")}
    chance = np.random.default_rng(2)
    parts = {name: chance.integers(0, 3, len(table)) for name, table in tables.items()}
    for part in range(3):  # rows land in any order: headers late, and later rows of a visit before its first
        for name, table in tables.items():
            pq.write_table(table.filter(parts[name] == part), f"{landed}/{name}-{part}.parquet")
        got = daily.run(spark, small_dir, root, landed, landed, "ad_insights-*.parquet", "sheet_rows-*.parquet")
    assert rows_of(got) == rows_of(jobs.run_daily_funnel(spark, small_dir))


def test_visits_landed_again_or_without_a_code_keep_the_totals(spark):
    # Made-up sheets: one centre lead, and visits that land twice, before their header, or with empty cells.
    sources = spark.createDataFrame([
        ("c", "sheet", "T1", "centre", 2026, 1, "page", None, "Centre", "BS", "clinic"),
        ("v", "sheet", "V1", "visits_header", None, 2, None, None, None, None, "clinic"),
    ], INPUTS["sources"])
    tables = SimpleNamespace(sources=sources, match_rules=spark.createDataFrame([], INPUTS["match_rules"]))
    days = LeadDays(spark, tables, scratch_dir(spark, "test-lead-days"))
    land = lambda batch, *rows: days.apply(spark.createDataFrame(rows, INPUTS["sheet_rows"]), batch)
    lead = ("c", "T1", 2, ["", "2026-03-02", "", "0912345678"] + [""] * 9)
    visit = lambda row_no, amount: ("v", "V1", row_no, ["KH1_BA260305", amount, "0912345678"])
    revenue = lambda: [r.revenue for r in days.totals().collect()]
    land(0, lead, visit(3, "100000"), visit(3, "100000"), ("v", "V1", 4, [None, None, None]), ("v", "V1", 5, None), ("v", None, 6, ["x"]))
    assert revenue() == [0]  # no header says yet where the phone is
    land(1, ("v", "V1", 1, ["code", "thanh tien", "sdt"]), ("v", "V1", 1, ["code", "thanh tien", "sdt"]))
    assert revenue() == [100000]
    land(2, visit(3, "100000"))
    assert revenue() == [100000]
    land(3, visit(2, "70000"))
    assert revenue() == [70000]


def test_reloading_one_account_keeps_the_others(spark, small_dir):
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    stored, folder = scratch_dir(spark, "test-facts"), scratch_dir(spark, "test-account")
    before = rows_of(jobs.run_load_ad_facts(spark, small_dir, table=stored))
    for name in ("ad_details", "ad_accounts", "segments"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    rows = pq.read_table(f"{small_dir}/ad_insights.parquet")
    one = rows.column("account_id")[0]
    pq.write_table(rows.filter(pc.equal(rows.column("account_id"), one)), f"{folder}/ad_insights.parquet")
    assert rows_of(jobs.run_load_ad_facts(spark, folder, table=stored)) == before
