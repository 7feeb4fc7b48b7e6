"""Plan checks: the main jobs use no Python UDF, no Cartesian product and no window over all rows."""

from __future__ import annotations

import re

import pytest

from leadlens.plans import jobs

JOBS = ["owner_funnel", "load_leads", "ad_funnel", "load_content_evaluation", "track_keyword_trends",
        "track_hashtag_trends", "product_ad_funnel", "conversation_signals", "match_visits"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, small_dir, name):
    plan = getattr(jobs, f"run_{name}")(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"
    for window in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert window.strip(), f"{name} has a window without partition keys"


def test_parquet_scan_reads_only_the_columns_in_use(spark, small_dir):
    scan = jobs.run_local_calendar(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    columns = set(re.findall(r"ReadSchema: struct<(\w+):timestamp>", scan))
    assert columns == {"created_at", "polled_at"}


def test_post_reports_join_leads_by_day(spark, small_dir):
    for job in (jobs.run_leads_per_post, jobs.run_unmapped_leads):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if re.search(r"Join Left(Anti|Outer).*ad_id", line)]
        assert joins and not [line for line in joins if "<=" in line or ">=" in line]


def test_lead_table_has_no_join_on_channel(spark, small_dir):
    plan = jobs.run_assign_owner(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join .*channel#\d+ = ", plan)


def test_typed_ad_rows_are_read_without_rewriting_texts(spark, small_dir):
    plan = jobs.run_read_ad_insights(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "regexp_" not in plan  # patterns check a field, and none takes it apart
