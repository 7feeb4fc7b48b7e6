"""Views: base tables and reports are queryable by name and agree with the jobs."""

from __future__ import annotations

from leadlens.plans import jobs, views


def test_registered_views_answer_sql(spark, small_dir):
    spark.sql("CREATE OR REPLACE TEMP VIEW t_v_report AS SELECT 1 AS x")
    listed = {r["view"]: r["rows"] for r in views.register_views(spark, small_dir, prefix="t_").collect()}
    assert {"t_ad_facts", "t_leads", "t_v_owner_funnel", "t_v_post_funnel"} <= set(listed)
    # A retired view name is dropped, so it can no longer be queried.
    assert not spark.catalog.tableExists("t_v_report")
    n = spark.sql("SELECT count(*) AS n FROM t_v_owner_funnel").first()["n"]
    assert n == listed["t_v_owner_funnel"] == jobs.run_owner_funnel(spark, small_dir).count()
    spend = spark.sql("SELECT round(sum(spend), 2) AS s FROM t_ad_facts").first()["s"]
    assert spend == round(sum(r["spend"] for r in jobs.run_load_ad_facts(spark, small_dir).collect()), 2)
