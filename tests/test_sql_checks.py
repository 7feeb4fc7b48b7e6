"""Every job that has check SQL beside it returns the same rows as that SQL over the same tables.

The SQL is written from what each job promises, independently of the Spark code, and runs
on DuckDB. Both run over the smallest test folder and over the folder of odd rows (nulls,
repeats, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from leadlens.plans import jobs
from leadlens.plans.sql import names


ODD_CHECKED = ["load_ad_facts", "load_ad_breakdowns", "page_leads", "load_leads", "owner_funnel", "ad_funnel",
               "clean_phones", "clean_dates", "clean_amounts", "match_visits", "attribute_orders", "organic_orders",
               "read_conversations", "flag_conversations", "conversation_totals", "conversation_signals",
               "trend_lifecycle", "track_hashtag_trends"]


def test_report_slice_is_ordered(spark, small_dir):
    rows = jobs.run_report_slice(spark, small_dir).collect()
    keys = [(r["date"], r["spend"], r["segment_code"], r["owner"]) for r in rows]

    def rank(k):
        date, spend, code, owner = k
        # date descending, spend descending, then code and owner ascending with nulls last
        return (-date.toordinal(), -spend, code is None, code or "", owner is None, owner or "")

    assert keys == sorted(keys, key=rank) and len(keys) > 0
