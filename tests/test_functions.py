"""Cleaning expressions on small hand-built values, including odd and malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.functions import amounts, dates, kpis, rules, text
from leadlens.operators import trends


def _apply(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_phone_formats(spark):
    raw = ["912345678", "+84 912 345 678", "0912.345.678", "912345678.0", "84912345678", " 0912345678 ",
           "không có", None, "", "0912345678 "]
    got = _apply(spark, raw, text.clean_phone)
    assert got == ["0912345678", "0912345678", "0912345678", "0912345678", "0912345678", "0912345678",
                   "", "", "", "0912345678"]


def test_clean_phone_is_idempotent(spark):
    raw = ["912345678", "+84 912 345 678", "84912345678", "12", "0084912345678"]
    once = _apply(spark, raw, text.clean_phone)
    twice = _apply(spark, once, text.clean_phone)
    assert once == twice


def test_clean_ad_id_sides(spark):
    raw = ["'120200000000000001", " 120200000000000001 ", "id 1234567 x 7654321", "Organic", "12345", None]
    ad_side = _apply(spark, raw, lambda c: text.clean_ad_id(c, keep_text=True))
    sheet_side = _apply(spark, raw, lambda c: text.clean_ad_id(c, keep_text=False))
    assert ad_side == ["120200000000000001", "120200000000000001", "1234567", "Organic", "12345", ""]
    assert sheet_side == ["120200000000000001", "120200000000000001", "1234567", "", "", ""]


def test_fold_and_collapse(spark):
    raw = ["Đặt  LỊCH", "Chưa đặt lịch ", "ĐÃ ĐẾN"]
    assert _apply(spark, raw, text.fold) == ["dat  lich", "chua dat lich ", "da den"]
    assert _apply(spark, raw, text.fold_collapsed) == ["dat lich", "chua dat lich", "da den"]


def test_cell_dates(spark):
    raw = ["45841", "5/3/2026", "05-03-2026", "2026-3-5", "31/02/2026", "15", "20260315",
           "2026-03-05 10:00", "", None, " 46000 "]
    got = _apply(spark, raw, dates.cell_date)
    serial = dt.date(1899, 12, 30)
    assert got == [serial + dt.timedelta(45841), dt.date(2026, 3, 5), dt.date(2026, 3, 5), dt.date(2026, 3, 5), None,
                   None, None, None, None, None, serial + dt.timedelta(46000)]


def test_month_day_fallback_year(spark):
    df = spark.createDataFrame([("3", "15"), ("02", "31"), ("x", "1")], "m string, d string")
    got = [r[0] for r in df.select(dates.month_day_date("m", "d", 2026)).collect()]
    assert got == [dt.date(2026, 3, 15), None, None]


def test_visit_code_dates(spark):
    raw = ["HN_BA260315_01", "BA260315", "X_BA261345", "", None]
    assert _apply(spark, raw, dates.visit_code_date) == [dt.date(2026, 3, 15), None, None, None, None]


@pytest.mark.parametrize(
    "dialect,raw,want",
    [
        ("retail", ["1.350.000", "1500.5", "abc", "", "1,350,000"], [1350000.0, 15005.0, 0.0, 0.0, 0.0]),
        ("visit", ["1,500,000", "800.000", "0912345678", "0.5", "x"], [1500000.0, 800000.0, 0.0, 5.0, 0.0]),
        ("order", ["1.350.000 đ", "1,350,000", "800.000đ", "miễn phí", "", None], [1350000.0, 1350000.0, 800000.0,
                                                                                    None, None, None]),
    ],
)
def test_amount_dialects(spark, dialect, raw, want):
    got = _apply(spark, raw, lambda c: amounts.amount(c, dialect).cast("double"))
    assert got == want


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(57, 200), (1, 8), (5, 0), (5, None)], "n long, d long")
    got = [r[0] for r in df.select(kpis.rounded_ratio("n", "d", 2)).collect()]
    # 57 / 200 = 0.285 and 1 / 8 = 0.125 round up exactly; a zero or missing divisor gives null.
    assert got == [0.29, 0.13, None, None]


def test_age_rounds_halves_up(spark):
    rows = [("2026-01-01 00:00:00", "2026-01-01 00:00:00"), ("2026-01-01 00:29:00", "2026-01-01 00:00:00"),
            ("2026-01-01 00:30:00", "2026-01-01 00:00:00"), ("2026-01-02 01:30:00", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b")
    )
    got = [r[0] for r in df.select(dates.age_in_units(F.col("a"), F.col("b"), 60)).collect()]
    assert got == [1, 1, 2, 27]


def test_local_date_is_utc_plus_seven(spark):
    df = spark.createDataFrame([("2026-01-01 16:59:59",), ("2026-01-01 17:00:00",)], "t string").select(
        F.col("t").cast("timestamp").alias("t")
    )
    got = [(r[0], r[1]) for r in df.select(dates.local_date("t"), dates.local_hour("t")).collect()]
    assert got == [(dt.date(2026, 1, 1), 23), (dt.date(2026, 1, 2), 0)]


def test_long_rule_lists_apply_in_full(spark):
    columns = "rule_set string, priority long, keyword string, topic string"
    listed = spark.createDataFrame([("s", k, f"<{k}>", f"t{k}") for k in range(2500)], columns)
    rows = rules.rule_rows(listed, "s", ("topic",))
    df = spark.createDataFrame([("a <2499> b",), ("none",), (None,)], "t string")
    got = df.select(text.contains_any(F.col("t"), [r["keyword"] for r in rows])).collect()
    assert len(rows) == 2500 and [r[0] for r in got] == [True, False, False]


def test_long_amounts_are_read(spark):
    df = spark.createDataFrame([("12.345.678.901.234.567",)], "t string")
    assert int(df.select(amounts.amount("t", "retail")).first()[0]) == 12345678901234567


def test_truncated_and_plain_ratios(spark):
    df = spark.createDataFrame([(1000.0, 3), (999.9, 0), (5.0, None), (-7.0, 2)], "n double, d long")
    got = [tuple(r) for r in df.select(kpis.truncated_ratio("n", "d"), kpis.plain_ratio("n", "d"),
                                       kpis.plain_ratio("n", "d", zero=0.0)).collect()]
    # Truncation goes toward zero; the unrounded ratio needs a divisor above 0.
    assert got == [(333, 1000.0 / 3, 1000.0 / 3), (None, None, 0.0), (None, None, 0.0), (-3, -3.5, -3.5)]


def test_numbers_of_any_length(spark):
    raw = ["9" * 20, "12.9", "-7", "x", "1" * 60, None]
    assert _apply(spark, raw, amounts.integer) == [None, 12, -7, None, None, None]
    long = "12.345.678.901.234.567.890.123"
    for dialect in ("retail", "visit", "order"):
        assert _apply(spark, [long, "1.350", ""], lambda c: amounts.amount_double(c, dialect)) == [
            12345678901234567890123.0, 1350.0, None if dialect == "order" else 0.0]
    sums = spark.createDataFrame([(1e23,), (2.5,), (None,)], "v double").select(amounts.money_sum("v")).first()
    assert float(sums[0]) == 2.5
    assert _apply(spark, ["9" * 20 + "+", "9" * 17 + "K+", "2K+"], trends.traffic_number) == [None, None, 2000]
