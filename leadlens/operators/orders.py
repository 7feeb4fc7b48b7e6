"""Retail orders: attribution to ads through the phones seen on retail ads, and organic orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import amounts, rules, text

ORDERED_RESULT = "đặt đơn"  # contact result meaning the customer placed an order
FALLBACK_SEGMENT = "OTHER"


def phone_ad_index(phone_ads: DataFrame) -> DataFrame:
    """One row per digits-only phone: the greatest non-empty ad id and segment seen with it.

    Taking the greatest per raw phone and then per digits gives the same result as taking
    it over all raw phones that share the digits, so one aggregate suffices.
    """
    ad = text.blank_to_null("ad_id")
    seg = text.blank_to_null("segment_code")
    return (
        phone_ads.select(text.digits_only("phone").alias("phone_digits"), ad.alias("ad_id"), seg.alias("segment"))
        .filter(F.col("phone_digits") != "")
        .groupBy("phone_digits")
        .agg(F.max("ad_id").alias("ad_id"), F.max("segment").alias("segment"))
    )


def typed_orders(orders: DataFrame) -> DataFrame:
    amount = amounts.amount("amount_text", "order")
    return orders.select(
        "order_date",
        text.digits_only("phone").alias("phone_digits"),
        "contact_result",
        "channel",
        amount.alias("amount"),
    )


def attribute_orders(orders: DataFrame, phone_ads: DataFrame, match_rules: DataFrame) -> DataFrame:
    """Dated orders joined on digits-only phone to the ads and segments seen with that phone."""
    channel_rules = rules.rule_rows(match_rules, "channel_segment", ("segment_code",))
    by_channel = None
    for r in channel_rules:
        hit = F.col("channel") == F.lit(r["keyword"])
        by_channel = F.when(hit, F.lit(r["segment_code"])) if by_channel is None else by_channel.when(
            hit, F.lit(r["segment_code"])
        )
    by_channel = by_channel if by_channel is not None else F.lit(None).cast("string")
    o = typed_orders(orders).filter(F.col("order_date").isNotNull() & (F.col("phone_digits") != ""))
    j = o.join(phone_ad_index(phone_ads), "phone_digits", "inner")
    is_buyer = (F.lower(text.strip(F.coalesce("contact_result", F.lit("")))) == ORDERED_RESULT) | F.coalesce(
        F.col("amount") > 0, F.lit(False)
    )
    return j.select(
        "order_date",
        "phone_digits",
        "ad_id",
        F.coalesce(F.col("segment"), by_channel, F.lit(FALLBACK_SEGMENT)).alias("segment_code"),
        "contact_result",
        F.col("amount").cast("double").alias("amount"),
        is_buyer.alias("is_buyer"),
    )


def order_totals(attributed: DataFrame) -> DataFrame:
    """Per (ad, day, segment): distinct phones, distinct buying phones and revenue.

    Orders are first reduced to one row per phone within each group, so both distinct
    counts become plain counts.
    """
    per_phone = attributed.groupBy("ad_id", "order_date", "segment_code", "phone_digits").agg(
        F.bool_or("is_buyer").alias("buyer"), amounts.money_sum("amount").alias("revenue")
    )
    return per_phone.groupBy("ad_id", F.col("order_date").alias("date"), "segment_code").agg(
        F.count("*").cast("bigint").alias("phones"),
        F.count_if("buyer").cast("bigint").alias("buyers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def organic_orders(orders: DataFrame, phone_ads: DataFrame) -> DataFrame:
    """Daily totals of paid orders whose phone never appears with a non-empty ad id."""
    with_ad = (
        phone_ads.filter(text.blank_to_null("ad_id").isNotNull())
        .select(text.digits_only("phone").alias("phone_digits"))
        .filter(F.col("phone_digits") != "")
        .distinct()
    )
    o = typed_orders(orders).filter(
        F.col("order_date").isNotNull() & (F.col("phone_digits") != "") & F.coalesce(F.col("amount") > 0, F.lit(False))
    )
    organic = o.join(with_ad, "phone_digits", "left_anti")
    per_phone = organic.groupBy("order_date", "phone_digits").agg(
        F.count("*").alias("n"), amounts.money_sum("amount").alias("revenue")
    )
    return per_phone.groupBy("order_date").agg(
        F.count("*").cast("bigint").alias("phones"),
        F.count("*").cast("bigint").alias("buyers"),
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
