"""Ordered keyword rules compiled into column expressions.

Rule tables are configuration of fixed size. They are collected once, whole, and turned into a CASE chain in priority order, so matching text against them is a
projection inside generated code: no join, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_rows(rules: DataFrame, rule_set: str, fields: tuple[str, ...] = ()) -> list[dict]:
    """Rows of one rule set, lowest priority first (repeated rows counted once)."""
    cols = ["priority", "keyword", *fields]
    picked = rules.filter(F.col("rule_set") == rule_set).select(*cols).distinct()
    rows = [r.asDict() for r in picked.collect()]
    return sorted(rows, key=lambda r: (r["priority"], r["keyword"]))


def keywords(rules: DataFrame, rule_set: str) -> list[str]:
    return [r["keyword"] for r in rule_rows(rules, rule_set) if r["keyword"] is not None]


def first_match(text: Column, rows: list[dict], fields: tuple[str, ...]) -> Column:
    """Struct of `fields` from the first rule (in list order) whose keyword `text` contains;
    null when none matches."""
    out = None
    for r in rows:
        value = F.struct(*[F.lit(r[f]).cast("string").alias(f) for f in fields])
        hit = F.contains(text, F.lit(r["keyword"]))
        out = F.when(hit, value) if out is None else out.when(hit, value)
    if out is None:
        return F.lit(None).cast("struct<" + ",".join(f"{f}:string" for f in fields) + ">")
    return out
