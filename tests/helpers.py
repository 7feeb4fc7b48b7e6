"""Row comparison used by the tests: multisets of rows with floats compared to 6 digits."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = [
    "ad_insights", "ad_details", "sheet_rows", "chat_threads", "chat_messages", "trend_items",
    "retail_orders", "phone_ads", "ad_accounts", "segments", "sources", "match_rules",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else float(f"{v:.6g}")
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        s = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return s.replace("+00:00", "")
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def diff_report(a: Counter, b: Counter, n: int = 3) -> str:
    only_a, only_b = a - b, b - a
    lines = [f"only spark: {sum(only_a.values())}, only sql: {sum(only_b.values())}"]
    lines += [f"  S {r}" for r in list(only_a)[:n]]
    lines += [f"  D {r}" for r in list(only_b)[:n]]
    return "\n".join(lines)
