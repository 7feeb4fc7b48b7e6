"""Ratio-of-sums measures added to report rows.

Rounded measures divide as decimals so that rounding is exact half away from zero;
unrounded measures divide as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import as_col

_DEC_NUM = "decimal(30,4)"
_DEC_DEN = "decimal(20,0)"


def rounded_ratio(num: Column | str, den: Column | str, decimals: int, scale: float = 1) -> Column:
    """round(num / den * scale, decimals), half away from zero; null when den is 0 or null."""
    n = as_col(num).cast(_DEC_NUM)
    if scale != 1:
        n = (n * F.lit(scale).cast("decimal(10,0)")).cast(_DEC_NUM)
    d = as_col(den).cast(_DEC_DEN)
    q = F.try_divide(n, F.when(d != 0, d))
    return F.round(q, decimals).cast("double")


def money_ratio(num: Column | str, den: Column | str, decimals: int, scale: float = 1) -> Column:
    """As `rounded_ratio` for a money denominator (spend or revenue)."""
    n = as_col(num).cast(_DEC_NUM)
    if scale != 1:
        n = (n * F.lit(scale).cast("decimal(10,0)")).cast(_DEC_NUM)
    d = as_col(den).cast(_DEC_NUM)
    q = F.try_divide(n, F.when(d != 0, d))
    return F.round(q, decimals).cast("double")


def truncated_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den truncated toward zero to a bigint; null when den is 0 or null."""
    n = as_col(num).cast(_DEC_NUM)
    d = as_col(den).cast(_DEC_DEN)
    return F.try_divide(n, F.when(d != 0, d)).cast("bigint")


def plain_ratio(num: Column | str, den: Column | str, zero: float | None = None) -> Column:
    """Unrounded double num / den. A denominator at or below 0 (or null) gives `zero`."""
    n = as_col(num).cast("double")
    d = as_col(den).cast("double")
    out = F.when(d > 0, n / d)
    return out if zero is None else F.coalesce(out, F.lit(zero))
