"""Money and number parsing under the three text dialects found in the inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import as_col, strip

# Exact money type: sums do not depend on partitioning; reports cast to double on output.
MONEY = "decimal(26,4)"
# Wide enough for the sum of a whole table of money values.
MONEY_SUM = "decimal(30,4)"

_WHOLE = r"^[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parsed(c: Column | str, dialect: str, kind: str) -> Column:
    s = strip(as_col(c))
    whole_or_zero = lambda t: F.when(t.rlike(_WHOLE), t.try_cast(kind)).otherwise(F.lit(0).cast(kind))
    if dialect == "retail":
        return whole_or_zero(F.replace(s, F.lit("."), F.lit("")))
    if dialect == "visit":
        t = F.regexp_replace(s, r"[.,]", "")
        phone_like = (F.length(t) >= 9) & t.startswith("0")
        return F.when(phone_like, F.lit(0).cast(kind)).otherwise(whole_or_zero(t))
    if dialect == "order":
        t = strip(F.regexp_replace(F.regexp_replace(s, r"[.,]", ""), r"\s?đ$", ""))
        return F.when(t.rlike(_NUMBER), t.try_cast(kind))
    raise ValueError(f"unknown amount dialect {dialect!r}")


def amount(c: Column | str, dialect: str) -> Column:
    """Parse money text as exact money; null beyond 22 digits before the point.

    retail: dots removed; a whole number, else 0.
    visit:  dots and commas removed; 9+ characters starting with 0 (a phone) is 0; a whole
            number, else 0.
    order:  dots, commas and a trailing ' đ' or 'đ' removed; a number, else null.
    """
    return _parsed(c, dialect, MONEY)


def amount_double(c: Column | str, dialect: str) -> Column:
    """Parse money text as `amount` does, into a double, which also holds numbers of any length."""
    return _parsed(c, dialect, "double")


def number(c: Column | str) -> Column:
    """Numeric text as exact money; null when null or not a plain number."""
    s = strip(as_col(c))
    return F.when(s.rlike(_NUMBER), s.try_cast(MONEY))


def integer(c: Column | str) -> Column:
    """Numeric text as a bigint, truncating any decimal part; null when not numeric or too large."""
    s = strip(as_col(c))
    return F.when(s.rlike(_NUMBER), s.try_cast("decimal(38,6)")).try_cast("bigint")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column (double or decimal). Null counts as 0, as does what no money column can hold."""
    return F.coalesce(F.sum(as_col(c).try_cast(MONEY)).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))
