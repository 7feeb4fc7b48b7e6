"""Text cleaning expressions shared by every job.

All helpers return Spark Columns built from built-in functions, so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode white space (tabs and no-break spaces included), as \s with (?U) in a Java regex.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_ANY_WS = r"(?U)\s+"


def _accent_table() -> tuple[str, str]:
    """Pairs (accented lower-case letter, its base letter) for the Latin blocks.

    Built from the Unicode database so that every precomposed Vietnamese letter is covered
    without a hand-written list; 'đ' has no decomposition and is added explicitly.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]
    for lo, hi in ranges:
        for code in range(lo, hi + 1):
            ch = chr(code)
            if ch != ch.lower():
                continue
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
            if base != ch and len(base) == 1 and base.isascii():
                src.append(ch)
                dst.append(base)
    src.append("đ")
    dst.append("d")
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Null when the trimmed text is empty, else the trimmed text."""
    return F.nullif(strip(c), F.lit(""))


def fold(c: Column | str) -> Column:
    """Lower case, accents removed, 'đ' to 'd'. White space is left as it is."""
    lowered = F.lower(as_col(c))
    return F.regexp_replace(F.translate(lowered, ACCENTED, UNACCENTED), r"\p{M}+", "")


def fold_collapsed(c: Column | str) -> Column:
    """`fold`, then runs of white space to one space, then trimmed."""
    return strip(F.regexp_replace(fold(c), _ANY_WS, " "))


def lower_collapsed(c: Column | str) -> Column:
    """Lower case, runs of white space to one space, trimmed; accents stay."""
    return strip(F.regexp_replace(F.lower(as_col(c)), _ANY_WS, " "))


def clean_phone(c: Column | str) -> Column:
    """Contact join key from raw phone text.

    Trim; drop a trailing '.0'; keep digits; prefix 0 to nine digits not starting with 0;
    turn a leading 84 into 0 when there are eleven digits. Null input gives ''.
    Each step references the previous one once, so nesting stays linear in size.
    """
    s = F.regexp_replace(strip(F.coalesce(as_col(c), F.lit(""))), r"\.0$", "")
    d = F.regexp_replace(s, r"[^0-9]", "")
    d = F.regexp_replace(d, r"^([1-9][0-9]{8})$", "0$1")
    return F.regexp_replace(d, r"^84([0-9]{9})$", "0$1")


def digits_only(c: Column | str) -> Column:
    """All non-digits removed; null input gives ''."""
    return F.regexp_replace(F.coalesce(as_col(c), F.lit("")), r"[^0-9]", "")


def clean_ad_id(c: Column | str, keep_text: bool) -> Column:
    """Ad join key: trim, drop leading apostrophes, take the first run of six or more digits.

    Without such a run the ad side (`keep_text=True`) keeps the trimmed text and the sheet
    side gives ''. Null input gives ''.
    """
    s = F.regexp_replace(strip(F.coalesce(as_col(c), F.lit(""))), r"^'+", "")
    if keep_text:
        return F.regexp_replace(s, r"(?s)^.*?([0-9]{6,}).*$", "$1")
    return F.regexp_extract(s, r"([0-9]{6,})", 1)


def split_parts(c: Column | str, keep_empty: bool) -> Column:
    """Split on '_' with parts trimmed; empty parts dropped unless `keep_empty`."""
    parts = F.transform(F.split(F.coalesce(as_col(c), F.lit("")), "_"), lambda p: strip(p))
    return parts if keep_empty else F.filter(parts, lambda p: p != "")


def part_or_blank(parts: Column, i: int) -> Column:
    return F.coalesce(F.get(parts, i), F.lit(""))


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when `text` contains any keyword (plain substring, no pattern)."""
    if not keywords:
        return F.lit(False)
    listed = F.array(*map(F.lit, keywords))
    # As an element, the text is computed once and not again for each keyword.
    return F.coalesce(F.exists(F.array(text), lambda t: F.exists(listed, lambda k: F.contains(t, k))), F.lit(False))
