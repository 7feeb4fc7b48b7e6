"""Date and time expressions: sheet date cells, visit codes and the UTC+7 business calendar.

Everything is computed from epoch microseconds so that results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import as_col, strip

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Serial day numbers accepted as spreadsheet dates: above the days of a month, up to 9999-12-31.
SERIAL_MIN, SERIAL_MAX = 32, 2958465
SERIAL_EPOCH = "1899-12-30"


def ymd(y: Column, m: Column, d: Column) -> Column:
    """Date from text parts; null when the parts do not form a real calendar date."""
    return F.concat(F.lpad(y, 4, "0"), F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), F.lpad(d, 2, "0")).try_cast("date")


def _by_pattern(s: Column, pattern: str, ymd: str) -> Column:
    """Date from text of a pattern, whose groups `ymd` puts in order; null when it is no real calendar date."""
    return F.when(s.rlike(pattern), F.regexp_replace(s, pattern, ymd).try_cast("date"))


def cell_date(c: Column | str) -> Column:
    """Sheet date cell to a date.

    A whole number from 32 to 2958465 is a serial day counted from 1899-12-30; otherwise
    y-M-d, d/M/y, then d-M-y with a four-digit year. Impossible dates, text with a time of
    day and anything else give null.
    """
    s = strip(as_col(c))
    serial = F.when(s.rlike(r"^[0-9]{1,7}$"), s.cast("int"))
    from_serial = F.when(
        serial.between(SERIAL_MIN, SERIAL_MAX), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial)
    )
    return F.coalesce(
        from_serial,
        _by_pattern(s, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "$1-$2-$3"),
        _by_pattern(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1"),
        _by_pattern(s, r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "$3-$2-$1"),
    )


def month_day_date(month: Column | str, day: Column | str, year: int) -> Column:
    """Fallback date from a bare month (1-12) and day (1-31) cell in a fixed year."""
    m, d = strip(as_col(month)), strip(as_col(day))
    ok = m.rlike(r"^[0-9]{1,2}$") & d.rlike(r"^[0-9]{1,2}$")
    return F.when(ok, ymd(F.lit(str(year)), m, d))


def visit_code_date(c: Column | str) -> Column:
    """The six digits after '_BA' in a visit code, read as yymmdd of 20yy."""
    digits = F.regexp_extract(F.coalesce(as_col(c), F.lit("")), r"_BA([0-9]{6})", 1)
    return F.when(
        digits != "",
        ymd(F.concat(F.lit("20"), F.substring(digits, 1, 2)), F.substring(digits, 3, 2), F.substring(digits, 5, 2)),
    )


def iso_date(c: Column | str) -> Column:
    """A strict yyyy-MM-dd text to a date; null otherwise."""
    s = strip(as_col(c))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), s.try_cast("date"))


def local_micros(ts: Column | str, offset_hours: int) -> Column:
    return F.unix_micros(as_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)


def local_date(ts: Column | str, offset_hours: int = 7) -> Column:
    """Calendar date of an instant in a fixed-offset zone (UTC+7 by default)."""
    return F.date_from_unix_date(F.floor(local_micros(ts, offset_hours) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, offset_hours: int = 7) -> Column:
    return F.floor(F.pmod(local_micros(ts, offset_hours), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def day_start_ms(d: Column | str, offset_hours: int = 7) -> Column:
    """Epoch milliseconds of 00:00:00.000 local time of a date."""
    return F.unix_date(as_col(d)).cast("bigint") * F.lit(86_400_000) - F.lit(offset_hours * 3_600_000)


def to_minute(ts: Column | str) -> Column:
    """An instant cut to the whole minute."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def minutes_between(later: Column, earlier: Column) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def age_in_units(later: Column, earlier: Column, unit_minutes: int) -> Column:
    """max(1, round(elapsed / unit) + 1) with halves rounding up, in exact integer arithmetic."""
    mins = minutes_between(later, earlier)
    rounded = F.floor((mins * 2 + F.lit(unit_minutes)) / F.lit(2 * unit_minutes)).cast("bigint")
    return F.greatest(F.lit(1).cast("bigint"), rounded + 1)


def parse_instant(c: Column | str) -> Column:
    """ISO-like timestamp text (with or without zone, fraction or 'Z') read as UTC."""
    s = strip(as_col(c))
    return F.try_to_timestamp(F.regexp_replace(s, r"Z$", ""))
