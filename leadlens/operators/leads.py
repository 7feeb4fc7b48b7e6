"""Leads from hand-kept sheets: parsing each layout, visits, touches, attribution and owners.

Sheet rows arrive as (source_id, tab, row_no, cells). The layout of a tab comes from the
`sources` table, so one job reads every workbook; cells are addressed by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import amounts, dates, rules, text
from leadlens.sources.tables import materialize

# Layout widths of the sheet tabs; centre tabs gained one column in 2026.
LAYOUT_WIDTH = {"owner_page": 14, "retail": 34, "visits_shifted": 5}
CENTRE_WIDTH = {"default": 12, 2026: 13}
LEAD_LAYOUTS = ("owner_page", "retail", "centre")
VISIT_LAYOUTS = ("visits_header", "visits_shifted")

# Header fragments that locate the phone and revenue columns of a visit tab.
PHONE_HEADERS = ("so_dien_thoai", "so dien thoai", "sdt")
REVENUE_HEADERS = ("thanh_tien", "thanh tien", "doanh thu")
DEFAULT_PHONE_COL, DEFAULT_REVENUE_COL = 0, 6

# Year used when an owner sheet only gives a month and a day.
FALLBACK_YEAR = 2026
ARRIVAL_WINDOW_DAYS = 30
TOUCH_LOOKBACK_DAYS = 90

LEAD_KEY = ["source_id", "tab", "row_no"]


def cell(i: int | Column) -> Column:
    """Cell at a zero-based position; a missing cell reads ''."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.coalesce(F.get(F.col("cells"), idx), F.lit(""))


def first_nonblank(*cols: Column) -> Column:
    return F.coalesce(*[text.blank_to_null(c) for c in cols], F.lit(""))


# ---------------------------------------------------------------------------
# Grid
# ---------------------------------------------------------------------------


def sheet_sources(sources: DataFrame) -> DataFrame:
    """Sheet tabs with their layout and defaults, one row per (source_id, tab)."""
    return sources.filter(F.col("kind") == "sheet").select(
        "source_id", "tab", "layout", "year", "priority",
        F.col("page_id").alias("tab_page_id"), F.col("owner").alias("tab_owner"),
        F.col("segment_code").alias("tab_segment"), "line",
    ).dropDuplicates(["source_id", "tab"])


def layout_rows(sheet_rows: DataFrame, sources: DataFrame, layouts: tuple[str, ...] | None = None,
                include_header: bool = False) -> DataFrame:
    """Sheet rows of known tabs with their layout columns; the header (row 1) is skipped.

    Rows that already carry their tab's layout columns (a staged grid) are only filtered.
    """
    if "layout" in sheet_rows.columns:
        rows = sheet_rows if layouts is None else sheet_rows.filter(F.col("layout").isin(*layouts))
        return rows if include_header else rows.filter(F.col("row_no") > 1)
    tabs = sheet_sources(sources)
    if layouts is not None:
        tabs = tabs.filter(F.col("layout").isin(*layouts))
    rows = sheet_rows if include_header else sheet_rows.filter(F.col("row_no") > 1)
    return rows.join(tabs, ["source_id", "tab"], "inner")


def header_widths(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter(F.col("row_no") == 1).groupBy("source_id", "tab").agg(
        F.max(F.size("cells")).alias("header_width")
    )


def read_sheet_grid(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Data rows of known tabs padded with '' to their layout width; longer rows kept whole."""
    rows = layout_rows(sheet_rows, sources)
    rows = rows.join(header_widths(sheet_rows), ["source_id", "tab"], "left")
    width = (
        F.when(F.col("layout") == "owner_page", LAYOUT_WIDTH["owner_page"])
        .when(F.col("layout") == "retail", LAYOUT_WIDTH["retail"])
        .when(F.col("layout") == "visits_shifted", LAYOUT_WIDTH["visits_shifted"])
        .when((F.col("layout") == "centre") & (F.col("year") == 2026), CENTRE_WIDTH[2026])
        .when(F.col("layout") == "centre", CENTRE_WIDTH["default"])
        .when(F.col("layout") == "visits_header", F.coalesce("header_width", F.lit(0)))
        .otherwise(F.size("cells"))
    )
    pad = F.greatest(width - F.size("cells"), F.lit(0))
    return rows.select(
        *LEAD_KEY, "layout", F.concat(F.col("cells"), F.array_repeat(F.lit(""), pad)).alias("cells")
    )


# ---------------------------------------------------------------------------
# Status flags
# ---------------------------------------------------------------------------


class StatusRules:
    """Booking and arrival keywords (already folded) from the rule table."""

    def __init__(self, match_rules: DataFrame):
        self.booking = rules.keywords(match_rules, "booking_status")
        self.arrival = rules.keywords(match_rules, "arrival_status")

    def is_booking(self, c: Column) -> Column:
        return text.contains_any(text.fold_collapsed(F.coalesce(c, F.lit(""))), self.booking)

    def is_arrival(self, c: Column) -> Column:
        return text.contains_any(text.fold_collapsed(F.coalesce(c, F.lit(""))), self.arrival)


def flag_statuses(sheet_rows: DataFrame, sources: DataFrame, match_rules: DataFrame) -> DataFrame:
    """Distinct raw status texts with their folded form and booking and arrival flags."""
    rows = layout_rows(sheet_rows, sources, ("owner_page", "centre"))
    booking_cell = F.when(F.col("year") == 2026, F.get("cells", 12)).otherwise(F.get("cells", 11))
    raw = rows.select(
        F.explode(
            F.when(F.col("layout") == "owner_page", F.array(F.get("cells", 11), F.get("cells", 12))).otherwise(
                F.array(booking_cell)
            )
        ).alias("raw")
    ).filter(F.col("raw").isNotNull()).distinct()
    st = StatusRules(match_rules)
    return raw.select(
        "raw",
        text.fold_collapsed("raw").alias("folded"),
        st.is_booking(F.col("raw")).alias("is_booking"),
        st.is_arrival(F.col("raw")).alias("is_arrival"),
    )


# ---------------------------------------------------------------------------
# Lead layouts
# ---------------------------------------------------------------------------


def page_lead_date() -> Column:
    return F.coalesce(
        dates.cell_date(cell(7)),
        dates.cell_date(cell(9)),
        dates.month_day_date(cell(8), cell(9), FALLBACK_YEAR),
    )


def page_rows(sheet_rows: DataFrame, sources: DataFrame, status: StatusRules) -> DataFrame:
    """Every owner-page data row parsed, dated or not."""
    rows = layout_rows(sheet_rows, sources, ("owner_page",))
    return rows.select(
        *LEAD_KEY,
        "priority", "tab_page_id", "tab_owner", "tab_segment", "line",
        text.strip(cell(0)).alias("subscriber_id"),
        text.clean_phone(first_nonblank(cell(4), cell(3), cell(10))).alias("phone"),
        text.clean_ad_id(first_nonblank(cell(6), cell(13)), keep_text=False).alias("ad_id"),
        page_lead_date().alias("lead_date"),
        text.strip(cell(11)).alias("booking_status"),
        text.strip(cell(12)).alias("arrival_status"),
        status.is_booking(cell(11)).alias("is_booking"),
        status.is_arrival(cell(12)).alias("is_arrival"),
        F.lit(0.0).alias("revenue"),
        F.lit("").alias("channel"),
    )


PAGE_LEAD_COLUMNS = [
    "source_id", "tab", "row_no", "subscriber_id", "phone", "ad_id", "lead_date", "booking_status",
    "arrival_status", "is_booking", "is_arrival", "revenue",
]


def page_leads(sheet_rows: DataFrame, sources: DataFrame, match_rules: DataFrame) -> DataFrame:
    rows = page_rows(sheet_rows, sources, StatusRules(match_rules))
    return rows.filter(F.col("lead_date").isNotNull()).select(*PAGE_LEAD_COLUMNS)


def retail_rows(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    rows = layout_rows(sheet_rows, sources, ("retail",))
    product = text.strip(cell(19))
    return rows.select(
        *LEAD_KEY,
        "priority", "tab_page_id", "tab_owner", "tab_segment", "line",
        dates.cell_date(cell(1)).alias("lead_date"),
        text.clean_phone(cell(3)).alias("phone"),
        text.strip(cell(7)).alias("channel"),
        F.when((product != "") & (product != "0"), F.lit("VT")).otherwise(F.lit("BA")).alias("segment_code"),
        amounts.amount_double(cell(22), "retail").alias("revenue"),
        F.lit("").alias("ad_id"),
        F.lit(False).alias("is_booking"),
        F.lit(False).alias("is_arrival"),
    )


def retail_leads(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    rows = retail_rows(sheet_rows, sources)
    return rows.filter(F.col("lead_date").isNotNull() & (F.col("phone") != "")).select(
        *LEAD_KEY, "lead_date", "phone", "channel", "segment_code", "revenue", "ad_id", "is_booking", "is_arrival"
    )


def centre_rows(sheet_rows: DataFrame, sources: DataFrame, status: StatusRules) -> DataFrame:
    rows = layout_rows(sheet_rows, sources, ("centre",))
    booking = text.strip(F.when(F.col("year") == 2026, cell(12)).otherwise(cell(11)))
    return rows.select(
        *LEAD_KEY,
        "priority", "tab_page_id", "tab_owner", "tab_segment", "line",
        dates.cell_date(cell(1)).alias("lead_date"),
        text.clean_phone(cell(3)).alias("phone"),
        text.strip(cell(6)).alias("channel"),
        booking.alias("booking_status"),
        status.is_booking(booking).alias("is_booking"),
        F.col("tab_segment").alias("segment_code"),
    )


def centre_leads(sheet_rows: DataFrame, sources: DataFrame, match_rules: DataFrame) -> DataFrame:
    rows = centre_rows(sheet_rows, sources, StatusRules(match_rules))
    return rows.filter(F.col("lead_date").isNotNull() & (F.col("phone") != "")).select(
        *LEAD_KEY, "lead_date", "phone", "channel", "booking_status", "is_booking", "segment_code"
    )


def lead_rejects(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Data rows of the lead tabs that become no lead, as read, with the reason: 'empty' (no cell
    holds text), 'no_date', or on retail and centre tabs 'no_phone'."""
    rows = layout_rows(sheet_rows, sources, LEAD_LAYOUTS)
    is_page = F.col("layout") == "owner_page"
    has_date = F.when(is_page, page_lead_date().isNotNull()).otherwise(dates.cell_date(cell(1)).isNotNull())
    filled = F.exists("cells", lambda c: F.coalesce(text.strip(c) != "", F.lit(False)))
    reason = (
        F.when(~F.coalesce(filled, F.lit(False)), "empty")
        .when(~has_date, "no_date")
        .when(~is_page & (text.clean_phone(cell(3)) == ""), "no_phone")
    )
    return rows.select(*LEAD_KEY, "layout", reason.alias("reason"), "cells").filter(F.col("reason").isNotNull())


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("source_id", "tab", "layout", "reason").agg(F.count("*").alias("rows"))


# ---------------------------------------------------------------------------
# Visits
# ---------------------------------------------------------------------------


def visit_code() -> Column:
    return text.strip(F.when(F.col("layout") == "visits_shifted", cell(1)).otherwise(cell(0)))


def dedupe_visits(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """First row (smallest row_no) of each visit code within a visit tab, with its cells.

    Blank codes are dropped. The first row wins even if a later one has a better phone.
    """
    rows = layout_rows(sheet_rows, sources, VISIT_LAYOUTS)
    return (
        rows.select("source_id", "tab", "layout", visit_code().alias("visit_code"), "row_no", "cells")
        .filter(F.col("visit_code") != "")
        .groupBy("source_id", "tab", "layout", "visit_code")
        .agg(F.min(F.struct("row_no", "cells")).alias("_first"))
        .select("source_id", "tab", "layout", "visit_code", F.col("_first.row_no").alias("row_no"),
                F.col("_first.cells").alias("cells"))
    )


def visit_columns(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Per visits_header tab: the phone and revenue column positions found in its header."""
    tabs = sheet_sources(sources).filter(F.col("layout") == "visits_header").select("source_id", "tab")
    headers = sheet_rows.filter(F.col("row_no") == 1).join(tabs, ["source_id", "tab"], "inner")
    h = F.lower(text.strip(F.col("h")))
    is_phone = text.contains_any(h, list(PHONE_HEADERS))
    is_rev = text.contains_any(h, list(REVENUE_HEADERS)) & ~is_phone
    return (
        headers.select("source_id", "tab", F.posexplode("cells").alias("pos", "h"))
        .groupBy("source_id", "tab")
        .agg(
            F.max(F.when(is_phone, F.col("pos"))).alias("phone_col"),
            F.max(F.when(is_rev, F.col("pos"))).alias("revenue_col"),
        )
        .select(
            "source_id", "tab",
            F.coalesce("phone_col", F.lit(DEFAULT_PHONE_COL)).alias("phone_col"),
            F.coalesce("revenue_col", F.lit(DEFAULT_REVENUE_COL)).alias("revenue_col"),
        )
    )


VISIT_COLUMNS = ["source_id", "tab", "row_no", "visit_code", "phone", "visit_date", "revenue"]


def visits_by_header(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    firsts = dedupe_visits(sheet_rows, sources).filter(F.col("layout") == "visits_header")
    cols = visit_columns(sheet_rows, sources)
    rows = firsts.join(cols, ["source_id", "tab"], "left").na.fill(
        {"phone_col": DEFAULT_PHONE_COL, "revenue_col": DEFAULT_REVENUE_COL}
    )
    return rows.select(
        "source_id", "tab", "row_no", "visit_code",
        text.clean_phone(cell(F.col("phone_col"))).alias("phone"),
        dates.visit_code_date("visit_code").alias("visit_date"),
        amounts.amount_double(cell(F.col("revenue_col")), "visit").alias("revenue"),
    ).filter(F.col("phone") != "")


def repair_shifted_visits(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Visit rows of the older tab, where phone and amount are sometimes one cell right."""
    firsts = dedupe_visits(sheet_rows, sources).filter(F.col("layout") == "visits_shifted")
    p2, p3 = text.clean_phone(cell(2)), text.clean_phone(cell(3))
    shifted = (p3 != "") & ((p3 == p2) | (p3.startswith("0") & (F.length(p3) >= 9)))
    phone = F.when(shifted, p3).when(p2 != "", p2).otherwise(p3)
    raw_amount = F.when(shifted, cell(4)).otherwise(cell(3))
    return firsts.select(
        "source_id", "tab", "row_no", "visit_code",
        phone.alias("phone"),
        dates.visit_code_date("visit_code").alias("visit_date"),
        amounts.amount_double(raw_amount, "visit").alias("revenue"),
    ).filter(F.col("phone") != "")


def all_visits(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    return visits_by_header(sheet_rows, sources).unionByName(repair_shifted_visits(sheet_rows, sources))


def match_visits(leads: DataFrame, visits: DataFrame, days: int = ARRIVAL_WINDOW_DAYS) -> DataFrame:
    """Interval join: visits by the same phone dated from lead_date to lead_date + days.

    Visits are first summed per (phone, day) and leads reduced to distinct (phone, day).
    Time is cut into bins as long as the window, so a lead day meets the visit days of two
    bins, by an equi-join on (phone, bin). A phone that holds a large share of rows is spread
    over its bins, which hold a bounded number of days each, instead of landing in one task.
    The result joins back on (phone, lead_date).
    """
    bin_of = lambda day: F.floor(F.unix_date(day) / (days + 1))
    visit_days = (
        visits.filter(F.col("visit_date").isNotNull() & (F.col("phone") != ""))
        .groupBy("phone", "visit_date")
        .agg(F.count("*").alias("n"), amounts.money_sum("revenue").alias("rev"))
    )
    lead_days = leads.filter(F.col("phone") != "").select("phone", "lead_date").distinct()
    window = lead_days.select(
        "phone", "lead_date",
        F.explode(F.sequence(bin_of(F.col("lead_date")), bin_of(F.date_add("lead_date", days)))).alias("bin"),
    )
    per_day = (
        window.join(visit_days.withColumn("bin", bin_of(F.col("visit_date"))), ["phone", "bin"], "inner")
        .filter(F.col("visit_date").between(F.col("lead_date"), F.date_add("lead_date", days)))
        .groupBy("phone", "lead_date")
        .agg(F.sum("n").alias("n_visits"), F.sum("rev").alias("revenue"))
    )
    out = leads.join(per_day, ["phone", "lead_date"], "left")
    return out.select(
        *LEAD_KEY,
        F.coalesce(F.col("n_visits") > 0, F.lit(False)).alias("is_arrival"),
        F.coalesce("n_visits", F.lit(0)).cast("bigint").alias("n_visits"),
        F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Touches, attribution and owners
# ---------------------------------------------------------------------------


def touches(pages: DataFrame) -> DataFrame:
    """Owner-page rows (dated or not) carrying both a phone and an ad id."""
    return pages.filter((F.col("phone") != "") & (F.col("ad_id") != ""))


def _latest_touch(*also: str, when: Column | None = None) -> Column:
    """The last touch in reading order (source priority, then row number), of those that meet `when`,
    with the columns `also`.

    A max over a struct aggregates partially on each task, so a phone holding many touches
    never gathers them in one place.
    """
    touch = F.struct("priority", "row_no", "ad_id", "subscriber_id", "source_id", *also)
    return F.max(touch if when is None else F.when(when, touch))


def last_touch(touch_rows: DataFrame) -> DataFrame:
    """Per phone, the ad, subscriber and sheet of its last touch."""
    return touch_rows.groupBy("phone").agg(_latest_touch().alias("_t")).select(
        "phone", "_t.ad_id", "_t.subscriber_id", "_t.source_id"
    )


def touch_window(leads: DataFrame, start=None, end=None, lookback_days: int = TOUCH_LOOKBACK_DAYS) -> Column:
    """Whether a touch is dated from `lookback_days` before the leads' first day to their last."""
    if start is None or end is None:
        # Two scalars: the load range of the leads themselves.
        bounds = leads.agg(F.min("lead_date").alias("lo"), F.max("lead_date").alias("hi")).first()
        start = start if start is not None else bounds["lo"]
        end = end if end is not None else bounds["hi"]
    day = lambda d: F.lit(None if d is None else str(d)).cast("date")
    return F.col("lead_date").between(F.date_sub(day(start), lookback_days), day(end))


def attribute_leads(leads: DataFrame, touch_rows: DataFrame, start=None, end=None,
                    lookback_days: int = TOUCH_LOOKBACK_DAYS) -> DataFrame:
    """Each lead's winning touch by phone among touches dated start - lookback to end."""
    won = last_touch(touch_rows.filter(touch_window(leads, start, end, lookback_days)))
    return leads.join(won.withColumnRenamed("source_id", "touch_source"), "phone", "left").select(
        *LEAD_KEY, "phone", "ad_id", "subscriber_id", "touch_source"
    )


def alias_owner(channel: Column, match_rules: DataFrame) -> Column:
    """Owner and segment of the first alias (in priority order) that the folded text contains."""
    fields = ("owner", "segment_code")
    return rules.first_match(text.fold(channel), rules.rule_rows(match_rules, "owner_alias", fields), fields)


def resolve_aliases(channels: DataFrame, match_rules: DataFrame) -> DataFrame:
    """Distinct channel texts mapped to an owner by the first alias (in priority order)
    contained in the folded text; null when none matches."""
    hit = alias_owner(F.col("channel"), match_rules)
    return channels.select("channel").distinct().select(
        "channel", hit["owner"].alias("owner"), hit["segment_code"].alias("segment_code")
    )


def owner_pages(sources: DataFrame) -> DataFrame:
    """Each owner's fan page: the page source with the lowest priority."""
    return (
        sources.filter((F.col("kind") == "page") & F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(F.min(F.struct("priority", "page_id")).alias("_p"))
        .select(F.col("owner").alias("alias_owner"), F.col("_p.page_id").alias("alias_page_id"))
    )


STACK_COLUMNS = [
    "layout", *LEAD_KEY, "priority", "lead_date", "phone", "ad_id", "subscriber_id", "channel",
    "booking_status", "arrival_status", "is_booking", "is_arrival", "revenue", "lead_segment",
    "tab_page_id", "tab_owner", "tab_segment", "line",
]


def stacked_lead_rows(sheet_rows: DataFrame, sources: DataFrame, status: StatusRules,
                      pages: DataFrame | None = None, keep_undated_pages: bool = False) -> DataFrame:
    """Leads of all three layouts in one frame, with their tab defaults. With
    `keep_undated_pages`, owner-page rows without a date are kept too (they are touches)."""
    if pages is None:
        pages = page_rows(sheet_rows, sources, status)
    if not keep_undated_pages:
        pages = pages.filter(F.col("lead_date").isNotNull())
    p = pages.select(
        F.lit("owner_page").alias("layout"), *LEAD_KEY, "priority", "lead_date", "phone", "ad_id", "subscriber_id",
        "channel", "booking_status", "arrival_status", "is_booking", "is_arrival",
        F.col("revenue").cast("double").alias("revenue"), F.col("tab_segment").alias("lead_segment"),
        "tab_page_id", "tab_owner", "tab_segment", "line",
    )
    r = retail_rows(sheet_rows, sources).filter(F.col("lead_date").isNotNull() & (F.col("phone") != "")).select(
        F.lit("retail").alias("layout"), *LEAD_KEY, "priority", "lead_date", "phone", "ad_id",
        F.lit(None).cast("string").alias("subscriber_id"), "channel",
        F.lit("").alias("booking_status"), F.lit("").alias("arrival_status"), "is_booking", "is_arrival",
        "revenue", F.col("segment_code").alias("lead_segment"), "tab_page_id", "tab_owner", "tab_segment", "line",
    )
    c = centre_rows(sheet_rows, sources, status).filter(
        F.col("lead_date").isNotNull() & (F.col("phone") != "")
    ).select(
        F.lit("centre").alias("layout"), *LEAD_KEY, "priority", "lead_date", "phone", F.lit("").alias("ad_id"),
        F.lit(None).cast("string").alias("subscriber_id"), "channel", "booking_status",
        F.lit("").alias("arrival_status"), "is_booking", F.lit(False).alias("is_arrival"),
        F.lit(0.0).alias("revenue"), F.col("segment_code").alias("lead_segment"),
        "tab_page_id", "tab_owner", "tab_segment", "line",
    )
    return p.unionByName(r).unionByName(c).select(*STACK_COLUMNS)


LEAD_COLUMNS = [
    "source_id", "tab", "row_no", "lead_date", "phone", "ad_id", "subscriber_id", "touch_source", "page_id",
    "owner", "segment_code", "segment_name", "line", "booking_status", "arrival_status", "is_booking",
    "is_arrival", "revenue",
]


def assemble_leads(sheet_rows: DataFrame, sources: DataFrame, match_rules: DataFrame,
                   segments: DataFrame) -> DataFrame:
    """The stored lead table with touch attribution, owner assignment and visit matching.

    Returns every lead column plus `owner_from` (which option gave the owner).
    """
    status = StatusRules(match_rules)
    # The sheet rows of known tabs, joined once to their layout, feed every parser; the
    # parsed rows of all layouts feed the touches, the window bounds, visits and owners.
    # Both are written once to the checkpoint folder, so the sheets are read and parsed once
    # and later stages restart from compact rows.
    sheet_rows = materialize(layout_rows(sheet_rows, sources, include_header=True), "sheet-grid")
    parsed = materialize(
        stacked_lead_rows(sheet_rows, sources, status, page_rows(sheet_rows, sources, status), keep_undated_pages=True),
        "lead-rows",
    )
    # Every owner-page row (dated or not) can be a touch; only dated ones are leads.
    pages = parsed.filter(F.col("layout") == "owner_page")
    stack = parsed.filter((F.col("layout") != "owner_page") | F.col("lead_date").isNotNull())

    # Visits credit centre leads only.
    centre = stack.filter(F.col("layout") == "centre").select(*LEAD_KEY, "phone", "lead_date")
    visits = match_visits(centre, all_visits(sheet_rows, sources)).select(
        *LEAD_KEY, F.col("is_arrival").alias("_v_arrival"), F.col("revenue").alias("_v_revenue")
    )

    # One pass over the touches gives the last one of all, which supplies the ad id, and the last
    # one within the lookback window of the retail and centre leads, which supplies the owner.
    dated = touch_window(stack.filter(F.col("layout") != "owner_page"))
    touch = touches(pages).groupBy("phone").agg(_latest_touch().alias("_t"), _latest_touch("tab", when=dated).alias("_o")).select(
        "phone", F.col("_t.ad_id").alias("_t_ad"), F.col("_t.subscriber_id").alias("_t_sub"),
        F.col("_t.source_id").alias("touch_source"), F.col("_o.source_id").alias("owner_source"),
        F.col("_o.tab").alias("owner_tab"),
    )
    tabs = sheet_sources(sources).select(
        F.col("source_id").alias("owner_source"), F.col("tab").alias("owner_tab"),
        F.col("tab_page_id").alias("_ts_page"), F.col("tab_owner").alias("_ts_owner"),
        F.col("tab_segment").alias("_ts_segment"),
    )
    segs = (
        segments.select(F.col("segment_code").alias("_sc"), F.col("segment_name").alias("_sn")).dropDuplicates(["_sc"])
    )

    # Leads without a phone have neither touches nor visits, so they skip the joins by phone; in one
    # of those they would all meet in a single task.
    reachable = (
        stack.filter(F.col("phone") != "")
        .join(visits, LEAD_KEY, "left")
        .join(touch, "phone", "left")
        .join(tabs, ["owner_source", "owner_tab"], "left")
    )
    j = reachable.unionByName(stack.filter(F.col("phone") == ""), allowMissingColumns=True)
    alias = alias_owner(F.col("channel"), match_rules)
    j = j.withColumn("_a_owner", alias["owner"]).withColumn("_a_segment", alias["segment_code"])
    j = j.join(owner_pages(sources), F.col("_a_owner") == F.col("alias_owner"), "left")
    # Only centre leads look for an owner; page and retail leads belong to their tab.
    is_centre = F.col("layout") == "centre"
    by_touch = is_centre & F.col("owner_source").isNotNull()
    by_alias = is_centre & F.col("_a_owner").isNotNull()
    choice = (
        F.when(by_touch, F.struct(F.col("_ts_page").alias("page_id"), F.col("_ts_owner").alias("owner"),
                                  F.col("_ts_segment").alias("segment_code"), F.lit("touch").alias("owner_from")))
        .when(by_alias, F.struct(F.col("alias_page_id").alias("page_id"), F.col("_a_owner").alias("owner"),
                                 F.col("_a_segment").alias("segment_code"), F.lit("alias").alias("owner_from")))
        .otherwise(F.struct(F.col("tab_page_id").alias("page_id"), F.col("tab_owner").alias("owner"),
                            F.coalesce("lead_segment", "tab_segment").alias("segment_code"),
                            F.lit("tab").alias("owner_from")))
    )
    own_ad = F.col("ad_id")
    out = j.select(
        "layout", *LEAD_KEY, "lead_date", "phone",
        F.when(own_ad != "", own_ad).otherwise(F.coalesce("_t_ad", F.lit(""))).alias("ad_id"),
        F.coalesce("_t_sub", "subscriber_id", F.lit("")).alias("subscriber_id"),
        "touch_source",
        choice.alias("_o"),
        "line", "booking_status",
        F.when(F.col("layout") == "centre", F.lit("")).otherwise(F.col("arrival_status")).alias("arrival_status"),
        "is_booking",
        F.when(F.col("layout") == "centre", F.coalesce("_v_arrival", F.lit(False))).otherwise(F.col("is_arrival"))
        .alias("is_arrival"),
        F.when(F.col("layout") == "centre", F.coalesce("_v_revenue", F.lit(0.0))).otherwise(F.col("revenue"))
        .cast("double").alias("revenue"),
    ).select("*", "_o.*").drop("_o")
    out = out.join(segs, F.col("segment_code") == F.col("_sc"), "left").withColumn(
        "segment_name", F.coalesce("_sn", "segment_code")
    )
    return out.select(*LEAD_COLUMNS, "owner_from", "layout")


def load_leads(sheet_rows: DataFrame, sources: DataFrame, match_rules: DataFrame, segments: DataFrame) -> DataFrame:
    return assemble_leads(sheet_rows, sources, match_rules, segments).select(*LEAD_COLUMNS)


def assign_owner(leads: DataFrame) -> DataFrame:
    return leads.select(*LEAD_KEY, "page_id", "owner", "segment_code", "owner_from")


def leads_for_line(leads: DataFrame, line: str) -> DataFrame:
    """Leads of one business line with a phone; on the retail line the owner is the
    product segment's name."""
    owner = F.col("segment_name") if line == "retail" else F.col("owner")
    return leads.filter((F.col("line") == line) & (F.col("phone") != "")).select(
        "lead_date", "phone", owner.alias("owner"), "segment_code", "ad_id", "is_booking", "is_arrival", "revenue"
    )


# Projections of one line's leads for downstream sheets and dashboards: the full CRM view,
# the contact list of the owners' pages, and the retail purchases by product.
LEAD_VIEWS = {
    "crm": ["lead_date", "phone", "booking_status", "arrival_status", "is_booking", "is_arrival", "revenue", "owner",
            "segment_code", "segment_name", "page_id", "ad_id", "subscriber_id", "touch_source"],
    "contacts": ["lead_date", "page_id", "owner", "segment_code", "segment_name", "subscriber_id", "phone", "ad_id"],
    "purchases": ["lead_date", "phone", "revenue", "product_name", "segment_code", "page_id", "ad_id"],
}


def lead_view(leads: DataFrame, line: str, view: str) -> DataFrame:
    """Leads of one line with a phone, in one of the `LEAD_VIEWS` projections; in the
    purchases view the product is the lead's segment name, or its code where it has none."""
    rows = leads.filter((F.col("line") == line) & (F.col("phone") != ""))
    rows = rows.withColumn("product_name", F.coalesce(F.nullif("segment_name", F.lit("")), "segment_code"))
    return rows.select(*LEAD_VIEWS[view])


def stack_sources(sheet_rows: DataFrame, sources: DataFrame, match_rules: DataFrame) -> DataFrame:
    """Leads of the three layouts stacked by column name; missing columns are null."""
    status = StatusRules(match_rules)
    cols = ["source_id", "tab", "row_no", "lead_date", "phone", "ad_id", "revenue"]
    p = page_rows(sheet_rows, sources, status).filter(F.col("lead_date").isNotNull())
    p = p.select(F.lit("owner_page").alias("layout"), *cols)
    r = retail_leads(sheet_rows, sources).select(F.lit("retail").alias("layout"), *cols)
    c = centre_leads(sheet_rows, sources, match_rules).select(
        F.lit("centre").alias("layout"), "source_id", "tab", "row_no", "lead_date", "phone"
    )
    return p.unionByName(r).unionByName(c, allowMissingColumns=True).select("layout", *cols)
