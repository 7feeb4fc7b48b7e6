"""Runnable jobs: each `run_<name>(spark, path)` reads the landed tables under `path` and
returns the job's result as a DataFrame (written tables are read back).

Parameters that a job takes (dates, owners, lines, thresholds) default to values derived
from the data itself, so every job runs over whole tables without configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import amounts, dates, rules, text
from leadlens.operators import ads, chats, customers, leads, orders, quality, trends
from leadlens.plans import reports, views
from leadlens.sources import payloads, sinks
from leadlens.sources.tables import Tables, materialize, scratch_dir
from leadlens.streaming import daily, restatements, trend_state

# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def _facts(t: Tables) -> DataFrame:
    return ads.ad_facts(t.ad_insights, t.ad_details, t.ad_accounts, t.segments)


def _leads(t: Tables) -> DataFrame:
    return leads.load_leads(t.sheet_rows, t.sources, t.match_rules, t.segments)


def _staged_leads(t: Tables) -> DataFrame:
    """The lead table written once, for reports that read it several times."""
    return materialize(_leads(t), "report-leads")


def _flagged(t: Tables) -> DataFrame:
    return chats.flagged_conversations(t.chat_threads, t.sources, t.match_rules)


def _transcript(t: Tables) -> DataFrame:
    return chats.read_transcripts(t.chat_messages)


def _status(t: Tables) -> leads.StatusRules:
    return leads.StatusRules(t.match_rules)


def _topic_rules(t: Tables) -> trends.TopicRules:
    return trends.TopicRules(t.match_rules)


def _keyword_trends(t: Tables) -> DataFrame:
    return trends.keyword_trends(t.trend_items, _topic_rules(t))


# ---------------------------------------------------------------------------
# Ads
# ---------------------------------------------------------------------------


def run_read_ad_insights(spark: SparkSession, path: str) -> DataFrame:
    return ads.read_ad_insights(Tables(spark, path).ad_insights)


def run_read_ad_details(spark: SparkSession, path: str) -> DataFrame:
    return ads.flat_ad_details(Tables(spark, path).ad_details)


def run_select_run_scope(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    as_of = t.ad_insights.agg(F.max("run_end")).first()[0]
    return ads.select_run_scope(t.ad_insights, t.ad_accounts, as_of)


def run_clean_ad_ids(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    ad_side = t.ad_insights.select(F.lit("ad").alias("side"), F.col("ad_id").alias("raw"))
    rows = leads.layout_rows(t.sheet_rows, t.sources, ("owner_page",))
    sheet_side = rows.select(F.lit("sheet").alias("side"), F.explode(F.array(F.get("cells", 6), F.get("cells", 13))).alias("raw"))
    raws = ad_side.unionByName(sheet_side).filter(F.col("raw").isNotNull()).distinct()
    return raws.select(
        "side", "raw",
        F.when(F.col("side") == "ad", text.clean_ad_id("raw", keep_text=True))
        .otherwise(text.clean_ad_id("raw", keep_text=False)).alias("ad_id"),
    )


def run_campaign_dimensions(spark: SparkSession, path: str) -> DataFrame:
    return ads.campaign_dimensions(Tables(spark, path).ad_insights)


def run_creative_fields(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ads.creative_fields(t.ad_insights, t.ad_details)


def run_action_metrics(spark: SparkSession, path: str) -> DataFrame:
    return ads.action_metrics(Tables(spark, path).ad_insights)


def run_attach_ad_details(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ads.attach_ad_details(t.ad_insights, t.ad_details)


def run_resolve_segment(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ads.resolve_segment(t.ad_insights, t.ad_accounts, t.segments)


def _reload(spark: SparkSession, table: str, rows: DataFrame, covered: DataFrame, keys: list[str]) -> DataFrame:
    """Replace in the stored table the slices that the load covers or its own rows fall in. The last
    key is the day. All other slices stay as they are."""
    fresh = materialize(rows.filter(F.col(keys[-1]).isNotNull()), "load")
    return sinks.replace_keys(spark, table, fresh, fresh.select(*keys).union(covered.select(*keys)).distinct(), keys[-1])


def _loaded_days(insights: DataFrame) -> DataFrame:
    """The days that the loads asked for, per account and breakdown type, with rows or without."""
    loads = insights.select("account_id", "breakdown_type", "run_start", "run_end").distinct()
    return loads.select("account_id", "breakdown_type", F.explode(F.sequence("run_start", "run_end")).alias("start_date"))


def _store_facts(spark: SparkSession, table: str, insights: DataFrame, details: DataFrame, accounts: DataFrame,
                 segments: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Replace in the stored table each account's days that the given loads cover, unless a newer load
    has been stored for them. The table's `_loads` neighbour holds the time of each day's load.
    Days stored from a load that has `failed` since give way to older ones."""
    keys = ["account_id", "start_date"]
    plain = insights.filter(F.col("breakdown_type").isNull())
    loads = plain.select("account_id", "fetched_at", "run_start", "run_end").distinct()
    newest = loads.select("account_id", F.explode(F.sequence("run_start", "run_end")).alias("start_date"), "fetched_at").groupBy(*keys).agg(
        F.max("fetched_at").alias("fetched_at"))
    known = sinks.read_current(spark, f"{table}_loads", newest.schema)
    if failed is not None:
        known = known.join(failed, ["account_id", "fetched_at"], "left_anti")
    stale = newest.join(known.withColumnRenamed("fetched_at", "stored_at"), keys).filter("stored_at > fetched_at")
    fresh = materialize(newest.join(stale, keys, "left_anti"), "fresh-days")
    facts = ads.ad_facts(insights, details, accounts, segments).filter(F.col("start_date").isNotNull())
    rows = materialize(facts.join(stale, keys, "left_anti"), "load")  # rows outside their load's window stay as well
    days = rows.select(*keys).union(fresh.select(*keys)).distinct()
    stored = sinks.replace_keys(spark, table, rows, days, "start_date")
    sinks.upsert_by_key(spark, f"{table}_loads", fresh, keys)
    return stored.select(*ads.FACT_COLUMNS)


def run_load_ad_facts(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Compute the restated fact and load it into the stored `table` (a new one by default): the
    accounts and days that the landed loads cover are replaced, all others stay, and so do days
    that have been stored from a newer load."""
    t = Tables(spark, path)
    return _store_facts(spark, table or scratch_dir(spark, "ad_facts"), t.ad_insights, t.ad_details, t.ad_accounts, t.segments)


def load_ad_pages(spark: SparkSession, pages: str, objects: str, accounts: DataFrame, segments: DataFrame, table: str) -> DataFrame:
    """Load the ad API's pages and ad objects that landed in two folders into the stored ad facts.

    A load with a failed page changes nothing; it is reported, with its message, in the table's `_failed`
    neighbour. In whatever order loads arrive, the newest one covering a day is what is stored. The
    pages of a load have to be in the folder together.
    """
    rows, failed = payloads.read_ad_pages(spark, pages)
    failed = sinks.write_current(spark, f"{table}_failed", failed)
    return _store_facts(spark, table, materialize(rows, "ad-pages"), materialize(payloads.read_ad_objects(spark, objects), "ad-objects"), accounts, segments, failed)


def run_load_ad_breakdowns(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """As `run_load_ad_facts`, for the rows by audience, whose breakdown types are loaded apart."""
    t = Tables(spark, path)
    rows = ads.ad_breakdowns(t.ad_insights, t.ad_accounts, t.segments)
    days = _loaded_days(t.ad_insights.filter(F.col("breakdown_type").isNotNull()))
    keys = ["account_id", "breakdown_type", "start_date"]
    stored = _reload(spark, table or scratch_dir(spark, "ad_breakdowns"), rows, days, keys)
    return stored.select(*ads.BREAKDOWN_COLUMNS)


def run_append_checked(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    rows = ads.ad_breakdown_rows(t.ad_insights, t.ad_accounts, t.segments)
    schema = rows.schema
    required = ["start_date", "end_date", "account_id", "ad_id", "breakdown_type", "spend", "clicks", "impressions",
                "reach", "messages"]
    table, _rejects = sinks.append_checked(spark, scratch_dir(spark, "breakdowns_checked"), rows, schema, required,
                                           "start_date")
    return table.select("start_date", "account_id", "ad_id", "breakdown_type", "spend", "messages")


def run_ads_for_line(spark: SparkSession, path: str) -> DataFrame:
    facts = _facts(Tables(spark, path))
    parts = [
        ads.ads_for_line(facts, line).select(F.lit(line).alias("line"), "start_date", "ad_id", "segment_code", "spend")
        for line in ("retail", "clinic")
    ]
    return parts[0].unionByName(parts[1])


# Example search: video creatives, message campaigns, or copy announcing an offer.
DEFAULT_SEARCH = {"ad_name": ["video"], "campaign_name": ["mess"], "content": ["ưu đãi"]}


def run_search_ads(spark: SparkSession, path: str) -> DataFrame:
    return ads.search_ads(_facts(Tables(spark, path)), DEFAULT_SEARCH)


def run_collapse_ad_days(spark: SparkSession, path: str) -> DataFrame:
    return ads.collapse_ad_days(_facts(Tables(spark, path)))


def run_ad_name_dimensions(spark: SparkSession, path: str) -> DataFrame:
    return ads.ad_name_dimensions(Tables(spark, path).ad_insights)


def run_creative_catalog(spark: SparkSession, path: str) -> DataFrame:
    return ads.creative_catalog(_facts(Tables(spark, path)))


def run_post_totals(spark: SparkSession, path: str) -> DataFrame:
    return ads.post_totals(_facts(Tables(spark, path)))


def run_infer_account_segment(spark: SparkSession, path: str) -> DataFrame:
    return ads.infer_account_segment(Tables(spark, path).ad_insights)


def run_export_galleries(spark: SparkSession, path: str) -> DataFrame:
    facts = _facts(Tables(spark, path))
    catalog = ads.creative_catalog(facts)
    owners = facts.filter(F.col("post_link") != "").groupBy("post_link").agg(
        F.max(F.struct("spend", "owner"))["owner"].alias("owner")
    )
    rows = catalog.join(owners, "post_link", "left")
    return sinks.export_galleries(spark, rows, scratch_dir(spark, "galleries"))


# ---------------------------------------------------------------------------
# Leads
# ---------------------------------------------------------------------------


def run_read_sheet_grid(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.read_sheet_grid(t.sheet_rows, t.sources)


def run_page_leads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.page_leads(t.sheet_rows, t.sources, t.match_rules)


def run_retail_leads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.retail_leads(t.sheet_rows, t.sources)


def run_centre_leads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.centre_leads(t.sheet_rows, t.sources, t.match_rules)


def run_dedupe_visits(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.dedupe_visits(t.sheet_rows, t.sources).select("source_id", "tab", "visit_code", "row_no")


def run_visits_by_header(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.visits_by_header(t.sheet_rows, t.sources)


def run_repair_shifted_visits(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.repair_shifted_visits(t.sheet_rows, t.sources)


def run_match_visits(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    centre = leads.centre_leads(t.sheet_rows, t.sources, t.match_rules)
    return leads.match_visits(centre, leads.all_visits(t.sheet_rows, t.sources))


def run_last_touch(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.last_touch(leads.touches(leads.page_rows(t.sheet_rows, t.sources, _status(t))))


def run_attribute_leads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    pages = leads.page_rows(t.sheet_rows, t.sources, _status(t))
    cols = ["source_id", "tab", "row_no", "lead_date", "phone"]
    target = leads.retail_leads(t.sheet_rows, t.sources).select(*cols).unionByName(
        leads.centre_leads(t.sheet_rows, t.sources, t.match_rules).select(*cols)
    )
    return leads.attribute_leads(target, leads.touches(pages))


def run_resolve_aliases(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    rows = leads.layout_rows(t.sheet_rows, t.sources, ("centre", "retail"))
    ch = rows.select(
        text.strip(F.when(F.col("layout") == "centre", leads.cell(6)).otherwise(leads.cell(7))).alias("channel")
    ).filter(F.col("channel") != "")
    return leads.resolve_aliases(ch, t.match_rules)


def run_assign_owner(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.assign_owner(leads.assemble_leads(t.sheet_rows, t.sources, t.match_rules, t.segments))


def run_load_leads(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Compute the lead table and load it into the stored `table` (a new one by default). For each
    page the days from its first to its last loaded lead are replaced; other pages stay. Sheet rows
    that became no lead are counted per sheet and reason in the table's `_rejects` neighbour."""
    t = Tables(spark, path)
    table = table or scratch_dir(spark, "leads")
    rejects = leads.reject_counts(leads.lead_rejects(t.sheet_rows, t.sources))
    sinks.upsert_by_key(spark, f"{table}_rejects", rejects, ["source_id", "tab"], scope=t.sheet_rows.select("source_id", "tab").distinct())
    rows = materialize(_leads(t).filter(F.col("lead_date").isNotNull()), "leads")
    span = rows.groupBy("page_id").agg(F.min("lead_date").alias("first"), F.max("lead_date").alias("last"))
    days = span.select("page_id", F.explode(F.sequence("first", "last")).alias("lead_date"))
    stored = sinks.replace_keys(spark, table, rows, days, "lead_date")
    return stored.select(*leads.LEAD_COLUMNS)


def run_lead_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The sheet rows that became no lead, with the reason, so that the sheets can be corrected."""
    t = Tables(spark, path)
    return leads.lead_rejects(t.sheet_rows, t.sources)


def run_customer_value(spark: SparkSession, path: str) -> DataFrame:
    """What each customer brought in, over leads, clinic visits and retail orders."""
    t = Tables(spark, path)
    rows = leads.assemble_leads(t.sheet_rows, t.sources, t.match_rules, t.segments)
    return reports.customer_value(rows, leads.all_visits(t.sheet_rows, t.sources))


def run_contact_list(spark: SparkSession, path: str) -> DataFrame:
    """Every clinic lead with a phone, for the people who call: page, owner, segment and ad."""
    return leads.lead_view(_leads(Tables(spark, path)), "clinic", "contacts")


def run_purchase_list(spark: SparkSession, path: str) -> DataFrame:
    """Every retail order lead with a phone, with its product and revenue."""
    return leads.lead_view(_leads(Tables(spark, path)), "retail", "purchases")


def run_leads_for_line(spark: SparkSession, path: str) -> DataFrame:
    return leads.leads_for_line(_leads(Tables(spark, path)), "clinic")


def run_stack_sources(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.stack_sources(t.sheet_rows, t.sources, t.match_rules)


def run_flag_statuses(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return leads.flag_statuses(t.sheet_rows, t.sources, t.match_rules)


def run_clean_phones(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    raws = (
        t.sheet_rows.select(F.explode(F.array(F.get("cells", 3), F.get("cells", 4))).alias("raw"))
        .unionByName(t.retail_orders.select(F.col("phone").alias("raw")))
        .unionByName(t.phone_ads.select(F.col("phone").alias("raw")))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    return raws.select("raw", text.clean_phone("raw").alias("phone"))


def run_clean_dates(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    rows = leads.layout_rows(t.sheet_rows, t.sources, ("owner_page", "retail", "centre"))
    cells = rows.select(
        F.lit("cell").alias("kind"),
        F.when(F.col("layout") == "owner_page", F.get("cells", 7)).otherwise(F.get("cells", 1)).alias("raw"),
    )
    vrows = leads.layout_rows(t.sheet_rows, t.sources, leads.VISIT_LAYOUTS)
    codes = vrows.select(
        F.lit("visit").alias("kind"),
        F.when(F.col("layout") == "visits_shifted", F.get("cells", 1)).otherwise(F.get("cells", 0)).alias("raw"),
    )
    raws = cells.unionByName(codes).filter(F.col("raw").isNotNull()).distinct()
    return raws.select(
        "kind", "raw",
        F.when(F.col("kind") == "cell", dates.cell_date("raw")).otherwise(dates.visit_code_date("raw")).alias("value"),
    )


def run_clean_amounts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    retail = leads.layout_rows(t.sheet_rows, t.sources, ("retail",)).select(
        F.lit("retail").alias("dialect"), F.get("cells", 22).alias("raw")
    )
    cols = leads.visit_columns(t.sheet_rows, t.sources)
    vh = leads.layout_rows(t.sheet_rows, t.sources, ("visits_header",)).join(cols, ["source_id", "tab"], "left")
    vh = vh.select(F.lit("visit").alias("dialect"), F.get("cells", F.coalesce("revenue_col", F.lit(leads.DEFAULT_REVENUE_COL))).alias("raw"))
    vs = leads.layout_rows(t.sheet_rows, t.sources, ("visits_shifted",)).select(
        F.lit("visit").alias("dialect"), F.explode(F.array(F.get("cells", 3), F.get("cells", 4))).alias("raw")
    )
    order = t.retail_orders.select(F.lit("order").alias("dialect"), F.col("amount_text").alias("raw"))
    raws = retail.unionByName(vh).unionByName(vs).unionByName(order).filter(F.col("raw").isNotNull()).distinct()
    return raws.select(
        "dialect", "raw",
        F.when(F.col("dialect") == "retail", amounts.amount_double("raw", "retail"))
        .when(F.col("dialect") == "visit", amounts.amount_double("raw", "visit"))
        .otherwise(amounts.amount_double("raw", "order")).alias("amount"),
    )


# ---------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------


def run_attribute_orders(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return orders.attribute_orders(t.retail_orders, t.phone_ads, t.match_rules)


def run_order_totals(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return orders.order_totals(orders.attribute_orders(t.retail_orders, t.phone_ads, t.match_rules))


def run_organic_orders(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return orders.organic_orders(t.retail_orders, t.phone_ads)


def run_product_ad_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    totals = orders.order_totals(orders.attribute_orders(t.retail_orders, t.phone_ads, t.match_rules))
    return reports.product_ad_funnel(_facts(t), totals, orders.organic_orders(t.retail_orders, t.phone_ads))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def run_owner_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.owner_funnel(_facts(t), _leads(t), t.segments)


def run_owner_funnel_roi(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.owner_funnel_roi(_facts(t), _leads(t), t.segments)


def run_product_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.product_funnel(_facts(t), _leads(t), t.segments)


def run_ad_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.ad_funnel(_facts(t), _staged_leads(t))


def run_post_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.post_funnel(_facts(t), _staged_leads(t))


def run_daily_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.daily_funnel(_facts(t), _leads(t))


def run_ad_totals(spark: SparkSession, path: str) -> DataFrame:
    r = reports.ad_totals(_facts(Tables(spark, path)))
    return r.select("date", "segment_code", "owner", F.col("spend").cast("double").alias("spend"), "clicks",
                    "impressions", "reach", "messages", "comments", "engagements", "ads")


def run_lead_totals(spark: SparkSession, path: str) -> DataFrame:
    r = reports.lead_totals(_leads(Tables(spark, path)))
    return r.select("date", "segment_code", "owner", "leads", "phones", "bookings", "arrivals", "customers",
                    F.col("revenue").cast("double").alias("revenue"))


def run_add_kpis(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.add_kpis(_facts(t), _leads(t))


def run_period_totals(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_totals(run_owner_funnel(spark, path))


def run_report_slice(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_slice(run_owner_funnel(spark, path))


def run_leads_per_post(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.leads_per_post(ads.post_totals(_facts(t)), _leads(t))


def run_unmapped_leads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.unmapped_leads(ads.post_totals(_facts(t)), _staged_leads(t))


def run_with_organic_rows(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    facts, lead_rows = _facts(t), _staged_leads(t)
    return reports.with_organic_rows(reports.ad_funnel(facts, lead_rows), lead_rows)


def run_monthly_leads(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_leads(_leads(Tables(spark, path)))


def run_ad_spend_by_audience(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.ad_spend_by_audience(ads.ad_breakdowns(t.ad_insights, t.ad_accounts, t.segments))


def run_ad_breakdown_totals(spark: SparkSession, path: str) -> DataFrame:
    """Delivery per audience slice, checked against the spend of the plain ad rows."""
    t = Tables(spark, path)
    return reports.ad_breakdown_totals(ads.ad_breakdowns(t.ad_insights, t.ad_accounts, t.segments), _facts(t))


def run_register_views(spark: SparkSession, path: str) -> DataFrame:
    return views.register_views(spark, path)


# ---------------------------------------------------------------------------
# Chats
# ---------------------------------------------------------------------------


def run_read_conversations(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return chats.read_conversations(t.chat_threads, t.sources)


def run_flag_conversations(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return chats.flag_conversations(t.chat_threads, t.sources, t.match_rules)


def run_conversation_totals(spark: SparkSession, path: str) -> DataFrame:
    return chats.conversation_totals(_flagged(Tables(spark, path)))


def run_local_calendar(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    instants = t.chat_messages.select(F.col("created_at").alias("ts")).unionByName(
        t.trend_items.select(F.col("polled_at").alias("ts"))
    )
    return trends.local_calendar(instants)


def run_read_transcripts(spark: SparkSession, path: str) -> DataFrame:
    return _transcript(Tables(spark, path)).select(*chats.TRANSCRIPT_COLUMNS)


def run_assemble_transcripts(spark: SparkSession, path: str) -> DataFrame:
    return chats.assemble_transcripts(_transcript(Tables(spark, path)))


def run_conversation_signals(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return chats.conversation_signals(_transcript(t), t.match_rules)


def run_chat_bottlenecks(spark: SparkSession, path: str) -> DataFrame:
    """Per page: where customers wait for an answer, and where the page sends bursts of messages."""
    return chats.chat_bottlenecks(_transcript(Tables(spark, path)))


def run_price_inquiry_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return chats.price_inquiry_funnel(chats.conversation_signals(_transcript(t), t.match_rules))


def run_ad_chat_scorecard(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return chats.ad_chat_scorecard(_flagged(t), ads.collapse_ad_days(_facts(t)))


def run_ad_topic_fit(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return chats.ad_topic_fit(_flagged(t), t.chat_messages, t.match_rules)


def run_load_content_evaluation(spark: SparkSession, path: str) -> DataFrame:
    """Evaluation rows over the data's whole span, stored with a scoped replace of that range."""
    t = Tables(spark, path)
    ev = reports.content_evaluation(
        ads.collapse_ad_days(_facts(t)), chats.conversation_totals(_flagged(t)), t.sources, t.segments
    )
    # The run range defaults to the span of the evaluation rows; only rows inside it are written.
    stored = sinks.replace_range(spark, scratch_dir(spark, "content_evaluation"), ev, "date")
    return stored.select(*reports.EVALUATION_COLUMNS)


# ---------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------


def run_read_trend_feed(spark: SparkSession, path: str) -> DataFrame:
    return trends.read_trend_feed(Tables(spark, path).trend_items)


def run_read_trend_charts(spark: SparkSession, path: str) -> DataFrame:
    return trends.read_trend_charts(Tables(spark, path).trend_items)


def run_classify_topics(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return trends.classify_topics(trends.read_trend_feed(t.trend_items), _topic_rules(t))


def run_classify_hashtags(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return trends.classify_hashtags(t.trend_items, _topic_rules(t))


def run_trend_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    return trends.trend_lifecycle(_keyword_trends(Tables(spark, path)))


def run_rank_momentum(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return trends.rank_momentum(t.trend_items, _topic_rules(t))


def run_topic_counts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    kw = _keyword_trends(t)
    return trends.topic_counts(kw, _topic_rules(t), trends.latest_local_day(kw))


def run_top_in_topic(spark: SparkSession, path: str) -> DataFrame:
    """The longest-lived keywords of the topic with the most sightings."""
    kw = _keyword_trends(Tables(spark, path))
    busiest = kw.groupBy("topic").count().orderBy(F.desc("count"), F.asc("topic")).first()
    return trends.top_in_topic(kw, busiest["topic"] if busiest else trends.OTHER_TOPIC)


def run_top_long_lived(spark: SparkSession, path: str) -> DataFrame:
    return trends.top_long_lived(_keyword_trends(Tables(spark, path)))


def run_fresh_trends(spark: SparkSession, path: str) -> DataFrame:
    kw = _keyword_trends(Tables(spark, path))
    return trends.fresh_trends(kw, trends.latest_local_day(kw))


def run_top_ranked(spark: SparkSession, path: str) -> DataFrame:
    """Both dashboard charts of the latest day: 15 rising hashtags and 10 top sounds."""
    t = Tables(spark, path)
    tags = trends.hashtag_trends(t.trend_items, _topic_rules(t)).filter(F.col("momentum") == "rising").select(
        "polled_at", F.col("hashtag").alias("name"), "rank"
    )
    sounds = trends.read_trend_charts(t.trend_items).filter(F.col("kind") == "sound").select(
        trends.dates.to_minute("polled_at").alias("polled_at"), "name", "rank"
    )
    day = trends.latest_local_day(tags.unionByName(sounds))
    return trends.top_ranked(tags, "hashtag", day, 15).unionByName(trends.top_ranked(sounds, "sound", day, 10))


def run_chart_dashboard(spark: SparkSession, path: str, topic: str | None = None, day=None) -> DataFrame:
    """Hashtag and sound lists per market; the topic defaults to that of the first hashtag rule."""
    t = Tables(spark, path)
    topic = topic or rules.rule_rows(t.match_rules, "hashtag_topic", ("topic",))[0]["topic"]
    tags = trends.hashtag_trends(t.trend_items, _topic_rules(t))
    return trends.chart_dashboard(tags, trends.read_trend_charts(t.trend_items), topic, day)


def run_publish_snapshot(spark: SparkSession, path: str) -> DataFrame:
    kw = _keyword_trends(Tables(spark, path))
    folder = scratch_dir(spark, "trend_snapshot")
    return sinks.publish_snapshot(spark, f"{folder}/history", f"{folder}/current", trends.latest_snapshot(kw))


# ---------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------


def run_audit_rows(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return quality.audit_rows(t.sheet_rows, t.sources)


def run_profile_values(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return quality.profile_values(t.sheet_rows, t.sources)


def run_reconcile_leads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    lead_rows = _leads(t)
    owner, month = quality.busiest_owner_month(lead_rows)
    pages = leads.page_rows(t.sheet_rows, t.sources, _status(t))
    return quality.reconcile_leads(pages, leads.all_visits(t.sheet_rows, t.sources), lead_rows, owner, month)


def run_row_census(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return quality.row_census(_facts(t), _leads(t))


def run_distinct_members(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return quality.distinct_members(_facts(t), _leads(t))


def run_stream_restatements(spark: SparkSession, path: str) -> DataFrame:
    return restatements.run(spark, path)


def run_stream_daily_funnel(spark: SparkSession, path: str) -> DataFrame:
    return daily.run(spark, path)


def run_track_keyword_trends(spark: SparkSession, path: str) -> DataFrame:
    return trend_state.run_keywords(spark, path)


def run_track_hashtag_trends(spark: SparkSession, path: str) -> DataFrame:
    return trend_state.run_hashtags(spark, path)


# ---------------------------------------------------------------------------
# Customers over all sources
# ---------------------------------------------------------------------------


def run_customer_groups(spark: SparkSession, path: str) -> DataFrame:
    """Phones, subscribers and chat accounts that belong to one person."""
    t = Tables(spark, path)
    return customers.customer_groups(leads.layout_rows(t.sheet_rows, t.sources, ("owner_page",)), t.chat_threads, t.chat_messages)


def run_visit_credit(spark: SparkSession, path: str) -> DataFrame:
    """The clinic's revenue shared among the ads that its customers came through."""
    t = Tables(spark, path)
    pages = leads.page_leads(t.sheet_rows, t.sources, t.match_rules)
    return customers.visit_credit(leads.all_visits(t.sheet_rows, t.sources), leads.touches(pages))


def run_lost_chats(spark: SparkSession, path: str) -> DataFrame:
    """Chat customers who showed interest but never booked or came, to be called back."""
    t = Tables(spark, path)
    return customers.lost_chats(_flagged(t), _transcript(t), t.match_rules, run_customer_value(spark, path))


def run_reply_templates(spark: SparkSession, path: str) -> DataFrame:
    """The texts that pages send, with how often the customer then stays silent."""
    return chats.reply_templates(_transcript(Tables(spark, path)))


def run_restatement_lag(spark: SparkSession, path: str) -> DataFrame:
    """How long ad numbers keep changing after the day itself."""
    return ads.restatement_lag(Tables(spark, path).ad_insights)


def run_conversion_events(spark: SparkSession, path: str) -> DataFrame:
    """Bookings and paid orders, written as request bodies for the ad platform."""
    return customers.write_requests(customers.conversion_events(_leads(Tables(spark, path))), f"{scratch_dir(spark, 'conversion-events')}/requests")
