"""SQL access: base and report tables exposed as temporary views in dependency order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import ads, leads
from leadlens.plans import reports
from leadlens.sources.tables import Tables, materialize

# Views retired from the catalog; dropped when present so old names cannot be queried.
RETIRED_VIEWS = ("v_report",)


def register_views(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Register the base tables, then the reports built on them, replacing old views.

    Returns one row per registered view with its level (base or report) and row count, so
    the registration itself is checked against the data.
    """
    t = Tables(spark, path)
    # Base tables are stored once (under the checkpoint folder) and every view reads them,
    # as views over stored tables do; reports then never recompute the loads.
    facts = materialize(ads.ad_facts(t.ad_insights, t.ad_details, t.ad_accounts, t.segments), "view-ad-facts")
    lead_rows = materialize(leads.load_leads(t.sheet_rows, t.sources, t.match_rules, t.segments), "view-leads")
    base = {
        "ad_facts": facts,
        "ad_breakdowns": materialize(ads.ad_breakdowns(t.ad_insights, t.ad_accounts, t.segments), "view-breakdowns"),
        "leads": lead_rows,
        "retail_orders": t.retail_orders,
        "phone_ads": t.phone_ads,
    }
    for name in RETIRED_VIEWS:
        spark.catalog.dropTempView(prefix + name)
    for name, df in base.items():
        df.createOrReplaceTempView(prefix + name)
    # Reports read the registered base views, so they follow them in order.
    v_facts, v_leads = spark.table(prefix + "ad_facts"), spark.table(prefix + "leads")
    report_views = {
        "v_owner_funnel": reports.owner_funnel(v_facts, v_leads, t.segments),
        "v_owner_funnel_roi": reports.owner_funnel_roi(v_facts, v_leads, t.segments),
        "v_ad_funnel": reports.ad_funnel(v_facts, v_leads),
        "v_post_funnel": reports.post_funnel(v_facts, v_leads),
        "v_product_funnel": reports.product_funnel(v_facts, v_leads, t.segments),
    }
    for name, df in report_views.items():
        df.createOrReplaceTempView(prefix + name)
    levels = [(n, "base") for n in base] + [(n, "report") for n in report_views]
    counts = [
        spark.table(prefix + n).agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(prefix + n).alias("view"), F.lit(level).alias("level"), "rows"
        )
        for n, level in levels
    ]
    return reduce(DataFrame.unionByName, counts)
