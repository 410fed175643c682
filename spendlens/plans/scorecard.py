"""One row per supplier combining size, share, relationship, volatility,
pricing status and duplicate exposure. Every part is already one row per
supplier, so the parts are joined on ``vendor`` after aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import portfolio, pricing, trends, vendors
from spendlens.sources.tables import SpendTables


def vendor_scorecard(t: SpendTables) -> DataFrame:
    summary = portfolio.vendor_summary(t)
    parts = [
        summary.select("vendor", "percentage"),
        portfolio.relationship_tiers(t, summary).select("vendor", "relationship"),
        trends.spending_volatility(t).select("vendor", "volatility"),
        pricing.pricing_tier_summary(t).select("vendor", F.col("status").alias("pricing_status")),
        vendors.duplicate_exposure(t).select("vendor", "duplicate_files"),
    ]
    out = vendors.vendor_overview(t).select("vendor", "invoice_count", "total_spending", "line_item_count")
    for p in parts:
        out = out.join(p, "vendor", "left")
    return out.withColumn("duplicate_files", F.coalesce(F.col("duplicate_files"), F.lit(0)).cast("bigint"))


# DuckDB statement stating what the scorecard returns, built from its parts.
VENDOR_SCORECARD_SQL = f"""
SELECT o.vendor, o.invoice_count, o.total_spending, o.line_item_count, s.percentage, r.relationship,
       v.volatility, p.status AS pricing_status, CAST(COALESCE(d.duplicate_files, 0) AS BIGINT) AS duplicate_files
FROM ({vendors.VENDOR_OVERVIEW_SQL}) o
LEFT JOIN ({portfolio.VENDOR_SUMMARY_SQL}) s USING (vendor)
LEFT JOIN ({portfolio.RELATIONSHIP_TIERS_SQL}) r USING (vendor)
LEFT JOIN ({trends.SPENDING_VOLATILITY_SQL}) v USING (vendor)
LEFT JOIN ({pricing.PRICING_TIER_SUMMARY_SQL}) p USING (vendor)
LEFT JOIN ({vendors.DUPLICATE_EXPOSURE_SQL}) d USING (vendor)
"""
