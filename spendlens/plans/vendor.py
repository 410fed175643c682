"""The per-supplier run for chosen suppliers: overview, duplicates, trends,
categories, pricing and invoice details, with one pricing CSV per supplier.

Each result is written as a table, and results that build on it read that table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendlens.operators import pricing, trends, vendors
from spendlens.session import staged, written
from spendlens.sources import reports
from spendlens.sources.tables import SpendTables


def vendor_analysis(t: SpendTables, out_dir: str, chosen: Sequence[str] | None = None) -> DataFrame:
    """Write every per-supplier result for ``chosen`` and return the overview."""

    def save(name: str, df: DataFrame) -> DataFrame:
        return written(df, f"{out_dir}/tables/{name}")

    overview = save("vendor_overview", vendors.vendor_overview(t, chosen))
    save("vendor_efficiency", vendors.vendor_efficiency(t, overview=overview))
    save("invoice_details", vendors.invoice_details(t, chosen))
    save("invoice_stats", vendors.invoice_stats(t, chosen))
    duplicates = save("duplicate_invoices", vendors.duplicate_invoices(t, chosen))
    save("duplicate_exposure", vendors.duplicate_exposure(t, duplicates=duplicates))

    save("vendor_daily", trends.vendor_daily(t, chosen))
    monthly = save("vendor_monthly", trends.vendor_monthly(t, chosen))
    summary = save("monthly_summary", trends.monthly_summary(t, monthly=monthly))
    save("peak_month", trends.peak_month(t, summary=summary))
    save("spending_volatility", trends.spending_volatility(t, monthly=monthly))
    weekly = save("vendor_weekly", trends.vendor_weekly(t, chosen))
    save("weekly_stats_by_year", trends.weekly_stats_by_year(t, weekly=weekly))
    seasonal = save("vendor_seasonal", trends.vendor_seasonal(t, chosen))
    save("seasonal_variation", trends.seasonal_variation(t, seasonal=seasonal))

    sums = staged(pricing.product_sums(t, chosen), "product-sums")
    breakdown = save("category_breakdown", vendors.category_breakdown(t, sums=sums))
    save("top_category", vendors.top_category(t, breakdown=breakdown))
    priced = save("product_pricing", pricing.product_pricing(t, sums=sums))
    tiers = save("pricing_tiers", pricing.pricing_tiers(t, pricing=priced))
    save("pricing_tier_summary", pricing.pricing_tier_summary(t, tiers=tiers))
    report = reports.pricing_report_csv(pricing.pricing_report(t, pricing=priced))
    reports.write_csv(report, f"{out_dir}/reports/pricing", partition_by="vendor")
    return overview
