"""The cross-supplier run: ranking, totals, variability, actions, switching.

Each result is written as a Parquet table next to the CSV reports. Results that others
build on, such as the supplier ranking and the product pricing, are read back from their
table, so nothing is computed twice and nothing stays in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendlens.operators import market, portfolio, pricing
from spendlens.session import staged, written
from spendlens.sources import reports
from spendlens.sources.tables import SpendTables


@dataclass
class PortfolioRun:
    summary: DataFrame
    outputs: dict[str, DataFrame]
    reports: dict[str, int]


def csv_reports(summary: DataFrame, items: DataFrame, actions: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the reports on all suppliers under ``out_dir``; data rows written per report."""
    found = {
        "variable_items": reports.variable_items_report(items),
        "variable_items_short": reports.variable_items_report(items, with_savings=False),
        "actionable_items": reports.actionable_items_report(actions),
        "vendor_summary": reports.vendor_summary_report(summary),
    }
    return {name: reports.write_csv(df, f"{out_dir}/{name}") for name, df in found.items()}


def csv_export(t: SpendTables, out_dir: str) -> DataFrame:
    """Write five reports, the pricing report with a folder per supplier.

    Returns one row per report with the number of its data rows.
    """
    priced = staged(pricing.product_pricing(t), "product-pricing")
    items = staged(pricing.variable_items(t, priced), "variable-items")
    counts = csv_reports(portfolio.vendor_summary(t), items, pricing.actionable_items(t, pricing=priced), out_dir)
    report = reports.pricing_report_csv(pricing.pricing_report(t, pricing=priced))
    counts["pricing"] = reports.write_csv(report, f"{out_dir}/pricing", partition_by="vendor")
    return t.invoices.sparkSession.createDataFrame(list(counts.items()), "report string, row_count bigint")


def portfolio_analysis(t: SpendTables, out_dir: str) -> PortfolioRun:
    """Run every cross-supplier analysis once over ``t`` and write the results."""
    outputs: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        outputs[name] = written(df, f"{out_dir}/tables/{name}")
        return outputs[name]

    summary = save("vendor_summary", portfolio.vendor_summary(t))
    kpis = save("portfolio_kpis", portfolio.portfolio_kpis(t, summary))
    save("concentration_risk", portfolio.concentration_risk(t, summary))
    save("negotiation_targets", portfolio.negotiation_targets(t, summary))
    save("relationship_tiers", portfolio.relationship_tiers(t, summary))
    save("savings_scenarios", portfolio.savings_scenarios(t, kpis))
    save("strategic_insights", portfolio.strategic_insights(t, summary, kpis))

    sums = staged(pricing.price_sums(t), "price-sums")
    priced = save("product_pricing", pricing.product_pricing(t, sums=pricing.product_sums(t, prices=sums)))
    items = save("variable_items", pricing.variable_items(t, priced))
    save("variability_summary", pricing.variability_summary(t, items))
    save("variability_by_vendor", pricing.variability_by_vendor(t, items))
    actions = save("actionable_items", pricing.actionable_items(t, pricing=priced))
    save("actionable_summary", pricing.actionable_summary(t, actions))
    save("quick_actions", pricing.quick_actions(t, actions))

    prices = save("sold_prices", market.sold_prices(t, sums))
    variability = save("cross_vendor_variability", market.cross_vendor_variability(t, prices=prices))
    recs = save("switching_recommendations", market.switching_recommendations(t, prices=prices))
    save("portfolio_alerts", market.portfolio_alerts(t, variability, recs))
    return PortfolioRun(summary, outputs, csv_reports(summary, items, actions, f"{out_dir}/reports"))


def portfolio_summary_rows(run: PortfolioRun) -> DataFrame:
    """The rows a portfolio run returns: the supplier ranking."""
    return run.summary.select("vendor", "invoice_count", "total_spending", "avg_invoice_value", "percentage")
