"""One entry point per analysis: ``job(spark, root)`` over the tables in ``root``.

``root`` is a folder holding ``invoices.parquet``, ``line_items.parquet`` and
``description_fixes.parquet``. Each job loads the tables, runs one analysis
over all suppliers and returns the lazy result. Short results with a natural
order, such as the ranking of suppliers, come sorted. Jobs that write tables,
reports or stream checkpoints put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.expr import season_rank
from spendlens.operators import (
    billing,
    classify,
    components,
    forecast,
    market,
    merges,
    portfolio,
    pricing,
    purchases,
    quality,
    sketches,
    trends,
    vendors,
)
from spendlens.plans import diagnostics, maintenance, scorecard
from spendlens.plans import portfolio as portfolio_plan
from spendlens.plans import vendor as vendor_plan
from spendlens.session import fresh_dir, staged
from spendlens.sources.tables import load_tables
from spendlens.streaming import jobs as streams


def _t(spark: SparkSession, root: str, fixes: bool = False):
    return load_tables(spark, root, with_fixes=fixes)


def _by_spend(df: DataFrame) -> DataFrame:
    """Rows of suppliers, the largest spend first."""
    return df.orderBy(F.col("total_spending").desc_nulls_last(), "vendor")


def _by_season(df: DataFrame) -> DataFrame:
    return df.orderBy("vendor", season_rank("season"))


# Loading ---------------------------------------------------------------------


def load_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices as loaded and checked, with ``invoice_date``."""
    return load_tables(spark, root).invoices


# Portfolio -------------------------------------------------------------------


def vendor_summary(spark: SparkSession, root: str) -> DataFrame:
    return _by_spend(portfolio.vendor_summary(_t(spark, root)))


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.portfolio_kpis(_t(spark, root))


def concentration_risk(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.concentration_risk(_t(spark, root))


def negotiation_targets(spark: SparkSession, root: str) -> DataFrame:
    return _by_spend(portfolio.negotiation_targets(_t(spark, root)))


def strategy_rules(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.strategy_rules(_t(spark, root))


def relationship_tiers(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.relationship_tiers(_t(spark, root))


def savings_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.savings_scenarios(_t(spark, root))


def strategic_insights(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.strategic_insights(_t(spark, root))


def vendor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecard.vendor_scorecard(_t(spark, root))


# Supplier profile ------------------------------------------------------------


def vendor_list(spark: SparkSession, root: str) -> DataFrame:
    return vendors.vendor_list(_t(spark, root))


def vendor_overview(spark: SparkSession, root: str) -> DataFrame:
    return vendors.vendor_overview(_t(spark, root))


def vendor_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return vendors.vendor_efficiency(_t(spark, root))


def duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return vendors.duplicate_invoices(_t(spark, root)).orderBy("vendor", "filename")


def duplicate_exposure(spark: SparkSession, root: str) -> DataFrame:
    return vendors.duplicate_exposure(_t(spark, root))


def invoice_details(spark: SparkSession, root: str) -> DataFrame:
    return vendors.invoice_details(_t(spark, root))


def invoice_stats(spark: SparkSession, root: str) -> DataFrame:
    return vendors.invoice_stats(_t(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return vendors.category_breakdown(_t(spark, root))


def top_category(spark: SparkSession, root: str) -> DataFrame:
    return vendors.top_category(_t(spark, root))


def vendor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return vendors.vendor_name_variants(_t(spark, root))


# Time ------------------------------------------------------------------------


def vendor_monthly(spark: SparkSession, root: str) -> DataFrame:
    return trends.vendor_monthly(_t(spark, root))


def vendor_daily(spark: SparkSession, root: str) -> DataFrame:
    return trends.vendor_daily(_t(spark, root))


def vendor_weekly(spark: SparkSession, root: str) -> DataFrame:
    return trends.vendor_weekly(_t(spark, root))


def vendor_seasonal(spark: SparkSession, root: str) -> DataFrame:
    return _by_season(trends.vendor_seasonal(_t(spark, root)))


def all_vendors_monthly(spark: SparkSession, root: str) -> DataFrame:
    return trends.vendor_monthly(_t(spark, root))


def all_vendors_daily(spark: SparkSession, root: str) -> DataFrame:
    return trends.vendor_daily(_t(spark, root))


def all_vendors_weekly(spark: SparkSession, root: str) -> DataFrame:
    return trends.vendor_weekly(_t(spark, root))


def all_vendors_seasonal(spark: SparkSession, root: str) -> DataFrame:
    return _by_season(trends.all_vendors_seasonal(_t(spark, root)))


def time_insights(spark: SparkSession, root: str) -> DataFrame:
    return trends.time_insights(_t(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_summary(_t(spark, root))


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    return trends.peak_month(_t(spark, root))


def seasonal_variation(spark: SparkSession, root: str) -> DataFrame:
    return trends.seasonal_variation(_t(spark, root))


def weekly_stats_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_stats_by_year(_t(spark, root))


def spending_volatility(spark: SparkSession, root: str) -> DataFrame:
    return trends.spending_volatility(_t(spark, root))


def spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.spend_forecast(_t(spark, root))


# Pricing ---------------------------------------------------------------------


def product_pricing(spark: SparkSession, root: str) -> DataFrame:
    return pricing.product_pricing(_t(spark, root))


def pricing_tiers(spark: SparkSession, root: str) -> DataFrame:
    return pricing.pricing_tiers(_t(spark, root))


def pricing_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return pricing.pricing_tier_summary(_t(spark, root))


def pricing_report(spark: SparkSession, root: str) -> DataFrame:
    return pricing.pricing_report(_t(spark, root))


def pricing_highlights(spark: SparkSession, root: str) -> DataFrame:
    return pricing.pricing_highlights(_t(spark, root))


def variable_items(spark: SparkSession, root: str) -> DataFrame:
    return pricing.variable_items(_t(spark, root))


def top_variable_items(spark: SparkSession, root: str) -> DataFrame:
    return pricing.top_variable_items(_t(spark, root))


def variability_summary(spark: SparkSession, root: str) -> DataFrame:
    return pricing.variability_summary(_t(spark, root))


def variability_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    return pricing.variability_by_vendor(_t(spark, root))


def actionable_items(spark: SparkSession, root: str) -> DataFrame:
    return pricing.actionable_items(_t(spark, root))


def actionable_summary(spark: SparkSession, root: str) -> DataFrame:
    return pricing.actionable_summary(_t(spark, root))


def quick_actions(spark: SparkSession, root: str) -> DataFrame:
    return pricing.quick_actions(_t(spark, root))


def raw_pricing(spark: SparkSession, root: str) -> DataFrame:
    return pricing.raw_pricing(_t(spark, root))


# Cross-supplier --------------------------------------------------------------


def _prices(spark: SparkSession, root: str) -> tuple:
    """The tables, and the prices each product was bought at, written once."""
    t = _t(spark, root)
    return t, staged(market.sold_prices(t), "sold-prices")


def cross_vendor_variability(spark: SparkSession, root: str) -> DataFrame:
    t, prices = _prices(spark, root)
    return market.cross_vendor_variability(t, prices=prices)


def price_premium(spark: SparkSession, root: str) -> DataFrame:
    t, prices = _prices(spark, root)
    return market.price_premium(t, prices=prices)


def switching_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t, prices = _prices(spark, root)
    return market.switching_recommendations(t, prices=prices)


def switching_shortlist(spark: SparkSession, root: str) -> DataFrame:
    t, prices = _prices(spark, root)
    return market.switching_shortlist(t, market.switching_recommendations(t, prices=prices))


def portfolio_alerts(spark: SparkSession, root: str) -> DataFrame:
    t, prices = _prices(spark, root)
    return market.portfolio_alerts(
        t, market.cross_vendor_variability(t, prices=prices), market.switching_recommendations(t, prices=prices)
    )


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return market.price_trend(_t(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return market.price_outliers(_t(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_products(_t(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_price_quantiles(_t(spark, root))


def frequent_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_descriptions(_t(spark, root))


# Data quality ----------------------------------------------------------------


def clean_product_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.clean_product_names(_t(spark, root))


def raw_line_sample(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_line_sample(_t(spark, root))


def metadata_only_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.metadata_only_lines(_t(spark, root))


def vendor_line_sample(spark: SparkSession, root: str) -> DataFrame:
    return quality.vendor_line_sample(_t(spark, root))


def repair_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return quality.repair_descriptions(_t(spark, root))


def suspicious_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return quality.suspicious_descriptions(_t(spark, root))


def named_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.named_products(_t(spark, root))


def recent_invoices(spark: SparkSession, root: str) -> DataFrame:
    return quality.recent_invoices(_t(spark, root))


def source_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.source_diagnostics(_t(spark, root))


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_reconciliation(_t(spark, root))


def product_name_components(spark: SparkSession, root: str) -> DataFrame:
    return components.product_name_components(_t(spark, root, fixes=True))


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classify.category_classifier(_t(spark, root))


# Purchases and billing -------------------------------------------------------


def supplier_consolidation(spark: SparkSession, root: str) -> DataFrame:
    return purchases.supplier_consolidation(purchases.curated_purchases(_t(spark, root, fixes=True)))


def double_billed_invoices(spark: SparkSession, root: str) -> DataFrame:
    return billing.double_billed_invoices(_t(spark, root))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    return billing.month_close_restatement(_t(spark, root))


def spend_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return purchases.spend_change_drivers(purchases.named_purchases(_t(spark, root, fixes=True)))


def strategic_partners(spark: SparkSession, root: str) -> DataFrame:
    return purchases.strategic_partners(purchases.named_purchases(_t(spark, root, fixes=True)))


def pack_size_savings(spark: SparkSession, root: str) -> DataFrame:
    return purchases.pack_size_savings(purchases.named_purchases(_t(spark, root, fixes=True)))


def vendor_price_index(spark: SparkSession, root: str) -> DataFrame:
    return market.vendor_price_index(_t(spark, root))


def category_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return trends.category_spend_by_month(_t(spark, root))


# Jobs that write -------------------------------------------------------------


def curated_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Write the purchase table and the quarantined rows; return the purchases."""
    return maintenance.write_purchases(_t(spark, root, fixes=True), fresh_dir(spark, "curated_purchases"))


def validate_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined invoice rows; return the quarantine."""
    out = fresh_dir(spark, "validate_invoices")
    return maintenance.write_validated(quality.invoice_issues(_t(spark, root)), f"{out}/valid", f"{out}/quarantine")


def validate_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined lines; return the quarantine."""
    out = fresh_dir(spark, "validate_line_items")
    return maintenance.write_validated(quality.line_issues(_t(spark, root)), f"{out}/valid", f"{out}/quarantine").drop("category")


def repair_writeback(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "repair_writeback")
    return maintenance.repair_writeback(_t(spark, root), f"{out}/line_items")


def apply_description_fixes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, fixes=True)
    out = fresh_dir(spark, "apply_description_fixes")
    return maintenance.merge_description_fixes(
        t.line_items, t.description_fixes, f"{out}/line_items", f"{out}/quarantine"
    )


def invoice_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all invoices into an empty target."""
    inv = _t(spark, root).invoices.drop("invoice_date")
    return maintenance.merge_invoices(None, inv, f"{fresh_dir(spark, 'invoice_upsert')}/invoices")


def restored_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Write the current invoices with missing totals filled in; return those that had none."""
    return maintenance.write_restored_totals(_t(spark, root), f"{fresh_dir(spark, 'restored_totals')}/invoices")


def payment_holds(spark: SparkSession, root: str) -> DataFrame:
    """Write payable and held invoices; return the held ones with their reasons."""
    return maintenance.write_payment_decisions(_t(spark, root), f"{fresh_dir(spark, 'payment_holds')}/invoices")


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the five CSV reports; return how many data rows each holds."""
    return portfolio_plan.csv_export(_t(spark, root), fresh_dir(spark, "csv_export"))


def portfolio_analysis(spark: SparkSession, root: str) -> DataFrame:
    run = portfolio_plan.portfolio_analysis(_t(spark, root), fresh_dir(spark, "portfolio_analysis"))
    return portfolio_plan.portfolio_summary_rows(run)


def vendor_analysis(spark: SparkSession, root: str) -> DataFrame:
    return vendor_plan.vendor_analysis(_t(spark, root), fresh_dir(spark, "vendor_analysis"))


# Streams ---------------------------------------------------------------------


def stream_invoice_ingest(spark: SparkSession, root: str) -> DataFrame:
    paths = streams.StreamPaths(fresh_dir(spark, "stream_invoice_ingest"))
    streams.ingest_invoices(streams.read_table_stream(spark, root, "invoices"), paths)
    return streams.ingested_invoices(spark, paths)


def stream_vendor_spend(spark: SparkSession, root: str) -> DataFrame:
    paths = streams.StreamPaths(fresh_dir(spark, "stream_vendor_spend"))
    streams.track_vendor_spend(streams.read_table_stream(spark, root, "invoices"), paths)
    return streams.vendor_spend(spark, paths)


def stream_duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    paths = streams.StreamPaths(fresh_dir(spark, "stream_duplicate_invoices"))
    streams.track_duplicates(streams.read_table_stream(spark, root, "invoices"), paths)
    return streams.duplicates(spark, paths)


def stream_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    paths = streams.StreamPaths(fresh_dir(spark, "stream_daily_spend"))
    streams.track_daily_spend(streams.read_table_stream(spark, root, "invoices"), paths)
    return streams.daily_spend(spark, paths)


def stream_fix_merge(spark: SparkSession, root: str) -> DataFrame:
    line_items = _t(spark, root).line_items
    paths = streams.StreamPaths(fresh_dir(spark, "stream_fix_merge"))
    fixes = streams.read_table_stream(spark, root, "description_fixes")
    streams.track_fixes(fixes, line_items, paths)
    return streams.fixed_lines(spark, line_items, paths)


