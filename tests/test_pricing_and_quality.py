import pytest

from spendlens.operators import market as M
from spendlens.operators import pricing as P
from spendlens.operators import quality as Q
from spendlens.sources.tables import load_tables
from tests.compare import assert_same, duck


CASES = [
    (Q.clean_product_names, Q.CLEAN_PRODUCT_NAMES_SQL, ["line_id"]),
    (P.raw_pricing, P.RAW_PRICING_SQL, ["vendor", "description", "category"]),
    (P.product_pricing, P.PRODUCT_PRICING_SQL, ["vendor", "raw_description", "category"]),
    (P.pricing_tiers, P.PRICING_TIERS_SQL, ["vendor", "raw_description", "category"]),
    (P.pricing_tier_summary, P.PRICING_TIER_SUMMARY_SQL, ["vendor"]),
    (P.pricing_report, P.PRICING_REPORT_SQL, ["vendor", "raw_description", "category"]),
    (P.pricing_highlights, P.PRICING_HIGHLIGHTS_SQL, ["vendor", "tier", "rank"]),
    (P.variable_items, P.VARIABLE_ITEMS_SQL, ["vendor", "raw_description", "category"]),
    (P.top_variable_items, P.TOP_VARIABLE_ITEMS_SQL, ["rank"]),
    (P.variability_summary, P.VARIABILITY_SUMMARY_SQL, None),
    (P.variability_by_vendor, P.VARIABILITY_BY_VENDOR_SQL, ["vendor"]),
    (P.actionable_items, P.ACTIONABLE_ITEMS_SQL, ["rank"]),
    (P.actionable_summary, P.ACTIONABLE_SUMMARY_SQL, None),
    (P.quick_actions, P.QUICK_ACTIONS_SQL, ["timeframe", "position"]),
    (M.cross_vendor_variability, M.CROSS_VENDOR_VARIABILITY_SQL, ["product", "category"]),
    (M.price_premium, M.PRICE_PREMIUM_SQL, ["description", "category", "vendor", "unit_price"]),
    (M.switching_recommendations, M.SWITCHING_RECOMMENDATIONS_SQL,
     ["description", "category", "current_vendor", "current_price"]),
    (M.switching_shortlist, M.SWITCHING_SHORTLIST_SQL, ["description", "category", "current_vendor", "current_price"]),
    (M.portfolio_alerts, M.PORTFOLIO_ALERTS_SQL, None),
    (M.price_trend, M.PRICE_TREND_SQL, ["description", "month"]),
    (M.price_outliers, M.PRICE_OUTLIERS_SQL, ["line_id"]),
    (Q.raw_line_sample, Q.RAW_LINE_SAMPLE_SQL, ["vendor", "rank"]),
    (Q.metadata_only_lines, Q.METADATA_ONLY_LINES_SQL, None),
    (Q.vendor_line_sample, Q.VENDOR_LINE_SAMPLE_SQL, ["vendor", "line_id"]),
    (Q.repair_descriptions, Q.REPAIR_DESCRIPTIONS_SQL, ["line_id"]),
    (Q.suspicious_descriptions, Q.SUSPICIOUS_DESCRIPTIONS_SQL, ["vendor", "description"]),
    (Q.named_products, Q.NAMED_PRODUCTS_SQL, ["vendor", "description", "category", "unit_price"]),
    (Q.recent_invoices, Q.RECENT_INVOICES_SQL, ["vendor", "rank"]),
    (Q.validate_invoices, Q.VALIDATE_INVOICES_SQL, None),
    (Q.validate_line_items, Q.VALIDATE_LINE_ITEMS_SQL, ["line_id"]),
    (Q.invoice_reconciliation, Q.INVOICE_RECONCILIATION_SQL, ["filename", "total_amount"]),
]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(tables, con, fn, sql, key):
    # No line at this scale is five times off its product's median price.
    min_rows = 0 if fn is M.price_outliers else 1
    assert_same(fn(tables), con, sql, key, min_rows=min_rows)
