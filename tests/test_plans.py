"""Physical-plan properties that keep the analyses scalable."""

import pytest

from spendlens import jobs, load_tables
from spendlens.operators import quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    "vendor_summary", "vendor_overview", "duplicate_invoices", "vendor_weekly", "category_breakdown",
    "product_pricing", "actionable_items", "cross_vendor_variability", "price_premium",
    "switching_recommendations", "raw_line_sample", "named_products", "repair_descriptions",
    "invoice_reconciliation", "price_outliers", "approx_price_quantiles", "approx_distinct_products",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_pairs_and_no_row_udfs(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("name", ["product_pricing", "raw_line_sample", "named_products", "vendor_line_sample"])
def test_per_vendor_limits_are_cut_before_the_shuffle(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan(jobs.vendor_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(vendor), Not(EqualTo(vendor,))" in p
    assert "ReadSchema: struct<filename:string,vendor:string,date:string,total_amount:decimal(18,4)>" in p
    assert "Window" not in p


def test_market_price_is_aggregated_not_windowed_over_lines(spark, sf001):
    p = plan(jobs.price_premium(spark, sf001))
    assert "Window" not in p


@pytest.mark.parametrize("name", ["supplier_consolidation", "spend_change_drivers", "price_premium"])
def test_results_come_from_written_sums(spark, sf001, name):
    """The lines are joined and summed up once, so the result reads no table with file names."""
    assert "filename:string" not in plan(getattr(jobs, name)(spark, sf001))


def test_whole_lines_stay_in_place_when_few_lack_an_invoice(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the invoices take
    try:
        assert "Exchange hashpartitioning" not in plan(quality.line_issues(load_tables(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
