import pytest

from spendlens.operators import trends as TR
from spendlens.operators import vendors as V
from spendlens.sources.tables import load_tables
from tests.compare import assert_same, duck

CASES = [
    (V.vendor_list, V.VENDOR_LIST_SQL, ["vendor"]),
    (V.vendor_overview, V.VENDOR_OVERVIEW_SQL, ["vendor"]),
    (V.vendor_efficiency, V.VENDOR_EFFICIENCY_SQL, ["vendor"]),
    (V.duplicate_invoices, V.DUPLICATE_INVOICES_SQL, ["vendor", "filename"]),
    (V.duplicate_exposure, V.DUPLICATE_EXPOSURE_SQL, ["vendor"]),
    (V.invoice_details, V.INVOICE_DETAILS_SQL, None),
    (V.invoice_stats, V.INVOICE_STATS_SQL, ["vendor"]),
    (V.category_breakdown, V.CATEGORY_BREAKDOWN_SQL, ["vendor", "category"]),
    (V.top_category, V.TOP_CATEGORY_SQL, ["vendor"]),
    (TR.vendor_monthly, TR.VENDOR_MONTHLY_SQL, ["vendor", "month"]),
    (TR.vendor_daily, TR.VENDOR_DAILY_SQL, ["vendor", "date"]),
    (TR.vendor_weekly, TR.VENDOR_WEEKLY_SQL, ["vendor", "year", "week_number"]),
    (TR.vendor_seasonal, TR.VENDOR_SEASONAL_SQL, ["vendor", "season"]),
    (TR.all_vendors_seasonal, TR.ALL_VENDORS_SEASONAL_SQL, ["vendor", "season"]),
    (TR.monthly_summary, TR.MONTHLY_SUMMARY_SQL, ["vendor", "month"]),
    (TR.peak_month, TR.PEAK_MONTH_SQL, ["vendor"]),
    (TR.seasonal_variation, TR.SEASONAL_VARIATION_SQL, ["vendor"]),
    (TR.weekly_stats_by_year, TR.WEEKLY_STATS_BY_YEAR_SQL, ["vendor", "year"]),
    (TR.spending_volatility, TR.SPENDING_VOLATILITY_SQL, ["vendor"]),
    (TR.time_insights, TR.TIME_INSIGHTS_SQL, ["vendor", "insight_type"]),
]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(tables, con, fn, sql, key):
    assert_same(fn(tables), con, sql, key)


def test_one_vendor_is_its_slice_of_all(tables):
    v = "Northgate Wholesale Club"
    one = sorted(TR.vendor_weekly(tables, [v]).collect(), key=str)
    allv = sorted((r for r in TR.vendor_weekly(tables).collect() if r.vendor == v), key=str)
    assert one == allv


def test_buckets_sum_to_the_same_spend(tables):
    from pyspark.sql import functions as F

    totals = [
        f(tables).groupBy("vendor").agg(F.sum("total_spending").alias("s")).orderBy("vendor").collect()
        for f in (TR.vendor_monthly, TR.vendor_daily, TR.vendor_weekly, TR.vendor_seasonal)
    ]
    assert totals[0] == totals[1] == totals[2] == totals[3]
