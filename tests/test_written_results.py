"""What the composite runs, the CSV reports and the repair leave in storage."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from spendlens import jobs, load_tables
from spendlens.operators import quality
from spendlens.plans import maintenance, portfolio, vendor
from spendlens.sources.tables import SpendTables

HEADERS = {
    "variable_items": "vendor,product,category,purchase_count,total_value,price_variability,min_price,max_price,price_range,"
    "potential_savings",
    "variable_items_short": "vendor,product,category,purchase_count,total_value,price_variability,min_price,max_price,price_range",
    "actionable_items": "Priority,Product,Vendor,Category,Total Spending,Price Variability,Purchase Count,Potential Savings,"
    "Action Items",
    "vendor_summary": "Vendor,Invoice_Count,Total_Spending,Avg_Invoice_Value,Percentage_of_Total",
    "pricing": "Product,Category,Purchases,Avg Price,Min Price,Max Price,Variability %,Total Value,Potential Savings,Risk Level",
}


def _csv_rows(folder):
    """Header lines and data rows of all CSV files below a folder."""
    headers, rows = set(), []
    for path in glob.glob(f"{folder}/**/*.csv", recursive=True):
        with open(path, newline="") as file:
            found = list(csv.reader(file, escapechar="\\"))
        if found:
            headers.add(",".join(found[0]))
            rows += found[1:]
    return headers, rows


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001")


def _same(a, b):
    # Sums of doubles may differ in their last digits between two runs.
    a, b = (x.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in a.dtypes]) for x in (a, b))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_hold_the_rows_they_claim(spark, data_dir, tables, tmp_path):
    counts = {r.report: r.row_count for r in portfolio.csv_export(tables, str(tmp_path)).collect()}
    assert set(counts) == set(HEADERS)
    for name, header in HEADERS.items():
        headers, rows = _csv_rows(f"{tmp_path}/{name}")
        assert headers == {header} and len(rows) == counts[name] > 0
    assert counts["pricing"] == jobs.pricing_report(spark, f"{data_dir}/sf0.001").count()
    folders = glob.glob(f"{tmp_path}/pricing/vendor=*")
    assert len(folders) == jobs.pricing_report(spark, f"{data_dir}/sf0.001").select("vendor").distinct().count()


def test_repair_counts_changes_and_then_finds_none(spark, tables, tmp_path):
    changed = maintenance.repair_writeback(tables, f"{tmp_path}/first").first().updated_count
    assert changed == quality.repair_descriptions(tables).where("repaired").count() > 0
    lines = spark.read.parquet(f"{tmp_path}/first")
    assert lines.columns == tables.line_items.columns and lines.count() == tables.line_items.count()
    assert lines.exceptAll(tables.line_items).count() == changed
    again = SpendTables(tables.invoices, lines)
    assert maintenance.repair_writeback(again, f"{tmp_path}/second").first().updated_count == 0


def test_a_portfolio_run_writes_what_each_analysis_returns(spark, data_dir, tables, tmp_path):
    run = portfolio.portfolio_analysis(tables, str(tmp_path))
    for name in set(run.outputs) - {"sold_prices"}:
        want = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
        assert _same(want, spark.read.parquet(f"{tmp_path}/tables/{name}")), name
    assert {name: len(_csv_rows(f"{tmp_path}/reports/{name}")[1]) for name in run.reports} == run.reports


def test_a_supplier_run_keeps_to_the_chosen(spark, data_dir, tables, tmp_path):
    chosen = [r.vendor for r in jobs.vendor_summary(spark, f"{data_dir}/sf0.001").orderBy("vendor").limit(2).collect()]
    vendor.vendor_analysis(tables, str(tmp_path), chosen)
    folders = glob.glob(f"{tmp_path}/tables/*")
    assert len(folders) == 20
    for folder in folders:
        want = getattr(jobs, folder.rsplit("/", 1)[1])(spark, f"{data_dir}/sf0.001")
        assert _same(want.where(want.vendor.isin(chosen)), spark.read.parquet(folder)), folder


@pytest.mark.parametrize("run", [portfolio.portfolio_analysis, vendor.vendor_analysis])
def test_composite_runs_join_the_lines_once(tables, tmp_path, monkeypatch, run):
    joined, lines = [], SpendTables.lines.fget
    monkeypatch.setattr(SpendTables, "lines", property(lambda t: joined.append(1) or lines(t)))
    run(tables, str(tmp_path))
    assert len(joined) == 1


def test_diagnostics_hold_all_three_checks(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {(r.check, r.vendor, r.detail, r.value) for r in jobs.source_diagnostics(spark, root).collect()}
    suspicious = {(r.vendor, r.description, r["count"]) for r in jobs.suspicious_descriptions(spark, root).collect()}
    assert {f[1:] for f in found if f[0] == "suspicious_description"} == suspicious and suspicious
    named = {(r.vendor, r["count"]) for r in jobs.named_products(spark, root).collect()}
    assert {(f[1], f[3]) for f in found if f[0] == "named_product"} == named
    newest = {(r.vendor, f"{r.filename} | {r.date or ''}", r["rank"]) for r in jobs.recent_invoices(spark, root).collect()}
    assert {f[1:] for f in found if f[0] == "recent_invoice"} == newest
