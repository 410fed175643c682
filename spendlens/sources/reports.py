"""CSV reports with header lines, written by executors.

The pricing report is written with ``partitionBy("vendor")``, giving one
folder per supplier in a single distributed write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _money(c: str) -> F.Column:
    return F.round(F.col(c).cast("decimal(38,4)"), 2).cast("decimal(38,2)").cast("string")


def variable_items_report(items: DataFrame, with_savings: bool = True) -> DataFrame:
    cols = [
        "vendor",
        "product",
        "category",
        "purchase_count",
        "total_value",
        "price_variability",
        "min_price",
        "max_price",
        "price_range",
    ]
    return items.select(*cols, *(["potential_savings"] if with_savings else []))


def actionable_items_report(actions: DataFrame) -> DataFrame:
    return actions.select(
        F.col("priority").alias("Priority"),
        F.col("product_display").alias("Product"),
        F.col("vendor").alias("Vendor"),
        F.col("category").alias("Category"),
        _money("total_value").alias("Total Spending"),
        F.col("price_variability_pct").alias("Price Variability"),
        F.col("purchase_count").alias("Purchase Count"),
        _money("potential_savings").alias("Potential Savings"),
        F.array_join("action_items", "; ").alias("Action Items"),
    )


def vendor_summary_report(summary: DataFrame) -> DataFrame:
    return summary.select(
        F.col("vendor").alias("Vendor"),
        F.col("invoice_count").alias("Invoice_Count"),
        F.col("total_spending").alias("Total_Spending"),
        F.col("avg_invoice_value").alias("Avg_Invoice_Value"),
        F.col("percentage").alias("Percentage_of_Total"),
    )


def pricing_report_csv(report: DataFrame) -> DataFrame:
    return report.select(
        "vendor",
        F.col("product").alias("Product"),
        F.col("category").alias("Category"),
        F.col("purchase_count").alias("Purchases"),
        F.col("avg_price").alias("Avg Price"),
        F.col("min_price").alias("Min Price"),
        F.col("max_price").alias("Max Price"),
        F.col("price_variability_pct").alias("Variability %"),
        F.col("total_value").alias("Total Value"),
        F.col("potential_savings").alias("Potential Savings"),
        F.col("risk_level").alias("Risk Level"),
    )


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write ``df`` as CSV with a header line and return the number of data rows.

    Rows are counted while they are written. Fails if ``path`` exists.
    """
    rows = Observation()
    w = df.observe(rows, F.count(F.lit(1)).alias("rows")).write.option("header", True).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return rows.get["rows"]
