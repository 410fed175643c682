"""Supplier profile: overview, duplicate invoices, invoice lists, categories.

Functions take ``vendors`` to restrict the result to chosen suppliers; ``None``
means every supplier with a non-blank name. Names compare exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import mean_of, money, nonblank, ratio, top_k, vendor_filter
from spendlens.functions.names import normalize_name
from spendlens.sources.tables import SpendTables

Vendors = Sequence[str] | None


def vendor_list(t: SpendTables) -> DataFrame:
    """Every distinct non-blank supplier name, as stored."""
    return t.invoices.where(nonblank("vendor")).select("vendor").distinct()


def vendor_overview(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier: invoices, spend, average, first and last order, line count.

    Lines are counted per file before the join, so the join carries one row per
    invoice row instead of one per line; a line counts once per matching
    invoice row.
    """
    inv = vendor_filter(t.invoices, vendors)
    lines_per_file = t.line_items.groupBy("filename").agg(F.count(F.lit(1)).alias("_n"))
    return (
        inv.join(lines_per_file, "filename", "left")
        .groupBy("vendor")
        .agg(
            F.count_distinct("filename").alias("invoice_count"),
            F.sum("total_amount").alias("total_spending"),
            mean_of("total_amount").alias("avg_invoice_value"),
            F.min("invoice_date").alias("first_order"),
            F.max("invoice_date").alias("last_order"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("line_item_count"),
        )
    )


def vendor_efficiency(t: SpendTables, vendors: Vendors = None, overview: DataFrame | None = None) -> DataFrame:
    """Lines per invoice, spend per invoice and average invoice (NULL made 0)."""
    o = overview if overview is not None else vendor_overview(t, vendors)
    n = F.col("invoice_count")
    spend = F.col("total_spending")
    return o.select(
        "vendor",
        F.when(n > 0, ratio(F.col("line_item_count"), n)).alias("items_per_invoice"),
        F.when(spend > 0, ratio(spend, n)).alias("spending_per_invoice"),
        F.coalesce(F.col("avg_invoice_value"), F.lit(0.0)).alias("avg_invoice_value"),
    )


def duplicate_invoices(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Files recorded more than once for the same supplier.

    ``date`` and ``total_amount`` come from one row of the group, the smallest
    by (raw date, amount) with NULLs first.
    """
    inv = vendor_filter(t.invoices, vendors)
    return (
        inv.groupBy("vendor", "filename")
        .agg(
            F.count(F.lit(1)).alias("duplicate_count"),
            F.min(F.struct("date", "total_amount")).alias("_first"),
        )
        .where(F.col("duplicate_count") > 1)
        .select(
            "vendor",
            "filename",
            F.col("_first.total_amount").alias("total_amount"),
            F.col("_first.date").alias("date"),
            "duplicate_count",
        )
    )


def duplicate_exposure(t: SpendTables, vendors: Vendors = None, duplicates: DataFrame | None = None) -> DataFrame:
    """Per supplier: duplicated files and one amount per file summed."""
    d = duplicates if duplicates is not None else duplicate_invoices(t, vendors)
    return d.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("duplicate_files"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,4)").alias("total_duplicate_value"),
    )


def invoice_details(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Every invoice row of each supplier with its parsed date."""
    return (
        vendor_filter(t.invoices, vendors)
        .select("vendor", "filename", F.col("invoice_date").alias("date"), "total_amount")
    )


def invoice_stats(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier: invoice rows, value, average, date range and its length."""
    d = invoice_details(t, vendors)
    return (
        d.groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("total_invoices"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,4)").alias("total_value"),
            mean_of("total_amount").alias("avg_value"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("days_span", F.datediff("last_date", "first_date"))
    )


def category_breakdown(t: SpendTables, vendors: Vendors = None, sums: DataFrame | None = None) -> DataFrame:
    """Per supplier and category: joined lines, spend and mean line amount.

    They come from ``sums``, the rows of ``pricing.product_sums``, if given.
    """
    if sums is not None:
        return sums.where(nonblank("category")).groupBy("vendor", "category").agg(
            F.sum("purchase_count").alias("item_count"),
            money(F.sum("total_value"), 28).alias("total_value"),
            ratio(F.sum("total_value"), F.sum("value_count")).alias("avg_price"),
        )
    lines = vendor_filter(t.lines, vendors).where(nonblank("category"))
    return lines.groupBy("vendor", "category").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("total_price").alias("total_value"),
        mean_of("total_price").alias("avg_price"),
    )


def top_category(t: SpendTables, vendors: Vendors = None, breakdown: DataFrame | None = None) -> DataFrame:
    """Per supplier, the category with the highest spend (smallest name on a tie)."""
    b = breakdown if breakdown is not None else category_breakdown(t, vendors)
    return top_k(
        b, ["vendor"], [F.col("total_value").desc_nulls_last(), F.col("category").asc()], 1, keep_rank=False
    )


def vendor_name_variants(t: SpendTables) -> DataFrame:
    """Supplier names that differ only in case or white space.

    One row per raw name whose normalised form is shared by at least two raw
    names. The analyses still compare names exactly; this shows where one
    supplier is split across spellings.
    """
    names = (
        t.invoices.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("invoice_rows"))
        .withColumn("normalized", normalize_name(F.col("vendor")))
        .where(F.col("normalized") != "")
    )
    shared = names.groupBy("normalized").agg(F.count(F.lit(1)).alias("variant_count"))
    return (
        names.join(shared, "normalized")
        .where(F.col("variant_count") >= 2)
        .select("vendor", "normalized", "invoice_rows", "variant_count")
    )


_NB_V = "vendor IS NOT NULL AND vendor <> ''"
_DATE = (
    "CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# DuckDB statements stating what the supplier-profile queries return.
VENDOR_LIST_SQL = f"SELECT DISTINCT vendor FROM invoices WHERE {_NB_V}"

VENDOR_OVERVIEW_SQL = f"""
WITH i AS (SELECT vendor, filename, total_amount, {_DATE} AS d FROM invoices WHERE {_NB_V}),
a AS (SELECT vendor, COUNT(DISTINCT filename) AS invoice_count, SUM(total_amount) AS total_spending,
             CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_invoice_value,
             MIN(d) AS first_order, MAX(d) AS last_order
      FROM i GROUP BY vendor),
l AS (SELECT i.vendor, COUNT(*) AS n FROM i JOIN line_items li ON li.filename = i.filename GROUP BY i.vendor)
SELECT a.*, CAST(COALESCE(l.n, 0) AS BIGINT) AS line_item_count FROM a LEFT JOIN l USING (vendor)
"""

VENDOR_EFFICIENCY_SQL = f"""
SELECT vendor,
       CASE WHEN invoice_count > 0 THEN CAST(line_item_count AS DOUBLE) / invoice_count END AS items_per_invoice,
       CASE WHEN total_spending > 0 THEN CAST(total_spending AS DOUBLE) / invoice_count END AS spending_per_invoice,
       COALESCE(avg_invoice_value, 0) AS avg_invoice_value
FROM ({VENDOR_OVERVIEW_SQL})
"""

DUPLICATE_INVOICES_SQL = f"""
WITH r AS (
  SELECT vendor, filename, date, total_amount,
         COUNT(*) OVER (PARTITION BY vendor, filename) AS duplicate_count,
         row_number() OVER (PARTITION BY vendor, filename
                            ORDER BY date ASC NULLS FIRST, total_amount ASC NULLS FIRST) AS rn
  FROM invoices WHERE {_NB_V})
SELECT vendor, filename, total_amount, date, duplicate_count FROM r WHERE rn = 1 AND duplicate_count > 1
"""

DUPLICATE_EXPOSURE_SQL = f"""
SELECT vendor, COUNT(*) AS duplicate_files,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,4)) AS total_duplicate_value
FROM ({DUPLICATE_INVOICES_SQL}) GROUP BY vendor
"""

INVOICE_DETAILS_SQL = f"SELECT vendor, filename, {_DATE} AS date, total_amount FROM invoices WHERE {_NB_V}"

INVOICE_STATS_SQL = f"""
SELECT vendor, COUNT(*) AS total_invoices,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,4)) AS total_value,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_value,
       MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(MAX(date) - MIN(date) AS INTEGER) AS days_span
FROM ({INVOICE_DETAILS_SQL}) GROUP BY vendor
"""

CATEGORY_BREAKDOWN_SQL = f"""
SELECT i.vendor, l.category, COUNT(*) AS item_count, SUM(l.total_price) AS total_value,
       CAST(SUM(l.total_price) AS DOUBLE) / NULLIF(COUNT(l.total_price), 0) AS avg_price
FROM line_items l JOIN invoices i ON l.filename = i.filename
WHERE i.vendor IS NOT NULL AND i.vendor <> '' AND l.category IS NOT NULL AND l.category <> ''
GROUP BY i.vendor, l.category
"""

TOP_CATEGORY_SQL = f"""
SELECT vendor, category, item_count, total_value, avg_price FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY total_value DESC NULLS LAST, category) AS rn
  FROM ({CATEGORY_BREAKDOWN_SQL})) WHERE rn = 1
"""

_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"

VENDOR_NAME_VARIANTS_SQL = rf"""
WITH v AS (SELECT vendor, COUNT(*) AS invoice_rows,
                  lower(regexp_replace(regexp_replace(vendor, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))
                    AS normalized
           FROM invoices WHERE vendor IS NOT NULL GROUP BY vendor),
s AS (SELECT normalized, COUNT(*) AS variant_count FROM v WHERE normalized <> '' GROUP BY normalized)
SELECT v.vendor, v.normalized, v.invoice_rows, s.variant_count FROM v JOIN s USING (normalized)
WHERE s.variant_count >= 2
"""
