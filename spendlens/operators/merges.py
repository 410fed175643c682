"""Merging feeds into tables: description corrections and re-extracted invoices.

Both merges pick a winner per key with a total order, so merging is
associative and idempotent: the same feed applied again, in another order or
in batches gives the same rows. Winners are found with grouped aggregates
(``max`` of a struct), which combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import nonblank

_LINE_COLS = ["line_id", "filename", "description", "category", "quantity", "unit_price", "total_price"]


def usable_fixes(line_items: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes with replacement text whose line exists."""
    ids = line_items.select("line_id")
    return fixes.where(nonblank("new_description")).join(ids, "line_id", "left_semi")


def quarantined_fixes(line_items: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes that cannot apply, with the reason."""
    ids = line_items.select("line_id").withColumn("_known", F.lit(True))
    f = fixes.join(ids, "line_id", "left")
    reason = F.when(~nonblank("new_description"), "empty_text").when(F.col("_known").isNull(), "unknown_line")
    return f.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_known")


def latest_fix_per_line(fixes: DataFrame) -> DataFrame:
    """The winning fix per line: latest ``fixed_at``, ties to the larger id."""
    return fixes.groupBy("line_id").agg(
        F.max(F.struct("fixed_at", "fix_id", "new_description")).alias("_w")
    ).select("line_id", F.col("_w.fixed_at").alias("fixed_at"), F.col("_w.fix_id").alias("fix_id"),
             F.col("_w.new_description").alias("new_description"))


def apply_fixes(line_items: DataFrame, winners: DataFrame) -> DataFrame:
    """Lines with the winning fix applied and ``applied_fix_id`` set."""
    j = line_items.join(winners.select("line_id", "fix_id", "new_description"), "line_id", "left")
    return j.select(
        "line_id",
        "filename",
        F.coalesce(F.col("new_description"), F.col("description")).alias("description"),
        "category",
        "quantity",
        "unit_price",
        "total_price",
        F.col("fix_id").alias("applied_fix_id"),
    )


def apply_description_fixes(line_items: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every line once, the latest usable correction per line applied.

    Corrections of unknown lines find no line to join, so they need no check here.
    """
    return apply_fixes(line_items, latest_fix_per_line(fixes.where(nonblank("new_description"))))


def latest_invoices(invoices: DataFrame) -> DataFrame:
    """One current record per file: latest extraction, then smallest
    (vendor, date, amount) with NULLs first. Exact repeats collapse."""
    cols = ["filename", "vendor", "date", "total_amount", "extracted_at"]
    w = Window.partitionBy("filename").orderBy(
        F.col("extracted_at").desc_nulls_last(),
        F.col("vendor").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("total_amount").asc_nulls_first(),
    )
    return invoices.select(*cols).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def upsert_invoices(target: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``target`` keyed by filename."""
    cols = ["filename", "vendor", "date", "total_amount", "extracted_at"]
    both = incoming.select(*cols) if target is None else target.select(*cols).unionByName(incoming.select(*cols))
    return latest_invoices(both)


# DuckDB statements stating what the merges return.
APPLY_DESCRIPTION_FIXES_SQL = """
WITH u AS (SELECT f.* FROM description_fixes f
           WHERE f.new_description IS NOT NULL AND f.new_description <> ''
             AND f.line_id IN (SELECT line_id FROM line_items)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY fixed_at DESC, fix_id DESC) AS rn
                     FROM u) WHERE rn = 1)
SELECT l.line_id, l.filename, COALESCE(w.new_description, l.description) AS description, l.category, l.quantity,
       l.unit_price, l.total_price, w.fix_id AS applied_fix_id
FROM line_items l LEFT JOIN w USING (line_id)
"""

INVOICE_UPSERT_SQL = """
SELECT filename, vendor, date, total_amount, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC NULLS LAST, vendor ASC NULLS FIRST,
                               date ASC NULLS FIRST, total_amount ASC NULLS FIRST) AS rn
  FROM invoices)
WHERE rn = 1
"""
