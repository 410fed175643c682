"""Extraction quality: name cleaning, debris detection, repair and validation.

Descriptions that are only extraction metadata (``0 10.00 318804``) are found
with a regular expression and rebuilt from category, price and quantity as one
set-based projection over the whole line table. Validation tags each row with
sorted issue codes so that failing rows can be set aside with their reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import nonblank, parse_invoice_date, top_k, vendor_filter
from spendlens.functions.names import is_metadata_only, repair_name, with_clean_name
from spendlens.session import staged
from spendlens.sources.tables import SpendTables

Vendors = Sequence[str] | None

_LINE_COLS = ["line_id", "filename", "description", "category", "quantity", "unit_price", "total_price"]


def clean_product_names(t: SpendTables) -> DataFrame:
    """Every line with a readable product name stripped of extraction debris."""
    return with_clean_name(t.line_items.select("line_id", "description"), "description", "product")


def _sample_cols() -> list:
    return [
        "vendor",
        "line_id",
        F.col("description").alias("raw_description"),
        "category",
        "unit_price",
        "quantity",
        "total_price",
        "filename",
        F.col("invoice_date").alias("date"),
    ]


def raw_line_sample(t: SpendTables, vendors: Vendors = None, k: int = 20) -> DataFrame:
    """Each supplier's ``k`` newest joined lines that carry a description."""
    lines = vendor_filter(t.lines, vendors).where(nonblank("description"))
    order = [F.col("invoice_date").desc_nulls_last(), F.col("filename").asc(), F.col("line_id").asc()]
    ranked = top_k(lines, ["vendor"], order, k)
    return ranked.select(
        "vendor",
        F.col("rank").cast("int").alias("rank"),
        *[c for c in _sample_cols() if not (isinstance(c, str) and c == "vendor")],
    )


def metadata_only_lines(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Joined lines whose whole description is extraction metadata."""
    lines = vendor_filter(t.lines, vendors).where(is_metadata_only(F.col("description")))
    return lines.select(*_sample_cols())


def vendor_line_sample(t: SpendTables, vendors: Vendors = None, k: int = 3) -> DataFrame:
    """Per supplier, the ``k`` lines with the smallest ids among its files.

    Files are made distinct per supplier first, so repeated invoice rows do not
    repeat lines.
    """
    files = vendor_filter(t.invoices, vendors).select("vendor", "filename").distinct()
    lines = t.line_items.join(files, "filename")
    return top_k(lines, ["vendor"], [F.col("line_id").asc()], k, keep_rank=False).select("vendor", *_LINE_COLS)


def repair_descriptions(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Every line once, metadata-only descriptions of chosen suppliers rebuilt.

    A line is repaired when its description is metadata only and its file is on
    an invoice row of a chosen supplier. Repaired names never match the
    metadata pattern, so a second run changes nothing.
    """
    chosen = vendor_filter(t.invoices, vendors).select("filename").distinct().withColumn("_chosen", F.lit(True))
    li = t.line_items.join(chosen, "filename", "left")
    repaired = F.coalesce(F.col("_chosen"), F.lit(False)) & F.coalesce(
        is_metadata_only(F.col("description")), F.lit(False)
    )
    new = repair_name(F.col("category"), F.col("unit_price"), F.col("quantity"))
    return li.select(
        "line_id",
        "filename",
        F.when(repaired, new).otherwise(F.col("description")).alias("description"),
        "category",
        "quantity",
        "unit_price",
        "total_price",
        repaired.alias("repaired"),
    )


def suspicious_descriptions(t: SpendTables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (vendor, description) pairs that look like metadata."""
    d = F.col("description")
    lines = t.lines.where(d.contains("0 ") & d.contains(".") & d.contains(" "))
    counts = lines.groupBy("vendor", "description").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("vendor").asc_nulls_first(), F.col("description").asc_nulls_first()]
    return top_k(counts, [], order, k, keep_rank=False)


def named_products(t: SpendTables, vendors: Vendors = None, k: int = 10) -> DataFrame:
    """Per supplier, the ``k`` most frequent real product descriptions."""
    lines = (
        vendor_filter(t.lines, vendors)
        .where(nonblank("description"))
        .where(~is_metadata_only(F.col("description")))
    )
    counts = lines.groupBy("vendor", "description", "category", "unit_price").agg(F.count(F.lit(1)).alias("count"))
    order = [
        F.col("count").desc(),
        F.col("description").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("unit_price").asc_nulls_first(),
    ]
    return top_k(counts, ["vendor"], order, k, keep_rank=False)


def recent_invoices(t: SpendTables, vendors: Vendors = None, k: int = 5) -> DataFrame:
    """Per supplier, its ``k`` newest distinct invoice records."""
    inv = vendor_filter(t.invoices, vendors).select("vendor", "filename", "date", "total_amount").distinct()
    order = [
        parse_invoice_date(F.col("date")).desc_nulls_last(),
        F.col("filename").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("total_amount").asc_nulls_first(),
    ]
    ranked = top_k(inv, ["vendor"], order, k)
    return ranked.select("vendor", F.col("rank").cast("int").alias("rank"), "filename", "date", "total_amount")


def _issues(*pairs) -> F.Column:
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in pairs])
    return F.array_sort(F.filter(codes, lambda x: x.isNotNull()))


def invoice_issues(t: SpendTables) -> DataFrame:
    """Every invoice row with its sorted issue codes (empty when valid)."""
    v, d = F.col("vendor"), F.col("date")
    issues = _issues(
        ("blank_vendor", ~nonblank(v)),
        ("blank_date", ~nonblank(d)),
        ("bad_date", nonblank(d) & parse_invoice_date(d).isNull()),
        ("missing_amount", F.col("total_amount").isNull()),
    )
    return t.invoices.select("filename", "vendor", "date", "total_amount", "extracted_at", issues.alias("issues"))


def validate_invoices(t: SpendTables) -> DataFrame:
    """Invoice rows that break a rule the analyses rely on, with reasons."""
    return invoice_issues(t).where(F.size("issues") > 0)


def line_issues(t: SpendTables) -> DataFrame:
    """Every line with its sorted issue codes (empty when valid).

    File names alone are compared with the invoices. The names without one are written
    first, so that whole lines move between tasks only if such names are many.
    """
    files = t.line_items.select("filename").distinct().join(t.invoices.select("filename"), "filename", "left_anti")
    orphans = staged(files, "files-without-invoice").withColumn("_orphan", F.lit(True))
    li = t.line_items.join(orphans, "filename", "left")
    q, p, tp = F.col("quantity"), F.col("unit_price"), F.col("total_price")
    issues = _issues(
        ("orphan", F.col("_orphan") | F.col("filename").isNull()),
        ("blank_description", ~nonblank("description")),
        ("missing_price", p.isNull()),
        ("nonpositive_price", p <= 0),
        ("missing_quantity", q.isNull()),
        (
            "total_mismatch",
            q.isNotNull() & p.isNotNull() & tp.isNotNull() & (F.abs(tp - q * p) > F.lit(0.01)),
        ),
    )
    return li.select(*t.line_items.columns, issues.alias("issues"))


def validate_line_items(t: SpendTables) -> DataFrame:
    """Lines that are orphaned, lack text or carry unusable prices, with reasons."""
    return line_issues(t).where(F.size("issues") > 0).drop("category")


def invoice_reconciliation(t: SpendTables, tolerance: float = 0.01) -> DataFrame:
    """Each invoice's stated total against the sum of its line amounts."""
    inv = t.invoices.select("filename", "total_amount").distinct()
    per_file = t.line_items.groupBy("filename").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_price").alias("line_total")
    )
    diff = F.col("total_amount") - F.col("line_total")
    return inv.join(per_file, "filename", "left").select(
        "filename",
        "total_amount",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "line_total",
        diff.alias("difference"),
        F.coalesce(F.abs(diff) <= F.lit(tolerance), F.lit(False)).alias("matches"),
    )


_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
_NB_V = "vendor IS NOT NULL AND vendor <> ''"
_DATE = (
    "CASE WHEN regexp_full_match(substr(i.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(i.date, 1, 10), '%Y-%m-%d') AS DATE) END"
)
_META = "regexp_full_match(l.description, '[0-9]+ [0-9]+\\.[0-9]+ [0-9]+')"

# DuckDB statements stating what the quality queries return.
CLEAN_PRODUCT_NAMES_SQL = rf"""
WITH a AS (SELECT line_id, description,
                  regexp_replace(description, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM line_items),
b AS (SELECT *, list_filter(regexp_split_to_array(t, '{_WS}+'), lambda x: x <> '') AS toks,
             regexp_matches(t, '^\p{{Nd}}+{_WS}+\p{{Nd}}+\.\p{{Nd}}+{_WS}+\p{{Nd}}+') AS lead FROM a),
c AS (SELECT *, len(toks) AS n, array_to_string(toks[4:], ' ') AS tail,
             list_filter(toks, lambda x: length(x) > 2 AND NOT regexp_full_match(x, '\p{{Nd}}+')
                                    AND NOT regexp_full_match(x, '\p{{Nd}}+\.\p{{Nd}}+')) AS words,
             regexp_replace(t, '{_WS}+', ' ', 'g') AS collapsed FROM b)
SELECT line_id, description,
       CASE WHEN description IS NULL OR description = '' THEN 'Unknown Product'
            WHEN lead AND n >= 4 AND length(tail) > 2 THEN tail
            WHEN lead AND n = 3 THEN t
            WHEN len(words) > 0 THEN array_to_string(words, ' ')
            WHEN collapsed <> '' THEN collapsed
            ELSE 'Product' END AS product
FROM c
"""

RAW_LINE_SAMPLE_SQL = f"""
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rank FROM (
  SELECT i.vendor, l.line_id, l.description AS raw_description, l.category, l.unit_price, l.quantity,
         l.total_price, l.filename, {_DATE} AS date,
         row_number() OVER (PARTITION BY i.vendor ORDER BY {_DATE} DESC NULLS LAST, l.filename, l.line_id) AS rn
  FROM line_items l JOIN invoices i USING (filename)
  WHERE i.vendor IS NOT NULL AND i.vendor <> '' AND l.description IS NOT NULL AND l.description <> '')
WHERE rn <= 20
"""

METADATA_ONLY_LINES_SQL = f"""
SELECT i.vendor, l.line_id, l.description AS raw_description, l.category, l.unit_price, l.quantity,
       l.total_price, l.filename, {_DATE} AS date
FROM line_items l JOIN invoices i USING (filename)
WHERE i.vendor IS NOT NULL AND i.vendor <> '' AND {_META}
"""

VENDOR_LINE_SAMPLE_SQL = f"""
SELECT vendor, line_id, filename, description, category, quantity, unit_price, total_price FROM (
  SELECT f.vendor, l.*, row_number() OVER (PARTITION BY f.vendor ORDER BY l.line_id) AS rn
  FROM line_items l JOIN (SELECT DISTINCT vendor, filename FROM invoices WHERE {_NB_V}) f USING (filename))
WHERE rn <= 3
"""

REPAIR_DESCRIPTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT filename FROM invoices WHERE {_NB_V}),
r AS (SELECT l.*, (c.filename IS NOT NULL AND COALESCE({_META}, false)) AS repaired
      FROM line_items l LEFT JOIN c USING (filename))
SELECT line_id, filename,
  CASE WHEN repaired THEN
    (CASE WHEN category IS NOT NULL AND category <> '' AND lower(category) <> 'general' THEN
        (CASE WHEN unit_price > 50 THEN 'Premium ' WHEN unit_price > 25 THEN 'Standard '
              WHEN unit_price > 10 THEN 'Basic ' ELSE 'Economy ' END) || category
     ELSE (CASE WHEN unit_price > 100 THEN 'Premium Equipment & Supplies'
                WHEN unit_price > 50 THEN 'High-Value Restaurant Items'
                WHEN unit_price > 25 THEN 'Standard Food & Supplies'
                WHEN unit_price > 15 THEN 'Basic Food Items'
                WHEN unit_price > 5 THEN 'Economy Food & Supplies' ELSE 'Low-Cost Essentials' END) END)
    || (CASE WHEN quantity > 1 THEN ' (Qty: ' || CAST(CAST(quantity AS DOUBLE) AS VARCHAR) || ')' ELSE '' END)
  ELSE description END AS description,
  category, quantity, unit_price, total_price, repaired
FROM r
"""

SUSPICIOUS_DESCRIPTIONS_SQL = """
SELECT i.vendor, l.description, COUNT(*) AS count
FROM line_items l JOIN invoices i USING (filename)
WHERE l.description LIKE '%0 %' AND l.description LIKE '%.%' AND l.description LIKE '% %'
GROUP BY i.vendor, l.description
ORDER BY count DESC, i.vendor ASC NULLS FIRST, l.description ASC NULLS FIRST LIMIT 10
"""

NAMED_PRODUCTS_SQL = f"""
SELECT vendor, description, category, unit_price, count FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY count DESC, description ASC NULLS FIRST,
                               category ASC NULLS FIRST, unit_price ASC NULLS FIRST) AS rn
  FROM (SELECT i.vendor, l.description, l.category, l.unit_price, COUNT(*) AS count
        FROM line_items l JOIN invoices i USING (filename)
        WHERE i.vendor IS NOT NULL AND i.vendor <> '' AND l.description IS NOT NULL AND l.description <> ''
          AND NOT {_META}
        GROUP BY ALL))
WHERE rn <= 10
"""

RECENT_INVOICES_SQL = f"""
SELECT vendor, CAST(rn AS INTEGER) AS rank, filename, date, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY {_DATE} DESC NULLS LAST, filename ASC NULLS FIRST,
                               date ASC NULLS FIRST, total_amount ASC NULLS FIRST) AS rn
  FROM (SELECT DISTINCT vendor, filename, date, total_amount FROM invoices WHERE {_NB_V}) i)
WHERE rn <= 5
"""

VALIDATE_INVOICES_SQL = f"""
SELECT * FROM (
  SELECT filename, vendor, date, total_amount, extracted_at,
         list_sort(list_filter([
           CASE WHEN vendor IS NULL OR vendor = '' THEN 'blank_vendor' END,
           CASE WHEN date IS NULL OR date = '' THEN 'blank_date' END,
           CASE WHEN date IS NOT NULL AND date <> '' AND ({_DATE}) IS NULL THEN 'bad_date' END,
           CASE WHEN total_amount IS NULL THEN 'missing_amount' END], lambda x: x IS NOT NULL)) AS issues
  FROM invoices i)
WHERE len(issues) > 0
"""

VALIDATE_LINE_ITEMS_SQL = """
SELECT * FROM (
  SELECT line_id, filename, description, quantity, unit_price, total_price,
         list_sort(list_filter([
           CASE WHEN filename NOT IN (SELECT filename FROM invoices WHERE filename IS NOT NULL) THEN 'orphan' END,
           CASE WHEN description IS NULL OR description = '' THEN 'blank_description' END,
           CASE WHEN unit_price IS NULL THEN 'missing_price' END,
           CASE WHEN unit_price <= 0 THEN 'nonpositive_price' END,
           CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
           CASE WHEN abs(total_price - quantity * unit_price) > 0.01 THEN 'total_mismatch' END],
           lambda x: x IS NOT NULL)) AS issues
  FROM line_items)
WHERE len(issues) > 0
"""

INVOICE_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT filename, total_amount FROM invoices),
l AS (SELECT filename, COUNT(*) AS line_count, SUM(total_price) AS line_total FROM line_items GROUP BY filename)
SELECT i.filename, i.total_amount, CAST(COALESCE(l.line_count, 0) AS BIGINT) AS line_count, l.line_total,
       i.total_amount - l.line_total AS difference,
       COALESCE(abs(i.total_amount - l.line_total) <= 0.01, false) AS matches
FROM i LEFT JOIN l USING (filename)
"""
