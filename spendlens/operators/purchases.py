"""Curated purchases, and which supplier could take over whose purchases.

The line table as extracted repeats suppliers and categories in several spellings,
names products badly and points to invoices that were extracted again. Curated
purchases settle all of this once: each line under its file's current invoice, with its
latest correction, a cleaned product name and one spelling per supplier and category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import nonblank, parse_invoice_date
from spendlens.functions.names import collapse_ws, strip_ws, with_clean_name
from spendlens.operators.merges import INVOICE_UPSERT_SQL, latest_fix_per_line, latest_invoices
from spendlens.operators.quality import CLEAN_PRODUCT_NAMES_SQL
from spendlens.session import staged
from spendlens.sources.tables import SpendTables

USABLE = "usable"
SELLERS_PER_PART = 500
MAX_FILTER_BITS = 1 << 26

_BITS_PER_CORRECTION = 16


def tidied(c: Column | str) -> Column:
    """The text without outer white space and with single spaces inside."""
    return collapse_ws(strip_ws(F.col(c) if isinstance(c, str) else c))


def usual_spellings(rows: DataFrame, column: str) -> DataFrame:
    """For each name in lower case (``key``) its most frequent tidied ``spelling``.

    The smallest spelling wins a tie. Spellings are counted before names are
    compared, so a frequent name is combined within each task.
    """
    counts = rows.groupBy(tidied(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n")).where("spelling <> ''")
    first = F.min(F.struct(-F.col("n"), F.col("spelling").alias("spelling")))
    return counts.groupBy(F.lower("spelling").alias("key")).agg(first["spelling"].alias("spelling"))


def _respelled(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``rows`` with the usual spelling in ``column``, NULL where it is blank."""
    found = names.select(F.col("key").alias("_key"), F.col("spelling").alias("_spelling"))
    joined = rows.join(found, F.lower(tidied(column)) == F.col("_key"), "left")
    return joined.withColumn(column, F.col("_spelling")).drop("_key", "_spelling")


def corrected_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every line once, with the latest usable correction as its ``description``.

    Few lines have a correction. A filter with a mark for each corrected ``line_id`` tells
    most of the others apart, so that only the rest moves to meet the corrections. The
    filter grows with the corrections up to ``MAX_FILTER_BITS``; beyond that more lines
    move, which changes no result.
    """
    bits = min(MAX_FILTER_BITS, 1 << (_BITS_PER_CORRECTION * corrections.count() + 64).bit_length())
    place = F.pmod(F.xxhash64("line_id"), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marked = (
        corrections.select(word.alias("id"), bit.alias("bit"))
        .groupBy("id")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    )
    words = lines.sparkSession.range(bits // 64).join(marked, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("marks", F.lit(0)).alias("marks"))))
    marks = F.broadcast(words.agg(in_order["marks"].alias("_marks")))
    suspected = F.coalesce(F.getbit(F.get("_marks", word.cast("int")), bit) == 1, F.lit(False))
    fixes = latest_fix_per_line(corrections.where(nonblank("new_description"))).select("line_id", "new_description")
    tested = lines.crossJoin(marks)
    corrected = (
        tested.where(suspected)
        .drop("_marks")
        .join(fixes, "line_id", "left")
        .withColumn("description", F.coalesce("new_description", "description"))
        .drop("new_description")
    )
    return tested.where(~suspected).drop("_marks").unionByName(corrected)


def settled_lines(t: SpendTables) -> DataFrame:
    """Every line once, as curated, with its corrected ``description`` and a ``status``.

    ``usable`` lines belong to purchases. The others tell what their file lacks:
    ``no_invoice``, ``blank_vendor`` or ``invalid_date``, the first that applies.
    """
    current = latest_invoices(t.invoices)
    headers = _respelled(current, usual_spellings(current, "vendor"), "vendor").select(
        "filename", "vendor", parse_invoice_date("date").alias("invoice_date"), F.lit(True).alias("_known")
    )
    lines = corrected_lines(t.line_items, t.description_fixes).join(headers, "filename", "left")
    categories = usual_spellings(t.line_items, "category").where("key <> 'general'")
    status = (
        F.when(F.col("_known").isNull(), "no_invoice")
        .when(F.col("vendor").isNull(), "blank_vendor")
        .when(F.col("invoice_date").isNull(), "invalid_date")
        .otherwise(USABLE)
    )
    return _respelled(lines, categories, "category").select(
        "line_id",
        "filename",
        "vendor",
        "invoice_date",
        "description",
        "category",
        "quantity",
        "unit_price",
        "total_price",
        status.alias("status"),
    )


def tagged_purchases(t: SpendTables) -> DataFrame:
    """The settled lines with their cleaned ``product`` name in place of the description."""
    lines = settled_lines(t)
    columns = ["product" if c == "description" else c for c in lines.columns]
    return with_clean_name(lines, "description", "product").select(*columns)


def curated_purchases(t: SpendTables) -> DataFrame:
    """Every usable line once, under its current invoice, with settled names."""
    return tagged_purchases(t).where(F.col("status") == USABLE).drop("status")


def named_purchases(t: SpendTables) -> DataFrame:
    """Usable lines with a quantity, a price and a ``name`` that keeps the pack size.

    The name is the corrected description in lower case with single spaces, without a
    leading code such as ``0 1.00 7730215``.
    """
    lines = settled_lines(t).where((F.col("status") == USABLE) & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
    without_code = F.regexp_replace(tidied("description"), r"(?U)^\d+ \d+\.\d+ \d+(?= |\z)", "")
    name = F.lower(F.ltrim(without_code))
    return lines.withColumn("name", name).where("name <> ''").select("vendor", "invoice_date", "name", "quantity", "unit_price")


def supplier_products(purchases: DataFrame, product: Column | str = "product") -> DataFrame:
    """What each supplier sold of each product: ``spend``, ``quantity`` and lower-median ``price``.

    Lines are counted by price first, so the window that finds the median sees the
    distinct prices of a product only.
    """
    product = F.col(product) if isinstance(product, str) else product
    prices = (
        purchases.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .groupBy("vendor", product.alias("product"), "unit_price")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity"))
    )
    product = Window.partitionBy("vendor", "product")
    so_far = product.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower_half = F.sum("n").over(so_far) * 2 >= F.sum("n").over(product)
    exact = F.col("quantity").cast("decimal(19,4)")
    return (
        prices.withColumn("median", F.when(lower_half, F.col("unit_price")))
        .groupBy("vendor", "product")
        .agg(
            F.sum(exact * F.col("unit_price")).alias("spend"),
            F.sum(exact).cast("decimal(19,4)").alias("quantity"),
            F.min("median").alias("price"),
        )
    )


def supplier_consolidation(purchases: DataFrame, sellers_per_part: int = SELLERS_PER_PART) -> DataFrame:
    """For each supplier the other one that covers most of its purchases, and what a move saves.

    Suppliers meet through the products both sell. The sellers of a widely sold product
    are dealt into parts of about ``sellers_per_part``, so that no task compares all of
    them. The number of pairs depends on suppliers and products, not on purchases.
    What each supplier sold is written once, so the purchases are read once.
    """
    named = purchases.where(~F.col("product").isin("Unknown Product", "Product"))
    sold = staged(supplier_products(named, F.lower("product")), "supplier-products")
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("product")) / sellers_per_part).cast("int")
    sold = sold.withColumn("parts", parts)
    own = sold.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = sold.select(
        "product",
        F.pmod(F.xxhash64("vendor"), F.col("parts")).cast("int").alias("part"),
        F.col("vendor").alias("alternative_vendor"),
        F.col("price").alias("alternative_price"),
    )
    pairs = (
        own.join(others, ["product", "part"])
        .where(F.col("vendor") != F.col("alternative_vendor"))
        .groupBy("vendor", "alternative_vendor")
        .agg(
            F.sum("spend").alias("covered_spend"),
            F.sum(F.col("quantity") * F.col("alternative_price")).alias("alternative_cost"),
        )
    )
    best = pairs.groupBy("vendor").agg(
        F.min(F.struct(-F.col("covered_spend"), "alternative_cost", "alternative_vendor", "covered_spend")).alias("best")
    )
    totals = sold.groupBy("vendor").agg(F.sum("spend").alias("spend"))
    covered = F.coalesce(F.col("best.covered_spend").cast("double"), F.lit(0.0))
    return totals.join(best, "vendor", "left").select(
        "vendor",
        F.col("spend").cast("double").alias("spend"),
        "best.alternative_vendor",
        covered.alias("covered_spend"),
        (covered / F.col("spend").cast("double") * 100).alias("coverage_pct"),
        F.col("best.alternative_cost").cast("double").alias("alternative_cost"),
        (F.col("best.covered_spend") - F.col("best.alternative_cost")).cast("double").alias("savings"),
    )


def strategic_partners(purchases: DataFrame, partners: int = 5) -> DataFrame:
    """The suppliers on which to concentrate purchases, in the order they were chosen.

    ``purchases`` has vendor, name, quantity and unit price. A partner serves all
    purchases of a name it sells, at its lower-median price or that of a cheaper partner;
    the rest costs what it did. Each step adds the supplier that makes the total lowest.
    It reads one row per supplier and name, and only the chosen supplier reaches the driver.
    """
    offers = staged(supplier_products(purchases, "name"), "supplier-products")
    names = staged(
        offers.groupBy("product").agg(
            F.sum("spend").cast("decimal(38,8)").alias("cost"),
            F.sum("spend").cast("decimal(38,8)").alias("paid"),
            F.sum("quantity").cast("decimal(19,4)").alias("quantity"),
            F.lit(None).cast("decimal(18,4)").alias("best"),
        ),
        "purchased-names",
    )
    paid = names.agg(F.sum("paid")).first()[0]
    chosen, total = [], paid
    while len(chosen) < partners and total is not None:
        served = F.col("quantity") * F.least("best", "price")
        steps = offers.select("vendor", "product", "price").join(names, "product")
        change = steps.groupBy("vendor").agg(F.sum(served - F.col("cost")).alias("change"))
        found = change.where("change < 0").orderBy("change", "vendor").first()
        if found is None:
            break
        own = offers.where(F.col("vendor") == found.vendor).select("product", "price")
        names = names.join(own, "product", "left").select(
            "product",
            F.when(F.col("price").isNull(), F.col("cost")).otherwise(served).cast("decimal(38,8)").alias("cost"),
            "paid",
            "quantity",
            F.least("best", "price").alias("best"),
        )
        names = staged(names, "served-names")
        sums = names.agg(F.sum("cost").alias("total"), F.sum(F.when(F.col("best").isNotNull(), F.col("paid"))).alias("served")).first()
        total = sums.total
        chosen.append((len(chosen) + 1, found.vendor, float(total), float(paid - total), float(sums.served) / float(paid) * 100))
    return purchases.sparkSession.createDataFrame(
        chosen, "rank int, vendor string, total_cost double, savings double, served_pct double"
    )


def spend_change_drivers(purchases: DataFrame) -> DataFrame:
    """Per supplier and year, what changed its spend: prices, volumes, new and dropped products.

    ``purchases`` has vendor, invoice date, name, quantity and unit price. Names sold in
    both years are compared at last year's average prices. Each year's sums count once as
    the year itself and once as the year before the next, so no year is joined to another.
    The sums are written once, since the first and last year are found in them too.
    """
    amount = F.col("quantity").cast("decimal(19,4)") * F.col("unit_price")
    yearly = purchases.groupBy("vendor", "name", F.year("invoice_date").alias("year")).agg(
        F.sum(amount).cast("double").alias("spend"), F.sum("quantity").cast("double").alias("quantity")
    )
    yearly = staged(yearly, "yearly-purchases")
    years = F.broadcast(yearly.agg(F.min("year").alias("first"), F.max("year").alias("last")))
    sides = yearly.select("vendor", "name", F.explode(F.array("year", F.col("year") + 1)).alias("in_year"), "year", "spend", "quantity")
    now, before = F.col("year") == F.col("in_year"), F.col("year") < F.col("in_year")
    pairs = sides.groupBy("vendor", "name", "in_year").agg(
        F.max(F.when(now, F.col("spend"))).alias("spend"),
        F.max(F.when(now, F.col("quantity"))).alias("quantity"),
        F.max(F.when(before, F.col("spend"))).alias("previous"),
        F.max(F.when(before, F.col("quantity"))).alias("previous_quantity"),
    )
    is_new, dropped = F.col("previous").isNull(), F.col("spend").isNull()
    kept = ~is_new & ~dropped
    total = lambda c, when=None: F.coalesce(F.sum(c if when is None else F.when(when, c)), F.lit(0.0))
    at_old_prices = F.sum(F.when(kept, F.col("quantity") * F.col("previous") / F.col("previous_quantity")))
    return (
        pairs.join(years, (F.col("in_year") > F.col("first")) & (F.col("in_year") <= F.col("last")))
        .groupBy("vendor", F.col("in_year").alias("year"))
        .agg(
            total(F.col("previous")).alias("previous_spend"),
            total(F.col("spend")).alias("spend"),
            total(F.col("previous"), dropped).alias("dropped_spend"),
            total(F.col("spend"), is_new).alias("new_spend"),
            (F.sum(F.when(kept, F.col("spend"))) / at_old_prices * 100).alias("price_index"),
            (at_old_prices / F.sum(F.when(kept, F.col("previous"))) * 100).alias("volume_index"),
        )
    )


# What one of each unit holds: kilograms, litres or pieces.
UNITS = {
    "lb": ("weight", "0.45359237"),
    "oz": ("weight", "0.028349523125"),
    "kg": ("weight", "1"),
    "gal": ("volume", "3.785411784"),
    "ml": ("volume", "0.001"),
    "ct": ("count", "1"),
}
_SIZED = rf"^(.+) ([0-9]{{1,5}}(?:\.[0-9]{{1,3}})?) ({'|'.join(UNITS)})$"


def pack_size_savings(purchases: DataFrame) -> DataFrame:
    """What a product costs per kilogram, litre or piece in each pack size a supplier sells.

    ``purchases`` has vendor, name, quantity and unit price. Names that end with a size,
    such as ``olive oil 12 oz``, count where the supplier sells the product in at least
    two sizes. ``best_pack_cost`` is what the same amount costs in the cheapest pack.
    """
    unit = F.regexp_extract("name", _SIZED, 3)
    number = F.regexp_extract("name", _SIZED, 2).cast("decimal(8,3)")
    choose = lambda i, kind: F.coalesce(*[F.when(unit == u, F.lit(v[i]).cast(kind)) for u, v in UNITS.items()])
    sized = purchases.where(F.col("name").rlike(_SIZED)).select(
        "vendor",
        F.regexp_extract("name", _SIZED, 1).alias("product"),
        choose(0, "string").alias("measure"),
        F.round(number * choose(1, "decimal(13,12)"), 6).cast("decimal(18,6)").alias("pack_size"),
        "quantity",
        "unit_price",
    )
    packs = sized.where("pack_size > 0").groupBy("vendor", "product", "measure", "pack_size").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("spend"),
        F.sum(F.col("quantity") * F.col("pack_size")).cast("double").alias("amount"),
    )
    sizes = Window.partitionBy("vendor", "product", "measure")
    return (
        packs.withColumn("unit_cost", F.col("spend") / F.col("amount"))
        .withColumn("best_pack_cost", F.col("amount") * F.min("unit_cost").over(sizes))
        .withColumn("sizes", F.count(F.lit(1)).over(sizes))
        .where("sizes > 1")
        .drop("sizes")
    )


_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"


def _tidied_sql(column: str) -> str:
    return f"regexp_replace(regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')"


def _spellings_sql(column: str, table: str) -> str:
    return f"""
  SELECT key, arg_min(spelling, (-n, spelling)) AS spelling FROM (
    SELECT lower(spelling) AS key, spelling, COUNT(*) AS n
    FROM (SELECT {_tidied_sql(column)} AS spelling FROM {table}) WHERE spelling <> '' GROUP BY ALL)
  GROUP BY key"""


_HEADERS_AND_FIXES = f"""
WITH current AS ({INVOICE_UPSERT_SQL}),
vendors AS ({_spellings_sql("vendor", "current")}),
categories AS ({_spellings_sql("category", "line_items")}),
headers AS (
  SELECT filename, v.spelling AS vendor,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS invoice_date
  FROM current JOIN vendors v ON v.key = lower({_tidied_sql("vendor")})),
fixed AS (
  SELECT l.line_id, COALESCE(f.text, l.description) AS description
  FROM line_items l LEFT JOIN (
    SELECT line_id, arg_max(new_description, (fixed_at, fix_id)) AS text FROM description_fixes
    WHERE new_description <> '' GROUP BY line_id) f USING (line_id))"""

# DuckDB statements stating what the purchase queries return.
CURATED_PURCHASES_SQL = f"""{_HEADERS_AND_FIXES},
names AS ({CLEAN_PRODUCT_NAMES_SQL.replace("FROM line_items", "FROM fixed")})
SELECT l.line_id, l.filename, h.vendor, h.invoice_date, n.product,
       CASE WHEN c.key <> 'general' THEN c.spelling END AS category, l.quantity, l.unit_price, l.total_price
FROM line_items l JOIN headers h USING (filename) JOIN names n USING (line_id)
LEFT JOIN categories c ON c.key = lower({_tidied_sql("l.category")})
WHERE h.invoice_date IS NOT NULL
"""

SUPPLIER_CONSOLIDATION_SQL = f"""
WITH bought AS (
  SELECT vendor, lower(product) AS product, quantity, unit_price,
         row_number() OVER (PARTITION BY vendor, lower(product) ORDER BY unit_price) AS place,
         COUNT(*) OVER (PARTITION BY vendor, lower(product)) AS n
  FROM ({CURATED_PURCHASES_SQL})
  WHERE quantity > 0 AND unit_price > 0 AND product NOT IN ('Unknown Product', 'Product')),
sold AS (
  SELECT vendor, product, SUM(quantity * unit_price) AS spend, SUM(quantity) AS quantity,
         MAX(unit_price) FILTER (place = (n + 1) // 2) AS price
  FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.vendor, b.vendor AS alternative_vendor, SUM(a.spend) AS covered,
         SUM(CAST(a.quantity AS DECIMAL(19,4)) * b.price) AS cost
  FROM sold a JOIN sold b ON a.product = b.product AND a.vendor <> b.vendor GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY covered DESC, cost, alternative_vendor) AS place FROM pairs)
SELECT s.vendor, CAST(s.spend AS DOUBLE) AS spend, b.alternative_vendor,
       COALESCE(CAST(b.covered AS DOUBLE), 0) AS covered_spend,
       COALESCE(CAST(b.covered AS DOUBLE), 0) / CAST(s.spend AS DOUBLE) * 100 AS coverage_pct,
       CAST(b.cost AS DOUBLE) AS alternative_cost, CAST(b.covered - b.cost AS DOUBLE) AS savings
FROM (SELECT vendor, SUM(spend) AS spend FROM sold GROUP BY vendor) s
LEFT JOIN best b ON b.vendor = s.vendor AND b.place = 1
"""

_NAMED_PURCHASES = rf"""{_HEADERS_AND_FIXES}
SELECT * FROM (
  SELECT h.vendor, h.invoice_date, l.quantity, l.unit_price,
         lower(ltrim(regexp_replace({_tidied_sql("f.description")}, '^\p{{Nd}}+ \p{{Nd}}+\.\p{{Nd}}+ \p{{Nd}}+( |$)', ''))) AS name
  FROM line_items l JOIN headers h USING (filename) JOIN fixed f USING (line_id)
  WHERE h.invoice_date IS NOT NULL AND l.quantity > 0 AND l.unit_price > 0)
WHERE name <> ''
"""

SPEND_CHANGE_DRIVERS_SQL = f"""
WITH y AS (
  SELECT vendor, name, year(invoice_date) AS year, CAST(SUM(quantity * unit_price) AS DOUBLE) AS spend,
         CAST(SUM(quantity) AS DOUBLE) AS quantity
  FROM ({_NAMED_PURCHASES}) GROUP BY ALL),
p AS (
  SELECT vendor, name, year, a.spend, a.quantity, b.spend AS previous, b.quantity AS previous_quantity
  FROM y a FULL JOIN (SELECT vendor, name, year + 1 AS year, spend, quantity FROM y) b USING (vendor, name, year))
SELECT vendor, CAST(year AS INTEGER) AS year, COALESCE(SUM(previous), 0) AS previous_spend, COALESCE(SUM(spend), 0) AS spend,
       COALESCE(SUM(previous) FILTER (spend IS NULL), 0) AS dropped_spend,
       COALESCE(SUM(spend) FILTER (previous IS NULL), 0) AS new_spend,
       100 * SUM(spend) FILTER (previous IS NOT NULL) / SUM(quantity * previous / previous_quantity) AS price_index,
       100 * SUM(quantity * previous / previous_quantity) / SUM(previous) FILTER (spend IS NOT NULL) AS volume_index
FROM p WHERE year > (SELECT MIN(year) FROM y) AND year <= (SELECT MAX(year) FROM y) GROUP BY ALL
"""

PACK_SIZE_SAVINGS_SQL = f"""
WITH units(unit, measure, holds) AS (
  VALUES {", ".join(f"('{u}', '{m}', CAST({h} AS DECIMAL(13,12)))" for u, (m, h) in UNITS.items())}),
packs AS (
  SELECT vendor, regexp_extract(name, '{_SIZED}', 1) AS product, measure,
         CAST(round(CAST(regexp_extract(name, '{_SIZED}', 2) AS DECIMAL(8,3)) * holds, 6) AS DECIMAL(18,6)) AS pack_size,
         quantity, unit_price
  FROM ({_NAMED_PURCHASES}) JOIN units ON unit = regexp_extract(name, '{_SIZED}', 3)),
costs AS (
  SELECT vendor, product, measure, pack_size, CAST(SUM(quantity * unit_price) AS DOUBLE) AS spend,
         CAST(SUM(quantity * pack_size) AS DOUBLE) AS amount, spend / amount AS unit_cost
  FROM packs WHERE pack_size > 0 GROUP BY vendor, product, measure, pack_size)
SELECT *, amount * MIN(unit_cost) OVER w AS best_pack_cost FROM costs
WINDOW w AS (PARTITION BY vendor, product, measure) QUALIFY COUNT(*) OVER w > 1
"""
