"""Cross-supplier pricing: variability, premiums, switching and price drift.

These analyses compare the same product across suppliers. The cheapest other
supplier is found with an equi-join to the two cheapest suppliers of each
description, never by pairing rows; market prices come from a grouped
aggregate joined back, never from a window over raw lines, so a product that
holds a tenth of all lines is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import mean_of, money, month_start, nonblank, ratio, round_half_even, top_k
from spendlens.sources.tables import SpendTables


def priced_lines(t: SpendTables) -> DataFrame:
    """Joined lines with a description, a vendor and a positive price."""
    return t.lines.where(nonblank("description") & nonblank("vendor") & (F.col("unit_price") > 0))


def _price_text(price: Column) -> Column:
    return F.round(price, 2).cast("decimal(18,2)").cast("string")


def sold_prices(t: SpendTables, sums: DataFrame | None = None) -> DataFrame:
    """Purchases and spend per product, category, supplier and price paid.

    All comparisons between suppliers can be made from this table. A job that makes
    several of them writes it once and passes it to each as ``prices``. It comes from
    ``sums``, the rows of ``pricing.price_sums``, if given.
    """
    if sums is not None:
        return sums.where(nonblank("description") & (F.col("unit_price") > 0)).select(
            "description", "category", "vendor", "unit_price", "purchase_count", "total_spent"
        )
    return priced_lines(t).groupBy("description", "category", "vendor", "unit_price").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("total_price").alias("total_spent")
    )


def _mean_price() -> Column:
    """Mean price over all purchases of a group of ``sold_prices`` rows."""
    return ratio(F.sum(F.col("unit_price") * F.col("purchase_count")), F.sum("purchase_count"))


def cross_vendor_variability(
    t: SpendTables, k: int | None = 20, min_v: float = 20, prices: DataFrame | None = None
) -> DataFrame:
    """Products bought from several suppliers at widely differing prices.

    The ``k`` most variable products, each with the sorted distinct list of
    ``vendor ($price)`` entries. The list is built only for the kept products.
    """
    prices = prices if prices is not None else sold_prices(t)
    g = (
        prices.groupBy("description", "category")
        .agg(
            F.count_distinct("vendor").alias("vendor_count"),
            _mean_price().alias("avg_price"),
            (F.max("unit_price") - F.min("unit_price")).alias("price_range"),
        )
        .withColumn("variability_pct", F.try_divide(F.col("price_range").cast("double"), F.col("avg_price")) * 100)
        .where((F.col("vendor_count") > 1) & (F.col("variability_pct") > min_v))
    )
    order = [
        F.col("variability_pct").desc_nulls_last(),
        F.col("description").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]
    top = top_k(g, [], order, k, keep_rank=False)
    key = ["description", "category"]
    entries = (
        prices.select(*key, "vendor", "unit_price")
        .join(top.select(*key), [prices[c].eqNullSafe(top[c]) for c in key], "left_semi")
        .select(*key, F.concat("vendor", F.lit(" ($"), _price_text(F.col("unit_price")), F.lit(")")).alias("e"))
        .distinct()
        .groupBy(*key)
        .agg(F.array_join(F.array_sort(F.collect_list("e")), ",").alias("vendor_prices"))
    )
    v = F.col("variability_pct")
    label = F.when(v > 50, "HIGH").when(v > 30, "MODERATE").otherwise("DETECTED")
    return top.join(entries, [top[c].eqNullSafe(entries[c]) for c in key], "left").select(
        top["description"].alias("product"),
        top["category"],
        "vendor_count",
        "avg_price",
        "price_range",
        "variability_pct",
        "vendor_prices",
        label.alias("label"),
        money(F.col("price_range") * 10 * 12, 28).alias("annual_savings_potential"),
        F.concat(
            F.lit("Standardise the price of "), top["description"], F.lit(" across its suppliers.")
        ).alias("recommendation"),
        F.concat(F.lit("Prices differ by "), F.format_number(v, 1), F.lit("% between suppliers.")).alias(
            "impact"
        ),
        F.concat(
            F.lit("Buying all of it at the lowest price would save up to $"),
            F.format_number(F.col("price_range") * 120, 2),
            F.lit(" a year at ten units a month."),
        ).alias("example"),
    )


def price_premium(t: SpendTables, prices: DataFrame | None = None) -> DataFrame:
    """Per product, supplier and price paid: purchases, spend and the premium
    over the product's market price (mean price over all its lines)."""
    prices = prices if prices is not None else sold_prices(t)
    market = prices.groupBy("description").agg(_mean_price().alias("avg_market_price"))
    p, m = F.col("unit_price").cast("double"), F.col("avg_market_price")
    return prices.join(market, "description").select(
        "description",
        "category",
        "vendor",
        "unit_price",
        "purchase_count",
        "total_spent",
        "avg_market_price",
        (F.try_divide(p - m, m) * 100).alias("price_premium_pct"),
    )


def switching_recommendations(
    t: SpendTables, min_premium: float = 15, annual_factor: int = 48, prices: DataFrame | None = None
) -> DataFrame:
    """Where a supplier charges over ``min_premium`` percent above market, the
    cheapest other supplier of the same description and the saving.

    The two cheapest suppliers of each description are kept; a row takes the
    first unless that is its own supplier. ``annual_factor`` scales the saving
    to a year (48 assumes the purchases span a week per month).
    """
    prices = prices if prices is not None else sold_prices(t)
    pp = price_premium(t, prices)
    per_vendor = prices.groupBy("description", "vendor").agg(F.min("unit_price").alias("p"))
    two = top_k(per_vendor, ["description"], [F.col("p").asc(), F.col("vendor").asc()], 2).groupBy(
        "description"
    ).agg(
        F.min_by(F.struct("vendor", "p"), "rank").alias("c1"),
        F.max_by(F.struct("vendor", "p"), "rank").alias("c2"),
        F.count(F.lit(1)).alias("_n"),
    )
    rows = pp.where(F.col("price_premium_pct") > min_premium).join(two, "description")
    own_first = F.col("c1.vendor") == F.col("vendor")
    alt_vendor = F.when(~own_first, F.col("c1.vendor")).when(F.col("_n") > 1, F.col("c2.vendor"))
    alt_price = F.when(~own_first, F.col("c1.p")).when(F.col("_n") > 1, F.col("c2.p"))
    rows = rows.withColumn("alternative_vendor", alt_vendor).withColumn("alternative_price", alt_price)
    rows = rows.where(F.col("alternative_vendor").isNotNull())
    gap = F.col("unit_price") - F.col("alternative_price")
    desc = F.lower(F.col("description"))
    kind = (
        F.when(desc.contains("coffee") | desc.contains("bean"), "month")
        .when(desc.contains("produce") | desc.contains("vegetable"), "year")
        .when(desc.contains("linen") | desc.contains("napkin"), "year")
        .otherwise("order")
    )
    amount = (
        F.when(desc.contains("coffee") | desc.contains("bean"), gap * 50)
        .when(desc.contains("produce") | desc.contains("vegetable"), gap * 20 * 52)
        .when(desc.contains("linen") | desc.contains("napkin"), gap * 52)
        .otherwise(gap * F.col("purchase_count"))
    )
    prem = F.col("price_premium_pct")
    priority = F.when(prem > 30, "HIGH").when(prem > 20, "MEDIUM").otherwise("LOW")
    savings = money(gap * F.col("purchase_count"))
    return rows.select(
        "description",
        "category",
        F.col("vendor").alias("current_vendor"),
        F.col("unit_price").alias("current_price"),
        "alternative_vendor",
        "alternative_price",
        "price_premium_pct",
        "purchase_count",
        savings.alias("potential_savings"),
        money(savings * annual_factor).alias("annual_savings"),
        priority.alias("priority"),
        kind.alias("example_kind"),
        money(amount).alias("example_amount"),
        F.when(prem > 30, "High").when(prem > 20, "Medium").otherwise("Low").alias("impact"),
        F.when(prem > 30, "Switch now")
        .when(prem > 20, "Get a quote from the cheaper supplier")
        .otherwise("Use as leverage in the next negotiation")
        .alias("action"),
        F.concat(
            F.lit("Buy "),
            F.col("description"),
            F.lit(" from "),
            F.col("alternative_vendor"),
            F.lit(" at $"),
            _price_text(F.col("alternative_price")),
            F.lit(" instead of $"),
            _price_text(F.col("unit_price")),
            F.lit(" from "),
            F.col("vendor"),
            F.lit("."),
        ).alias("recommendation"),
    )


def switching_shortlist(t: SpendTables, recs: DataFrame | None = None) -> DataFrame:
    """Switching recommendations flagged for meaningful one-off and annual savings."""
    r = recs if recs is not None else switching_recommendations(t)
    return r.select(
        "description",
        "category",
        "current_vendor",
        "current_price",
        "alternative_vendor",
        (F.col("potential_savings") > 100).alias("worth_switching"),
        (F.col("annual_savings") > 500).alias("high_annual"),
        round_half_even(F.col("annual_savings"), 2).alias("annual_savings_2dp"),
        round_half_even(F.col("price_premium_pct"), 1).alias("premium_1dp"),
    )


def portfolio_alerts(
    t: SpendTables, variability: DataFrame | None = None, recs: DataFrame | None = None
) -> DataFrame:
    """Two alerts: highly variable products and savings from switching."""
    cv = variability if variability is not None else cross_vendor_variability(t)
    sr = recs if recs is not None else switching_recommendations(t)
    a = cv.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("variability_pct") > 50).alias("high_variability_count"))
    b = sr.agg(
        F.count(F.lit(1)).alias("_m"),
        F.coalesce(F.sum("potential_savings"), F.lit(0)).cast("decimal(38,4)").alias("total_switching_savings"),
    )
    return a.join(F.broadcast(b), how="cross").select(
        "high_variability_count",
        F.when(F.col("_n") == 0, "NO_DATA")
        .when(F.col("high_variability_count") > 0, "ALERT")
        .otherwise("OK")
        .alias("variability_status"),
        "total_switching_savings",
        F.when(F.col("_m") == 0, "NO_DATA")
        .when(F.col("total_switching_savings") > 500, "ALERT")
        .otherwise("OK")
        .alias("switching_status"),
    )


def price_trend(t: SpendTables) -> DataFrame:
    """Monthly price statistics per product across all suppliers."""
    lines = priced_lines(t).where(F.col("invoice_date").isNotNull())
    return lines.groupBy("description", month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("vendor").alias("vendor_count"),
        mean_of("unit_price").alias("avg_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def vendor_price_index(t: SpendTables) -> DataFrame:
    """Per supplier and month, how dear its repeat products were; 100 is their usual price.

    A product counts for a supplier that sold it in at least two months. Its price in a
    month is compared with the geometric mean of its monthly prices there, and the index
    is the geometric mean over the products sold that month. The window sees one row per
    month of a product, never its lines.
    """
    monthly = (
        priced_lines(t)
        .where(F.col("invoice_date").isNotNull())
        .groupBy("vendor", "description", month_start("invoice_date").alias("month"))
        .agg(F.log(mean_of("unit_price")).alias("price"))
    )
    months = Window.partitionBy("vendor", "description")
    against_base = monthly.select(
        "vendor",
        "month",
        (F.col("price") - F.avg("price").over(months)).alias("change"),
        F.count(F.lit(1)).over(months).alias("months"),
    )
    return (
        against_base.where("months > 1")
        .groupBy("vendor", "month")
        .agg(F.count(F.lit(1)).alias("product_count"), (F.exp(F.avg("change")) * 100).alias("price_index"))
    )


def lines_at_odd_prices(t: SpendTables, factor: int = 5) -> DataFrame:
    """Whole lines priced over ``factor`` times, or under 1/``factor`` of, the
    product's lower-median price (``median_price``).

    Lines are first counted per price, so the window that finds the median sees
    distinct prices only, and only lines at an odd price are joined again.
    """
    li = t.line_items.where(nonblank("description") & (F.col("unit_price") > 0))
    product = Window.partitionBy("description")
    so_far = product.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upper_half = F.sum("n").over(so_far) * 2 >= F.sum("n").over(product)
    prices = (
        li.groupBy("description", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_half", F.when(upper_half, F.col("unit_price")))
        .withColumn("median_price", F.min("_half").over(product))
    )
    p, m = F.col("unit_price"), F.col("median_price")
    odd = prices.where((p > m * factor) | (p * factor < m)).select("description", "unit_price", "median_price")
    return li.join(odd, ["description", "unit_price"])


def price_outliers(t: SpendTables, factor: int = 5) -> DataFrame:
    """Lines whose price is over ``factor`` times away from the product's usual price."""
    return lines_at_odd_prices(t, factor).select(
        "line_id",
        "description",
        "unit_price",
        "median_price",
        ratio(F.col("unit_price"), F.col("median_price")).alias("ratio"),
    )


_PRICED = """
SELECT l.*, i.vendor, i.date FROM line_items l JOIN invoices i USING (filename)
WHERE l.description IS NOT NULL AND l.description <> '' AND i.vendor IS NOT NULL AND i.vendor <> ''
  AND l.unit_price > 0
"""

# DuckDB statements stating what the cross-supplier queries return.
CROSS_VENDOR_VARIABILITY_SQL = f"""
WITH p AS ({_PRICED}),
g AS (SELECT description, category, COUNT(DISTINCT vendor) AS vendor_count,
             CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_price,
             MAX(unit_price) - MIN(unit_price) AS price_range
      FROM p GROUP BY description, category),
v AS (SELECT *, CAST(price_range AS DOUBLE) / avg_price * 100 AS variability_pct FROM g
      WHERE vendor_count > 1 AND CAST(price_range AS DOUBLE) / avg_price * 100 > 20
      ORDER BY variability_pct DESC, description ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 20),
e AS (SELECT description, category,
             string_agg(DISTINCT vendor || ' ($' || CAST(CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS VARCHAR) || ')',
                        ',' ORDER BY vendor || ' ($' || CAST(CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS VARCHAR) || ')')
               AS vendor_prices
      FROM p GROUP BY description, category)
SELECT v.description AS product, v.category, vendor_count, avg_price, price_range, variability_pct,
       e.vendor_prices,
       CASE WHEN variability_pct > 50 THEN 'HIGH' WHEN variability_pct > 30 THEN 'MODERATE' ELSE 'DETECTED' END
         AS label,
       CAST(price_range * 10 * 12 AS DECIMAL(28,4)) AS annual_savings_potential
FROM v JOIN e ON v.description = e.description AND v.category IS NOT DISTINCT FROM e.category
"""

PRICE_PREMIUM_SQL = f"""
WITH p AS ({_PRICED}),
g AS (SELECT description, category, vendor, unit_price, COUNT(*) AS purchase_count,
             SUM(total_price) AS total_spent FROM p GROUP BY ALL),
m AS (SELECT description, CAST(SUM(unit_price) AS DOUBLE) / COUNT(*) AS avg_market_price FROM p GROUP BY description)
SELECT g.*, m.avg_market_price,
       (CAST(unit_price AS DOUBLE) - avg_market_price) / avg_market_price * 100 AS price_premium_pct
FROM g JOIN m USING (description)
"""

SWITCHING_RECOMMENDATIONS_SQL = f"""
WITH pp AS ({PRICE_PREMIUM_SQL}),
alt AS (
  SELECT a.description, a.category, a.vendor, a.unit_price, b.vendor AS alternative_vendor,
         b.unit_price AS alternative_price,
         row_number() OVER (PARTITION BY a.description, a.category, a.vendor, a.unit_price
                            ORDER BY b.unit_price, b.vendor) AS rn
  FROM pp a JOIN pp b ON a.description = b.description AND a.vendor <> b.vendor
  WHERE a.price_premium_pct > 15)
SELECT pp.description, pp.category, pp.vendor AS current_vendor, pp.unit_price AS current_price,
       alternative_vendor, alternative_price, price_premium_pct, purchase_count,
       CAST((pp.unit_price - alternative_price) * purchase_count AS DECIMAL(38,4)) AS potential_savings,
       CAST((pp.unit_price - alternative_price) * purchase_count * 48 AS DECIMAL(38,4)) AS annual_savings,
       CASE WHEN price_premium_pct > 30 THEN 'HIGH' WHEN price_premium_pct > 20 THEN 'MEDIUM' ELSE 'LOW' END AS priority,
       CASE WHEN contains(lower(pp.description), 'coffee') OR contains(lower(pp.description), 'bean') THEN 'month'
            WHEN contains(lower(pp.description), 'produce') OR contains(lower(pp.description), 'vegetable') THEN 'year'
            WHEN contains(lower(pp.description), 'linen') OR contains(lower(pp.description), 'napkin') THEN 'year'
            ELSE 'order' END AS example_kind,
       CAST(CASE WHEN contains(lower(pp.description), 'coffee') OR contains(lower(pp.description), 'bean')
                   THEN (pp.unit_price - alternative_price) * 50
                 WHEN contains(lower(pp.description), 'produce') OR contains(lower(pp.description), 'vegetable')
                   THEN (pp.unit_price - alternative_price) * 20 * 52
                 WHEN contains(lower(pp.description), 'linen') OR contains(lower(pp.description), 'napkin')
                   THEN (pp.unit_price - alternative_price) * 52
                 ELSE (pp.unit_price - alternative_price) * purchase_count END AS DECIMAL(38,4)) AS example_amount
FROM pp JOIN alt ON pp.description = alt.description AND pp.category IS NOT DISTINCT FROM alt.category
                AND pp.vendor = alt.vendor AND pp.unit_price = alt.unit_price AND alt.rn = 1
"""

SWITCHING_SHORTLIST_SQL = f"""
SELECT description, category, current_vendor, current_price, alternative_vendor,
       potential_savings > 100 AS worth_switching, annual_savings > 500 AS high_annual,
       round_even(CAST(annual_savings AS DOUBLE) * 100, 0) / 100 AS annual_savings_2dp,
       round_even(price_premium_pct * 10, 0) / 10 AS premium_1dp
FROM ({SWITCHING_RECOMMENDATIONS_SQL})
"""

PORTFOLIO_ALERTS_SQL = f"""
WITH c AS (SELECT COUNT(*) AS n, count_if(variability_pct > 50) AS h FROM ({CROSS_VENDOR_VARIABILITY_SQL})),
s AS (SELECT COUNT(*) AS m, CAST(COALESCE(SUM(potential_savings), 0) AS DECIMAL(38,4)) AS x
      FROM ({SWITCHING_RECOMMENDATIONS_SQL}))
SELECT h AS high_variability_count,
       CASE WHEN n = 0 THEN 'NO_DATA' WHEN h > 0 THEN 'ALERT' ELSE 'OK' END AS variability_status,
       x AS total_switching_savings,
       CASE WHEN m = 0 THEN 'NO_DATA' WHEN x > 500 THEN 'ALERT' ELSE 'OK' END AS switching_status
FROM c, s
"""

PRICE_TREND_SQL = f"""
SELECT description, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS line_count,
       COUNT(DISTINCT vendor) AS vendor_count, CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_unit_price,
       MIN(unit_price) AS min_unit_price, MAX(unit_price) AS max_unit_price
FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
      FROM ({_PRICED}))
WHERE d IS NOT NULL GROUP BY ALL
"""

VENDOR_PRICE_INDEX_SQL = f"""
WITH m AS (
  SELECT vendor, description, CAST(date_trunc('month', d) AS DATE) AS month,
         ln(CAST(SUM(unit_price) AS DOUBLE) / COUNT(*)) AS price
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
        FROM ({_PRICED}))
  WHERE d IS NOT NULL GROUP BY ALL),
b AS (SELECT vendor, description, avg(price) AS base FROM m GROUP BY ALL HAVING COUNT(*) > 1)
SELECT vendor, month, COUNT(*) AS product_count, 100 * exp(avg(price - base)) AS price_index
FROM m JOIN b USING (vendor, description) GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM line_items WHERE description IS NOT NULL AND description <> '' AND unit_price > 0),
r AS (SELECT description, unit_price,
             row_number() OVER (PARTITION BY description ORDER BY unit_price) AS rk,
             COUNT(*) OVER (PARTITION BY description) AS n FROM p),
m AS (SELECT description, MIN(unit_price) AS median_price FROM r WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)
      GROUP BY description)
SELECT p.line_id, p.description, p.unit_price, m.median_price,
       CAST(p.unit_price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM p JOIN m USING (description)
WHERE p.unit_price > m.median_price * 5 OR p.unit_price * 5 < m.median_price
"""
