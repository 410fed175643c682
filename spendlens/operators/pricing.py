"""Per-supplier product pricing: spread, variability, savings and tiers.

``product_pricing`` is the shared base: lines are aggregated per (supplier,
description, category) with a partial aggregate before the shuffle, and each
supplier keeps its ``limit`` highest-spend repeat products. Names are cleaned
after the limit, so string work touches only the kept rows.

``v`` is price variability in percent, ``(max - min) / mean * 100`` rounded to
one decimal. Several scales band it with different edges; they are kept apart
on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import ellipsize, mean_of, money, nonblank, ratio, round_half_even, top_k, vendor_filter
from spendlens.functions.names import clean_product_name
from spendlens.operators.quality import CLEAN_PRODUCT_NAMES_SQL
from spendlens.sources.tables import SpendTables

Vendors = Sequence[str] | None

def _product_order() -> list[Column]:
    return [
        F.col("total_value").desc_nulls_last(),
        F.col("description").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def price_sums(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Each supplier's lines summed up by description, category and price, blank ones included.

    Joining lines to their invoices moves every line. A job that makes several analyses
    of prices writes this table once and takes them all from it.
    """
    return vendor_filter(t.lines, vendors).groupBy("vendor", "description", "category", "unit_price").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("total_price").alias("total_spent"),
        F.count("total_price").alias("value_count"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("quantity_count"),
    )


def product_sums(t: SpendTables, vendors: Vendors = None, prices: DataFrame | None = None) -> DataFrame:
    """Each supplier's lines summed up by description and category, blank ones included.

    They come from ``prices``, the rows of ``price_sums``, if given.
    """
    keys = ["vendor", "description", "category"]
    spread = [F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price")]
    if prices is None:
        return vendor_filter(t.lines, vendors).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("purchase_count"),
            mean_of("unit_price").alias("avg_price"),
            *spread,
            F.sum("total_price").alias("total_value"),
            F.count("total_price").alias("value_count"),
            mean_of("quantity").alias("avg_quantity"),
            F.sum("quantity").alias("total_quantity"),
        )
    n = F.col("purchase_count")
    priced = F.sum(F.when(F.col("unit_price").isNotNull(), n))
    return prices.groupBy(*keys).agg(
        F.sum(n).alias("purchase_count"),
        ratio(F.sum(F.col("unit_price") * n), priced).alias("avg_price"),
        *spread,
        money(F.sum("total_spent"), 28).alias("total_value"),
        F.sum("value_count").alias("value_count"),
        ratio(F.sum("quantity"), F.sum("quantity_count")).alias("avg_quantity"),
        money(F.sum("quantity"), 28).alias("total_quantity"),
    )


def product_stats(
    t: SpendTables, vendors: Vendors = None, limit: int | None = 30, sums: DataFrame | None = None
) -> DataFrame:
    """Repeat products per supplier with price statistics, top ``limit`` by spend."""
    g = sums if sums is not None else product_sums(t, vendors)
    repeated = g.where(nonblank("description") & (F.col("purchase_count") > 1)).drop("value_count")
    return top_k(repeated, ["vendor"], _product_order(), limit, keep_rank=False)


def risk_level(v: Column) -> Column:
    return F.when(v > 50, "HIGH").when(v > 25, "MEDIUM").otherwise("LOW")


def product_pricing(
    t: SpendTables, vendors: Vendors = None, limit: int | None = 30, sums: DataFrame | None = None
) -> DataFrame:
    """Each supplier's top repeat products with variability, savings and risk."""
    s = product_stats(t, vendors, limit, sums)
    spread = (F.col("max_price") - F.col("min_price")).cast("double")
    v = round_half_even(F.try_divide(spread, F.col("avg_price")) * 100, 1)
    return (
        s.withColumn("v", v)
        .select(
            "vendor",
            F.col("description").alias("raw_description"),
            "category",
            clean_product_name(F.col("description")).alias("product"),
            "purchase_count",
            "avg_price",
            "min_price",
            "max_price",
            "total_value",
            "avg_quantity",
            "total_quantity",
            F.col("v").alias("price_variability_pct"),
            F.col("v").alias("price_stability_score"),
            round_half_even(F.col("v") / 100 * F.col("total_value").cast("double") * 0.3, 2).alias(
                "potential_savings"
            ),
            risk_level(F.col("v")).alias("risk_level"),
        )
    )


def vendor_tier(v: Column) -> Column:
    """Supplier-page tier of a rounded variability."""
    return (
        F.when(v >= 100, "CRITICAL")
        .when(v >= 50, "HIGH")
        .when(v >= 25, "MODERATE")
        .when(v > 0, "LOW")
        .when(v == 0, "STABLE")
    )


def portfolio_tier(v: Column) -> Column:
    """Portfolio-page tier of a variability."""
    return (
        F.when(v > 100, "CRITICAL")
        .when(v > 75, "HIGH")
        .when(v > 25, "MODERATE")
        .when(v > 0, "LOW")
        .otherwise("STABLE")
    )


def pricing_tiers(t: SpendTables, vendors: Vendors = None, pricing: DataFrame | None = None) -> DataFrame:
    p = pricing if pricing is not None else product_pricing(t, vendors)
    return p.select(
        "vendor",
        "raw_description",
        "category",
        "product",
        "total_value",
        "price_variability_pct",
        "potential_savings",
        (F.col("max_price") - F.col("min_price")).alias("price_range"),
        vendor_tier(F.col("price_variability_pct")).alias("tier"),
    )


_TIERS = ["CRITICAL", "HIGH", "MODERATE", "LOW", "STABLE"]


def pricing_tier_summary(t: SpendTables, vendors: Vendors = None, tiers: DataFrame | None = None) -> DataFrame:
    """Per supplier: products per tier, their shares, savings and a status."""
    tr = tiers if tiers is not None else pricing_tiers(t, vendors)
    counts = [F.count_if(F.col("tier") == x).alias(f"{x.lower()}_count") for x in _TIERS]
    out = tr.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("product_count"),
        *counts,
        F.coalesce(
            F.sum(F.when(F.col("price_variability_pct") > 0, F.col("potential_savings"))), F.lit(0.0)
        ).alias("total_savings"),
    )
    pcts = [
        (ratio(F.col(f"{x.lower()}_count"), F.col("product_count")) * 100).alias(f"{x.lower()}_pct")
        for x in _TIERS
    ]
    status = (
        F.when((F.col("critical_count") > 0) | (F.col("high_count") > 0), "ALERT")
        .when(F.col("moderate_count") > 0, "MONITOR")
        .otherwise("STABLE")
    )
    return out.select(
        "vendor",
        "product_count",
        *[f"{x.lower()}_count" for x in _TIERS],
        *pcts,
        "total_savings",
        status.alias("status"),
    )


def pricing_report(t: SpendTables, vendors: Vendors = None, pricing: DataFrame | None = None) -> DataFrame:
    """The printable pricing table, money rounded to cents."""
    p = pricing if pricing is not None else product_pricing(t, vendors)

    def r2(c: str) -> Column:
        return round_half_even(F.col(c), 2).alias(c)

    return p.select(
        "vendor",
        "raw_description",
        "product",
        "category",
        "purchase_count",
        r2("avg_price"),
        r2("min_price"),
        r2("max_price"),
        "price_variability_pct",
        r2("total_value"),
        "potential_savings",
        "risk_level",
    )


def pricing_highlights(
    t: SpendTables, vendors: Vendors = None, tiers: DataFrame | None = None, stable: int = 5, high: int = 3
) -> DataFrame:
    """Per supplier: the biggest stable products and biggest HIGH-tier ones."""
    tr = tiers if tiers is not None else pricing_tiers(t, vendors)
    order = [
        F.col("total_value").desc_nulls_last(),
        F.col("raw_description").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]
    ranked = top_k(tr.where(F.col("tier").isin("STABLE", "HIGH")), ["vendor", "tier"], order, None)
    keep = F.when(F.col("tier") == "STABLE", stable).otherwise(high)
    return ranked.where(F.col("rank") <= keep).select(
        "vendor",
        "tier",
        F.col("rank").cast("int").alias("rank"),
        "raw_description",
        "category",
        "product",
        "total_value",
        "price_variability_pct",
    )


def variable_items(t: SpendTables, pricing: DataFrame | None = None, min_value: float = 10) -> DataFrame:
    """All suppliers' priced products whose price varied, above ``min_value``."""
    p = pricing if pricing is not None else product_pricing(t)
    return p.where((F.col("price_variability_pct") > 0) & (F.col("total_value") > min_value)).select(
        "vendor",
        "raw_description",
        "product",
        "category",
        "purchase_count",
        "total_value",
        F.col("price_variability_pct").alias("price_variability"),
        "min_price",
        "max_price",
        (F.col("max_price") - F.col("min_price")).alias("price_range"),
        "potential_savings",
    )


def _item_order() -> list[Column]:
    return [
        F.col("vendor").asc_nulls_first(),
        F.col("raw_description").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def top_variable_items(t: SpendTables, k: int = 20, items: DataFrame | None = None) -> DataFrame:
    """The ``k`` most price-variable products, with portfolio tier and short name."""
    it = items if items is not None else variable_items(t)
    ranked = top_k(it, [], [F.col("price_variability").desc_nulls_last(), *_item_order()], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "vendor",
        "raw_description",
        "category",
        ellipsize("product", 60).alias("product_display"),
        "total_value",
        "price_variability",
        "potential_savings",
        portfolio_tier(F.col("price_variability")).alias("tier"),
    )


def variability_summary(t: SpendTables, items: DataFrame | None = None) -> DataFrame:
    """One row over all variable products: counts per band, savings, value."""
    it = items if items is not None else variable_items(t)
    v = F.col("price_variability")
    return it.agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(v > 100).alias("critical_count"),
        F.count_if((v > 75) & (v <= 100)).alias("high_count"),
        F.count_if((v > 25) & (v <= 75)).alias("moderate_count"),
        F.count_if((v > 0) & (v <= 25)).alias("low_count"),
        F.count_if((v > 50) & (v <= 75)).alias("medium_count"),
        F.coalesce(F.sum("potential_savings"), F.lit(0.0)).alias("total_savings"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast("decimal(28,4)").alias("total_affected_value"),
    )


def variability_by_vendor(t: SpendTables, items: DataFrame | None = None) -> DataFrame:
    it = items if items is not None else variable_items(t)
    return it.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("total_value").alias("total_value"),
        F.avg("price_variability").alias("avg_variability"),
        F.count_if(F.col("price_variability") > 100).alias("critical_count"),
    )


def actionable_items(
    t: SpendTables, k: int = 10, pricing: DataFrame | None = None, min_v: float = 30, min_value: float = 100
) -> DataFrame:
    """The ``k`` products with the largest savings from high price variability."""
    p = pricing if pricing is not None else product_pricing(t)
    cand = p.where((F.col("price_variability_pct") > min_v) & (F.col("total_value") > min_value))
    ranked = top_k(cand, [], [F.col("potential_savings").desc_nulls_last(), *_item_order()], k)
    v = F.col("price_variability_pct")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "vendor",
        "raw_description",
        "category",
        ellipsize("product", 50).alias("product_display"),
        "total_value",
        "price_variability_pct",
        "purchase_count",
        "potential_savings",
        F.when(v > 50, "HIGH").otherwise("MEDIUM").alias("priority"),
        F.array(
            F.concat(F.lit("Agree one fixed price for this item with "), F.col("vendor")),
            F.lit("Ask for a volume discount on this item"),
            F.lit("Order in bulk to lock in the lower price"),
            F.lit("Monitor the price on every invoice"),
        ).alias("action_items"),
    )


def actionable_summary(t: SpendTables, actions: DataFrame | None = None) -> DataFrame:
    a = actions if actions is not None else actionable_items(t)
    return a.agg(
        F.coalesce(F.sum("potential_savings"), F.lit(0.0)).alias("total_savings"),
        F.count_if(F.col("priority") == "HIGH").alias("high_count"),
        F.count_distinct("vendor").alias("vendor_count"),
        F.avg("price_variability_pct").alias("avg_variability"),
    )


def quick_actions(t: SpendTables, actions: DataFrame | None = None, per_timeframe: int = 3) -> DataFrame:
    """First three HIGH items for this week and three MEDIUM for this month."""
    a = actions if actions is not None else actionable_items(t)
    ranked = top_k(a, ["priority"], [F.col("rank").asc()], per_timeframe, rank_col="position")
    return ranked.select(
        F.when(F.col("priority") == "HIGH", "this week").otherwise("this month").alias("timeframe"),
        F.col("position").cast("int").alias("position"),
        "rank",
        "vendor",
        F.concat(F.substring("product_display", 1, 30), F.lit("...")).alias("short_name"),
    )


def raw_pricing(t: SpendTables, vendors: Vendors = None, limit: int | None = 10) -> DataFrame:
    """Each supplier's top repeat products by spend, names as extracted."""
    return product_stats(t, vendors, limit).select(
        "vendor", "description", "category", "purchase_count", "avg_price", "min_price", "max_price", "total_value"
    )


_NB = "i.vendor IS NOT NULL AND i.vendor <> '' AND l.description IS NOT NULL AND l.description <> ''"


def _stats_sql(limit: int) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY total_value DESC NULLS LAST,
                               description ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
  FROM (SELECT i.vendor, l.description, l.category, COUNT(*) AS purchase_count,
               CAST(SUM(l.unit_price) AS DOUBLE) / NULLIF(COUNT(l.unit_price), 0) AS avg_price,
               MIN(l.unit_price) AS min_price, MAX(l.unit_price) AS max_price,
               SUM(l.total_price) AS total_value,
               CAST(SUM(l.quantity) AS DOUBLE) / NULLIF(COUNT(l.quantity), 0) AS avg_quantity,
               SUM(l.quantity) AS total_quantity
        FROM line_items l JOIN invoices i USING (filename) WHERE {_NB}
        GROUP BY ALL HAVING COUNT(*) > 1))
WHERE rn <= {limit}
"""


# DuckDB statements stating what the pricing queries return; the templates
# name nested statements that are inlined below.
RAW_PRICING_SQL = f"""
SELECT vendor, description, category, purchase_count, avg_price, min_price, max_price, total_value
FROM ({_stats_sql(10)})
"""

_PRODUCT_PRICING_TEMPLATE = f"""
WITH s AS ({_stats_sql(30)}),
n AS (SELECT DISTINCT description, product FROM (%CLEAN%)),
v AS (SELECT s.*, n.product,
             round_even(CAST(max_price - min_price AS DOUBLE) / NULLIF(avg_price, 0) * 100 * 10, 0) / 10 AS v
      FROM s JOIN n USING (description))
SELECT vendor, description AS raw_description, category, product, purchase_count, avg_price, min_price,
       max_price, total_value, avg_quantity, total_quantity, v AS price_variability_pct,
       v AS price_stability_score,
       round_even(v / 100 * CAST(total_value AS DOUBLE) * 0.3 * 100, 0) / 100 AS potential_savings,
       CASE WHEN v > 50 THEN 'HIGH' WHEN v > 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM v
"""

_PRICING_TIERS_TEMPLATE = """
SELECT vendor, raw_description, category, product, total_value, price_variability_pct, potential_savings,
       max_price - min_price AS price_range,
       CASE WHEN price_variability_pct >= 100 THEN 'CRITICAL' WHEN price_variability_pct >= 50 THEN 'HIGH'
            WHEN price_variability_pct >= 25 THEN 'MODERATE' WHEN price_variability_pct > 0 THEN 'LOW'
            WHEN price_variability_pct = 0 THEN 'STABLE' END AS tier
FROM (%PRICING%)
"""

_PRICING_TIER_SUMMARY_TEMPLATE = """
SELECT vendor, COUNT(*) AS product_count,
       count_if(tier = 'CRITICAL') AS critical_count, count_if(tier = 'HIGH') AS high_count,
       count_if(tier = 'MODERATE') AS moderate_count, count_if(tier = 'LOW') AS low_count,
       count_if(tier = 'STABLE') AS stable_count,
       count_if(tier = 'CRITICAL') * 100.0 / COUNT(*) AS critical_pct,
       count_if(tier = 'HIGH') * 100.0 / COUNT(*) AS high_pct,
       count_if(tier = 'MODERATE') * 100.0 / COUNT(*) AS moderate_pct,
       count_if(tier = 'LOW') * 100.0 / COUNT(*) AS low_pct,
       count_if(tier = 'STABLE') * 100.0 / COUNT(*) AS stable_pct,
       COALESCE(SUM(CASE WHEN price_variability_pct > 0 THEN potential_savings END), 0) AS total_savings,
       CASE WHEN count_if(tier IN ('CRITICAL', 'HIGH')) > 0 THEN 'ALERT'
            WHEN count_if(tier = 'MODERATE') > 0 THEN 'MONITOR' ELSE 'STABLE' END AS status
FROM (%TIERS%) GROUP BY vendor
"""

_PRICING_REPORT_TEMPLATE = """
SELECT vendor, raw_description, product, category, purchase_count,
       round_even(avg_price * 100, 0) / 100 AS avg_price,
       round_even(CAST(min_price AS DOUBLE) * 100, 0) / 100 AS min_price,
       round_even(CAST(max_price AS DOUBLE) * 100, 0) / 100 AS max_price,
       price_variability_pct,
       round_even(CAST(total_value AS DOUBLE) * 100, 0) / 100 AS total_value,
       potential_savings, risk_level
FROM (%PRICING%)
"""

_PRICING_HIGHLIGHTS_TEMPLATE = """
SELECT vendor, tier, CAST(rn AS INTEGER) AS rank, raw_description, category, product, total_value,
       price_variability_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor, tier ORDER BY total_value DESC NULLS LAST,
                               raw_description ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
  FROM (%TIERS%) WHERE tier IN ('STABLE', 'HIGH'))
WHERE (tier = 'STABLE' AND rn <= 5) OR (tier = 'HIGH' AND rn <= 3)
"""

_VARIABLE_ITEMS_TEMPLATE = """
SELECT vendor, raw_description, product, category, purchase_count, total_value,
       price_variability_pct AS price_variability, min_price, max_price, max_price - min_price AS price_range,
       potential_savings
FROM (%PRICING%) WHERE price_variability_pct > 0 AND total_value > 10
"""

_TOP_VARIABLE_ITEMS_TEMPLATE = """
SELECT CAST(rn AS INTEGER) AS rank, vendor, raw_description, category,
       CASE WHEN length(product) <= 60 THEN product ELSE substr(product, 1, 60) || '...' END AS product_display,
       total_value, price_variability, potential_savings,
       CASE WHEN price_variability > 100 THEN 'CRITICAL' WHEN price_variability > 75 THEN 'HIGH'
            WHEN price_variability > 25 THEN 'MODERATE' WHEN price_variability > 0 THEN 'LOW' ELSE 'STABLE' END AS tier
FROM (SELECT *, row_number() OVER (ORDER BY price_variability DESC NULLS LAST, vendor ASC NULLS FIRST,
                                   raw_description ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
      FROM (%ITEMS%))
WHERE rn <= 20
"""

_VARIABILITY_SUMMARY_TEMPLATE = """
SELECT COUNT(*) AS item_count, count_if(price_variability > 100) AS critical_count,
       count_if(price_variability > 75 AND price_variability <= 100) AS high_count,
       count_if(price_variability > 25 AND price_variability <= 75) AS moderate_count,
       count_if(price_variability > 0 AND price_variability <= 25) AS low_count,
       count_if(price_variability > 50 AND price_variability <= 75) AS medium_count,
       COALESCE(SUM(potential_savings), 0) AS total_savings,
       CAST(COALESCE(SUM(total_value), 0) AS DECIMAL(28,4)) AS total_affected_value
FROM (%ITEMS%)
"""

_VARIABILITY_BY_VENDOR_TEMPLATE = """
SELECT vendor, COUNT(*) AS item_count, SUM(total_value) AS total_value,
       AVG(price_variability) AS avg_variability, count_if(price_variability > 100) AS critical_count
FROM (%ITEMS%) GROUP BY vendor
"""

_ACTIONABLE_ITEMS_TEMPLATE = """
SELECT CAST(rn AS INTEGER) AS rank, vendor, raw_description, category,
       CASE WHEN length(product) <= 50 THEN product ELSE substr(product, 1, 50) || '...' END AS product_display,
       total_value, price_variability_pct, purchase_count, potential_savings,
       CASE WHEN price_variability_pct > 50 THEN 'HIGH' ELSE 'MEDIUM' END AS priority
FROM (SELECT *, row_number() OVER (ORDER BY potential_savings DESC NULLS LAST, vendor ASC NULLS FIRST,
                                   raw_description ASC NULLS FIRST, category ASC NULLS FIRST) AS rn
      FROM (%PRICING%) WHERE price_variability_pct > 30 AND total_value > 100)
WHERE rn <= 10
"""

_ACTIONABLE_SUMMARY_TEMPLATE = """
SELECT COALESCE(SUM(potential_savings), 0) AS total_savings, count_if(priority = 'HIGH') AS high_count,
       COUNT(DISTINCT vendor) AS vendor_count, AVG(price_variability_pct) AS avg_variability
FROM (%ACTIONS%)
"""

_QUICK_ACTIONS_TEMPLATE = """
SELECT CASE WHEN priority = 'HIGH' THEN 'this week' ELSE 'this month' END AS timeframe,
       CAST(pos AS INTEGER) AS position, rank, vendor, substr(product_display, 1, 30) || '...' AS short_name
FROM (SELECT *, row_number() OVER (PARTITION BY priority ORDER BY rank) AS pos FROM (%ACTIONS%))
WHERE pos <= 3
"""


def _expand(template: str) -> str:
    """Inline the nested statements a pricing check builds on."""
    pricing = _PRODUCT_PRICING_TEMPLATE.replace("%CLEAN%", CLEAN_PRODUCT_NAMES_SQL)
    tiers = _PRICING_TIERS_TEMPLATE.replace("%PRICING%", pricing)
    items = _VARIABLE_ITEMS_TEMPLATE.replace("%PRICING%", pricing)
    actions = _ACTIONABLE_ITEMS_TEMPLATE.replace("%PRICING%", pricing)
    return (
        template.replace("%ACTIONS%", actions)
        .replace("%ITEMS%", items)
        .replace("%TIERS%", tiers)
        .replace("%PRICING%", pricing)
        .replace("%CLEAN%", CLEAN_PRODUCT_NAMES_SQL)
    )


PRODUCT_PRICING_SQL = _expand(_PRODUCT_PRICING_TEMPLATE)
PRICING_TIERS_SQL = _expand(_PRICING_TIERS_TEMPLATE)
PRICING_TIER_SUMMARY_SQL = _expand(_PRICING_TIER_SUMMARY_TEMPLATE)
PRICING_REPORT_SQL = _expand(_PRICING_REPORT_TEMPLATE)
PRICING_HIGHLIGHTS_SQL = _expand(_PRICING_HIGHLIGHTS_TEMPLATE)
VARIABLE_ITEMS_SQL = _expand(_VARIABLE_ITEMS_TEMPLATE)
TOP_VARIABLE_ITEMS_SQL = _expand(_TOP_VARIABLE_ITEMS_TEMPLATE)
VARIABILITY_SUMMARY_SQL = _expand(_VARIABILITY_SUMMARY_TEMPLATE)
VARIABILITY_BY_VENDOR_SQL = _expand(_VARIABILITY_BY_VENDOR_TEMPLATE)
ACTIONABLE_ITEMS_SQL = _expand(_ACTIONABLE_ITEMS_TEMPLATE)
ACTIONABLE_SUMMARY_SQL = _expand(_ACTIONABLE_SUMMARY_TEMPLATE)
QUICK_ACTIONS_SQL = _expand(_QUICK_ACTIONS_TEMPLATE)
