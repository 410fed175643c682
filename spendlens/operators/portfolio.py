"""Portfolio view: supplier ranking, totals, concentration and strategy.

Everything here starts from ``vendor_summary``, one row per supplier, so after
the first aggregation the work is over a table as small as the supplier list.
One-row totals are attached with a broadcast join whose size is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.expr import mean_of, money, nonblank, ratio, round_half_even, top_k
from spendlens.sources.tables import SpendTables


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``."""
    return df.join(F.broadcast(one_row), how="cross")


def vendor_summary(t: SpendTables) -> DataFrame:
    """Each supplier's spend on invoices with a vendor and a raw date, and its share.

    A malformed date still counts; repeated invoice rows count again in the
    spend but once in ``invoice_count`` (distinct files). ``percentage`` is the
    share of the total spend at one decimal, ties to even.
    """
    inv = t.invoices.where(nonblank("vendor") & nonblank("date"))
    per_vendor = inv.groupBy("vendor").agg(
        F.count_distinct("filename").alias("invoice_count"),
        F.sum("total_amount").alias("total_spending"),
        mean_of("total_amount").alias("avg_invoice_value"),
    )
    with_total = _attach(per_vendor, per_vendor.agg(F.sum("total_spending").alias("_total")))
    return with_total.select(
        "vendor",
        "invoice_count",
        "total_spending",
        "avg_invoice_value",
        round_half_even(ratio(F.col("total_spending"), F.col("_total")) * 100, 1).alias(
            "percentage"
        ),
    )


def portfolio_kpis(t: SpendTables, summary: DataFrame | None = None) -> DataFrame:
    """One row: total spend, invoices, active suppliers and spend per invoice."""
    s = summary if summary is not None else vendor_summary(t)
    return s.agg(
        F.coalesce(F.sum("total_spending"), F.lit(0)).cast("decimal(38,4)").alias("total_spending"),
        F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("bigint").alias("total_invoices"),
        F.count(F.lit(1)).alias("active_vendors"),
    ).withColumn("avg_per_invoice", ratio(F.col("total_spending"), F.col("total_invoices")))


def concentration_risk(t: SpendTables, summary: DataFrame | None = None) -> DataFrame:
    """The largest supplier, its unrounded share and whether it exceeds 40%."""
    s = summary if summary is not None else vendor_summary(t)
    top = s.orderBy(F.col("total_spending").desc_nulls_last(), F.col("vendor").asc()).limit(1)
    total = portfolio_kpis(t, s).select(F.col("total_spending").alias("_total"))
    share = ratio(F.col("total_spending"), F.col("_total")) * 100
    return _attach(top, total).select(
        "vendor",
        "total_spending",
        "invoice_count",
        "avg_invoice_value",
        share.alias("share"),
        (share > 40).alias("concentrated"),
    )


def negotiation_targets(t: SpendTables, summary: DataFrame | None = None, threshold: float = 1000) -> DataFrame:
    """Suppliers with more than ``threshold`` dollars of spend."""
    s = summary if summary is not None else vendor_summary(t)
    return s.where(F.col("total_spending") > threshold).select(
        "vendor", "total_spending", "invoice_count"
    )


def strategy_rules(
    t: SpendTables,
    kpis: DataFrame | None = None,
    many_vendors: int = 5,
    large_spend: float = 10000,
) -> DataFrame:
    """Portfolio rules that fire: consolidate suppliers, use volume leverage."""
    k = kpis if kpis is not None else portfolio_kpis(t)
    consolidate = k.where(F.col("active_vendors") > many_vendors).select(
        F.lit("consolidate").alias("rule"),
        F.col("active_vendors").cast("double").alias("metric"),
        F.concat(
            F.lit("Spend is spread over "),
            F.col("active_vendors").cast("string"),
            F.lit(" suppliers; consolidating them strengthens negotiating power."),
        ).alias("message"),
    )
    leverage = k.where(F.col("total_spending") > large_spend).select(
        F.lit("volume_leverage").alias("rule"),
        F.col("total_spending").cast("double").alias("metric"),
        F.concat(
            F.lit("Total spend of $"),
            F.format_number(F.col("total_spending"), 2),
            F.lit(" is large enough to ask for volume discounts."),
        ).alias("message"),
    )
    return consolidate.unionByName(leverage)


def relationship_tiers(t: SpendTables, summary: DataFrame | None = None) -> DataFrame:
    """Each supplier labelled STRONG, DEVELOPING or NEW by invoice count."""
    s = summary if summary is not None else vendor_summary(t)
    n = F.col("invoice_count")
    return s.select(
        "vendor",
        "invoice_count",
        F.when(n >= 10, "STRONG").when(n >= 5, "DEVELOPING").otherwise("NEW").alias("relationship"),
    )


# Savings levers: (scenario, lever, low percent, high percent of total spend).
SAVINGS_LEVERS = [
    ("conservative", "volume_discounts", 5, 10),
    ("conservative", "price_standardization", 15, 20),
    ("conservative", "bulk_ordering", 8, 12),
    ("aggressive", "renegotiation", 15, 25),
    ("aggressive", "consolidation", 10, 15),
    ("aggressive", "strategic_sourcing", 20, 30),
]
# A flat headline estimate, percent of total spend.
HEADLINE_PCT = 15

_LEVER_SCHEMA = T.StructType(
    [
        T.StructField("scenario", T.StringType()),
        T.StructField("lever", T.StringType()),
        T.StructField("low_pct", T.IntegerType()),
        T.StructField("high_pct", T.IntegerType()),
    ]
)


def _lever_table(spark: SparkSession) -> DataFrame:
    levers = spark.createDataFrame(SAVINGS_LEVERS, _LEVER_SCHEMA)
    totals = levers.groupBy("scenario").agg(
        F.lit("total").alias("lever"),
        F.sum("low_pct").cast("int").alias("low_pct"),
        F.sum("high_pct").cast("int").alias("high_pct"),
    )
    headline = spark.createDataFrame(
        [("headline", "flat", HEADLINE_PCT, HEADLINE_PCT)], _LEVER_SCHEMA
    )
    return levers.unionByName(totals).unionByName(headline)


def savings_scenarios(t: SpendTables, kpis: DataFrame | None = None) -> DataFrame:
    """Low and high savings per lever and scenario, with scenario totals."""
    k = kpis if kpis is not None else portfolio_kpis(t)
    spend = k.select(F.col("total_spending").alias("_s"))
    spark = t.invoices.sparkSession
    return _attach(_lever_table(spark), spend).select(
        "scenario",
        "lever",
        F.col("low_pct").cast("double").alias("low_pct"),
        F.col("high_pct").cast("double").alias("high_pct"),
        money(F.col("_s") * F.col("low_pct") / 100).alias("low_amount"),
        money(F.col("_s") * F.col("high_pct") / 100).alias("high_amount"),
    )


_LEVER_TEXT = {
    "volume_discounts": "Negotiate tiered discounts on the highest-volume items.",
    "price_standardization": "Standardise prices for items bought from several suppliers.",
    "bulk_ordering": "Consolidate small orders into fewer, larger deliveries.",
    "renegotiation": "Renegotiate contracts with the largest suppliers.",
    "consolidation": "Move spend to fewer preferred suppliers.",
    "strategic_sourcing": "Run competitive sourcing for the top spend categories.",
}


def strategic_insights(
    t: SpendTables, summary: DataFrame | None = None, kpis: DataFrame | None = None
) -> DataFrame:
    """Strategy records: top four suppliers, the rules that fire, the six levers."""
    s = summary if summary is not None else vendor_summary(t)
    k = kpis if kpis is not None else portfolio_kpis(t, s)
    top = top_k(
        s, [], [F.col("total_spending").desc_nulls_last(), F.col("vendor").asc()], 4
    ).select(
        F.lit("top_vendor").alias("insight_type"),
        F.col("vendor").alias("subject"),
        F.col("total_spending").cast("double").alias("metric"),
        F.when(F.col("rank") <= 2, "High").otherwise("Medium").alias("potential_impact"),
        F.concat(F.lit("Review pricing and terms with "), F.col("vendor"), F.lit(".")).alias(
            "recommendation"
        ),
        F.concat(
            F.col("vendor"),
            F.lit(" accounts for $"),
            F.format_number(F.col("total_spending"), 2),
            F.lit(" over "),
            F.col("invoice_count").cast("string"),
            F.lit(" invoices."),
        ).alias("business_example"),
        F.array(
            F.lit("Request a volume-based price schedule"),
            F.lit("Compare prices of the top items with other suppliers"),
            F.lit("Agree payment terms that earn a discount"),
        ).alias("action_items"),
    )
    rules = strategy_rules(t, k).select(
        F.lit("rule").alias("insight_type"),
        F.col("rule").alias("subject"),
        "metric",
        F.lit("High").alias("potential_impact"),
        F.col("message").alias("recommendation"),
        F.concat(F.lit("Portfolio metric: "), F.format_number(F.col("metric"), 2)).alias(
            "business_example"
        ),
        F.array(F.lit("Review the supplier list"), F.lit("Set a target and a date")).alias(
            "action_items"
        ),
    )
    lever_text = F.create_map(*[F.lit(x) for kv in _LEVER_TEXT.items() for x in kv])
    levers = (
        savings_scenarios(t, k)
        .where(F.col("lever").isin(list(_LEVER_TEXT)))
        .select(
            F.lit("lever").alias("insight_type"),
            F.col("lever").alias("subject"),
            F.col("high_amount").cast("double").alias("metric"),
            F.when(F.col("lever").isin("volume_discounts", "bulk_ordering"), "Medium")
            .otherwise("High")
            .alias("potential_impact"),
            lever_text[F.col("lever")].alias("recommendation"),
            F.concat(
                F.lit("Saving "),
                F.col("low_pct").cast("int").cast("string"),
                F.lit("-"),
                F.col("high_pct").cast("int").cast("string"),
                F.lit("% of spend: $"),
                F.format_number(F.col("low_amount"), 2),
                F.lit(" to $"),
                F.format_number(F.col("high_amount"), 2),
                F.lit("."),
            ).alias("business_example"),
            F.array(F.lit("Pick an owner"), F.lit("Measure the saving each quarter")).alias(
                "action_items"
            ),
        )
    )
    return top.unionByName(rules).unionByName(levers)


# DuckDB statements stating what the portfolio queries return.
VENDOR_SUMMARY_SQL = """
WITH v AS (
  SELECT vendor, COUNT(DISTINCT filename) AS invoice_count,
         SUM(total_amount) AS total_spending,
         CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_invoice_value
  FROM invoices
  WHERE vendor IS NOT NULL AND vendor <> '' AND date IS NOT NULL AND date <> ''
  GROUP BY vendor),
t AS (SELECT SUM(total_spending) AS total FROM v)
SELECT vendor, invoice_count, total_spending, avg_invoice_value,
       round_even(CAST(total_spending AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 * 10, 0) / 10
         AS percentage
FROM v, t
"""

PORTFOLIO_KPIS_SQL = f"""
WITH s AS ({VENDOR_SUMMARY_SQL})
SELECT CAST(COALESCE(SUM(total_spending), 0) AS DECIMAL(38,4)) AS total_spending,
       CAST(SUM(invoice_count) AS BIGINT) AS total_invoices,
       COUNT(*) AS active_vendors,
       CAST(COALESCE(SUM(total_spending), 0) AS DOUBLE) / NULLIF(SUM(invoice_count), 0) AS avg_per_invoice
FROM s
"""

CONCENTRATION_RISK_SQL = f"""
WITH s AS ({VENDOR_SUMMARY_SQL}),
k AS ({PORTFOLIO_KPIS_SQL}),
top AS (SELECT * FROM s ORDER BY total_spending DESC NULLS LAST, vendor LIMIT 1)
SELECT vendor, top.total_spending, invoice_count, avg_invoice_value,
       CAST(top.total_spending AS DOUBLE) / NULLIF(CAST(k.total_spending AS DOUBLE), 0) * 100 AS share,
       CAST(top.total_spending AS DOUBLE) / NULLIF(CAST(k.total_spending AS DOUBLE), 0) * 100 > 40 AS concentrated
FROM top, k
"""

NEGOTIATION_TARGETS_SQL = f"""
SELECT vendor, total_spending, invoice_count FROM ({VENDOR_SUMMARY_SQL}) WHERE total_spending > 1000
"""

RELATIONSHIP_TIERS_SQL = f"""
SELECT vendor, invoice_count,
       CASE WHEN invoice_count >= 10 THEN 'STRONG' WHEN invoice_count >= 5 THEN 'DEVELOPING' ELSE 'NEW' END
         AS relationship
FROM ({VENDOR_SUMMARY_SQL})
"""

STRATEGY_RULES_SQL = f"""
WITH k AS ({PORTFOLIO_KPIS_SQL})
SELECT 'consolidate' AS rule, CAST(active_vendors AS DOUBLE) AS metric FROM k WHERE active_vendors > 5
UNION ALL
SELECT 'volume_leverage', CAST(total_spending AS DOUBLE) FROM k WHERE total_spending > 10000
"""

SAVINGS_SCENARIOS_SQL = f"""
WITH k AS ({PORTFOLIO_KPIS_SQL}),
l(scenario, lever, low_pct, high_pct) AS (VALUES
  ('conservative', 'volume_discounts', 5, 10), ('conservative', 'price_standardization', 15, 20),
  ('conservative', 'bulk_ordering', 8, 12), ('aggressive', 'renegotiation', 15, 25),
  ('aggressive', 'consolidation', 10, 15), ('aggressive', 'strategic_sourcing', 20, 30),
  ('conservative', 'total', 28, 42), ('aggressive', 'total', 45, 70), ('headline', 'flat', 15, 15))
SELECT scenario, lever, CAST(low_pct AS DOUBLE) AS low_pct, CAST(high_pct AS DOUBLE) AS high_pct,
       CAST(total_spending * low_pct / 100 AS DECIMAL(38,4)) AS low_amount,
       CAST(total_spending * high_pct / 100 AS DECIMAL(38,4)) AS high_amount
FROM l, k
"""
