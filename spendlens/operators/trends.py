"""Spend over time: monthly, daily, weekly and seasonal buckets per supplier.

All buckets read invoice rows with a non-blank vendor and raw date. A date
that does not parse still counts, in a NULL bucket (``Unknown`` season). Each
bucket is one ``groupBy`` over (vendor, bucket); the distinct file count is
planned as a two-level aggregation, so the hot supplier never lands whole on
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import (
    mean_of,
    month_start,
    nonblank,
    ratio,
    round_half_even,
    season,
    season_rank,
    vendor_filter,
    week_number,
)
from spendlens.sources.tables import SpendTables

Vendors = Sequence[str] | None


def dated_invoices(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    return vendor_filter(t.invoices, vendors).where(nonblank("date"))


def _bucket(t: SpendTables, vendors: Vendors, keys: list[Column], with_avg: bool = True) -> DataFrame:
    aggs = [
        F.count_distinct("filename").alias("invoice_count"),
        F.sum("total_amount").alias("total_spending"),
    ]
    if with_avg:
        aggs.append(mean_of("total_amount").alias("avg_invoice_value"))
    return dated_invoices(t, vendors).groupBy(F.col("vendor"), *keys).agg(*aggs)


def vendor_monthly(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier and calendar month: invoices, spend, average, month name."""
    m = _bucket(t, vendors, [month_start("invoice_date").alias("month")])
    return m.withColumn("month_name", F.date_format("month", "MMM yyyy"))


def category_spend_by_month(t: SpendTables) -> DataFrame:
    """Per product category and month, lines, suppliers and spend over all suppliers.

    Lines with a date that does not parse form one NULL month per category.
    """
    lines = t.lines.where(nonblank("vendor") & nonblank("date") & nonblank("category"))
    return lines.groupBy("category", month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("vendor").alias("vendor_count"),
        F.sum("total_price").cast("decimal(28,4)").alias("total_value"),
    )


def vendor_daily(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier and invoice day: invoices and spend with weekday and month."""
    d = _bucket(t, vendors, [F.col("invoice_date").alias("date")], with_avg=False)
    return d.withColumn("day_of_week", F.date_format("date", "EEEE")).withColumn(
        "month", F.date_format("date", "MMMM")
    )


def vendor_weekly(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier and Monday-based calendar week: invoices, spend, label."""
    d = F.col("invoice_date")
    w = _bucket(
        t,
        vendors,
        [F.year(d).cast("string").alias("year"), week_number(d).alias("week_number")],
        with_avg=False,
    )
    return w.withColumn("week_label", F.concat("year", F.lit(" W"), "week_number"))


def all_vendors_seasonal(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier and season, all years pooled, with the average invoice."""
    return _bucket(t, vendors, [season("invoice_date").alias("season")])


def vendor_seasonal(t: SpendTables, vendors: Vendors = None) -> DataFrame:
    """Per supplier and season, all years pooled: invoices and spend."""
    return all_vendors_seasonal(t, vendors).drop("avg_invoice_value")


def monthly_summary(t: SpendTables, vendors: Vendors = None, monthly: DataFrame | None = None) -> DataFrame:
    """Known months only: spend (NULL as 0), invoices and spend per invoice."""
    m = monthly if monthly is not None else vendor_monthly(t, vendors)
    spend = F.coalesce(F.col("total_spending"), F.lit(0)).cast("decimal(28,4)")
    return m.where(F.col("month").isNotNull()).select(
        "vendor",
        "month",
        spend.alias("total_spending"),
        "invoice_count",
        ratio(spend, F.col("invoice_count")).alias("avg_spending"),
    )


def peak_month(t: SpendTables, vendors: Vendors = None, summary: DataFrame | None = None) -> DataFrame:
    """Per supplier: month of highest spend (earliest on a tie) and mean of
    the monthly spend per invoice."""
    s = summary if summary is not None else monthly_summary(t, vendors)
    best = F.min_by(F.struct("month", "total_spending"), F.struct(-F.col("total_spending"), F.col("month")))
    return s.groupBy("vendor").agg(
        best.alias("_peak"), F.avg("avg_spending").alias("avg_monthly_invoice_value")
    ).select(
        "vendor",
        F.col("_peak.month").alias("peak_month"),
        F.col("_peak.total_spending").alias("peak_spending"),
        "avg_monthly_invoice_value",
    )


def seasonal_variation(t: SpendTables, vendors: Vendors = None, seasonal: DataFrame | None = None) -> DataFrame:
    """Per supplier with several seasons: highest over lowest season spend."""
    s = seasonal if seasonal is not None else vendor_seasonal(t, vendors)
    spend = F.col("total_spending")
    order = F.when(spend.isNotNull(), F.struct(-spend, season_rank("season")))
    return (
        s.groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(spend).alias("max_spending"),
            F.min(spend).alias("min_spending"),
            F.min_by("season", order).alias("peak_season"),
        )
        .where(F.col("_rows") > 1)
        .select(
            "vendor",
            "max_spending",
            "min_spending",
            ratio(F.col("max_spending"), F.col("min_spending")).alias("variation_ratio"),
            "peak_season",
            F.col("max_spending").alias("peak_spending"),
        )
    )


def weekly_stats_by_year(t: SpendTables, vendors: Vendors = None, weekly: DataFrame | None = None) -> DataFrame:
    """Per supplier and year: mean, sample spread, min and max of weekly spend."""
    w = weekly if weekly is not None else vendor_weekly(t, vendors)
    x = F.col("total_spending").cast("double")
    return (
        w.where(F.col("year").isNotNull())
        .groupBy("vendor", "year")
        .agg(
            round_half_even(mean_of("total_spending"), 2).alias("avg_weekly"),
            round_half_even(F.stddev_samp(x), 2).alias("std_weekly"),
            round_half_even(F.min(x), 2).alias("min_weekly"),
            round_half_even(F.max(x), 2).alias("max_weekly"),
        )
    )


def _volatility_label(cv: Column) -> Column:
    return F.when(cv > 0.5, "HIGH").when(cv > 0.3, "MODERATE").otherwise("LOW")


def spending_volatility(t: SpendTables, vendors: Vendors = None, monthly: DataFrame | None = None) -> DataFrame:
    """Per supplier with several months: coefficient of variation and label."""
    m = monthly if monthly is not None else vendor_monthly(t, vendors)
    x = F.col("total_spending").cast("double")
    out = (
        m.groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.avg(x).alias("mean_spending"),
            F.stddev_samp(x).alias("std_spending"),
        )
        .where(F.col("_rows") > 1)
        .withColumn("cv", F.try_divide(F.col("std_spending"), F.col("mean_spending")))
    )
    return out.select(
        "vendor", "mean_spending", "std_spending", "cv", _volatility_label(F.col("cv")).alias("volatility")
    )


def time_insights(t: SpendTables, cv_threshold: float = 0.5) -> DataFrame:
    """Suppliers with volatile monthly spend, and the season with most spend."""
    monthly = vendor_monthly(t)
    x = F.col("total_spending").cast("double")
    cv = (
        monthly.groupBy("vendor")
        .agg(F.try_divide(F.stddev_samp(x), F.avg(x)).alias("cv"))
        .where(F.col("cv") > cv_threshold)
        .select(
            "vendor",
            F.lit("High Spending Volatility").alias("insight_type"),
            F.lit("Spend swings a lot from month to month; plan orders ahead and agree steady pricing.").alias(
                "recommendation"
            ),
            F.format_string("CV: %.2f", F.col("cv")).alias("metric"),
        )
    )
    by_season = all_vendors_seasonal(t).groupBy("season").agg(F.sum("total_spending").alias("_s"))
    order = F.when(F.col("_s").isNotNull(), F.struct(-F.col("_s"), season_rank("season")))
    peak = (
        by_season.agg(F.min_by(F.struct("season", "_s"), order).alias("_p"))
        .where(F.col("_p").isNotNull())
        .select(
            F.lit("All Vendors").alias("vendor"),
            F.lit("Seasonal Peak").alias("insight_type"),
            F.concat(
                F.lit("Most spend falls in "),
                F.col("_p.season"),
                F.lit("; negotiate seasonal contracts and stock up beforehand."),
            ).alias("recommendation"),
            F.concat(F.lit("$"), F.format_number(F.col("_p._s"), 0)).alias("metric"),
        )
    )
    return cv.unionByName(peak)


_DATED = (
    "vendor IS NOT NULL AND vendor <> '' AND date IS NOT NULL AND date <> ''"
)
_D = (
    "CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END"
)
_AGG = (
    "COUNT(DISTINCT filename) AS invoice_count, SUM(total_amount) AS total_spending"
)
_AVG = "CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_invoice_value"
_SEASON = (
    "CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month(d) IN (6, 7, 8) THEN 'Summer' WHEN month(d) IN (9, 10, 11) THEN 'Fall' ELSE 'Unknown' END"
)

# DuckDB statements stating what the time queries return.
VENDOR_MONTHLY_SQL = f"""
SELECT vendor, CAST(date_trunc('month', d) AS DATE) AS month, {_AGG}, {_AVG},
       strftime(CAST(date_trunc('month', d) AS DATE), '%b %Y') AS month_name
FROM (SELECT *, {_D} AS d FROM invoices WHERE {_DATED}) GROUP BY ALL
"""

CATEGORY_SPEND_BY_MONTH_SQL = f"""
SELECT category, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS item_count,
       COUNT(DISTINCT vendor) AS vendor_count, CAST(SUM(total_price) AS DECIMAL(28,4)) AS total_value
FROM (SELECT *, {_D} AS d FROM invoices WHERE {_DATED}) JOIN line_items USING (filename)
WHERE category <> '' GROUP BY ALL
"""

VENDOR_DAILY_SQL = f"""
SELECT vendor, d AS date, {_AGG}, dayname(d) AS day_of_week, monthname(d) AS month
FROM (SELECT *, {_D} AS d FROM invoices WHERE {_DATED}) GROUP BY vendor, d
"""

VENDOR_WEEKLY_SQL = f"""
SELECT vendor, CAST(year(d) AS VARCHAR) AS year, strftime(d, '%W') AS week_number, {_AGG},
       CAST(year(d) AS VARCHAR) || ' W' || strftime(d, '%W') AS week_label
FROM (SELECT *, {_D} AS d FROM invoices WHERE {_DATED}) GROUP BY ALL
"""

VENDOR_SEASONAL_SQL = f"""
SELECT vendor, {_SEASON} AS season, {_AGG}
FROM (SELECT *, {_D} AS d FROM invoices WHERE {_DATED}) GROUP BY ALL
"""

ALL_VENDORS_SEASONAL_SQL = f"""
SELECT vendor, {_SEASON} AS season, {_AGG}, {_AVG}
FROM (SELECT *, {_D} AS d FROM invoices WHERE {_DATED}) GROUP BY ALL
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT vendor, month, CAST(COALESCE(total_spending, 0) AS DECIMAL(28,4)) AS total_spending, invoice_count,
       CAST(COALESCE(total_spending, 0) AS DOUBLE) / invoice_count AS avg_spending
FROM ({VENDOR_MONTHLY_SQL}) WHERE month IS NOT NULL
"""

PEAK_MONTH_SQL = f"""
WITH s AS ({MONTHLY_SUMMARY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY total_spending DESC, month) AS rn,
             AVG(avg_spending) OVER (PARTITION BY vendor) AS avg_monthly_invoice_value FROM s)
SELECT vendor, month AS peak_month, total_spending AS peak_spending, avg_monthly_invoice_value FROM r WHERE rn = 1
"""

SEASONAL_VARIATION_SQL = f"""
WITH s AS ({VENDOR_SEASONAL_SQL}),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY vendor) AS n,
             MAX(total_spending) OVER (PARTITION BY vendor) AS max_spending,
             MIN(total_spending) OVER (PARTITION BY vendor) AS min_spending,
             row_number() OVER (PARTITION BY vendor ORDER BY total_spending DESC NULLS LAST,
               list_position(['Winter', 'Spring', 'Summer', 'Fall', 'Unknown'], season)) AS rn FROM s)
SELECT vendor, max_spending, min_spending,
       CAST(max_spending AS DOUBLE) / NULLIF(CAST(min_spending AS DOUBLE), 0) AS variation_ratio,
       CASE WHEN max_spending IS NOT NULL THEN season END AS peak_season, max_spending AS peak_spending
FROM r WHERE rn = 1 AND n > 1
"""

WEEKLY_STATS_BY_YEAR_SQL = f"""
SELECT vendor, year,
       round_even(CAST(SUM(total_spending) AS DOUBLE) / COUNT(total_spending) * 100, 0) / 100 AS avg_weekly,
       round_even(STDDEV_SAMP(CAST(total_spending AS DOUBLE)) * 100, 0) / 100 AS std_weekly,
       round_even(MIN(CAST(total_spending AS DOUBLE)) * 100, 0) / 100 AS min_weekly,
       round_even(MAX(CAST(total_spending AS DOUBLE)) * 100, 0) / 100 AS max_weekly
FROM ({VENDOR_WEEKLY_SQL}) WHERE year IS NOT NULL GROUP BY vendor, year
"""

SPENDING_VOLATILITY_SQL = f"""
WITH a AS (SELECT vendor, COUNT(*) AS n, AVG(CAST(total_spending AS DOUBLE)) AS mean_spending,
                  STDDEV_SAMP(CAST(total_spending AS DOUBLE)) AS std_spending
           FROM ({VENDOR_MONTHLY_SQL}) GROUP BY vendor)
SELECT vendor, mean_spending, std_spending, std_spending / NULLIF(mean_spending, 0) AS cv,
       CASE WHEN std_spending / NULLIF(mean_spending, 0) > 0.5 THEN 'HIGH'
            WHEN std_spending / NULLIF(mean_spending, 0) > 0.3 THEN 'MODERATE' ELSE 'LOW' END AS volatility
FROM a WHERE n > 1
"""

TIME_INSIGHTS_SQL = f"""
WITH m AS ({VENDOR_MONTHLY_SQL}),
c AS (SELECT vendor, STDDEV_SAMP(CAST(total_spending AS DOUBLE)) / NULLIF(AVG(CAST(total_spending AS DOUBLE)), 0) AS cv
      FROM m GROUP BY vendor),
s AS (SELECT season, SUM(total_spending) AS x FROM ({ALL_VENDORS_SEASONAL_SQL}) GROUP BY season),
p AS (SELECT * FROM s WHERE x IS NOT NULL
      ORDER BY x DESC, list_position(['Winter', 'Spring', 'Summer', 'Fall', 'Unknown'], season) LIMIT 1)
SELECT vendor, 'High Spending Volatility' AS insight_type, printf('CV: %.2f', cv) AS metric FROM c WHERE cv > 0.5
UNION ALL
SELECT 'All Vendors', 'Seasonal Peak', '$' || format('{{:,.0f}}', CAST(x AS DOUBLE)) FROM p
"""
