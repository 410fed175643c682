"""Extraction-quality diagnostics in one long table.

Three checks side by side: the most frequent metadata-like descriptions, each
supplier's most frequent real product names, and each supplier's newest
invoices. ``check`` names the check, ``detail`` the finding and ``value`` its
count (or rank for invoices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import quality
from spendlens.sources.tables import SpendTables


def source_diagnostics(t: SpendTables) -> DataFrame:
    suspicious = quality.suspicious_descriptions(t).select(
        F.lit("suspicious_description").alias("check"),
        "vendor",
        F.col("description").alias("detail"),
        F.col("count").alias("value"),
    )
    named = quality.named_products(t).select(
        F.lit("named_product").alias("check"),
        "vendor",
        F.concat_ws(
            " | ",
            F.col("description"),
            F.coalesce(F.col("category"), F.lit("")),
            F.coalesce(F.col("unit_price").cast("string"), F.lit("")),
        ).alias("detail"),
        F.col("count").alias("value"),
    )
    recent = quality.recent_invoices(t).select(
        F.lit("recent_invoice").alias("check"),
        "vendor",
        F.concat_ws(" | ", F.col("filename"), F.coalesce(F.col("date"), F.lit(""))).alias("detail"),
        F.col("rank").cast("bigint").alias("value"),
    )
    return suspicious.unionByName(named).unionByName(recent)
