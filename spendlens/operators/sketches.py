"""Cheap estimates at any scale: distinct products, price quantiles, frequent
descriptions.

The estimates are mergeable sketches built by partial aggregation, so each
task keeps a fixed-size summary and a hot supplier or product never travels
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import nonblank
from spendlens.sources.tables import SpendTables


def approx_distinct_products(t: SpendTables, lg_config_k: int = 14) -> DataFrame:
    """Per supplier, an HLL estimate of its distinct descriptions.

    ``lg_config_k=14`` gives about 0.8% standard error; small sets stay in the
    sketch's exact list mode, so counts below a few hundred come out exact.
    """
    lines = t.lines.where(nonblank("vendor") & nonblank("description"))
    return lines.groupBy("vendor").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("description", lg_config_k)).cast("double").alias("distinct_estimate"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_price_quantiles(t: SpendTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile unit price per description.

    ``percentile_approx`` returns prices present in the group at ranks within
    ``n / accuracy`` of the exact ones.
    """
    li = t.line_items.where(nonblank("description") & F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return li.groupBy("description").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")).select(
        "description", "line_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def frequent_descriptions(t: SpendTables, min_share: float = 0.01) -> DataFrame:
    """Descriptions holding at least ``min_share`` of all lines.

    Counts are combined map-side per description, so the result is exact;
    ``est_count`` is that count and ``share`` its fraction of all lines.
    """
    li = t.line_items
    total = li.agg(F.count(F.lit(1)).alias("_n"))
    counts = li.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("_c")
    )
    j = counts.join(F.broadcast(total), how="cross")
    return j.where(F.col("_c") >= F.col("_n") * F.lit(min_share)).select(
        "description",
        F.col("_c").cast("double").alias("est_count"),
        (F.col("_c") / F.col("_n")).alias("share"),
    )
