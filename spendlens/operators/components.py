"""Grouping raw descriptions that denote the same product.

Raw descriptions are linked when their cleaned names normalise to the same
text, or when a correction on a line with one description normalises to the
other. Links go through hub keys (one per normalised name), so a name shared
by thousands of descriptions adds one edge per description rather than all
pairs, and descriptions sharing a cleaned-name hub are contracted into it
before iterating. Components come from the large-star / small-star iteration of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every step
is a grouped minimum and a join, and each round's edges are written to the
shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import nonblank
from spendlens.functions.names import normalize_name, with_clean_name
from spendlens.session import staged
from spendlens.sources.tables import SpendTables

CROWD = 100_000


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect each larger neighbour of u to the minimum of u's neighbourhood."""
    both = _undirected(e)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of that set."""
    d = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    moved = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Map every vertex of an edge list ``(u, v)`` to the smallest vertex of
    its component. Vertices are integers, or strings compared in binary order.

    Each round's edges are written under the shared folder; the iteration ends
    when their number and the sum of their hashes stay the same.
    """
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    e = staged(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), "edges")
    before = state(e)
    for _ in range(max_rounds):
        if not before[0]:
            break
        e = staged(_small_star(_large_star(e)), "edges")
        now = state(e)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every component is a star around its minimum.
    return e.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    )


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, crowd: int = CROWD) -> DataFrame:
    """``rows`` with the columns of their group, of which ``groups`` has one row per ``key``.

    A join by key gathers all rows of a group in one task. Groups of more than ``crowd``
    rows, by their column ``size``, are so few that they go to the rows instead.
    """
    crowded = F.broadcast(groups.where(F.col(size) > crowd))
    others = rows.join(crowded.select(key), key, "left_anti").join(groups.where(F.col(size) <= crowd), key)
    return rows.join(crowded, key).unionByName(others)


def product_name_components(t: SpendTables) -> DataFrame:
    """Each raw description with its component (smallest member) and size.

    Descriptions with equal normalised cleaned names are one clique, so each
    description is represented by that name (its hub) and only hubs enter the
    iteration: a correction links the hub of the corrected line's description
    to the hubs of every description whose normalised text equals the
    normalised correction, through a hub for that text.
    """
    if t.description_fixes is None:
        raise ValueError("product_name_components needs the description_fixes table")
    nodes = staged(
        with_clean_name(
            t.line_items.where(nonblank("description")).select("description").distinct(), "description", "_clean"
        ).select(
            "description",
            F.concat(F.lit("c:"), normalize_name(F.col("_clean"))).alias("hub"),
            F.concat(F.lit("n:"), normalize_name(F.col("description"))).alias("text"),
        ),
        "names",
    )
    fixes = t.description_fixes.where(nonblank("new_description")).select("line_id", "new_description")
    fixed = (
        t.line_items.where(nonblank("description"))
        .select("line_id", "description")
        .join(fixes, "line_id")
        .join(nodes.select("description", "hub"), "description")
        .select(F.col("hub").alias("u"), F.concat(F.lit("n:"), normalize_name(F.col("new_description"))).alias("v"))
        .distinct()
        # A correction to a text that no line carries links nothing.
        .join(nodes.select(F.col("text").alias("v")).distinct(), "v", "left_semi")
    )
    # A description's own text hub matters only when a correction points at it.
    targets = fixed.select(F.col("v").alias("text")).distinct()
    by_text = nodes.join(targets, "text", "left_semi").select(F.col("hub").alias("u"), F.col("text").alias("v"))
    comp = connected_components(fixed.unionByName(by_text).distinct())
    counted = nodes.groupBy("hub").agg(F.min("description").alias("name"), F.count(F.lit(1)).alias("descriptions"))
    hubs = staged(
        counted.join(comp.withColumnRenamed("vertex", "hub"), "hub", "left").withColumn(
            "component", F.coalesce(F.col("component"), F.col("hub"))
        ),
        "hubs",
    )
    named = hubs.groupBy("component").agg(
        F.min("name").alias("name"), F.sum("descriptions").alias("component_size"), F.count(F.lit(1)).alias("hubs")
    )
    found = with_group(hubs.drop("name"), staged(named, "components"), "component", "hubs").drop("component")
    return with_group(nodes.select("description", "hub"), staged(found, "named-hubs"), "hub", "descriptions").select(
        "description", F.col("name").alias("component"), "component_size"
    )
