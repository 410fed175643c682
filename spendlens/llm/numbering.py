"""Gapless row numbers within groups of any size, in any or in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import staged

_ROWS_IN_PART = 100_000


def numbered(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add column ``name``, counting from 0 without gaps within each ``group``.

    A group is dealt by hash of ``order`` into parts that are numbered side by
    side, so no task holds a whole group. ``rows`` is read three times and
    should be a written table.
    """
    parts = max(16, rows.count() // _ROWS_IN_PART)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_part").count().select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_part_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order))
    return (
        dealt.withColumn("_row", within)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_part_of")))
        .withColumn(name, F.col("_before") + F.col("_row") - 1)
        .select(*rows.columns, name)
    )


def ranked(rows: DataFrame, group: str, order: list[str], name: str, total: str) -> DataFrame:
    """Add column ``name``, counting from 0 in ascending ``order`` within each ``group``.

    Column ``total`` tells the size of the group. ``group`` holds no nulls. All rows are dealt into ranges of ``group`` and ``order``
    that are numbered side by side, so a large group is spread over many tasks.
    """
    parts = rows.count() // _ROWS_IN_PART + 1
    dealt = staged(
        rows.repartitionByRange(parts, group, *order).withColumn("_part", F.spark_partition_id()), f"ranges-of-{name}"
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_part").count().select(
        group,
        "_part",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        F.sum("count").over(Window.partitionBy(group)).alias(total),
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        dealt.withColumn("_row", within)
        .join(offsets, [group, "_part"])
        .select(*rows.columns, (F.col("_before") + F.col("_row") - 1).alias(name), total)
    )
