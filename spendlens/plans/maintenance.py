"""Jobs that write new versions of the tables.

Every job writes to a new folder and never over its input, so a failed job
leaves the previous version untouched and readers never see half a version
(the folder is complete once its ``_SUCCESS`` marker exists).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendlens.operators import billing, merges, purchases, quality
from spendlens.session import written
from spendlens.sources.tables import SpendTables

_LINE_COLS = ["line_id", "filename", "description", "category", "quantity", "unit_price", "total_price"]


def repair_writeback(t: SpendTables, out_path: str, vendors: Sequence[str] | None = None) -> DataFrame:
    """Write the line table with repaired descriptions to ``out_path``.

    Returns one row with the number of lines changed, counted while they are written.
    """
    changed = Observation()
    repaired = quality.repair_descriptions(t, vendors)
    counted = repaired.observe(changed, F.count_if(F.col("repaired")).alias("updated_count"))
    counted.select(*_LINE_COLS).write.mode("errorifexists").parquet(out_path)
    return repaired.sparkSession.createDataFrame([(changed.get["updated_count"],)], "updated_count long")


def write_validated(issues: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Split rows tagged with ``issues`` into a valid and a quarantine table."""
    issues.where(F.size("issues") == 0).drop("issues").write.mode("errorifexists").parquet(valid_path)
    issues.where(F.size("issues") > 0).write.mode("errorifexists").parquet(quarantine_path)
    return issues.sparkSession.read.parquet(quarantine_path)


def merge_description_fixes(line_items: DataFrame, fixes: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Upsert the fix feed into the line table as a new version."""
    merges.quarantined_fixes(line_items, fixes).write.mode("errorifexists").parquet(quarantine_path)
    merges.apply_description_fixes(line_items, fixes).write.mode("errorifexists").parquet(out_path)
    return line_items.sparkSession.read.parquet(out_path)


def merge_invoices(target_path: str | None, incoming: DataFrame, out_path: str) -> DataFrame:
    """Merge ``incoming`` invoices into the version at ``target_path`` (or an
    empty table) and write the result to ``out_path``."""
    spark = incoming.sparkSession
    target = spark.read.parquet(target_path) if target_path else None
    merges.upsert_invoices(target, incoming).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def write_purchases(t: SpendTables, out_path: str) -> DataFrame:
    """Write the curated purchases under ``out_path`` and set aside what is no purchase.

    All lines are computed and written once, in a folder for each status: ``lines`` holds
    the purchases under ``status=usable`` and the others under their reason. Corrections
    that cannot apply go to ``quarantined_fixes``. Returns the purchases.
    """
    tagged = purchases.tagged_purchases(t)
    tagged.write.mode("errorifexists").partitionBy("status").parquet(f"{out_path}/lines")
    merges.quarantined_fixes(t.line_items, t.description_fixes).write.mode("errorifexists").parquet(
        f"{out_path}/quarantined_fixes"
    )
    written = tagged.sparkSession.read.schema(tagged.schema).parquet(f"{out_path}/lines")
    return written.where(F.col("status") == purchases.USABLE).drop("status")


def write_restored_totals(t: SpendTables, out_path: str) -> DataFrame:
    """Write every current invoice, missing totals filled in where its lines are complete.

    Returns the invoices without a stated total and what their lines gave.
    """
    found = written(billing.restored_totals(t), out_path).where(F.col("line_count").isNotNull())
    return found.select("filename", "vendor", "date", "line_count", "unknown_lines", "restored_total", "complete")


def write_payment_decisions(t: SpendTables, out_path: str) -> DataFrame:
    """Write every current invoice once, under ``held=true`` or ``held=false``; return those held."""
    decided = billing.payment_decisions(t).withColumn("held", F.size("reasons") > 0)
    decided.write.mode("errorifexists").partitionBy("held").parquet(out_path)
    return decided.sparkSession.read.schema(decided.schema).parquet(out_path).where("held").drop("held")
