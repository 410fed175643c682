"""Structured Streaming jobs over arriving invoice and correction files.

Every job reads new files with the declared schema and keeps its progress in
a checkpoint folder, so a stopped job resumes exactly where it left off.

Aggregating jobs sum up each micro-batch per file and write these partial sums to a log,
in a folder named for the batch. Reading the current result adds the partial sums. So no
job keeps state that grows with the files seen, and a batch costs only its own rows. A
micro-batch that is replayed after a failure rewrites its own folder with the same rows,
so nothing is counted twice. There is no watermark because invoices may arrive a year and
more after their date and must still update their day.

The correction merge needs no state store: the winner per line (latest
``fixed_at``, then largest ``fix_id``) is a maximum, which gives the same
answer in any order and any split into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens import schema as S
from spendlens.sources.tables import read_table, unfit_files
from spendlens.functions.expr import nonblank, parse_invoice_date
from spendlens.operators import merges


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: checkpoint, outputs and update logs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``table`` under ``folder`` as a stream with the declared schema."""
    r = spark.readStream.schema(S.SCHEMAS[table])
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def read_table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The files of a table under ``root`` as a stream, after checking those present.

    A table is a folder of part files or one file; streams read folders only, so a
    single file is picked by name from its parent.
    """
    path = f"{root}/{table}.parquet"
    read_table(spark, path, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return read_stream(spark, root, table, f"{table}.parquet")
    return read_stream(spark, path, table)


def _run(writer, available_now: bool) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _log_partial_sums(source: DataFrame, keys: list, sums: list, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Write the ``sums`` of every micro-batch per ``keys`` to the update log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(*sums).write.mode("overwrite").parquet(f"{paths.updates}/batch_id={batch_id}")

    return _run(source.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write), available_now)


# --- invoice ingest --------------------------------------------------------


def ingest_invoices(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append arriving invoice rows, with ``invoice_date``, to a Parquet table.

    ``source`` reads files. Those of each batch are checked before their rows are kept: a
    file that lacks a required column is set aside, named in the quarantine with the
    column. A file with a mistyped column stops the stream. Each batch writes a folder of
    its own, so a batch that is replayed after a failure lands once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.DISK_ONLY)
        files = [r.file for r in batch.select("file").distinct().toLocalIterator()]
        unfit = spark.createDataFrame(list(unfit_files(spark, files, "invoices").items()), "file string, lacks string")
        unfit.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
        kept = batch.join(F.broadcast(unfit), "file", "left_anti") if not unfit.isEmpty() else batch
        kept.drop("file").write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")
        batch.unpersist()

    dated = source.select("*", F.col("_metadata.file_path").alias("file")).withColumn("invoice_date", parse_invoice_date("date"))
    return _run(dated.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write), available_now)


def ingested_invoices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output).drop("batch_id")


# --- running supplier spend -------------------------------------------------


def _track_spend(source: DataFrame, extra_keys: list, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    rows = source.where(nonblank("vendor") & nonblank("date"))
    amount = F.sum("total_amount").alias("amount")
    return _log_partial_sums(rows, ["vendor", *extra_keys, "filename"], [amount], paths, available_now)


def _spend(spark: SparkSession, paths: StreamPaths, keys: list[str]) -> DataFrame:
    """Distinct files and spend per ``keys`` over all micro-batches."""
    files = spark.read.parquet(paths.updates).groupBy(*keys, "filename").agg(F.sum("amount").alias("amount"))
    return files.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount").cast("decimal(28,4)").alias("total_spending")
    )


def track_vendor_spend(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Log what arriving invoices add to each supplier's files."""
    return _track_spend(source, [], paths, available_now)


def vendor_spend(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current invoice count (distinct files) and spend per supplier."""
    return _spend(spark, paths, ["vendor"])


def track_daily_spend(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Log what arriving invoices add to each supplier's files of a day."""
    day = parse_invoice_date(F.col("date")).alias("day")
    return _track_spend(source, [day], paths, available_now)


def daily_spend(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current invoice count and spend per supplier and invoice day."""
    return _spend(spark, paths, ["vendor", "day"]).withColumnRenamed("day", "date")


# --- duplicate files --------------------------------------------------------


def track_duplicates(source: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Log how often each supplier's files arrive, and when they were first extracted."""
    seen = [F.count(F.lit(1)).alias("rows"), F.min("extracted_at").alias("first_seen")]
    return _log_partial_sums(source.where(nonblank("vendor")), ["vendor", "filename"], seen, paths, available_now)


def duplicates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Files that arrived more than once for the same supplier."""
    files = spark.read.parquet(paths.updates).groupBy("vendor", "filename").agg(
        F.sum("rows").alias("duplicate_count"), F.min("first_seen").alias("first_seen")
    )
    return files.where("duplicate_count > 1")


# --- description corrections ------------------------------------------------


def track_fixes(source: DataFrame, line_items: DataFrame, paths: StreamPaths,
                available_now: bool = True) -> StreamingQuery:
    """Log each batch's winning fix per line; quarantine those that cannot apply.

    A fix of an unknown line may win here too; it finds no line to change.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merges.quarantined_fixes(line_items, batch).write.mode("overwrite").parquet(
            f"{paths.quarantine}/batch_id={batch_id}"
        )
        winners = merges.latest_fix_per_line(batch.where(nonblank("new_description")))
        winners.write.mode("overwrite").parquet(f"{paths.updates}/batch_id={batch_id}")

    writer = source.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def fixed_lines(spark: SparkSession, line_items: DataFrame, paths: StreamPaths) -> DataFrame:
    """The line table with the winning fix of all batches so far applied."""
    logged = spark.read.parquet(paths.updates).drop("batch_id")
    return merges.apply_fixes(line_items, merges.latest_fix_per_line(logged))


# DuckDB statements stating the final results of the aggregating streams.
STREAM_VENDOR_SPEND_SQL = """
SELECT vendor, COUNT(DISTINCT filename) AS invoice_count, SUM(total_amount) AS total_spending
FROM invoices WHERE vendor IS NOT NULL AND vendor <> '' AND date IS NOT NULL AND date <> '' GROUP BY vendor
"""

STREAM_DAILY_SPEND_SQL = """
SELECT vendor, d AS date, COUNT(DISTINCT filename) AS invoice_count, SUM(total_amount) AS total_spending
FROM (SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
      FROM invoices WHERE vendor IS NOT NULL AND vendor <> '' AND date IS NOT NULL AND date <> '')
GROUP BY vendor, d
"""

STREAM_DUPLICATE_INVOICES_SQL = """
SELECT vendor, filename, COUNT(*) AS duplicate_count, MIN(extracted_at) AS first_seen
FROM invoices WHERE vendor IS NOT NULL AND vendor <> '' GROUP BY vendor, filename HAVING COUNT(*) > 1
"""
