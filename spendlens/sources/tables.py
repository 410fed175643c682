"""Loading and checking the invoice tables.

``load_tables`` reads each table with its declared schema after checking the
columns the files carry, so a missing column or an incompatible type fails the
job instead of quietly yielding NULLs. Invoices gain ``invoice_date``, the
first ten characters of ``date`` read as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import schema as S
from spendlens.functions.expr import parse_invoice_date


class SchemaError(ValueError):
    """A table lacks a required column or stores it with an incompatible type."""


def _integral(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    """Whether ``found`` converts to ``wanted`` without losing values."""
    if found == wanted:
        return True
    if isinstance(wanted, T.LongType):
        return _integral(found)
    if isinstance(wanted, T.DecimalType):
        if _integral(found):
            return True
        if isinstance(found, T.DecimalType):
            return (
                found.scale <= wanted.scale
                and found.precision - found.scale <= wanted.precision - wanted.scale
            )
        return False
    if isinstance(wanted, T.StringType):
        return isinstance(found, (T.StringType, T.VarcharType, T.CharType))
    return False


def check_columns(found: T.StructType, wanted: T.StructType, table: str) -> None:
    """Raise ``SchemaError`` unless every wanted column exists with a usable type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in wanted.fields:
        if field.name not in have:
            raise SchemaError(f"{table}: required column {field.name!r} is missing")
        if not _compatible(have[field.name], field.dataType):
            raise SchemaError(
                f"{table}: column {field.name!r} has type "
                f"{have[field.name].simpleString()}, expected "
                f"{field.dataType.simpleString()}"
            )


def conform(df: DataFrame, wanted: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``wanted`` and project it onto the declared columns."""
    check_columns(df.schema, wanted, table)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted.fields]
    )


def _lacks_by_footer(names: list[str]):
    """For files named by URI the first of ``names`` that each lacks, from its Parquet footer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lacks, read = [], []
            for uri in batch.column("file").to_pylist():
                try:
                    system, path = FileSystem.from_uri(uri)
                    found = pq.read_schema(path, filesystem=system).names
                except (OSError, ValueError):
                    found = None
                read.append(found is not None)
                lacks.append(next((n for n in names if found is not None and n not in found), None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), pa.array(lacks, pa.string()), pa.array(read)], ["file", "lacks", "read"]
            )

    return run


def unfit_files(spark: SparkSession, files: list[str], table: str, fmt: str = "parquet") -> dict[str, str]:
    """The files that lack a required column of ``table``, each with that column.

    Tasks read the footers of Parquet files. Where only Spark can open a file, or it has
    no footer, its rows are counted instead: a column that a file lacks is NULL in all of
    them, and the file's own schema then tells whether it is there.
    """
    names = [f.name for f in S.SCHEMAS[table].fields]
    unread, unfit = files, {}
    if fmt == "parquet":
        tasks = min(len(files), 10 * spark.sparkContext.defaultParallelism)
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
        found = listed.mapInArrow(_lacks_by_footer(names), "file string, lacks string, read boolean")
        rows = found.where("lacks is not null or not read").collect()
        unfit = {r.file: r.lacks for r in rows if r.read}
        unread = [r.file for r in rows if not r.read]
    if unread:
        filled = F.least(*[F.count(F.col(n)) for n in names]).alias("filled")
        rows = spark.read.format(fmt).schema(S.SCHEMAS[table]).load(unread)
        for r in rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(filled).where("filled = 0").collect():
            own = spark.read.format(fmt).load(r.file).columns
            unfit.update({r.file: n for n in reversed(names) if n not in own})
    return unfit


def check_files(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> None:
    """Raise ``SchemaError`` if any file of a table lacks a required column."""
    files = spark.read.format(fmt).load(path).inputFiles()
    if len(files) > 1:
        for file, column in sorted(unfit_files(spark, files, table, fmt).items()):
            raise SchemaError(f"{table}: required column {column!r} is missing in {file}")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table, checking the schemas of all its files before applying the declared one."""
    wanted = S.SCHEMAS[table]
    found = spark.read.format(fmt).load(path).schema
    check_columns(found, wanted, table)
    check_files(spark, path, table, fmt)
    if found == wanted:
        return spark.read.format(fmt).schema(wanted).load(path)
    return conform(spark.read.format(fmt).load(path), wanted, table)


def with_invoice_date(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("invoice_date", parse_invoice_date(F.col("date")))


@dataclass(frozen=True)
class SpendTables:
    """The invoice tables, with joined lines derived on demand.

    ``lines`` pairs each line with every invoice row of the same file, so a
    repeated invoice row repeats its lines and lines of unknown files drop out,
    exactly as the analyses count them.
    """

    invoices: DataFrame
    line_items: DataFrame
    description_fixes: DataFrame | None = None

    @property
    def lines(self) -> DataFrame:
        inv = self.invoices.select("filename", "vendor", "date", "invoice_date")
        return self.line_items.join(inv, "filename")

    @classmethod
    def from_frames(
        cls,
        invoices: DataFrame,
        line_items: DataFrame,
        description_fixes: DataFrame | None = None,
    ) -> "SpendTables":
        """Build from DataFrames that may lack ``invoice_date``."""
        inv = conform(invoices, S.INVOICES, "invoices")
        li = conform(line_items, S.LINE_ITEMS, "line_items")
        fx = (
            None
            if description_fixes is None
            else conform(description_fixes, S.DESCRIPTION_FIXES, "description_fixes")
        )
        return cls(with_invoice_date(inv), li, fx)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet", with_fixes: bool = False) -> SpendTables:
    """Load ``invoices`` and ``line_items`` (and the fix feed) from ``root``."""
    ext = "" if fmt != "parquet" else ".parquet"
    inv = read_table(spark, f"{root}/invoices{ext}", "invoices", fmt)
    li = read_table(spark, f"{root}/line_items{ext}", "line_items", fmt)
    fx = (
        read_table(spark, f"{root}/description_fixes{ext}", "description_fixes", fmt)
        if with_fixes
        else None
    )
    return SpendTables(with_invoice_date(inv), li, fx)


# DuckDB statement stating what loading returns: every invoice row, with its date.
LOAD_INVOICES_SQL = """
SELECT filename, vendor, date, total_amount, extracted_at,
       CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS invoice_date
FROM invoices
"""
