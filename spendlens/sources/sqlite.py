"""Parallel ingest of the extraction tool's SQLite database files.

Each file holds an ``invoices`` and a ``line_items`` table. The reader is a
Python data source. The driver only lists the files and their sizes, and cuts
large ones into shares. The task that reads a share looks up the table's range of
rowids itself, takes its part of it, and hands the rows to Spark in Arrow batches.
Files must sit on storage that the driver and every executor can read.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import sqlite3
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DecimalType, LongType, StructType, TimestampNTZType

from spendlens import schema as S
from spendlens.sources.tables import SpendTables, with_invoice_date

BYTES_PER_PARTITION = 128 << 20

_ROWS_PER_BATCH = 10_000
_Q = decimal.Decimal("0.0001")


class ShareOfFile(InputPartition):
    """Part ``index`` of ``shares`` equal parts of a file's rowids."""

    def __init__(self, path: str, index: int, shares: int):
        self.path, self.index, self.shares = path, index, shares


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(os.path.join(path, "*.db")) + glob.glob(os.path.join(path, "*.sqlite")))
    return sorted(glob.glob(path))


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _converter(field):
    t = field.dataType
    if isinstance(t, DecimalType):
        return lambda v: None if v is None else decimal.Decimal(str(v)).quantize(_Q)
    if isinstance(t, TimestampNTZType):
        return lambda v: None if v is None else (v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(str(v)))
    if isinstance(t, LongType):
        return lambda v: None if v is None else int(v)
    return lambda v: None if v is None else str(v)


class _Reader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.table = options["table"]
        self.path = options["path"]
        self.share_bytes = int(options.get("bytesPerPartition", BYTES_PER_PARTITION))

    def partitions(self) -> list[InputPartition]:
        parts: list[InputPartition] = []
        for f in _files(self.path):
            shares = -(-os.path.getsize(f) // self.share_bytes) or 1
            parts += [ShareOfFile(f, i, shares) for i in range(shares)]
        return parts

    def read(self, partition: ShareOfFile) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in self.schema.fields]
        kinds = [(_converter(f), to_arrow_type(f.dataType)) for f in self.schema.fields]
        with closing(_connect(partition.path)) as con:
            low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {self.table}").fetchone()
            if low is None:
                return
            cut = lambda i: low + (high + 1 - low) * i // partition.shares
            rows = con.execute(
                f"SELECT {', '.join(names)} FROM {self.table} WHERE rowid >= ? AND rowid < ?",
                (cut(partition.index), cut(partition.index + 1)),
            )
            while batch := rows.fetchmany(_ROWS_PER_BATCH):
                columns = [pa.array(map(to, values), kind) for (to, kind), values in zip(kinds, zip(*batch))]
                yield pa.RecordBatch.from_arrays(columns, names)


class InvoiceDatabaseSource(DataSource):
    """``spark.read.format("invoice_sqlite").option("table", ...).load(path)``.

    ``path`` is a folder of ``.db`` files or a glob; ``table`` is ``invoices``
    or ``line_items``; a file of more than ``bytesPerPartition`` is read by several tasks.
    """

    @classmethod
    def name(cls) -> str:
        return "invoice_sqlite"

    def schema(self) -> StructType:
        return S.SCHEMAS[self.options["table"]]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(schema, dict(self.options))


def read_database_files(spark: SparkSession, path: str, bytes_per_partition: int = BYTES_PER_PARTITION) -> SpendTables:
    """Both tables from every database file under ``path``."""
    spark.dataSource.register(InvoiceDatabaseSource)

    def table(name: str) -> DataFrame:
        return (
            spark.read.format("invoice_sqlite")
            .option("table", name)
            .option("bytesPerPartition", str(bytes_per_partition))
            .load(path)
        )

    return SpendTables(with_invoice_date(table("invoices")), table("line_items"))
