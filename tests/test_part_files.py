"""Tables stored as folders of part files."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens import jobs, load_tables
from spendlens.sources import tables
from spendlens.sources.tables import SchemaError
from spendlens.streaming import jobs as streams


@pytest.fixture
def parted(spark, data_dir, tmp_path):
    for name in ("invoices", "line_items", "description_fixes"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_read_part_files(spark, data_dir, parted):
    for job in (jobs.stream_invoice_ingest, jobs.stream_vendor_spend, jobs.stream_fix_merge):
        assert _same(job(spark, parted), job(spark, f"{data_dir}/sf0.001"))


def test_a_part_file_without_a_column_is_refused(spark, parted):
    rows = spark.read.parquet(f"{parted}/invoices.parquet")
    rows.drop("total_amount").limit(20).coalesce(1).write.mode("append").parquet(f"{parted}/invoices.parquet")
    with pytest.raises(SchemaError):
        load_tables(spark, parted)
    with pytest.raises(SchemaError):
        jobs.stream_invoice_ingest(spark, parted)


def test_analyses_refuse_a_part_file_without_a_column(spark, parted):
    rows = spark.read.parquet(f"{parted}/invoices.parquet")
    rows.drop("total_amount").coalesce(1).write.mode("append").parquet(f"{parted}/invoices.parquet")
    for job in (jobs.vendor_summary, jobs.product_pricing, jobs.month_close_restatement):
        with pytest.raises(SchemaError, match="total_amount"):
            job(spark, parted)


def test_files_that_only_spark_opens_are_counted(spark, parted, monkeypatch):
    def closed(names):
        return lambda batches: (
            pa.RecordBatch.from_arrays(
                [b.column("file"), pa.nulls(len(b), pa.string()), pa.array([False] * len(b))], ["file", "lacks", "read"]
            )
            for b in batches
        )

    monkeypatch.setattr(tables, "_lacks_by_footer", closed)
    rows = spark.read.parquet(f"{parted}/invoices.parquet")
    # A column without values is no missing column.
    rows.withColumn("vendor", F.lit(None).cast("string")).coalesce(1).write.mode("append").parquet(f"{parted}/invoices.parquet")
    load_tables(spark, parted)
    rows.drop("date").coalesce(1).write.mode("append").parquet(f"{parted}/invoices.parquet")
    with pytest.raises(SchemaError, match="date"):
        load_tables(spark, parted)


def test_a_stream_sets_late_files_without_a_column_aside(spark, parted, tmp_path):
    folder = f"{parted}/invoices.parquet"
    rows = spark.read.parquet(folder)
    paths = streams.StreamPaths(f"{tmp_path}/ingest")
    streams.ingest_invoices(streams.read_table_stream(spark, parted, "invoices"), paths)
    rows.drop("date", "total_amount").limit(50).coalesce(1).write.mode("append").parquet(folder)
    rows.limit(7).coalesce(1).write.mode("append").parquet(folder)
    streams.ingest_invoices(streams.read_stream(spark, folder, "invoices"), paths)
    got = streams.ingested_invoices(spark, paths)
    assert got.count() == rows.count() + 7 and got.columns == [*rows.columns, "invoice_date"]
    assert [r.lacks for r in spark.read.parquet(paths.quarantine).collect()] == ["date"]


def test_valid_lines_load_again(spark, parted, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, name: f"{tmp_path}/{name}")
    bad = jobs.validate_line_items(spark, parted)
    good = spark.read.parquet(f"{tmp_path}/validate_line_items/valid")
    lines = spark.read.parquet(f"{parted}/line_items.parquet")
    assert good.columns == lines.columns and good.count() + bad.count() == lines.count()
