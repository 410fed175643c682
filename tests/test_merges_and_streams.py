"""Merges and streams: idempotence, batch splits, arrival order and restarts."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens import schema as S
from spendlens.operators import merges, portfolio, trends, vendors
from spendlens.session import fresh_dir
from spendlens.sources.tables import load_tables
from spendlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001, with_fixes=True)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fixes_latest_wins_and_idempotent(spark):
    lines = spark.createDataFrame(
        [(1, "f", "old", "c", D(1), D(1), D(1)), (2, "f", "keep", "c", D(1), D(1), D(1))], S.LINE_ITEMS
    )
    t0 = dt.datetime(2024, 1, 1)
    # Corrections made up for the test: a tie on time, an empty text, an unknown line.
    fixes = spark.createDataFrame(
        [
            (10, 1, "first", "reviewer_001", t0),
            (11, 1, "second", "reviewer_002", t0 + dt.timedelta(days=1)),
            (12, 1, "tie wins", "reviewer_003", t0 + dt.timedelta(days=1)),
            (13, 2, "", "auto_repair", t0 + dt.timedelta(days=5)),
            (14, 99, "nowhere", "auto_repair", t0),
        ],
        S.DESCRIPTION_FIXES,
    )
    out = {r.line_id: (r.description, r.applied_fix_id) for r in merges.apply_description_fixes(lines, fixes).collect()}
    assert out == {1: ("tie wins", 12), 2: ("keep", None)}
    q = {r.fix_id: r.reason for r in merges.quarantined_fixes(lines, fixes).collect()}
    assert q == {13: "empty_text", 14: "unknown_line"}


def test_fixes_in_batches_equal_all_at_once(tables):
    li, fx = tables.line_items, tables.description_fixes
    whole = merges.latest_fix_per_line(merges.usable_fixes(li, fx))
    parts = fx.randomSplit([0.3, 0.3, 0.4], seed=3)
    logged = None
    for p in parts:
        w = merges.latest_fix_per_line(merges.usable_fixes(li, p))
        logged = w if logged is None else logged.unionByName(w)
    assert same_rows(merges.apply_fixes(li, whole), merges.apply_fixes(li, merges.latest_fix_per_line(logged)))


def test_invoice_upsert_batches_and_rerun(tables):
    inv = tables.invoices.drop("invoice_date")
    once = merges.upsert_invoices(None, inv)
    assert once.count() == inv.select("filename").distinct().count()
    assert same_rows(merges.upsert_invoices(once, inv), once)
    cut = dt.datetime(2024, 6, 1)
    staged = merges.upsert_invoices(merges.upsert_invoices(None, inv.where(F.col("extracted_at") < cut)),
                                    inv.where(F.col("extracted_at") >= cut))
    assert same_rows(staged, once)


@pytest.fixture(scope="module")
def arriving(spark, tables):
    """The invoices split into several files in arrival order, as a stream sees them."""
    folder = fresh_dir(spark, "arriving")
    inv = tables.invoices.drop("invoice_date").withColumn("_part", F.pmod(F.hash("filename", "extracted_at"), F.lit(5)))
    for i in range(5):
        inv.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _source(spark, folder):
    return spark.readStream.schema(S.INVOICES).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(folder)


def test_stream_vendor_spend_with_restart(spark, tables):
    folder = fresh_dir(spark, "late-arrivals")
    inv = tables.invoices.drop("invoice_date").withColumn("_part", F.pmod(F.hash("filename"), F.lit(4)))

    def land(i):
        inv.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")

    paths = streams.StreamPaths(fresh_dir(spark, "svs"))
    land(0)
    land(1)
    streams.track_vendor_spend(_source(spark, folder), paths)
    partial = streams.vendor_spend(spark, paths).agg(F.sum("invoice_count")).first()[0]
    land(2)
    land(3)
    # The restart picks up only the new files and keeps the earlier state.
    streams.track_vendor_spend(_source(spark, folder), paths)
    got = streams.vendor_spend(spark, paths)
    want = portfolio.vendor_summary(tables).select("vendor", "invoice_count", "total_spending")
    assert partial < want.agg(F.sum("invoice_count")).first()[0]
    assert same_rows(got, want)
    streams.track_vendor_spend(_source(spark, folder), paths)
    assert same_rows(streams.vendor_spend(spark, paths), want)


def test_stream_daily_and_duplicates(spark, tables, arriving):
    p1 = streams.StreamPaths(fresh_dir(spark, "sds"))
    streams.track_daily_spend(_source(spark, arriving), p1)
    want = trends.vendor_daily(tables).select("vendor", "date", "invoice_count", "total_spending")
    assert same_rows(streams.daily_spend(spark, p1), want)
    p2 = streams.StreamPaths(fresh_dir(spark, "sdd"))
    streams.track_duplicates(_source(spark, arriving), p2)
    got = streams.duplicates(spark, p2).select("vendor", "filename", "duplicate_count")
    assert same_rows(got, vendors.duplicate_invoices(tables).select("vendor", "filename", "duplicate_count"))


def test_stream_ingest_exactly_once(spark, tables, arriving):
    paths = streams.StreamPaths(fresh_dir(spark, "sii"))
    streams.ingest_invoices(_source(spark, arriving), paths)
    streams.ingest_invoices(_source(spark, arriving), paths)
    assert same_rows(streams.ingested_invoices(spark, paths), tables.invoices)


def test_stream_fix_merge_out_of_order(spark, tables):
    folder = fresh_dir(spark, "fixes")
    fx = tables.description_fixes
    # Newest corrections arrive first.
    ordered = fx.withColumn("_b", F.ntile(4).over(Window.orderBy(F.desc("fixed_at"))))
    for b in range(1, 5):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/b{b}")
    src = spark.readStream.schema(S.DESCRIPTION_FIXES).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(folder)
    paths = streams.StreamPaths(fresh_dir(spark, "sfm"))
    streams.track_fixes(src, tables.line_items, paths)
    got = streams.fixed_lines(spark, tables.line_items, paths)
    assert same_rows(got, merges.apply_description_fixes(tables.line_items, fx))
