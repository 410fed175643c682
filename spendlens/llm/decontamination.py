"""Finding benchmark passages in training documents.

Both sides are cut into words: runs of digits, letters and all non-ASCII
characters, with A-Z in lower case. Thirteen consecutive words of a benchmark item
are a window; an item with fewer words is one window. A document word is hit when
it lies inside any occurrence of a window, and a document is contaminated when at
least a twentieth of its words are hit.

The hashes of all benchmark windows travel with the plan as one hash set of at
most ``MAX_SET`` entries. Each document scans its own windows against it in one
pass without a shuffle, so only hits are left to join with the benchmark, where a
second hash verifies them. A larger benchmark skips the set: all document windows
then join by shuffle.

Null and empty texts have no words and are never contaminated. Repeated documents
are judged row by row; a null ``item_id`` counts as an item without a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.session import staged

WINDOW_WORDS = 13
HIT_SHARE = 20
MAX_SET = 200_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    found = F.regexp_extract_all(F.translate(text.cast("string"), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _hash(own: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.slice(own, start, length))


def _starts(own: Column, length: int) -> Column:
    """Places where a window of ``length`` words can start, from 1."""
    return F.when(F.size(own) >= length, F.sequence(F.lit(1), F.size(own) - (length - 1))).otherwise(
        F.array().cast("array<int>")
    )


def _windows(own: Column, length: int, known: list[int] | None = None) -> Column:
    """Start, length and two hashes of the windows, of those in ``known`` if given."""
    starts = _starts(own, length)
    if known is not None:
        starts = F.filter(starts, lambda i: _hash(own, i, length).isin(known))
    return F.transform(
        starts,
        lambda i: F.struct(
            i.alias("start"),
            F.lit(length).alias("length"),
            _hash(own, i, length).alias("hash"),
            F.hash(F.slice(own, i, length)).alias("check"),
        ),
    )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window of each benchmark item."""
    items = benchmark.select(F.col("item_id").cast("string"), words(F.col("text")).alias("own")).where(F.size("own") > 0)
    short = [F.when(F.size("own") == n, _windows(F.col("own"), n)) for n in range(1, WINDOW_WORDS)]
    found = F.coalesce(*short, _windows(F.col("own"), WINDOW_WORDS))
    return items.select("item_id", F.inline(found)).drop("start").distinct()


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` of each row with its numbers of words and hit words, and the items found."""
    windows = staged(benchmark_windows(benchmark), "benchmark-windows")
    lengths = [r[0] for r in windows.select("length").distinct().orderBy("length").collect()]
    known: dict[int, list[int] | None] = dict.fromkeys(lengths)
    if windows.count() <= MAX_SET:
        for n in lengths:
            known[n] = [r[0] for r in windows.where(F.col("length") == n).select("hash").distinct().collect()]
    own = F.col("own_words")
    nothing = F.array().cast("array<struct<start:int,length:int,hash:bigint,check:int>>")
    scanned = staged(
        documents.select("doc_id", words(F.col("text")).alias("own_words")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(own).cast("long").alias("n_words"),
            F.concat(nothing, *[_windows(own, n, known[n]) for n in lengths]).alias("windows"),
        ),
        "scanned-windows",
    )
    hits = (
        scanned.select("row", F.inline("windows"))
        .join(windows, ["length", "hash", "check"])
        .select("row", "item_id", F.col("start"), (F.col("start") + F.col("length")).alias("end"))
    )
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (
        hits.select("row", "start", "end")
        .distinct()
        .select("row", F.greatest(F.col("end") - reached, F.lit(0)).alias("new"))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"))
    )
    items = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("item_ids"))
    no_items = F.array().cast("array<string>")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        scanned.drop("windows")
        .join(covered.join(items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.cast("long").alias("n_hit"),
            F.coalesce("item_ids", no_items).alias("item_ids"),
            ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document under ``root`` comes from its ``benchmark``."""
    found = contamination(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
