"""From raw documents to packed training sequences.

Five stages run in order: toxic documents go, one document of each group of
near-duplicates stays, documents with benchmark passages go, personal data is
masked, and what is left is packed into sequences of 4096 tokens. Each stage reads
the Parquet table that the one before it wrote.

Document ids may be missing or repeated, so the first stage gives every row a key of
its own, and later stages accept and reject rows by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontamination, packing, personal_data, similarity_join, toxicity
from spendlens.session import staged


ROW_KEY = "_corpus_pipeline_row"  # no column of the documents


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, written so that it is the same at every reading."""
    if ROW_KEY in docs.columns:
        return docs
    return staged(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-documents")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``rejected``."""
    return docs.join(rejected, ROW_KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under one half, with a key for each row."""
    harmless = toxicity.harmless(docs, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return harmless.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each component of near-duplicates: that of the smallest id, if any has one."""
    docs = _keyed(docs)
    # Nulls sort first, so rows with an id come before those without.
    name = F.struct(F.when(F.col("doc_id").isNull(), 1).alias("unnamed"), "doc_id", ROW_KEY)
    components = similarity_join.near_duplicate_components(docs.select(name.alias("doc_id"), "text"))
    return _without(docs, components.where("doc_id > component_id").select(f"doc_id.{ROW_KEY}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    docs = _keyed(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.contamination(docs.select(F.col(ROW_KEY).alias("doc_id"), "text"), benchmark)
    return _without(docs, found.where("contaminated").select(F.col("doc_id").alias(ROW_KEY)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
