"""Scoring texts for toxicity from confirmed toxic examples and unlabelled text.

A linear classifier on the words of a text learns by non-negative
positive-unlabelled risk (Kiryo et al., NeurIPS 2017). Confirmed toxic documents
are the positives; random documents stand for the whole mixture. With the class
prior ``p``, the risk of calling toxic text harmless is ``p`` times the positives'
loss, and the risk on harmless text is that of the unlabelled text less the part
``p`` that toxic text has in it, kept from falling below zero.

The prior is the toxic share of all labelled training rows. The fit takes at most
``MAX_POSITIVES`` toxic and ``MAX_UNLABELLED`` random documents, whole texts each;
scoring covers every document in one pass without a shuffle.

Null and empty texts get the score of a text without telling words. Repeated
label rows count once; null labels are skipped. With no toxic example to learn
from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.textblocks import TextBlock, blocks

MAX_POSITIVES = 4_000
MAX_UNLABELLED = 12_000
HELD_OUT_OF = 5

_BUCKETS = 1 << 20
_FEATURES = 2_000
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def word_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """For each word its bucket, and how many words lie before each text."""
    starts, ends, first = block.words(_WORD_BYTE)
    hashes = block.range_hashes(block.prefix_hashes(fold_case=True), starts, ends)
    return (hashes % np.uint64(_BUCKETS)).astype(np.int32), first


def _distinct_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            buckets, first = word_buckets(block)
            own = [np.unique(buckets[a:b]) for a, b in zip(first[:-1], first[1:])]
            ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("is_toxic").slice(block.first_row, len(block)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own))),
                ],
                ["is_toxic", "words"],
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word bucket; a text's score is the logistic of its distinct words' sum."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def fit(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400) -> ToxicityModel:
    """Fit by gradient steps on the non-negative positive-unlabelled risk.

    Features are the words whose presence tells positives from unlabelled text
    most clearly. Where the harmless part of the risk falls below zero, the step
    goes against it, as the method prescribes.
    """
    if not positives or not unlabelled or not 0 < prior < 1:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -40.0)
    docs = [*positives, *unlabelled]
    flat = np.concatenate(docs)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    n_pos, n_un = len(positives), len(unlabelled)
    in_pos = np.bincount(flat[row < n_pos], minlength=_BUCKETS)
    in_un = np.bincount(flat[row >= n_pos], minlength=_BUCKETS)
    share = (in_pos + in_un) / len(docs)
    spread = np.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_un)) + 1 / n_pos
    clarity = np.abs(in_pos / n_pos - in_un / n_un) / spread
    chosen = np.sort(np.argsort(-clarity, kind="stable")[:_FEATURES])
    chosen = chosen[clarity[chosen] > 0]
    column = np.searchsorted(chosen, flat)
    known = chosen[np.minimum(column, len(chosen) - 1)] == flat
    row, column = row[known], column[known]

    is_pos = np.arange(len(docs)) < n_pos
    theta, mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(row, theta[:-1][column], len(docs)) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        harmless_loss = np.logaddexp(0, z)
        rest = harmless_loss[~is_pos].mean() - prior * harmless_loss[is_pos].mean()
        # Slopes of the loss for being called harmless (p - 1) and toxic (p).
        toxic_part = np.where(is_pos, prior * (p - 1) / n_pos, 0)
        harmless_part = np.where(is_pos, -prior * p / n_pos, p / n_un)
        slope = toxic_part + harmless_part if rest >= 0 else -harmless_part
        gradient = np.append(np.bincount(column, slope[row], len(chosen)), slope.sum())
        gradient[:-1] += 1e-4 * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(chosen.astype(np.int32), theta[:-1], float(theta[-1]))


def _smallest_hashes(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows picked by hash of their id: the same ones in every run."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(8)), "doc_id").limit(n)


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that ``held_out`` leaves for training."""
    known = labels.where(~held_out("doc_id") & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    positives = _smallest_hashes(known.where("toxic = 1").select("doc_id"), MAX_POSITIVES)
    mixture = _smallest_hashes(documents.where(~held_out("doc_id")).select("doc_id"), MAX_UNLABELLED)
    chosen = positives.withColumn("is_toxic", F.lit(True)).unionByName(mixture.withColumn("is_toxic", F.lit(False)))
    sample = (
        documents.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("is_toxic", "text")
        .mapInArrow(_distinct_buckets, "is_toxic boolean, words array<int>")
        .toArrow()
    )
    words = [np.array(w, np.int32) for w in sample.column("words").to_numpy()]
    toxic = sample.column("is_toxic").to_pylist()
    return fit([w for w, t in zip(words, toxic) if t], [w for w, t in zip(words, toxic) if not t], prior)


def _text_scores(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    place = np.full(_BUCKETS, -1, np.int32)
    place[model.buckets] = np.arange(len(model.buckets))
    width = len(model.buckets) + 1

    def run(texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for block in blocks(texts):
            buckets, first = word_buckets(block)
            found = place[buckets]
            at = np.flatnonzero(found >= 0)
            text = np.searchsorted(first, at, "right") - 1
            text, feature = np.divmod(np.unique(text * width + found[at]), width)
            z = np.bincount(text, model.weights[feature], len(block)) + model.bias
            out.append(1 / (1 + np.exp(-np.clip(z, -700, 700))))
        return np.concatenate(out)

    return run


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and toxicity score from 0 to 1 of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _text_scores(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores(batch.column("text")))], ["doc_id", "score"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {id_type}, score double")


def harmless(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Only texts go to Python, and only scores come back.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = _text_scores(model)
        for texts in batches:
            yield pa.array(run(texts))

    return documents.where(scores(F.col("text").cast("string")) < threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents under ``root``, learned from its ``labels``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
