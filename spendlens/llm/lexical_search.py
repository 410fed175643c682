"""Finding the documents that match a text best by the words they share.

A term counts more the fewer documents hold it, and more the more often it occurs in a
document, the less so the longer the document is. A document's score for an item is the
sum over the item's terms.

One pass counts documents, terms, and the documents that hold each term of the items. The
next one searches. Each document is folded into a sketch: a term's impact goes to the
place its hash names, and each place keeps the largest impact it gets. Looking up the
terms of an item and adding what is found gives at least the item's score, for many
documents and all items at once. Documents are then scored exactly from the highest bound
down, until the bound falls below the score of the item's last place so far. Each task
keeps its own best documents; the best of those are the result.

Items are searched in groups of about ``TERMS_AT_ONCE`` terms, so a task's memory grows
neither with the items nor with the documents. Counting compares terms by 64-bit hashes,
scoring by their bytes.

Rows with the same ``item_id`` form one item with the terms of all of them. Null texts and
texts without a term match nothing and have no rows. Equal scores rank by ascending
``doc_id``, documents without one last; repeated documents rank one after the other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spendlens.functions.expr import top_k
from spendlens.llm.textblocks import TextBlock, blocks
from spendlens.session import staged

BEST = 10
TERMS_AT_ONCE = 200_000

_BOUNDS_AT_ONCE = 4_000_000
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TERM_BYTE = np.zeros(256, bool)
_TERM_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DOCUMENTS, _TERMS = -1, -2  # places of the two totals among the counts of terms


@dataclass(frozen=True)
class Items:
    """Texts to search for: their ids, all distinct terms, and which of them each one has."""

    ids: list[Any]
    terms: list[bytes]
    hashes: np.ndarray
    flat: np.ndarray  # the places of each item's terms in ``terms``, item after item
    first: np.ndarray  # where each item begins in ``flat``

    @classmethod
    def of(cls, texts: list[tuple[Any, set[bytes]]]) -> Items:
        terms = sorted(set().union(*(t for _, t in texts)))
        place = {t: i for i, t in enumerate(terms)}
        words = next(blocks(pa.array(terms, pa.binary()), 1 << 40))
        hashes = words.range_hashes(words.prefix_hashes(), words.offsets[:-1], words.offsets[1:])
        flat = np.array([place[t] for _, own in texts for t in sorted(own)])
        return cls([i for i, _ in texts], terms, hashes, flat, np.cumsum([0, *(len(t) for _, t in texts[:-1])]))


def _item_groups(benchmark: DataFrame) -> Iterator[Items]:
    text = F.array_join(F.collect_list(F.col("text").cast("string")), " ")
    waiting, size = [], 0
    for row in benchmark.groupBy("item_id").agg(text.alias("text")).toLocalIterator():
        terms = set(_TERM.findall(row.text.encode().lower()))
        if terms:
            waiting.append((row.item_id, terms))
            size += len(terms)
        if size >= TERMS_AT_ONCE:
            yield Items.of(waiting)
            waiting, size = [], 0
    if waiting:
        yield Items.of(waiting)


def _hashed_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term of the block, and the number of terms of each text."""
    starts, ends, first = block.words(_TERM_BYTE)
    return block.range_hashes(block.prefix_hashes(fold_case=True), starts, ends), np.diff(first)


def impact(times: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """What a term adds for occurring ``times`` in a document of relative ``length`` (100: average)."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def relative_length(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    return 10 + 90 * terms * documents // max(all_terms, 1)


def _counts(texts: DataFrame, items: Items) -> dict[int, int]:
    """How many texts hold each term of the items, how many have terms, and how many terms there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(items.hashes)
        known = items.hashes[order]
        maybe = np.zeros(1 << 20, bool)
        maybe[known & np.uint64((1 << 20) - 1)] = True
        holders, n_documents, n_terms = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, lengths = _hashed_terms(block)
                n_documents += np.count_nonzero(lengths)
                n_terms += len(hashes)
                likely = np.flatnonzero(maybe[hashes & np.uint64((1 << 20) - 1)])
                place = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1)
                hit = known[place] == hashes[likely]
                text = np.repeat(np.arange(len(block)), lengths)[likely[hit]]
                pairs = np.unique(text * len(known) + place[hit])
                holders += np.bincount(pairs % len(known), minlength=len(known))
        places = [*order[holders > 0].tolist(), _DOCUMENTS, _TERMS]
        counts = [*holders[holders > 0].tolist(), n_documents, n_terms]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(counts, pa.int64())], ["place", "n"])

    rows = texts.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {r.place: r.n for r in rows.toLocalIterator()}


class Sketches:
    """The largest impacts of a block's texts by hashed place, each text in a sketch of its own width."""

    def __init__(self, hashes: np.ndarray, terms: np.ndarray, length: np.ndarray):
        """``terms`` is the number of terms of each text, and ``length`` what ``impact`` takes."""
        text = np.repeat(np.arange(len(terms)), terms)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)]
        times = np.diff(np.append(new, len(hashes)))
        hashes, text = hashes[new], text[new]
        distinct = np.bincount(text, minlength=len(terms))
        self.width = np.uint64(1) << np.ceil(np.log2(4 * distinct + 1)).astype(np.uint64)
        self.first = np.cumsum(np.append(0, self.width.astype(np.int64)))
        self.largest = np.zeros(self.first[-1], np.int64)
        places = self.first[text] + (hashes & (self.width[text] - np.uint64(1))).astype(np.int64)
        np.maximum.at(self.largest, places, impact(times, length[text]))

    def bounds(self, texts: slice, items: Items, weights: np.ndarray) -> np.ndarray:
        """For each text (row) and item (column) a number its score cannot exceed."""
        places = (items.hashes[None, :] & (self.width[texts, None] - np.uint64(1))).astype(np.int64)
        found = self.largest[self.first[:-1][texts, None] + places] * weights
        return np.add.reduceat(found[:, items.flat], items.first, axis=1)


class Ranking:
    """The best documents for each item so far."""

    def __init__(self, items: Items, weights: np.ndarray, best: int):
        self.best, self.places = best, [[] for _ in items.ids]
        self.least = np.ones(len(items.ids), np.int64)  # a score below this has no place
        terms = [(items.terms[t], int(weights[t])) for t in items.flat]
        self.terms = [terms[a:b] for a, b in zip(items.first, [*items.first[1:], len(terms)])]

    def add(self, ids: list[Any], texts: list[bytes], length: np.ndarray, bounds: np.ndarray) -> None:
        """Score the documents whose bounds reach an item's last place, highest bounds first."""
        counted: dict[int, Counter] = {}
        for item in np.flatnonzero((bounds >= self.least).any(axis=0)):
            for d in np.argsort(-bounds[:, item]):
                if bounds[d, item] < self.least[item]:
                    break
                if d not in counted:
                    counted[d] = Counter(_TERM.findall(texts[d].lower()))
                times = counted[d]
                score = sum(w * impact(times[t], int(length[d])) for t, w in self.terms[item] if t in times)
                if score >= self.least[item]:
                    places = self.places[item]
                    places.append((-score, ids[d] is None, ids[d]))
                    places.sort()
                    del places[self.best :]
                    if len(places) == self.best:
                        self.least[item] = -places[-1][0]


def _best_of_tasks(texts: DataFrame, items: Items, best: int, schema: StructType) -> DataFrame:
    """The ``best`` documents for each item within each task, with their scores."""
    kinds = [to_arrow_type(f.dataType) for f in schema]
    counts = _counts(texts, items)
    n_documents, n_terms = counts.get(_DOCUMENTS, 0), counts.get(_TERMS, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(items.terms))]
    )
    shared = texts.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        ranking = Ranking(items, weights, best)
        step = max(1, _BOUNDS_AT_ONCE // len(items.flat))
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, terms = _hashed_terms(block)
                length = relative_length(terms, n_documents, n_terms)
                sketches = Sketches(hashes, terms, length)
                ids = batch.column("doc_id").slice(block.first_row, len(block)).to_pylist()
                texts = [block.data[a:b].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                for at in range(0, len(block), step):
                    part = slice(at, at + step)
                    ranking.add(ids[part], texts[part], length[part], sketches.bounds(part, items, weights))
        found = [(i, d, -s) for i, places in zip(items.ids, ranking.places) for s, _, d in places]
        columns = [pa.array([row[c] for row in found], t) for c, t in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return texts.mapInArrow(run, schema)


def search(documents: DataFrame, benchmark: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``."""
    schema = StructType([benchmark.schema["item_id"], documents.schema["doc_id"]]).add("score", "long")
    texts = documents.select("doc_id", F.col("text").cast("string"))
    groups = [staged(_best_of_tasks(texts, items, best, schema), "best-of-tasks") for items in _item_groups(benchmark)]
    found = reduce(DataFrame.unionByName, groups, documents.sparkSession.createDataFrame([], schema))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # An item has rows from every task: rank them in parts first.
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    parts = top_k(parts, ["item_id", "part"], order, best, keep_rank=False)
    return top_k(parts, ["item_id"], order, best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matching documents under ``root`` for each item of its ``benchmark``."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
