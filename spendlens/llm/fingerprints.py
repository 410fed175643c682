"""Fingerprints that tell which passages differ between two versions of a text.

A text's passages are its runs between punctuation marks and line ends. Their
digests go into an invertible Bloom lookup table: each digest enters three cells,
each holding a signed count, a sum of digests and a sum of checksums. Subtracting
the tables of two versions cancels what they share. A cell left with one digest
gives it away; taking that out of its other cells frees further ones, until all
differing digests are known. Where a table is too small for that,
``differing_passages`` builds both again at twice the size.

The fingerprint is the table with 48 cells as text. The likeness of two
fingerprints is the Jaccard similarity of their passage sets: exact when peeling
ends, else estimated from the squared counts, whose sum has the number of
differing passages as its mean. Equal texts have equal fingerprints.

``successor_fingerprints`` compares each text with an edited version, whose last
third comes from the start of the next document in descending order of ``doc_id``,
and with that next document. One sorted pass does it: documents are dealt into
ranges of ids, and each range also gets the first document of the range below.
Null texts count as empty; texts without passages are alike. Null ids come last,
and among repeated ids the smaller text comes first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.textblocks import TextBlock, blocks, mix

_CELLS = 16  # in each of the three rows of a stored table
_ROWS_IN_RANGE = 4_000
_TEXTS_AT_ONCE = 256
_PASSAGE_BYTE = np.ones(256, bool)
_PASSAGE_BYTE[list(b".,;:!?\n\r")] = False


def passage_digests(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 32-bit passage digests of each text, and the text each belongs to."""
    starts, ends, first = block.words(_PASSAGE_BYTE)
    hashes = block.range_hashes(block.prefix_hashes(), starts, ends) >> np.uint64(32)
    text = np.repeat(np.arange(len(block)), np.diff(first)).astype(np.uint64)
    both = np.unique((text << np.uint64(32)) | hashes)
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), (both >> np.uint64(32)).astype(np.int64)


class Tables:
    """Lookup tables of many texts: (texts, 3 rows, cells) of counts, digests and checksums."""

    def __init__(self, count: np.ndarray, digest: np.ndarray, check: np.ndarray):
        self.count, self.digest, self.check = count, digest, check

    @classmethod
    def build(cls, digests: np.ndarray, text: np.ndarray, n_texts: int, cells: int = _CELLS) -> Tables:
        tables = cls(*(np.zeros((n_texts, 3, cells), np.int64) for _ in range(3)))
        tables.add(digests, text, np.ones(len(digests), np.int64))
        return tables

    @staticmethod
    def _marks(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sign, checksum and place bits of each digest."""
        mixed = mix(digests.astype(np.uint64) + np.uint64(1))
        sign = 1 - 2 * (mixed >> np.uint64(63)).astype(np.int64)
        return sign, (mix(mixed) & np.uint64(0xFFFF)).astype(np.int64), mixed

    def add(self, digests: np.ndarray, text: np.ndarray, times: np.ndarray) -> None:
        sign, check, mixed = self._marks(digests)
        weight = sign * times
        for row in range(3):
            cell = ((mixed >> np.uint64(20 * row)) % np.uint64(self.count.shape[2])).astype(np.int64)
            np.add.at(self.count, (text, row, cell), weight)
            np.add.at(self.digest, (text, row, cell), weight * digests)
            np.add.at(self.check, (text, row, cell), weight * check)

    def of(self, texts: np.ndarray) -> Tables:
        return Tables(self.count[texts], self.digest[texts], self.check[texts])

    def minus(self, other: Tables) -> Tables:
        return Tables(self.count - other.count, self.digest - other.digest, self.check - other.check)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of digests recovered from each difference, and whether those were all."""
        found = np.zeros(len(self.count), np.int64)
        most = 4 * self.count.shape[2]
        for _ in range(most):
            single = np.abs(self.count) == 1
            digests = self.count * self.digest
            single &= (digests >= 0) & (digests < 1 << 32)
            text, row, cell = np.nonzero(single)
            if not len(text):
                break
            own = digests[text, row, cell]
            sign, check, _ = self._marks(own)
            count = self.count[text, row, cell]
            pure = check == count * self.check[text, row, cell]
            if not pure.any():
                break
            _, once = np.unique((text[pure] << 32) | own[pure], return_index=True)
            text, own, side = text[pure][once], own[pure][once], (count * sign)[pure][once]
            self.add(own, text, -side)
            np.add.at(found, text, 1)
        done = ~(self.count.any(axis=(1, 2)) | self.digest.any(axis=(1, 2)))
        return found, done


def differing_passages(a: list[np.ndarray], b: list[np.ndarray], cells: int = _CELLS) -> np.ndarray:
    """How many passage digests differ between the versions ``a[i]`` and ``b[i]``.

    Versions whose difference does not peel are tried again with twice the cells.
    """
    out, left = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(left):
        retry, at_once = [], max(1, (1 << 16) // cells)
        for first in range(0, len(left), at_once):
            own = left[first : first + at_once]
            sides = []
            for side in (a, b):
                text = np.repeat(np.arange(len(own)), [len(side[i]) for i in own])
                sides.append(Tables.build(np.concatenate([side[i] for i in own]), text, len(own), cells))
            found, done = sides[0].minus(sides[1]).peel()
            out[own[done]] = found[done]
            retry.append(own[~done])
        left, cells = np.concatenate(retry), cells * 2
    return out


def likeness(a: Tables, b: Tables, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the passage sets behind each pair of tables."""
    difference = a.minus(b)
    estimate = (difference.count.astype(float) ** 2).sum(axis=(1, 2)) / 3
    found, done = difference.peel()
    both = size_a + size_b
    apart = np.clip(np.where(done, found, estimate), np.abs(size_a - size_b), both)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def as_text(tables: Tables, sizes: np.ndarray) -> list[str]:
    """Each table with its number of passages, in base 64."""
    parts = [
        sizes.astype("<u4")[:, None].view(np.uint8),
        tables.count.astype("<i2").reshape(len(sizes), -1).view(np.uint8),
        tables.digest.astype("<u4").reshape(len(sizes), -1).view(np.uint8),
        tables.check.astype("<u2").reshape(len(sizes), -1).view(np.uint8),
    ]
    return [base64.b64encode(row.tobytes()).decode() for row in np.concatenate(parts, axis=1)]


def _fingerprints(texts: list[str]) -> tuple[Tables, np.ndarray, list[np.ndarray]]:
    tables, sizes, digests = [], [], []
    for block in blocks(pa.array(texts, pa.string())):
        own, text = passage_digests(block)
        tables.append(Tables.build(own, text, len(block)))
        sizes.append(np.bincount(text, minlength=len(block)))
        digests += np.split(own, np.cumsum(sizes[-1])[:-1])
    return (
        Tables(*(np.concatenate([getattr(t, f) for t in tables]) for f in ("count", "digest", "check"))),
        np.concatenate(sizes),
        digests,
    )


def _rows(part: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each row with the next one; rows that only serve as next ones drop out."""
    texts = [t or "" for t in part.column("text").to_pylist()]
    guest = part.column("is_guest").to_numpy(zero_copy_only=False)
    own = np.flatnonzero(~guest[:-1])
    cuts = [len(texts[i]) // 3 for i in own]
    edited = [texts[i][: len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(own, cuts)]
    tables, sizes, digests = _fingerprints(texts)
    if edited:
        new, new_sizes, new_digests = _fingerprints(edited)
    else:
        new, new_sizes, new_digests = Tables.build(np.zeros(0, np.int64), np.zeros(0, np.int64), 0), sizes[:0], []
    mine, following = tables.of(own), tables.of(own + 1)
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id").take(pa.array(own)),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(as_text(mine, sizes[own]), pa.string()),
            pa.array(as_text(new, new_sizes), pa.string()),
            pa.array(likeness(mine, new, sizes[own], new_sizes), pa.float64()),
            pa.array(likeness(mine, following, sizes[own], sizes[own + 1]), pa.float64()),
            pa.array(differing_passages([digests[i] for i in own], new_digests), pa.int64()),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_differing"],
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: pa.RecordBatch | None = None
    for batch in batches:
        for first in range(0, len(batch), _TEXTS_AT_ONCE):
            part = batch.slice(first, _TEXTS_AT_ONCE)
            if last is not None:
                part = pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
            yield _rows(part)
            last = part.slice(len(part) - 1)


def successor_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited version, and how alike they and the next text are."""
    rows = documents.select("doc_id", F.col("text").cast("string"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = documents.select("doc_id", place.alias("place"))
    ranges = ids.count() // _ROWS_IN_RANGE + 1
    steps = [i / ranges for i in range(1, ranges)]
    inner = ids.where("doc_id is not null").approxQuantile("place", steps, 0.1 / ranges) if steps else []
    splits = [float("-inf"), *(sorted(set(inner)) or [0.0]), float("inf")]
    into_ranges = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    firsts = into_ranges.transform(ids).groupBy("range").agg(F.max("doc_id").alias("first")).orderBy("range").collect()
    # The first document of a range follows the last of the range above, and the
    # very first follows the very last. There is one row here for each range.
    above = [r["range"] for r in firsts[1:] + firsts[:1]]
    guests = documents.sparkSession.createDataFrame(
        [(r["range"], r["first"], a) for r, a in zip(firsts, above)],
        f"range double, first {documents.schema['doc_id'].dataType.simpleString()}, above double",
    )
    dealt = into_ranges.transform(rows.withColumn("place", place)).join(F.broadcast(guests), "range", "left")
    visits = F.when(
        F.col("doc_id").eqNullSafe(F.col("first")),
        F.array(
            F.struct(F.col("range").alias("at"), F.lit(False).alias("is_guest")),
            F.struct(F.col("above").alias("at"), F.lit(True).alias("is_guest")),
        ),
    ).otherwise(F.array(F.struct(F.col("range").alias("at"), F.lit(False).alias("is_guest"))))
    return (
        dealt.select("doc_id", "text", F.inline(visits))
        .repartition(len(splits) - 1, "at")
        .sortWithinPartitions("at", "is_guest", F.desc_nulls_last("doc_id"), "text")
        .select("doc_id", "text", "is_guest")
        .mapInArrow(
            _compare_neighbours,
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
            "fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_differing long",
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents under ``root`` against edited and following texts."""
    return successor_fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
