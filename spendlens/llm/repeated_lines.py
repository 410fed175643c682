"""Removing lines that many documents share, such as menus and footers.

Two lines are the same when they are equal without white space at both ends and in
lower case (A to Z only). A line of at least ``MIN_CHARS`` characters that occurs in at
least ``MIN_DOCUMENTS`` documents stays in the document with the largest id alone.

Each long line is known by a 16-byte digest. Two Bloom filters over these digests mark
what was seen once and what was seen twice. Every task fills its own pair and sends the
marks it set; they are merged range by range. Most lines of a collection occur once, and
the second filter tells so without moving them. Only suspected repeats are shuffled,
counted exactly and given the document that keeps them.

The filters grow with the number of lines up to ``MAX_FILTER_BITS``. Beyond that more
lines are suspected by mistake and shuffled, which changes no result.

Rows with the same ``doc_id`` count as one document, and so do the rows without an id,
which never keep a shared line. A null text has one empty line and stays null. Columns
other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import staged

MIN_CHARS = 40
MIN_DOCUMENTS = 5
MAX_FILTER_BITS = 1 << 30

_BITS_PER_LINE = 16
_RANGE_BITS = 1 << 22
_MARKS_AT_ONCE = 4_000_000
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_INNER_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first


def line_digest(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """What a line is compared by; nothing if it is too short to be removed."""
    key = line.strip(_WHITE_SPACE)
    if len(key) < min_chars or len(key.translate(None, _INNER_BYTES)) < min_chars:
        return None
    return hashlib.blake2b(key.lower(), digest_size=16).digest()


def seen_twice(marks: Iterable[np.ndarray], bits: int) -> np.ndarray:
    """The second filter of ``bits`` bits: places that were marked more than once."""
    once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
    for places in marks:
        places, times = np.unique(places, return_counts=True)
        twice[places[(times > 1) | once[places]]] = True
        once[places] = True
    return np.packbits(twice, bitorder="little")


def _places(digests: bytes, bits: int) -> np.ndarray:
    """Each digest's two places in a filter of ``bits`` bits, a power of two."""
    return (np.frombuffer(digests, "<u8") & np.uint64(bits - 1)).astype(np.int64).reshape(-1, 2)


def _repeat_filter(lines: DataFrame, bits: int) -> np.ndarray:
    """The filter of what was seen twice over all ``digests`` of ``lines``."""
    width = min(bits, _RANGE_BITS)

    def cut(places: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.sort(np.concatenate(places))
        # A third mark on one place tells no more than the second.
        ordered = ordered[np.append([True, True], ordered[2:] != ordered[:-2])[: len(ordered)]]
        parts = np.unique(ordered // width)
        cuts = np.append(np.searchsorted(ordered, parts * width), len(ordered))
        marks = [(ordered[a:b] % width).astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(marks, pa.binary())], ["part", "marks"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for digests in batch.column("digests").to_pylist():
                waiting.append(_places(digests, bits).ravel())
                size += len(waiting[-1])
                if size >= _MARKS_AT_ONCE:
                    yield cut(waiting)
                    waiting, size = [], 0
        if size:
            yield cut(waiting)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, m) for b in batches for p, m in zip(b.column("part").to_pylist(), b.column("marks").to_pylist()))
        row = next(rows, None)
        while row:
            part = row[0]

            def own() -> Iterator[np.ndarray]:
                nonlocal row
                while row and row[0] == part:
                    yield np.frombuffer(row[1], "<u4")
                    row = next(rows, None)

            found = seen_twice(own(), width).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([found], pa.binary())], ["part", "found"])

    merged = (
        lines.select("digests")
        .mapInArrow(fill, "part long, marks binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(merge, "part long, found binary")
    )
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        whole[row.part * width // 8 :][: width // 8] = np.frombuffer(row.found, np.uint8)
    return whole


def shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines each document loses, as (doc_id, lines), one row per document that loses any."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                b"".join({line_digest(line, min_chars) for line in text.split(b"\n")} - {None})
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digests"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("string").cast("binary"))
    lines = staged(texts.mapInArrow(digest, f"doc_id {id_type}, digests binary").where("length(digests) > 0"), "line-digests")
    n_lines = lines.agg(F.sum(F.length("digests") / 16)).first()[0] or 0
    bits = min(MAX_FILTER_BITS, 1 << (_BITS_PER_LINE * int(n_lines) + 1024).bit_length())
    repeats = documents.sparkSession.sparkContext.broadcast(_repeat_filter(lines, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("digests").to_pylist()
            digests = b"".join(data)
            places = _places(digests, bits)
            twice = (repeats.value[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)
            row = np.repeat(np.arange(len(data)), [len(d) // 16 for d in data])[twice]
            found = np.frombuffer(digests, "V16")[twice].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(found, pa.binary())], ["doc_id", "line"]
            )

    held = staged(lines.mapInArrow(suspects, f"doc_id {id_type}, line binary").distinct(), "suspected-lines")
    keepers = staged(
        held.groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("line", "keeper"),
        "shared-lines",
    )
    lost = held.join(keepers, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def without_shared_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` without shared lines, ``n_lines`` before and ``n_dropped``."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def drop(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, counts, dropped = [], [], []
        for text, lines in zip(texts.to_pylist(), lists.to_pylist()):
            if text is None or not lines:
                kept.append(text)
                counts.append((text or b"").count(b"\n") + 1)
                dropped.append(0)
                continue
            own, lost = text.split(b"\n"), set(lines)
            rest = [line for line in own if line_digest(line, min_chars) not in lost]
            kept.append(b"\n".join(rest))
            counts.append(len(own))
            dropped.append(len(own) - len(rest))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    lost = staged(shared_lines(documents, min_chars, min_documents), "lost-lines").withColumnRenamed("doc_id", "loser")
    texts = documents.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    # A third or more of the documents may lose lines, too many to broadcast once tables grow.
    return (
        texts.join(lost.hint("merge"), F.col("doc_id").eqNullSafe(F.col("loser")), "left")
        .select("doc_id", drop("text", "lines").alias("rest"))
        .select("doc_id", "rest.text", "rest.n_lines", "rest.n_dropped")
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the documents under ``root`` without the lines they share."""
    rest = without_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    left = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return rest.select("doc_id", "n_lines", "n_dropped", left.alias("kept_sha256"))
