"""Removing long passages that occur more than once.

A byte goes when any string of ``LENGTH`` bytes that covers it also starts anywhere
else in the collection, in the same text or another. Matches never cross texts.

Comparing all suffixes of a large collection is out of reach, so texts are first
cut into places worth comparing. Every window of ``LENGTH`` bytes has one anchor: the
run of ``_GRAM`` bytes in it with the smallest hash. Equal windows have equal anchors
at equal distance, so windows with an anchor found once are unique, and anchors whose
whole surroundings are found again are repeated throughout. Only anchors with
differing surroundings are left. Those surroundings, aligned at the anchor, form
small collections whose suffixes are sorted column by column: each round inserts
one symbol of every text in front, and updates the order (the collection's
Burrows-Wheeler order) and the common prefixes of neighbours. A window is repeated
when its suffix shares ``LENGTH`` bytes with a neighbour.

Equal surroundings enter once however many texts carry them. An anchor with more
than ``_CROWD`` different surroundings does not enter a sort: the hashes of its
windows are counted by a plain aggregation instead.

Null texts count as empty. Repeated rows count as repeated texts. Texts shorter than
``LENGTH`` bytes stay whole. Places within a text are kept in ``_PLACE_BITS`` bits, so
repeated passages beyond the first 64 MiB of a single text can be missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.textblocks import TextBlock, blocks, mix
from spendlens.session import staged

LENGTH = 400
_GRAM = 100
_REACH = LENGTH - _GRAM  # how far a window can start before its anchor
_WIDTH = _REACH + LENGTH
_PLACE_BITS = np.uint64(26)
_SORTED_AT_ONCE = 8_000
_CROWD = 20_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1 : width - 1 + n])


def anchors(block: TextBlock) -> dict[str, np.ndarray]:
    """The anchors of all windows: text, place, hash, first and last window start, hash of the surroundings."""
    names = ("text", "place", "anchor", "first", "last", "around")
    size = len(block.data)
    if size < LENGTH:
        return {n: np.zeros(0, np.int64) for n in names}
    prefix = block.prefix_hashes()
    starts = np.arange(size - _GRAM + 1)
    grams = block.range_hashes(prefix, starts, starts + _GRAM)
    lengths = np.diff(block.offsets)
    begin = np.repeat(block.offsets[:-1], lengths)
    local = (np.arange(size) - begin)[: len(grams)].astype(np.uint64)
    smallest = _sliding_minimum((grams >> _PLACE_BITS << _PLACE_BITS) | local, _REACH + 1)
    windows = np.arange(len(smallest))
    text = np.repeat(np.arange(len(block)), lengths)[: len(smallest)]
    inside = windows + LENGTH <= block.offsets[text + 1]
    windows, text = windows[inside], text[inside]
    place = block.offsets[text] + (smallest[inside] & np.uint64((1 << 26) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    first, last = windows[new], windows[np.append(new[1:], len(place)) - 1] if len(new) else windows[:0]
    text, place = text[new], place[new]
    around = block.range_hashes(prefix, first, last + LENGTH)
    base = block.offsets[text]
    return {
        "text": text,
        "place": place - base,
        "anchor": grams[place].view(np.int64),
        "first": first - base,
        "last": last - base,
        "around": mix(around + (place - first).astype(np.uint64)).view(np.int64),
    }


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for block in blocks(batch.column("text")):
            found = anchors(block)
            found["text_key"] = keys[block.first_row + found.pop("text")]
            names = ["text_key", "anchor", "around", "place", "first", "last"]
            yield pa.RecordBatch.from_arrays([pa.array(found[n], pa.int64()) for n in names], names)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each listed anchor cover."""
    for batch in batches:
        rows, values = [], []
        for row, (text, spots) in enumerate(zip(batch.column("text").to_pylist(), batch.column("spots").to_pylist())):
            data = (text or "").encode()
            for spot in spots:
                rows.append((row, *(spot[n] for n in ("anchor", "place", "first"))))
                values.append(data[spot["first"] : spot["last"] + LENGTH])
        if rows:
            row, *numbers = (np.array(x, np.int64) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(row)), *map(pa.array, numbers), pa.array(values, pa.binary())],
                ["text_key", "anchor", "place", "first", "bytes"],
            )


def _range_minimum(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The minimum of ``values[left..right]`` for each pair of ends."""
    level = np.log2(right - left + 1).astype(np.int64)
    out = np.empty(len(left), values.dtype)
    for k in range(int(level.max(initial=0)) + 1):
        own = level == k
        out[own] = np.minimum(values[left[own]], values[right[own] - (1 << k) + 1])
        values = np.minimum(values[: len(values) - (1 << k)], values[1 << k :]) if len(values) > 1 << k else values
    return out


def repeated_columns(symbols: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For aligned texts, whether ``LENGTH`` bytes from each column on recur in the group.

    ``symbols`` is (texts, columns); 256 stands for places outside a text. ``group``
    is ascending. Columns enter from right to left: sorting by the new symbol keeps
    the earlier order among equal ones, and two new neighbours share one byte more
    than the least common prefix between their earlier places.
    """
    n, width = symbols.shape
    order, common = np.arange(n), np.zeros(n, np.int32)
    out = np.zeros((n, width - LENGTH + 1), bool)
    for column in reversed(range(width)):
        keys = group[order] * 257 + symbols[order, column]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (keys[1:] % 257 != 256))
        shared = np.zeros(n, np.int32)
        if len(same):
            shared[same + 1] = np.minimum(_range_minimum(common, moved[same] + 1, moved[same + 1]) + 1, LENGTH)
        order, common = order[moved], shared
        if column < out.shape[1]:
            full = common == LENGTH
            out[order, column] = full | np.append(full[1:], False)
    return out


def _sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of surroundings that arrive ordered by anchor."""
    waiting: list[pa.RecordBatch] = []

    def solve(rows: pa.Table) -> pa.RecordBatch:
        anchor, place, first, key = (rows.column(c).to_numpy() for c in ("anchor", "place", "first", "text_key"))
        group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        symbols = np.full((len(anchor), _WIDTH), 256, np.int16)
        for row, data in enumerate(rows.column("bytes").to_pylist()):
            at = _REACH - (place[row] - first[row])
            symbols[row, at : at + len(data)] = np.frombuffer(data, np.uint8)
        found = np.pad(repeated_columns(symbols, group), ((0, 0), (1, 1)))
        change = np.diff(found.astype(np.int8), axis=1)
        row, begin = np.nonzero(change == 1)
        end = np.nonzero(change == -1)[1]
        shift = place[row] - _REACH
        return pa.RecordBatch.from_arrays(
            [pa.array(key[row]), pa.array(shift + begin), pa.array(shift + end - 1 + LENGTH)], ["text_key", "start", "end"]
        )

    for batch in batches:
        for first in range(0, len(batch), _SORTED_AT_ONCE):
            waiting.append(batch.slice(first, _SORTED_AT_ONCE))
            rows = pa.Table.from_batches(waiting)
            anchor = rows.column("anchor").to_numpy()
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if len(rows) >= _SORTED_AT_ONCE and whole:
                yield solve(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
    if waiting and sum(map(len, waiting)):
        yield solve(pa.Table.from_batches(waiting))


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every window in the surroundings."""
    for batch in batches:
        keys, first = batch.column("text_key").to_numpy(), batch.column("first").to_numpy()
        for block in blocks(batch.column("bytes")):
            count = np.diff(block.offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(block)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = block.offsets[row] + step
            hashes = block.range_hashes(block.prefix_hashes(), at, at + LENGTH).view(np.int64)
            own = block.first_row + row
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[own]), pa.array(first[own] + step), pa.array(hashes)], ["text_key", "start", "window"]
            )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of bytes to remove as (text_key, start, end), for a table of (text_key, text).

    Spans may overlap. Rows with equal texts have equal keys.
    """
    spots = staged(
        texts.mapInArrow(
            _anchor_rows, "text_key long, anchor long, around long, place long, first long, last long"
        )
        .groupBy("text_key", "anchor", "around", "place", "first", "last")
        .agg(F.count(F.lit(1)).alias("copies")),
        "anchors",
    )
    one_of = F.min(F.struct("text_key", "place"))
    kinds = spots.groupBy("anchor", "around").agg(F.sum("copies").alias("times"), one_of.alias("one"))
    kinds = staged(kinds, "surroundings")
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    again = spots.join(kinds.where("times > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    everywhere = again.select("text_key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    wanted = kinds.join(mixed, "anchor").select("anchor", "kinds", "one.text_key", "one.place")
    wanted = spots.join(wanted, ["text_key", "anchor", "place"]).select(
        "text_key", "kinds", F.struct("anchor", "place", "first", "last").alias("spot")
    )
    crowded = F.col("kinds") > _CROWD

    def around(rows: DataFrame) -> DataFrame:
        listed = staged(rows.groupBy("text_key").agg(F.collect_list("spot").alias("spots")), "spots")
        chosen = texts.join(listed.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
        return chosen.join(listed, "text_key").mapInArrow(
            _surroundings, "text_key long, anchor long, place long, first long, bytes binary"
        )

    wanted = staged(wanted, "mixed-anchors")
    partly = (
        around(wanted.where(~crowded))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sorted_spans, "text_key long, start long, end long")
    )
    found = everywhere.unionByName(partly)
    if wanted.where(crowded).limit(1).count():
        windows = staged(
            around(wanted.where(crowded)).mapInArrow(_window_hashes, "text_key long, start long, window long"), "windows"
        )
        twice = windows.groupBy("window").count().where("count > 1")
        found = found.unionByName(
            windows.join(twice, "window", "left_semi").select("text_key", "start", (F.col("start") + LENGTH).alias("end"))
        )
    return found


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, at, n_runs, parts = (text or "").encode(), 0, 0, []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if span[0] > at or not n_runs:
                    parts.append(data[at : span[0]])
                    n_runs += 1
                at = max(at, span[1])
            parts.append(data[at:])
            rest = b"".join(parts)
            removed.append(len(data) - len(rest))
            runs.append(n_runs)
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Size, removed bytes and runs, and the checksum of what is left of each document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    spans = repeated_spans(texts.select("text_key", "text"))
    listed = staged(
        spans.distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans"
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(listed, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the documents under ``root`` without their repeated passages."""
    return without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
