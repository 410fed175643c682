"""Near-duplicate documents: a set-similarity join on word shingles.

A document's set holds its distinct runs of five words. Two documents link when
the Jaccard similarity of their sets reaches the threshold, and linked documents
form components.

Candidates come from PartEnum signatures. Sets as similar as the threshold
demands can differ in at most ``k`` shingles, where ``k`` follows from the size
band of the larger set. All shingles are dealt by hash into more than ``k``
parts, so two such sets agree on the whole content of some parts. The content of
each of the ``k + 1`` fullest parts is one signature. A set joins the band of its own size and the bands a
similar larger partner may lie in. Bands of long documents look at a hash-chosen
share of the shingle domain, with ``k`` raised by five standard deviations
(a link at the very threshold is missed there about once in a million).

Documents with equal sets count as one set throughout, so a group of copies of
any size costs one entry for each task. Within a signature's bucket, sets are
ordered by the content of the next parts, which puts similar sets side by side;
a set's partners there are its neighbour and the set of the smallest key. Sets are
linked in rounds, each with the partners it shares most signatures with first, and
later rounds skip partners of the same component, so that a large group of near-copies
costs a few comparisons for each member. Buckets of three or more sets that still hold several components are
crowds around a common passage; their sets are matched across components by their
rarest shingles, one of which any two similar sets share, so no link between
components is lost however full a bucket is. Every candidate pair is checked on the
whole sets, unless short sketches already show that the sets differ too much.

Null and empty texts have no shingles and link with nothing. Repeated rows and
further columns change nothing; a null ``doc_id`` keeps its row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.textblocks import blocks, mix
from spendlens.operators.components import connected_components
from spendlens.session import staged

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_WORD_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)

# Shingles a band looks at; longer documents are represented by a hashed share.
_BAND_FEATURES = 256
_BAND_GROWTH = 1.25
_SKETCH = 64
# Sets up to half as large as the parity sketch has bits need no other one.
_PARITY_WORDS = 16
_PARITY_SET = 32 * _PARITY_WORDS
_BROADCAST_KEYS = 1_000_000  # eight bytes each
# Partners of a set, the likeliest first, that are compared by the end of each round.
_ROUNDS = (3, 12, 36)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each bit of a sketch, whether an odd number of shingles falls on it.

    The sketches of two sets differ in at most as many bits as the sets do in shingles.
    """
    counts = np.bincount(shingles % np.uint32(64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and hash of each text, with shingles and their parity once for each set and task."""
    seen: set[int] = set()
    for batch in batches:
        for block in blocks(batch.column("text")):
            starts, ends, first = block.words(_WORD_BYTE)
            words = block.range_hashes(block.prefix_hashes(fold_case=True), starts, ends)
            n = max(0, len(words) - SHINGLE_WORDS + 1)
            runs = np.zeros(n, np.uint64)
            for i, factor in enumerate(_WORD_FACTORS):
                runs += words[i : n + i] * factor
            runs = mix(runs)
            sizes, keys, shingles, parities = [], [], [], []
            for a, b in zip(first[:-1], first[1:]):
                if 0 < b - a < SHINGLE_WORDS:
                    own = mix((words[a:b] * _WORD_FACTORS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
                else:
                    own = np.unique(runs[a : max(a, b - SHINGLE_WORDS + 1)])
                key = int(mix(own).sum(dtype=np.uint64).astype(np.int64)) if len(own) else None
                sizes.append(len(own))
                keys.append(key)
                new = key is not None and key not in seen
                shingles.append(np.unique(own.astype(np.uint32).view(np.int32)) if new else None)
                parities.append(_parity(shingles[-1].view(np.uint32)) if new else None)
                if new:
                    seen.add(key)
            ends_of = np.cumsum([0] + [0 if s is None else len(s) for s in shingles]).astype(np.int32)
            flat = np.concatenate([s for s in shingles if s is not None] or [np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(block.first_row, len(block)),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends_of), pa.array(flat, pa.int32())),
                    pa.array(parities, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "shingles", "parity"],
            )


def _bands(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """Size bands as (largest size, bits of sampling, differences allowed, parts)."""
    out, top = [], 1.0
    while not out or out[-1][0] < largest:
        size, bits = int(top), 0
        while size >> bits > _BAND_FEATURES:
            bits += 1
        differing = 2 * size * (100 - percent) // (100 + percent)
        if bits:
            mean = 2 * size * (100 - percent) / (100 + percent) / (1 << bits)
            differing = int(mean + 5 * mean**0.5 + 3)
        out.append((size, bits, differing, (differing + 1) * 3 // 2 + 1))
        top = max(top * _BAND_GROWTH, size + 1)
    return out


def _following(content: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Eight bits of each of the next four parts, the nearest part first."""
    out = np.zeros(len(used), np.uint64)
    for step in range(1, 5):
        out = (out << np.uint64(8)) | (content[(used + step) % len(content)] >> np.uint64(56))
    return out.astype(np.uint32).view(np.int32)


def _signatures(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _bands(percent, 1 << 20)
        tops = np.array([b[0] for b in bands])
        for batch in batches:
            lists, keys = batch.column("shingles"), batch.column("set_key").to_numpy()
            flat, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            pending = 0
            for row, key in enumerate(keys):
                own = mix(flat[offsets[row] : offsets[row + 1]].view(np.uint32).astype(np.uint64))
                if len(own) * 100 // percent > tops[-1]:
                    bands = _bands(percent, len(own) * 100 // percent + 1)
                    tops = np.array([b[0] for b in bands])
                last = np.searchsorted(tops, len(own) * 100 // percent)
                for band in range(np.searchsorted(tops, len(own)), last + 1):
                    _, bits, differing, parts = bands[band]
                    chosen = own[own >> np.uint64(64 - bits) == 0] if bits else own
                    part = (chosen % np.uint64(parts)).astype(np.int64)
                    content = np.zeros(parts, np.uint64)
                    np.add.at(content, part, mix(chosen + np.uint64(band)))
                    # Similar sets agree on all but ``differing`` parts. Ordering parts
                    # by content alone, the fullest first, they also agree on one of
                    # the first ``differing + 1``; sparse parts say little and go.
                    fullest = np.lexsort((content, -np.bincount(part, minlength=parts)))
                    used = fullest[: differing + 1]
                    place = (used + (band << 32)).astype(np.uint64)
                    found.append(
                        (
                            mix(content[used] + mix(place)).view(np.int64),
                            _following(content, used),
                            np.full(len(used), key),
                        )
                    )
                    pending += len(used)
                if pending > 200_000 or (row == len(keys) - 1 and found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x)) for x in zip(*found)], ["signature", "next_parts", "set_key"]
                    )
                    found, pending = [], 0

    return run


def shared_signatures(sets: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Sets that share a signature with another set, one row for each such signature.

    ``partners`` holds the smallest key of the signature's bucket and the set before
    this one in the order of the next parts; ``alone`` tells that the bucket holds
    no third row.
    """
    signed = sets.where(F.size("shingles") > 0).select("set_key", "shingles").mapInArrow(
        _signatures(percent), "signature long, next_parts int, set_key long"
    )
    bucket = Window.partitionBy("signature")
    # Several tasks may have written the same set, so a partner can be the set itself.
    return signed.select(
        "signature",
        "set_key",
        F.array(F.min("set_key").over(bucket), F.lag("set_key").over(bucket.orderBy("next_parts", "set_key"))).alias("partners"),
        F.max("set_key").over(bucket).alias("largest"),
        (F.count("*").over(bucket) == 2).alias("alone"),
    ).where(F.col("partners")[0] != F.col("largest")).drop("largest")


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("u"), F.greatest(one, other).alias("v")]


def ranked_partners(shared: DataFrame) -> DataFrame:
    """The partners of each set as ``set_key``, ``other``, ``place`` and ``alone``.

    Places count from one, by the number of shared signatures. Two sets that had a
    bucket for themselves are ``alone``: no other step compares them.
    """
    partners = (
        shared.select("set_key", "alone", F.explode("partners").alias("other"))
        .where("other != set_key")
        .groupBy("set_key", "other")
        .agg(F.count("*").alias("n"), F.max("alone").alias("alone"))
    )
    place = F.row_number().over(Window.partitionBy("set_key").orderBy(F.desc("n"), "other"))
    return partners.select("set_key", "other", place.alias("place"), "alone")


def components_in_rounds(partners: DataFrame, sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``set_key`` and ``component`` of the sets that link with one of their ranked partners."""
    pairs = partners.where(F.col("alone") | (F.col("place") <= _ROUNDS[0]))
    links = verified_links(pairs.select(*_pair("set_key", "other")).distinct(), sets, sketches, percent)
    for last, following in zip(_ROUNDS, [*_ROUNDS[1:], None]):
        found = staged(connected_components(links).select(F.col("vertex").alias("set_key"), "component"), "components")
        if following is None:
            return found
        apart = (
            partners.where(~F.col("alone") & F.col("place").between(last + 1, following))
            .join(found, "set_key", "left")
            .join(found.select(F.col("set_key").alias("other"), F.col("component").alias("component_o")), "other", "left")
            .where(F.coalesce("component", "set_key") != F.coalesce("component_o", "other"))
        )
        links = found.select(F.col("set_key").alias("u"), F.col("component").alias("v")).unionByName(
            verified_links(apart.select(*_pair("set_key", "other")).distinct(), sets, sketches, percent)
        )


def crowded_sets(shared: DataFrame, components: DataFrame) -> DataFrame:
    """``set_key`` and ``component`` of sets in buckets of three or more that hold several components."""
    members = shared.join(components, "set_key", "left").select(
        "signature", "set_key", F.coalesce("component", "set_key").alias("component")
    )
    crowds = (
        members.groupBy("signature")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("n > 2 and low != high")
    )
    return members.join(crowds, "signature", "left_semi").select("set_key", "component").distinct()


def pairs_across_components(sets: DataFrame, crowd: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Pairs ``(u, v)`` of sets in different components that may reach the threshold.

    ``crowd`` names the sets to look at, with their ``component`` and size ``n``.

    Ordered from the rarest shingle to the most common, two similar sets share one of
    their first ``n - ceil(n * percent / 100) + 1``. Shingles that only one component
    has link nothing new. For each other shingle, the sets outside its largest
    component meet all sets, so the members of a large group never meet each other.
    """
    keys = crowd.select("set_key")
    if keys.count() <= _BROADCAST_KEYS:
        keys = F.broadcast(keys)
    whole = sets.where(F.size("shingles") > 0).join(keys, "set_key", "left_semi")
    # The count and the join below both read this one shuffle; sizes and components join later.
    shingles = whole.select("set_key", F.explode("shingles").alias("shingle")).repartition("shingle")
    common = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"), F.min("set_key").alias("low"), F.max("set_key").alias("high"))
        .where("low != high")
        .select("shingle", "n_sets")
    )
    # Places count from the end, since shingles of one set only come first in the order
    # and were left out above. A set that several tasks wrote has equal rows, hence the dense rank.
    from_end = F.dense_rank().over(Window.partitionBy("set_key").orderBy(F.desc("n_sets"), F.desc("shingle")))
    placed = shingles.join(common, "shingle").join(crowd, "set_key").withColumn("place", F.col("n") + 1 - from_end)
    first = staged(
        placed.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).select(
            "shingle", "set_key", "component", "n", "place"
        ).distinct(),
        "rare-shingles",
    )
    largest = (
        first.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
        .where("components > 1")
    )
    outside = first.join(largest, "shingle").where("component != main").select(
        "shingle", *[F.col(c).alias(f"{c}_o") for c in ("set_key", "component", "n", "place")]
    )
    still_shared = F.least(F.col("n") - F.col("place"), F.col("n_o") - F.col("place_o")) + 1
    return (
        first.join(outside, "shingle")
        .where("component != component_o")
        .where(_similar(still_shared, F.col("n"), F.col("n_o"), percent))
        .select(*_pair("set_key", "set_key_o"))
        .distinct()
    )


def _similar(shared, size_u, size_v, percent: int):
    return shared * 100 >= (size_u + size_v - shared) * percent


def _sketches(sets: DataFrame) -> DataFrame:
    """Size and parity of each set, and the lowest shingle hashes of large ones."""
    low = F.when(F.size("shingles") > _PARITY_SET, F.slice("shingles", 1, _SKETCH)).alias("low")
    rows = sets.where(F.size("shingles") > 0).select("set_key", F.size("shingles").alias("n"), "parity", low)
    return staged(rows.dropDuplicates(["set_key"]), "sketches")


def verified_links(pairs: DataFrame, sets: DataFrame, sketches: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The pairs whose whole sets reach the threshold.

    Hopeless pairs go first: by set size, by the bits in which their parities differ, which
    never exceed the shingles in which the sets do, and for two large sets by the 64 lowest
    shingle hashes, whose overlap lies within five standard deviations of the similarity.
    """
    full = sets.where(F.size("shingles") > 0).select("set_key", "shingles")

    def beside(rows: DataFrame, values: DataFrame) -> DataFrame:
        """Attach the values of both sets to each pair."""
        for side in ("u", "v"):
            rows = rows.join(
                values.select(*[F.col(c).alias(side if c == "set_key" else f"{c}_{side}") for c in values.columns]), side
            )
        return rows

    lowest = F.slice(F.array_sort(F.array_union("low_u", "low_v")), 1, _SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("low_u", "low_v"), lowest))
    share = percent / 100
    slack = 5 * (share * (1 - share) / _SKETCH) ** 0.5
    differing = sum(F.bit_count(F.col("parity_u")[i].bitwiseXOR(F.col("parity_v")[i])) for i in range(_PARITY_WORDS))
    near = staged(
        beside(pairs, sketches)
        .where(F.least("n_u", "n_v") * 100 >= F.greatest("n_u", "n_v") * percent)
        .where(differing * (100 + percent) <= (F.col("n_u") + F.col("n_v")) * (100 - percent))
        .where(F.col("low_u").isNull() | F.col("low_v").isNull() | (common >= F.size(lowest) * (share - slack)))
        .select("u", "v"),
        "near-pairs",
    )
    ends = near.select(F.explode(F.array("u", "v")).alias("set_key")).distinct()
    if ends.count() <= _BROADCAST_KEYS:
        ends = F.broadcast(ends)
    whole = staged(full.join(ends, "set_key", "left_semi").dropDuplicates(["set_key"]), "near-sets")
    shared = F.size(F.array_intersect("shingles_u", "shingles_v"))
    return beside(near, whole).where(
        _similar(shared, F.size("shingles_u"), F.size("shingles_v"), percent)
    ).select("u", "v")


def near_duplicate_components(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Each document with its number of shingles and the smallest ``doc_id`` of its component."""
    sets = staged(
        documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
            _shingle_sets, _schema(documents, "n_shingles long, set_key long, shingles array<int>, parity array<long>")
        ),
        "shingle-sets",
    )
    sketches = _sketches(sets)
    shared = staged(shared_signatures(sets, percent), "shared-signatures")
    found = components_in_rounds(staged(ranked_partners(shared), "partners"), sets, sketches, percent)
    crowd = crowded_sets(shared, found).join(sketches.select("set_key", "n"), "set_key")
    crowd = staged(crowd, "crowded-sets")
    across = verified_links(pairs_across_components(sets, crowd, percent), sets, sketches, percent)
    links = found.select(F.col("set_key").alias("u"), F.col("component").alias("v")).unionByName(across)
    parts = connected_components(links).select(F.col("vertex").alias("set_key"), "component")
    keys = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    keys = keys.join(parts, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = keys.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = keys.join(names, "component").select("set_key", "component_id")
    return (
        sets.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _schema(documents: DataFrame, rest: str) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {rest}"


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents under ``root``."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
