"""Dealing documents into shards of near-equal size.

Equal texts form a group that stays in one shard. Groups are packed best-fit
decreasing: sorted by size, each enters the open shard with the tightest
remaining room, found through a balanced search tree, and a new shard opens only
when none has room.

Packing looks at a bounded number of items whatever the input's size. Groups
that hold more than a thousandth of a shard are items of their own, so there are
at most a thousand for each shard; all smaller groups are bundled by hash into a
thousand bundles for each shard. A group larger than a whole shard cannot stay
together: it is cut into pieces of whole rows, as few as possible.

A null text counts as empty. Repeated rows are kept, and columns other than
``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.numbering import numbered
from spendlens.session import staged

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
_ITEMS_PER_SHARD = 1000


class _Node:
    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], rank: float):
        self.key, self.rank, self.left, self.right = key, rank, None, None


class RoomTree:
    """A balanced search tree (treap) of (remaining room, shard)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._ranks = random.Random(0)

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self._split(node.right, key)
            return node, rest
        below, node.left = self._split(node.left, key)
        return below, node

    def _merge(self, a: _Node | None, b: _Node | None) -> _Node | None:
        if a is None or b is None:
            return a or b
        if a.rank > b.rank:
            a.right = self._merge(a.right, b)
            return a
        b.left = self._merge(a, b.left)
        return b

    def add(self, room: int, shard: int) -> None:
        below, rest = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(below, _Node((room, shard), self._ranks.random())), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that still fits ``size``."""
        below, rest = self._split(self._root, (size, -1))
        node = rest
        while node is not None and node.left is not None:
            node = node.left
        if node is None:
            self._root = below
            return None
        first, rest = self._split(rest, (node.key[0], node.key[1] + 1))
        self._root = self._merge(below, rest)
        return first.key


def pack(sizes: Iterable[tuple[int, int]], capacity: int) -> dict[int, int]:
    """Assign items ``(id, size)`` to as few shards of ``capacity`` as best-fit decreasing finds."""
    rooms, shards, opened = RoomTree(), {}, 0
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        if size > capacity:
            raise ValueError(f"item {item} of size {size} exceeds the capacity {capacity}")
        found = rooms.take_tightest(size)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        shards[item] = found[1]
        rooms.add(found[0] - size, found[1])
    return shards


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Pack into at most ``shards`` shards with the smallest capacity that allows it."""
    capacity = max([-(-sum(s for _, s in sizes) // shards), *(s for _, s in sizes)], default=0)
    while True:
        found = pack(sizes, capacity)
        if len(set(found.values())) <= shards:
            return found
        capacity += max(1, capacity // 4000)


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's size in bytes, text checksum, shard and place in the shard."""
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(
        documents.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "text-sizes",
    )
    same_text = ["text_hash", "text_crc32", "size"]
    groups = staged(rows.groupBy(*same_text).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    share = -(-total // shards)
    bundles = shards * _ITEMS_PER_SHARD
    bundle = F.pmod("text_hash", F.lit(bundles))
    is_large = F.col("bytes") * _ITEMS_PER_SHARD > share
    items = [
        (r["item"], r["bytes"])
        for r in groups.where(~is_large).groupBy(bundle.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    ]
    large, next_item = [], bundles
    for g in groups.where(is_large).orderBy(F.desc("bytes"), *same_text).collect():
        per_piece = g["copies"] if g["bytes"] <= share else max(1, share // g["size"])
        large.append((*(g[c] for c in same_text), next_item, per_piece, g["bytes"] > share))
        for done in range(0, g["copies"], per_piece):
            items.append((next_item, min(per_piece, g["copies"] - done) * g["size"]))
            next_item += 1
    # Both tables have at most a few thousand rows for each shard.
    placed = F.broadcast(
        spark.createDataFrame(list(pack_evenly(items, shards).items()), "item long, shard int")
    )
    alone = F.broadcast(
        spark.createDataFrame(
            large, "text_hash long, text_crc32 long, size long, first_item long, per_piece long, is_cut boolean"
        )
    )
    found = rows.join(alone, same_text, "left")
    whole = found.where("not coalesce(is_cut, false)").withColumn("item", F.coalesce("first_item", bundle))
    cut = numbered(staged(found.where("is_cut"), "cut-groups"), "first_item", "doc_id", "copy")
    cut = cut.withColumn("item", F.expr("first_item + copy div per_piece"))
    columns = ["doc_id", "size", "text_crc32", "item"]
    dealt = whole.select(*columns).unionByName(cut.select(*columns)).join(placed, "item").drop("item")
    return numbered(staged(dealt, "shards"), "shard", "doc_id", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` in 24 shards with near-equal numbers of bytes."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
