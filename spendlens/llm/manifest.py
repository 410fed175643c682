"""A hash tree over a table of documents that proves each row and keeps every version.

Each row is a leaf. The leaves of a source, in order of their id, are hashed in runs of
``FANOUT``, level by level, up to the source's root; the roots of the sources are hashed
in the same way up to the root of the table. A row is proven by its siblings, the other
nodes of the runs on its way up.

The tree is persistent. A changed row does not alter it, but starts a version of its own:
only the nodes above the row are copied, and all others are shared with the first version.

The work is cut into blocks of ``FANOUT ** levels`` neighbouring leaves, one row of a
table each. The roots of the blocks form a table of their own, which is cut again, until
one node is left. Then each block is told the runs above it, and one task can follow all
versions that start in a block up to the root.

Rows without a source form a source of their own. Rows of a source with the same id are
ordered by their digests. An empty table has no roots and gives no rows.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.numbering import ranked
from spendlens.session import staged

FANOUT = 16
LEVELS = 3  # of a block above its leaves
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

Run = tuple[int, list[str]]  # the place of a node among its run, and the whole run

_RUNS = "array<struct<place: int, run: array<string>>>"
_ARROW_RUNS = pa.list_(pa.struct([("place", pa.int32()), ("run", pa.list_(pa.string()))]))


def node(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def grown(leaves: list[str], alone: bool, levels: int = LEVELS) -> list[list[str]]:
    """All levels of a block, leaves first.

    A block that is ``alone`` in its tree ends with the first single node, any other
    ``levels`` above its leaves.
    """
    tree = [leaves]
    while len(tree[-1]) > 1 if alone else len(tree) <= levels:
        below = tree[-1]
        tree.append([node(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return tree


def runs_above(tree: list[list[str]], place: int) -> list[Run]:
    """The runs that a leaf and the nodes above it belong to, up to the block's root."""
    runs = []
    for nodes in tree[:-1]:
        first = place - place % FANOUT
        runs.append((place - first, nodes[first : first + FANOUT]))
        place //= FANOUT
    return runs


def copied_path(leaf: str, runs: list[Run]) -> list[str]:
    """The nodes that a version with another ``leaf`` does not share, from the leaf up to its root."""
    path = [leaf]
    for place, run in runs:
        path.append(node([*run[:place], path[-1], *run[place + 1 :]]))
    return path


def proof(runs: list[Run]) -> str:
    """One digest over all siblings, from the leaf's up to those below the root, left to right."""
    return node([sibling for place, run in runs for sibling in (*run[:place], *run[place + 1 :])])


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, total, place, digest and others) as one row for each block of neighbours."""
    size = FANOUT**levels
    others = [c for c in nodes.columns if c not in ("tree", "total")]
    listed = F.array_sort(F.collect_list(F.struct("place", *[c for c in others if c != "place"])))
    return nodes.groupBy("tree", "total", F.floor(F.col("place") / size).alias("block")).agg(listed.alias("nodes"))


def _block_roots(blocks: DataFrame, levels: int) -> DataFrame:
    """The root of each block, as a node of the tree above the blocks."""
    size = FANOUT**levels

    @F.arrow_udf("string")
    def root(leaves: pa.Array, alone: pa.Array) -> pa.Array:
        return pa.array([grown(d, a, levels)[-1][0] for d, a in zip(leaves.to_pylist(), alone.to_pylist())], pa.string())

    return blocks.select(
        "tree",
        F.ceil(F.col("total") / size).alias("total"),
        F.col("block").alias("place"),
        root("nodes.digest", F.col("total") <= size).alias("digest"),
    )


def ways_up(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """For each of ``nodes`` (tree, total, place, digest) the runs above it and the tree's root."""
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.array().cast(_RUNS).alias("above"), F.col("digest").alias("root"))
    blocks = staged(_blocks(nodes, levels), "hash-tree-blocks")
    higher = ways_up(staged(_block_roots(blocks, levels), "hash-tree-nodes"), levels)

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                tree = grown([n["digest"] for n in b["nodes"]], b["total"] <= FANOUT**levels, levels)
                above = [(r["place"], r["run"]) for r in b["above"]]
                places = [n["place"] for n in b["nodes"]]
                runs = [[{"place": p, "run": r} for p, r in runs_above(tree, i) + above] for i in range(len(places))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["tree"]] * len(places), pa.string()),
                        pa.array(places, pa.int64()),
                        pa.array(runs, _ARROW_RUNS),
                        pa.array([b["root"]] * len(places), pa.string()),
                    ],
                    ["tree", "place", "above", "root"],
                )

    return (
        blocks.join(higher.withColumnRenamed("place", "block"), ["tree", "block"])
        .select("tree", "total", "nodes", "above", "root")
        .mapInArrow(lower, f"tree string, place long, above {_RUNS}, root string")
    )


def versions(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The proof of each row, and the version that starts where a row was changed.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the row's digest) and ``changed`` (its
    digest now, null if nobody touched it). The result adds ``subroot`` and ``root`` of the
    first version, ``proof_sha256``, and ``copied``: the nodes from the leaf up to the
    root, computed anew from the row's digest now and its siblings.
    """
    size = FANOUT**levels
    # Puts rows without a source first and keeps names in the order of their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), "doc_id", "source", F.col("leaf").alias("digest"), "changed")
    leaves = ranked(leaves, "tree", ["doc_id", "digest"], "place", "total")
    blocks = staged(_blocks(leaves, levels), "leaf-blocks")
    to_subroot = staged(ways_up(staged(_block_roots(blocks, levels), "block-roots"), levels), "ways-to-subroots")

    subroots = to_subroot.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    subroots = staged(ranked(subroots, "all", ["source"], "place", "total"), "subroots")
    to_root = ways_up(subroots.select(F.col("all").alias("tree"), "total", "place", "digest"), levels)
    to_root = subroots.join(to_root.drop("tree"), "place").select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.col("above").alias("above_subroot"), "root"
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                b = batch.slice(at, 1).to_pylist()[0]
                own = batch.column("nodes").slice(at, 1).flatten()
                leaves = [n["digest"] for n in b["nodes"]]
                block = grown(leaves, b["total"] <= size, levels)
                above = [(r["place"], r["run"]) for r in b["above"] + b["above_subroot"]]
                proofs, paths = [], []
                for i, n in enumerate(b["nodes"]):
                    runs = runs_above(block, i) + above
                    proofs.append(proof(runs))
                    paths.append(copied_path(n["changed"] or n["digest"], runs))
                yield pa.RecordBatch.from_arrays(
                    [
                        own.field("doc_id"),
                        own.field("source"),
                        pa.array(leaves, pa.string()),
                        own.field("changed"),
                        pa.array([b["subroot"]] * len(leaves), pa.string()),
                        pa.array([b["root"]] * len(leaves), pa.string()),
                        pa.array(proofs, pa.string()),
                        pa.array(paths, pa.list_(pa.string())),
                    ],
                    ["doc_id", "source", "leaf", "changed", "subroot", "root", "proof_sha256", "copied"],
                )

    kind = {c: rows.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    # Joined to the short rows first, so that the blocks of a large source stay spread.
    ways = to_subroot.select("tree", F.col("place").alias("block"), "above").join(to_root, "tree")
    return (
        blocks.join(ways, ["tree", "block"])
        .select("total", "nodes", "above", "above_subroot", "subroot", "root")
        .mapInArrow(
            follow,
            f"doc_id {kind['doc_id']}, source {kind['source']}, leaf string, changed string, subroot string, "
            "root string, proof_sha256 string, copied array<string>",
        )
    )


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value after its length in bytes, so that no two rows are written alike."""
    written = [F.concat(F.octet_length(c).cast("string"), F.lit(":"), c) for c in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*[F.coalesce(w, F.lit("-")) for w in written]).cast("binary"), 256)


def tampered(doc_id: str | Column) -> Column:
    """Whether the audit changes a row: about every fifth one, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """An audit of the documents under ``root``: proofs of all rows, and whether changed ones are found out.

    About a fifth of the rows have their capitals (A to Z) lowered. ``folded_root`` is the
    root of the version that results; ``verified`` tells whether it is still the table's.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    after = row_digest([lowered if c == "text" else F.col(c) for c in FIELDS])
    rows = documents.select(
        "doc_id",
        "source",
        row_digest([F.col(c) for c in FIELDS]).alias("leaf"),
        F.when(tampered("doc_id"), after).alias("changed"),
    )
    folded = F.element_at("copied", -1)
    return versions(rows).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", folded.alias("folded_root"), (folded == F.col("root")).alias("verified")
    )
