"""The hash tree of a table against a plain fold over small, made-up rows."""

import hashlib
import random
import zlib

import pytest

from spendlens.llm import manifest

SCHEMA = "n_chars int, text string, doc_id long, source string, lang string, leaf string, place int"


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))


def _fold(nodes, place):
    """Root above ``nodes`` and the siblings on the way from ``place`` to it."""
    siblings = []
    while len(nodes) > 1:
        first = place // 16 * 16
        siblings += [n for i, n in enumerate(nodes[first : first + 16]) if i != place - first]
        nodes, place = [_hash(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], place // 16
    return nodes[0], siblings


def _plain(rows):
    """Leaf, subroot, root, proof and root after the change of each row, by its id."""
    name = lambda s: (s is not None, (s or "").encode())
    sources = sorted({r[1] for r in rows}, key=name)
    of = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    leaves = {s: [_leaf(*r) for r in of[s]] for s in sources}
    roots = [_fold(leaves[s], 0)[0] for s in sources]
    out = {}
    for k, s in enumerate(sources):
        for i, r in enumerate(of[s]):
            subroot, below = _fold(leaves[s], i)
            root, above = _fold(roots, k)
            folded = root
            if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4] is not None:
                lowered = r[4].translate({c: c + 32 for c in range(65, 91)})
                changed = [*leaves[s]]
                changed[i] = _leaf(*r[:4], lowered)
                folded = _fold([*roots[:k], _fold(changed, 0)[0], *roots[k + 1 :]], 0)[0]
            out[r[0]] = (leaves[s][i], subroot, root, _hash(below + above), folded, folded == root)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # One hot source, many small ones, and odd values.
    source = lambda i: "hot" if i % 2 else rng.choice([None, "", "é", "a b", *map(str, range(18))])
    texts = [None, "", "Ab", "ab", "É ü", "x" * 5000, "Long TEXT " * 400]
    rows = [(i * 3 - 50, source(i), rng.choice(["en", None]), rng.choice([None, 5]), rng.choice(texts)) for i in range(600)]
    return rows + [(5000, "alone", None, None, None)]


def _written(spark, rows, folder):
    spark.createDataFrame([(n, t, i, s, lang, "kept", 1) for i, s, lang, n, t in rows], SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


def test_manifest_equals_a_plain_fold(spark, rows, tmp_path):
    got = manifest.document_manifest(spark, _written(spark, rows, tmp_path)).collect()
    want = _plain(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert {v[-1] for v in want.values()} == {True, False}


def test_small_blocks_give_the_same_tree(spark, rows):
    leaves = [(r[0], r[1], _leaf(*r), None if r[0] % 4 else _hash(["new"])) for r in rows]
    frame = spark.createDataFrame(leaves, "doc_id long, source string, leaf string, changed string")
    get = lambda levels: {r.doc_id: r for r in manifest.versions(frame, levels).collect()}
    assert get(1) == get(3)


def test_a_version_shares_all_nodes_but_its_path():
    leaves = [_hash([str(i)]) for i in range(300)]
    tree = manifest.grown(leaves, alone=True)
    path = manifest.copied_path("new", manifest.runs_above(tree, 77))
    changed = manifest.grown([*leaves[:77], "new", *leaves[78:]], alone=True)
    new = [a for below, above in zip(tree, changed) for b, a in zip(below, above) if a != b]
    assert path == new and len(path) == len(tree) == 4


def test_missing_and_repeated_ids(spark):
    rows = [(i, s, leaf, None) for i, s, leaf in [(None, "a", "x"), (None, None, "y"), (3, "a", "z"), (3, "a", "z"), (3, "a", "b")]]
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, changed string")
    got = manifest.versions(frame).collect()
    assert {r.subroot for r in got if r.source} == {_hash("xbzz")} and {r.root for r in got} == {_hash(["y", _hash("xbzz")])}
    assert all(r.copied[-1] == r.root for r in got)
    assert manifest.versions(frame.where("false")).count() == 0
