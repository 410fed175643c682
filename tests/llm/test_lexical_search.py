"""Ranked search against scoring every document, on small, made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spendlens.llm import lexical_search

DOCUMENTS = "text string, score string, doc_id long, item_id int, rank int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _plain(documents, items):
    counts = {i: Counter(_terms(t)) for i, t in documents}
    n_documents = sum(1 for c in counts.values() if c)
    n_terms = sum(c.total() for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * n_documents // n_terms if c else 0
            score = 0
            for t in set(_terms(text)) & set(c):
                w = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdE1é", k=rng.randint(1, 4))) for _ in range(400)]
    text = lambda n: rng.choice([" ", "-", ". "]).join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    documents = [text(rng.randint(1, 120)) for _ in range(300)]
    documents += [documents[0]] * 15 + [None, "", " .-", "é", text(20000), "word" * 3000]
    items = [text(rng.randint(1, 30)) for _ in range(25)] + [documents[0], "unknown", None, "", "..."]
    return list(enumerate(documents)), list(enumerate(items))


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_search_equals_scoring_all(spark, texts, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    documents, items = texts
    frame = spark.createDataFrame([(t, "kept", i, 1, 1) for i, t in documents], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    got = lexical_search.search(frame, benchmark)
    assert sorted(map(tuple, got.collect())) == _plain(documents, items)


def test_bounds_are_never_too_low():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 40, dtype=np.uint64)
    terms = np.array([30, 0, 500])
    words = rng.choice(hashes, terms.sum())
    length = np.array([50, 0, 200])
    sketches = lexical_search.Sketches(words, terms, length)
    items = lexical_search.Items([0, 1], [b""] * 40, hashes, np.arange(40), np.array([0, 15]))
    bounds = sketches.bounds(slice(0, 3), items, np.full(40, 7))
    for text, own in enumerate(np.split(words, np.cumsum(terms)[:-1])):
        for item, part in enumerate((hashes[:15], hashes[15:])):
            exact = sum(7 * lexical_search.impact(int((own == h).sum()), int(length[text])) for h in part if (own == h).any())
            assert bounds[text, item] >= exact
    assert not bounds[1].any()


def test_odd_tables(spark):
    documents = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (1, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "b a"), (None, "c"), (None, None)], "item_id string, text string")
    got = sorted((r.item_id or "", r["rank"], r.doc_id) for r in lexical_search.search(documents, items).collect())
    assert got == [("", 1, 1), ("x", 1, 2), ("x", 2, 2), ("x", 3, None)]
    assert lexical_search.search(documents.where("false"), items).count() == 0
    assert lexical_search.search(documents, items.where("false")).count() == 0
