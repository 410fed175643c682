"""Removal of shared lines against plain Python on small, made-up texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from spendlens.llm import repeated_lines

SCHEMA = "text string, lines string, doc_id long, keeper int"


def _plain(rows):
    """Text, number of lines and dropped lines of each document, by its id."""
    key = lambda line: re.sub("^[\x20\x09-\x0d]+|[\x20\x09-\x0d]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        rest = [x for x in lines if len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        out[i] = (None if text is None else "\n".join(rest), len(lines), len(lines) - len(rest))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcde ÀéF", k=rng.randint(30, 60))) for _ in range(25)]
    pool += ["x" * 39, "É" * 39, "É" * 40, "y" * 40, "", "\x85" + "z" * 39, "w" * 20000]
    changed = [str.upper, str.lower, lambda x: f" {x}\t", lambda x: f"\r{x}\x0b ", lambda x: x]
    texts = ["\n".join(rng.choice(changed)(rng.choice(pool)) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += [None, "", "\n", "\n\n", texts[0], texts[0], f"{pool[0]}\n" * 3000]
    return [(i * 7 % 1000, t) for i, t in enumerate(texts)]


def test_shared_lines_go_as_in_a_plain_scan(spark, rows):
    frame = spark.createDataFrame([(t, "kept", i, 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in repeated_lines.without_shared_lines(frame).collect()}
    want = _plain(rows)
    assert got == want
    assert any(d for _, _, d in want.values())


def test_a_full_filter_changes_no_result(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_lines, "MAX_FILTER_BITS", 64)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in repeated_lines.without_shared_lines(frame).collect()}
    assert got == _plain(rows)


def test_repeated_and_missing_ids(spark):
    line = "a footer that is long enough to be removed from documents"
    rows = [(1, line), (1, line), (2, line), (3, f"own\n{line}"), (None, line), (None, line), (4, line)]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.text) for r in repeated_lines.without_shared_lines(frame).collect())
    assert got == [(0, ""), (0, ""), (1, ""), (1, ""), (2, ""), (3, "own"), (4, line)]
    few = frame.where("doc_id < 4 or doc_id is null")
    assert {r.n_dropped for r in repeated_lines.without_shared_lines(few).collect()} == {0}
    assert repeated_lines.without_shared_lines(frame.where("false")).count() == 0


def test_second_filter_knows_what_came_twice():
    marks = [np.array([1, 5, 5]), np.array([1, 9]), np.array([9, 30])]
    assert np.flatnonzero(np.unpackbits(repeated_lines.seen_twice(marks, 32), bitorder="little")).tolist() == [1, 5, 9]
