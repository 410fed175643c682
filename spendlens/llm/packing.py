"""Packing tokenised documents into training sequences of fixed length.

Every document is tokenised and closed with one separator id. Documents longer
than a sequence are cut into full sequences and a rest; nothing else is cut. The
rests and the shorter documents are dealt by hash into groups of about two
thousand sequences, and each group is packed on its own: first best-fit
decreasing, then a local search among the sequences with room left. It moves one
document, exchanges one for one, or one for two, whenever that raises the sum of
squared fills, until sequences run empty. A group ends with at most about one
sequence more than its tokens need.

A null text counts as empty and gives one piece with the separator alone.
Repeated rows are packed like any other; columns other than ``doc_id`` and
``text`` are not read.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import staged

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
_GROUP_SEQUENCES = 2000
_TEXTS_AT_ONCE = 200
# Letters that stay single letters in lower case.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch


class WordEncoder:
    """Token ids of texts, remembering the ids of words.

    For tokenizers whose tokens never span white space, so that a text's ids are
    those of its words in order. ``remembered`` bounds the words kept; the
    earliest seen, which are the common ones, stay.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 600_000):
        # A Spark task has one core; threads of its own would only wait for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for t, i in vocabulary.items() if t.endswith(WORD_END)]] = True
        self._remembered = remembered
        self._ids: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of single words. Words of Latin letters alone are encoded as one
        text, whose ids are cut behind each token that ends a word."""
        plain = [w for w in words if _LATIN_WORD(w)]
        other = list(set(words).difference(plain))
        lines = [" ".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.array([i for line in found for i in line], "<u4")
        ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
        ids = ids.tobytes()
        yield from zip(plain, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True)
        for w, e in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            yield w, np.array(e.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        ids = self._ids
        if len(ids) > self._remembered:
            self._ids = ids = dict(islice(ids.items(), self._remembered // 4))
        new = list(set().union(*split).difference(ids))
        # A full stop or comma behind a Latin letter is a token of its own.
        ends = [
            w[-1] if len(w) > 1 and w[-1] in ".," and _LATIN_WORD(w[-2]) else "" for w in new
        ]
        stems = [w[:-1] if e else w for w, e in zip(new, ends)]
        unknown = list(set(stems).union(".,").difference(ids))
        ids.update(self._encode(unknown))
        ids.update((w, ids[s] + ids[e]) for w, s, e in zip(new, stems, ends) if e)
        return [b"".join(map(ids.__getitem__, words)) for words in split]


_ENCODERS: dict[int, WordEncoder] = {}


def _pieces(tokenizer_json, sequence_tokens: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer_json.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(tokenizer_json.value)
        separator = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(first, _TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = []
                for row, ids in enumerate(_ENCODERS[key].encode(texts)):
                    ids += separator
                    for piece, start in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                        own = ids[start : start + 4 * sequence_tokens]
                        rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                row, *values = (np.array(x, np.int64) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(values[0], pa.int32()), *map(pa.array, values[1:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Best-fit decreasing: bins as lists of positions in ``lengths``."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = size, len(bins)
            bins.append([item])
        room -= length
        with_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def _exchange(giver: list[int], taker: list[int], lengths: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """Documents to move from ``giver`` to ``taker`` and back that fill the taker most."""
    best, choice = 0, None
    singles = [[i] for i in giver]
    pairs = [[giver[a], giver[b]] for a in range(len(giver)) for b in range(a)]
    backs = [[], *([i] for i in taker)]
    two_back = [[taker[a], taker[b]] for a in range(len(taker)) for b in range(a)]
    for out, returned in ((singles, backs), (pairs, backs[1:]), (singles, two_back)):
        for x in out:
            given = sum(lengths[i] for i in x)
            for y in returned:
                gain = given - sum(lengths[i] for i in y)
                if best < gain <= room:
                    best, choice = gain, (x, y)
    return choice


def improve(bins: list[list[int]], lengths: list[int], size: int, tries: int = 64) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that raise the sum of squared fills.

    The emptiest bin gives to fuller ones, the fullest first; each looks at up
    to ``tries`` partners at a time, and the search ends when no bin can give.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    open_bins = [b for b in range(len(bins)) if fill[b] < size]
    while len(open_bins) > 1:
        open_bins.sort(key=lambda b: -fill[b])
        giver, changed = open_bins[-1], False
        for taker in open_bins[:-1][-tries:]:
            found = _exchange(bins[giver][:tries], bins[taker][:tries], lengths, size - fill[taker])
            if found:
                out, back = found
                bins[giver] = [i for i in bins[giver] if i not in out] + back
                bins[taker] = [i for i in bins[taker] if i not in back] + out
                gain = sum(lengths[i] for i in out) - sum(lengths[i] for i in back)
                fill[giver], fill[taker], changed = fill[giver] - gain, fill[taker] + gain, True
                if not bins[giver]:
                    break
        if not changed:
            break
        open_bins = [b for b in open_bins if 0 < fill[b] < size]
    return [b for b in bins if b]


def _pack_group(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].tolist()
        bins = improve(best_fit(lengths, size), lengths, size)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        group = int(pieces.pop("packing_group").iloc[0])
        return pieces.assign(sequence_id=(group << 32) + sequence, offset=offset)

    return run


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids in pieces of at most one sequence, with a checksum of the ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = documents.sparkSession.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _pieces(tokenizer_json, sequence_tokens),
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long",
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Each piece of each document with its sequence and its place there.

    ``tokenizer_path`` defaults to the word-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = staged(tokenized_pieces(documents, path, sequence_tokens), "pieces")
    full = F.col("length") == sequence_tokens
    tokens = pieces.where(~full).agg(F.sum("length")).first()[0] or 0
    groups = tokens // (sequence_tokens * _GROUP_SEQUENCES) + 1
    packed = (
        pieces.where(~full)
        .withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("packing_group")
        .applyInPandas(_pack_group(sequence_tokens), f"{_ddl(pieces)}, sequence_id long, offset long")
    )
    # Full pieces take sequences of their own, numbered below zero.
    alone = pieces.where(full).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return alone.unionByName(packed)


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
