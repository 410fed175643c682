"""Predicting a text's language by labelling its words with a random field.

A linear-chain conditional random field gives each word of a text a language, so
texts that switch between languages are followed word by word. A word speaks for
a language through its first and last two to four bytes, its inner runs of three
bytes and the whole word; learned transitions say how likely the next word stays
in the language. Forward-backward turns both into the probability of each
language at each word. The text's language is the one with the largest sum, and
``score`` is its mean.

The field learns from sequences put together from pieces of documents in different
languages. Training takes about ``DOCUMENTS_PER_LANGUAGE`` whole documents of each
language, chosen by hash. Only the ``MAX_LANGUAGES`` most frequent languages are
learned, since the cost of training grows with their number; texts in any other
language get one of those. Prediction covers every document in one pass without a
shuffle; long texts are cut into runs of words whose transfer matrices are chained,
which gives the same result as one long pass.

The result is ``und`` with score 0 for null texts, texts without a letter, and
everything when no document carries a language. Repeated rows and further columns
change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.textblocks import TextBlock, blocks

DOCUMENTS_PER_LANGUAGE = 400
MAX_LANGUAGES = 100
UNKNOWN = "und"
HELD_OUT_OF, HELD_OUT_REST = 4, 2

_SLOTS = 1 << 16
_AFFIX_BYTES = (2, 3, 4)
_INNER_RUNS = 4
_SEGMENT_WORDS = 128
_BLOCK_BYTES = 4 << 20
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training."""
    rest = F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF
    return F.coalesce(rest == HELD_OUT_REST, F.lit(False))


def word_features(block: TextBlock) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature slots of all words, one array for each kind, and the words before each text.

    Slot 0 stands for a feature that a short word lacks.
    """
    starts, ends, first = block.words(_WORD_BYTE)
    prefix = block.prefix_hashes(fold_case=True)

    def slots(kind: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        fits = (a >= starts) & (b <= ends)
        a, b = np.where(fits, a, starts), np.where(fits, b, starts)
        hashes = block.range_hashes(prefix, a, b) + np.uint64(kind * 0x9E3779B97F4A7C1)
        return np.where(fits, (hashes >> np.uint64(20)) % np.uint64(_SLOTS - 1) + np.uint64(1), 0).astype(np.int32)

    kinds = [slots(0, starts, ends)]
    for n in _AFFIX_BYTES:
        kinds.append(slots(n, starts, starts + n))
        kinds.append(slots(10 + n, ends - n, ends))
    for i in range(1, _INNER_RUNS + 1):
        kinds.append(slots(20, starts + i, starts + i + 3))
    return kinds, first


@dataclass(frozen=True)
class LanguageModel:
    """Log-weights of feature slots by language, and of transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, kinds: list[np.ndarray]) -> np.ndarray:
        """Positive weight of each language at each word; the largest is 1."""
        total = self.weights[kinds[0]]
        for slots in kinds[1:]:
            total += self.weights[slots]
        return np.exp(total - total.max(axis=1, keepdims=True))


def _scaled(x: np.ndarray) -> np.ndarray:
    axes = tuple(range(1, x.ndim))
    return x / np.maximum(x.sum(axis=axes, keepdims=True), 1e-30)


def marginals(potentials: np.ndarray, moves: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Forward-backward over sequences of equal length.

    ``potentials`` is (sequences, words, languages), ``moves`` the transition
    weights, ``before`` and ``after`` what the words outside say about each end.
    """
    forward, out = np.empty_like(potentials), np.empty_like(potentials)
    state = before
    for t in range(potentials.shape[1]):
        state = forward[:, t] = _scaled((state @ moves) * potentials[:, t])
    state = after
    for t in reversed(range(potentials.shape[1])):
        out[:, t] = _scaled(forward[:, t] * state)
        state = _scaled((potentials[:, t] * state) @ moves.T)
    return out


def language_shares(potentials: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Mean probability of each language over the words of each text."""
    n_texts, n_languages = len(first) - 1, len(moves)
    lengths = np.diff(first)
    segments = -(-lengths // _SEGMENT_WORDS)
    text = np.repeat(np.arange(n_texts), segments)
    first_segment = np.concatenate([[0], np.cumsum(segments)])
    number = np.arange(len(text)) - first_segment[text]
    start = first[text] + number * _SEGMENT_WORDS
    size = np.minimum(first[text + 1] - start, _SEGMENT_WORDS)
    place = start[:, None] + np.arange(_SEGMENT_WORDS)
    inside = np.arange(_SEGMENT_WORDS) < size[:, None]
    cut = np.where(inside[..., None], potentials[np.where(inside, place, 0)], 1)

    # What a segment does to the language before it, as a matrix.
    transfer = np.broadcast_to(np.eye(n_languages), (len(text), n_languages, n_languages)).copy()
    for t in range(_SEGMENT_WORDS):
        moved = _scaled((transfer @ moves) * cut[:, t, None, :])
        transfer = np.where(inside[:, t, None, None], moved, transfer)
    before = np.full((len(text), n_languages), 1 / n_languages)
    after = before.copy()
    for k in range(1, int(segments.max(initial=0))):
        own = np.flatnonzero(number == k)
        before[own] = _scaled((before[own - 1, None] @ transfer[own - 1])[:, 0])
    last = segments[text] - 1 - number
    for k in range(1, int(segments.max(initial=0))):
        own = np.flatnonzero(last == k)
        after[own] = _scaled((transfer[own + 1] @ after[own + 1, :, None])[..., 0])
    # Right-align the segments, so that empty places lie before the first word.
    shift = (np.arange(_SEGMENT_WORDS) - (_SEGMENT_WORDS - size)[:, None]) % _SEGMENT_WORDS
    aligned = np.take_along_axis(cut, shift[..., None], axis=1)
    found = np.zeros((n_texts, n_languages))
    np.add.at(found, text, _ragged(aligned, size, moves, before, after))
    return found / np.maximum(lengths, 1)[:, None]


def _ragged(aligned, sizes, moves, before, after) -> np.ndarray:
    """Summed marginals of right-aligned sequences of different lengths."""
    out = np.zeros_like(before)
    order = np.argsort(-sizes, kind="stable")
    longest_first = sizes[order]
    forward = np.empty((len(sizes), *aligned.shape[1:]))
    state = before[order].copy()
    values = aligned[order]
    for t in range(aligned.shape[1]):
        active = int(np.searchsorted(-longest_first, -(aligned.shape[1] - t), "right"))
        if active:
            state[:active] = _scaled((state[:active] @ moves) * values[:active, t])
            forward[:active, t] = state[:active]
    state, total = after[order].copy(), np.zeros_like(before)
    for t in reversed(range(aligned.shape[1])):
        active = int(np.searchsorted(-longest_first, -(aligned.shape[1] - t), "right"))
        if not active:
            break
        total[:active] += _scaled(forward[:active, t] * state[:active])
        state[:active] = _scaled((values[:active, t] * state[:active]) @ moves.T)
    out[order] = total
    return out


def fit(texts: list[str], languages: list[str], steps: int = 400, seed: int = 9) -> LanguageModel:
    """Fit the field by gradient steps on its log-likelihood.

    Each training sequence has 48 words: runs from documents of random languages,
    changing at random places.
    """
    names = sorted(set(languages))
    n = len(names)
    kinds, first = [], np.zeros(1, int)
    for block in blocks(pa.array(texts, pa.string())):
        own, own_first = word_features(block)
        kinds.append(np.stack(own, axis=1))
        first = np.concatenate([first, first[-1] + own_first[1:]])
    features = np.concatenate(kinds) if kinds else np.zeros((0, 1), np.int32)
    random = np.random.default_rng(seed)
    lengths = np.diff(first)
    by_language = [np.flatnonzero((np.array(languages) == name) & (lengths > 0)) for name in names]
    usable = [i for i, docs in enumerate(by_language) if len(docs)]
    weights, transitions = np.zeros((_SLOTS, n)), np.eye(n) * 2
    if n < 2 or not usable:
        return LanguageModel(names, weights.astype(np.float32), transitions)
    sequences, words = 64, 48
    step_sizes = np.full((_SLOTS, 1), 1e-3)
    for _ in range(steps):
        label = np.zeros((sequences, words), int)
        rows = np.zeros((sequences, words), int)
        for s in range(sequences):
            at = 0
            while at < words:
                run = min(words - at, int(random.integers(6, 49)))
                language = int(random.choice(usable))
                doc = int(random.choice(by_language[language]))
                run = min(run, int(lengths[doc]))
                begin = first[doc] + int(random.integers(0, lengths[doc] - run + 1))
                rows[s, at : at + run] = np.arange(begin, begin + run)
                label[s, at : at + run] = language
                at += run
        slots = features[rows]
        total = weights[slots].sum(axis=2)
        potentials = np.exp(total - total.max(axis=2, keepdims=True))
        moves = np.exp(transitions)
        even = np.full((sequences, n), 1.0 / n)
        wanted = np.eye(n)[label]
        guess = marginals(potentials, moves, even, even)
        change = (wanted - guess).reshape(-1, n)
        flat = slots.reshape(-1, slots.shape[2])
        gradient = np.zeros_like(weights)
        for k in range(flat.shape[1]):
            np.add.at(gradient, flat[:, k], change)
        gradient[0] = 0
        step_sizes += (gradient**2).sum(axis=1, keepdims=True)
        weights += 0.3 * gradient / np.sqrt(step_sizes)
        # Expected moves from the marginals of neighbouring words under the field.
        pair = guess[:, :-1, :, None] * moves * (potentials[:, 1:] * _ahead(potentials, moves))[:, :, None, :]
        pair /= np.maximum(pair.sum(axis=(2, 3), keepdims=True), 1e-30)
        seen = np.einsum("sti,stj->ij", wanted[:, :-1], wanted[:, 1:])
        transitions += 0.5 * (seen - pair.sum(axis=(0, 1))) / (sequences * words)
    return LanguageModel(names, weights.astype(np.float32), transitions)


def _ahead(potentials: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """What the words behind each word but the first say about its language."""
    out = np.ones_like(potentials[:, 1:])
    for t in reversed(range(out.shape[1] - 1)):
        out[:, t] = _scaled((potentials[:, t + 2] * out[:, t + 1]) @ moves.T)
    return out


def train(documents: DataFrame) -> LanguageModel:
    """Fit on the documents that ``held_out`` leaves for training."""
    known = documents.where(~held_out("doc_id") & F.col("lang").isNotNull())
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return LanguageModel([], np.zeros((_SLOTS, 0), np.float32), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], DOCUMENTS_PER_LANGUAGE / r["count"])])
    place = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(place < share[F.col("lang")]).select("lang", F.col("text").cast("string")).toArrow()
    texts = [t or "" for t in sample.column("text").to_pylist()]
    return fit(texts, sample.column("lang").to_pylist())


def _predictions(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, moves = np.array([*model.languages, UNKNOWN], object), np.exp(model.transitions)
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                part = batch.slice(block.first_row, len(block))
                lettered = part.column("has_letter").to_numpy(zero_copy_only=False)
                best, score = np.full(len(block), len(names) - 1), np.zeros(len(block))
                if model.languages:
                    kinds, first = word_features(block)
                    shares = language_shares(model.potentials(kinds), first, moves)
                    best = np.where(lettered, shares.argmax(axis=1), best)
                    score = np.where(lettered, np.minimum(shares.max(axis=1), 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return run


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, predicted language and its mean probability for every document."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    return documents.select(
        "doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    ).mapInArrow(_predictions(model), f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return predict(documents, train(documents)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )
