"""Whole texts as flat byte arrays, so numpy can hash millions of words at once.

A column of texts arrives from Spark as Arrow record batches. ``blocks`` cuts a
batch into runs of rows of a few megabytes (one very long text makes a run of
its own), and ``TextBlock`` hashes words or any byte range of such a run without
a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class TextBlock:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int = 0):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """Running hash over the bytes; ``range_hashes`` reads any range from it."""
        values = _BYTE_VALUES[_LOWERED] if fold_case else _BYTE_VALUES
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * _powers(len(self.data))[0], out=out[1:])
        return out

    @staticmethod
    def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges ``[start, end)``; equal bytes, equal hash."""
        down = _powers(len(prefix))[1]
        return mix((prefix[ends] - prefix[starts]) * down[starts])

    def words(self, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and how many words lie before each text.

        ``is_word_byte`` tells for each of the 256 byte values whether it belongs
        to a word. Words never cross texts.
        """
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = is_word_byte[self.data]
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside[:-1]
        cuts = np.zeros(len(self.data) + 1, bool)
        cuts[self.offsets] = True
        starts = np.flatnonzero(inside & (~before | cuts))
        ends = np.flatnonzero(before & (~inside | cuts))
        return starts, ends, np.searchsorted(starts, self.offsets)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow text column into blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end
