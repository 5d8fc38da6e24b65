"""Vectorised work on the UTF-8 bytes of many texts at once.

A batch of texts arrives from Spark as one Arrow buffer. These helpers view it as a
numpy array, cut it into blocks of bounded size, find words in it and hash any stretch
of it in constant time. A block always holds whole texts, so memory is bounded by the
block size or the longest text, whichever is more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SEED = np.random.default_rng(20240229)
#: A random value for every byte, so that texts made of few letters hash well too.
BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
IS_BREAK = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Texts rows ``first`` to ``last`` of a batch: their bytes, and where each begins (one more offset at the end)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow string column into blocks; a null text has no bytes."""
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Hashes of any stretches of a byte array, from running sums of its bytes times powers."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            for name, base in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(max(len(data), BLOCK_BYTES) + 1, base, np.uint64)
                steps[0] = 1
                setattr(Stretches, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self._powers[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self._inverses[starts])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of all words, and each text's first word (one more at the end). No word crosses texts."""
    word = np.concatenate([[False], ~IS_BREAK[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    stops = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return starts, stops, np.searchsorted(starts, offsets)
