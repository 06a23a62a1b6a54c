"""Words of many texts as 64-bit hashes, computed with whole-array operations.

A word is a run of bytes without ASCII white space, with A-Z lowered.  Its hash
is a polynomial of its bytes, so equal words always have equal hashes, and
different words share one with a chance of about 2**-61 a pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

# Bytes hashed at once.  Working arrays take many times as much memory.
PIECE = 1 << 17
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))}


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        factors = np.full(max(size, PIECE + 4096), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:size]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that makes all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _piece_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_VALUES[codes] * _power(_BASE, len(codes)), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    return scrambled((sums[end] - sums[begin]) * inverse[begin]), begin


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin among them.

    The second array has one more entry than there are texts; null texts have
    no words.
    """
    encoded = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = b" ".join(encoded)
    hashes, begins, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        cut = _SPACE.search(data, at + PIECE)
        end = cut.start() if cut else len(data)
        own, begin = _piece_hashes(data[at:end])
        hashes.append(own)
        begins.append(begin + at)
        at = end
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded], dtype=np.int64)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts)
