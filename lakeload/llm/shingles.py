"""Vectorised hashes of words and word shingles of one text."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_unpowers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all the others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _unpowers
    if len(_powers) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
        _unpowers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _UNBASE, np.uint64)])
    return _powers[:n], _unpowers


class Words:
    """The words of a text, held as one array of bytes with their positions.

    ``hashes(k)`` gives a 64-bit hash of each run of ``k`` neighbouring words, from
    prefix sums of a polynomial over the bytes: the cost per run does not depend on
    the length of its words.
    """

    def __init__(self, words: list[bytes]):
        self.count = len(words)
        if not words:
            return
        data = np.frombuffer(b" ".join(words), np.uint8)
        powers, self._unpowers = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers, out=self._sums[1:])
        gaps = np.flatnonzero(data == 32)
        self._starts = np.r_[0, gaps + 1]
        self._ends = np.r_[gaps, len(data)]

    def hashes(self, k: int) -> np.ndarray:
        if self.count < k or not self.count:
            return np.zeros(0, np.uint64)
        starts, ends = self._starts[: self.count - k + 1], self._ends[k - 1 :]
        return mix((self._sums[ends] - self._sums[starts]) * self._unpowers[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    counts as one shingle, a text without words as none.
    """
    words = Words((text or "").encode("utf-8", "surrogatepass").lower().split())
    return np.unique(words.hashes(min(size, words.count)))
