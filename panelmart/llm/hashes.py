"""Hashes of words and word sequences of a text, computed in numpy for a whole text at once."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
# Bytes of words: everything but ASCII white space; ASCII letters and digits and all beyond ASCII.
NOT_SPACE = np.array([b not in b" \t\n\x0b\f\r" for b in range(256)])
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@cache
def powers(exponent: int, base: int) -> np.ndarray:
    """The first 2**exponent powers of ``base`` modulo 2**64."""
    steps = np.full(1 << exponent, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class TextHashes:
    """Hashes of parts of one text, with A to Z in lower case.

    Running sums of byte values times powers of a base give the hash of any
    stretch as a difference, in time and memory linear in the text.  A null
    text has no words.
    """

    def __init__(self, text: str | None, in_word: np.ndarray = NOT_SPACE):
        data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
        size = max(16, len(data).bit_length())
        edges = np.flatnonzero(np.diff(in_word[data].view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(size, BASE)[: len(data)], out=self._sums[1:])
        self._undo = powers(size, pow(BASE, -1, 1 << 64))

    def words(self) -> np.ndarray:
        """One hash for each word, in text order."""
        return self._stretches(self.ends)

    def prefixes(self, length: int) -> np.ndarray:
        """One hash for the first ``length`` bytes of each word that has more."""
        longer = self.ends - self.starts > length
        return self._stretches(self.starts + length)[longer]

    def _stretches(self, ends: np.ndarray) -> np.ndarray:
        ends = np.minimum(ends, len(self._sums) - 1)
        return scramble((self._sums[ends] - self._sums[self.starts]) * self._undo[self.starts])


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    length = min(length, len(words))
    runs = len(words) - length + 1
    total = np.zeros(runs, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i : i + runs]
    return scramble(total)
