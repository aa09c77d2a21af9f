"""Words of a text as arrays of 64-bit hashes, the form in which shingles and passages are compared.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import xxhash

_REMEMBERED = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word seen, kept for the next text; forgotten when the table is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of ``text`` in UTF-8; ``lower`` turns A-Z (and no other letters) to lower case."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words; of the whole text if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    key = np.full(count, size, np.uint64)
    for i in range(size):
        key = key * _ODD + hashes[i : i + count]
    return np.unique(mixed(key))
