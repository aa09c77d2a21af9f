"""A compressed full-text index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Suffixes are ordered by so many words; patterns must be shorter.
SORTED_WORDS = 64


class FMIndex:
    """Backward search over the wavelet matrix of the texts' Burrows-Wheeler transform.

    ``words`` holds all texts one after another, each ending with a 0, and
    ``owners`` the id of each word's text.  Other words are positive.
    """

    def __init__(self, words: np.ndarray, owners: np.ndarray) -> None:
        self.alphabet, ranks = np.unique(words, return_inverse=True)
        suffixes = _suffix_order(ranks)
        last = ranks[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(ranks, minlength=len(self.alphabet)))])
        self.levels = []
        for bit in range(max(1, int(len(self.alphabet) - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.origin = self._sink(np.arange(len(self.alphabet)), np.zeros(len(self.alphabet), np.int64))
        self.least = [owners[suffixes]]  # smallest owner in ranges of 1, 2, 4, ... suffixes
        while 2 ** len(self.least) <= len(suffixes):
            half, step = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(half[:-step], half[step:]))

    def _sink(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow places of the transform down the wavelet matrix along their symbols' bits."""
        for bit, packed, counts, zeros in self.levels:
            block, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(float))[1] - 1
        result = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            at = level == k
            result[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        return result

    def found_earlier(self, words: np.ndarray, starts: np.ndarray, length: int, owners: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from each of ``starts`` also occur in a text with a smaller owner."""
        symbols = np.searchsorted(self.alphabet, words)
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.before[-1])
        for step in range(length - 1, -1, -1):
            symbol = symbols[starts[alive] + step]
            shift = self.before[symbol] - self.origin[symbol]
            low, high = self._sink(symbol, low) + shift, self._sink(symbol, high) + shift
            kept = high > low
            if step % 8 == 0:
                kept[kept] = self.smallest_owner(low[kept], high[kept]) < owners[alive[kept]]
            alive, low, high = alive[kept], low[kept], high[kept]
        result = np.zeros(len(starts), bool)
        result[alive] = True
        return result


def _suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Positions in the order of the ``SORTED_WORDS`` words from each."""
    ranks, step = ranks.astype(np.int64), 1
    while True:
        after = np.zeros_like(ranks)
        after[:-step] = ranks[step:] + 1
        keys = ranks * (ranks.max() + 2) + after
        order = np.argsort(keys, kind="stable")
        step *= 2
        if step >= SORTED_WORDS or step >= len(ranks):
            return order
        sorted_keys = keys[order]
        ranks = np.empty_like(ranks)
        ranks[order] = np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
