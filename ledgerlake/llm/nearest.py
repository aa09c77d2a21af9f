"""Approximate nearest neighbours by inner product with a hash-prefix forest.

Each tree of a shard is a sorted array of long bit strings, one for each
vector, whose bits say on which side of random planes it lies.  A query finds
the longest prefix that it shares with entries of each tree; all trees then
shorten their prefixes together until their matches are enough candidates,
which are scored exactly.

One more component gives all of a shard's vectors the same norm, so that the
largest inner product is the smallest angle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.vectors import Find, best, best_matches, entries, valid_vectors

BITS = 32


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, most: int = 20, trees: int = 16, share: float = 2.0, seed: int = 0
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows found for each row of ``queries``, nearest first.

    Both tables have ``vec_id, embedding``; other columns are ignored.  Vectors
    that are NULL, empty or zero, or hold NULL or non-finite components, take no
    part.  The trees' matches add up to at least ``share`` times a shard's
    entries; a larger share finds more of the true neighbours and takes longer.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    index = entries(valid_vectors(vectors).where(nonzero), most + 1)
    asked = valid_vectors(queries).where(nonzero)

    def prepare(rows: np.ndarray, ids: np.ndarray) -> Find:
        return PrefixForest(rows, ids, trees, share, seed).find

    return best_matches(asked, index, most, prepare)


class PrefixForest:
    def __init__(self, rows: np.ndarray, ids: np.ndarray, trees: int, share: float, seed: int) -> None:
        self.rows, self.ids = rows, ids
        self.wanted = share * len(rows)
        norms = np.einsum("ij,ij->i", rows, rows)
        lifted = np.column_stack([rows, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.planes = np.random.default_rng(seed).standard_normal((trees, BITS, lifted.shape[1]))
        codes = np.stack([self._codes(lifted, planes) for planes in self.planes])
        self.order = codes.argsort(axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    @staticmethod
    def _codes(rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (rows @ planes.T > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def find(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        wanted = max(self.wanted, most)
        codes = [int(self._codes(np.append(query, 0.0)[None], planes)[0]) for planes in self.planes]
        # Descend: how many of the leading bits can all trees keep and still have enough matches?
        short, long = 0, BITS + 1
        ranges = self._matches(codes, 0)
        while long - short > 1:
            middle = (short + long) // 2
            found = self._matches(codes, middle)
            if sum(high - low for low, high in found) >= wanted:
                short, ranges = middle, found
            else:
                long = middle
        near = np.zeros(len(self.rows), bool)
        for order, (low, high) in zip(self.order, ranges, strict=True):
            near[order[low:high]] = True
        near = np.flatnonzero(near)
        scores = np.einsum("ij,j->i", self.rows[near], query)
        top = best(scores, self.ids[near], most)
        return near[top], scores[top]

    def _matches(self, codes: list[int], bits: int) -> list[tuple[int, int]]:
        """Where each tree's entries that share the first ``bits`` bits begin and end."""
        free = BITS - bits
        return [
            tuple(np.searchsorted(tree, [(code >> free) << free, ((code >> free) + 1) << free]))
            for tree, code in zip(self.codes, codes, strict=True)
        ]
