"""Exact top-k search by integer inner product, a block of rows at a time.

A shard's rows are put in an order that keeps similar ones together and cut
into blocks, each with the largest and smallest weight of every term.  A
query's terms and those limits bound every score in a block.  Blocks are
scored from the highest bound down, through their rows' own weights, until the
next bound is below the k-th score so far: no later row can then enter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.vectors import Find, best, best_matches, entries, valid_vectors

BLOCK_ROWS = 32
#: Doubles hold every whole number up to this one.
_EXACT = 2.0**53


def highest_products(vectors: DataFrame, queries: DataFrame, most: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` highest inner products of each row of ``queries``.

    Both tables have ``vec_id, embedding``; other columns are ignored.  Each
    component ``x`` weighs ``floor(scale * x)``.  Vectors that are NULL or
    empty, or hold NULL or non-finite components, take no part.  Scores must
    fit 64 bits.
    """

    def weighed(rows: DataFrame) -> DataFrame:
        weights = F.transform("vector", lambda x: F.floor(x * scale).cast("bigint"))
        return valid_vectors(rows).withColumn("vector", weights)

    def prepare(rows: np.ndarray, ids: np.ndarray) -> Find:
        return BlockIndex(rows, ids).find

    return best_matches(weighed(queries), entries(weighed(vectors), most + 1), most, prepare)


class BlockIndex:
    def __init__(self, rows: np.ndarray, ids: np.ndarray) -> None:
        spread = np.argsort(-rows.std(axis=0))[:16]
        self.order = np.lexsort((rows[:, spread] > np.median(rows[:, spread], axis=0)).T[::-1])
        self.rows, self.ids = rows[self.order], ids[self.order]
        self.starts = np.arange(0, len(rows), BLOCK_ROWS)
        self.most = np.maximum.reduceat(self.rows, self.starts).astype(float)
        self.least = np.minimum.reduceat(self.rows, self.starts).astype(float)
        self.largest = float(np.abs(rows.astype(float)).max()) * rows.shape[1]
        self.doubles = self.rows.astype(float)

    def find(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        terms = query.astype(float)
        exact = self.largest * np.abs(terms).max() < _EXACT
        rows, weights = (self.doubles, terms) if exact else (self.rows, query)
        bounds = self.most @ np.maximum(terms, 0) + self.least @ np.minimum(terms, 0)
        if not exact:  # rounding must not lower a bound
            bounds += np.abs(bounds) * 1e-9 + 1
        blocks = np.argsort(-bounds)
        found, scores, done, step = np.array([], np.int64), np.array([], np.int64), 0, 8
        while done < len(blocks) and (len(scores) < most or bounds[blocks[done]] >= scores[-1]):
            some = (self.starts[blocks[done : done + step], None] + np.arange(BLOCK_ROWS)).ravel()
            some = some[some < len(rows)]
            found = np.concatenate([found, some])
            scores = np.concatenate([scores, (rows[some] @ weights).astype(np.int64)])
            top = best(scores, self.ids[found], most)
            found, scores = found[top], scores[top]
            done, step = done + step, 2 * step
        return self.order[found], scores
