"""What searches over a table of vectors share: valid distinct vectors, queries in blocks, and the best of all shards.

Rows with equal vectors are one entry with its smallest ids, as many as any
query can return, so that a vector that fills the table is scored once.
Entries are spread over shards and queries over blocks; each task holds one
shard and searches it for one block after another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored

QUERY_BLOCK = 4096
SHARD_ROWS = 1 << 13
#: Finds, for one query, the positions and scores of at least its so many best entries of a shard.
Find = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose ``embedding`` is not NULL or empty and holds finite numbers only."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def entries(vectors: DataFrame, most: int) -> DataFrame:
    """``vector, ids``: distinct vectors, each with the ``most`` smallest ids that hold it."""
    rows = vectors.select("vec_id", F.col("vector"), F.xxhash64("vector").alias("key"))
    place = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id"))
    few = rows.withColumn("place", place).where(F.col("place") <= most)
    return few.groupBy("key", "vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).drop("key")


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores, highest first; ties to the smaller id."""
    kept = np.arange(len(scores))
    if len(scores) > most:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
    return kept[np.lexsort((ids[kept], -scores[kept]))[:most]]


def best_matches(
    queries: DataFrame, index: DataFrame, most: int, prepare: Callable[[np.ndarray, np.ndarray], Find]
) -> DataFrame:
    """The ``most`` best matches of each query: ``query_id, rank, vec_id, score``.

    ``prepare`` makes one shard's vectors and their smallest ids searchable.
    Ties go to the smaller id, and no query matches its own row.  Only vectors
    of equal length are compared.
    """
    index, queries = stored(index, "entries"), stored(queries, "queries")
    shards = max(1, -(-index.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    rows = index.select(
        F.size("vector").alias("length"), F.pmod(F.xxhash64("ids"), F.lit(shards)).alias("shard"), "ids", "vector"
    ).withColumn("block", every(blocks))
    asked = queries.select(
        F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector"
    ).withColumn("shard", every(shards))
    task = ("length", "shard", "block")
    kind = index.schema["vector"].dataType.elementType.simpleString()

    def matched(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
        if len(shard) and len(block):
            ids = shard["ids"].to_numpy()
            find = prepare(np.stack(shard["vector"].to_numpy()), np.array([i[0] for i in ids]))
            for query, vector in zip(block["vec_id"], block["vector"], strict=True):
                positions, scores = find(vector, most + 1)
                several = np.repeat(scores, [len(ids[p]) for p in positions])
                own = np.concatenate([ids[p] for p in positions]) if len(positions) else np.array([], np.int64)
                several, own = several[own != query], own[own != query]
                kept = best(several, own, most)
                found.append((np.full(len(kept), query), own[kept], several[kept]))
        columns = (np.concatenate(parts) for parts in zip(*found, strict=True))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = (
        rows.groupBy(*task)
        .cogroup(asked.groupBy(*task))
        .applyInPandas(matched, f"query_id bigint, vec_id bigint, score {kind}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")
