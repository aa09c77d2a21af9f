"""Mixing text sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words.  Sources receive blocks by
the highest quotients of their targets, and each source's shards receive the
source's blocks by the highest quotients of their sizes.  A shard's documents,
in a seeded order, form one stream of words; its quota takes blocks from the
start of the stream and begins again at its end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 20_000


def sainte_lague(weights: np.ndarray, seats: int) -> np.ndarray:
    """Seats for each weight by the highest quotients ``weight / (2 * seats_so_far + 1)``; ties to the first."""
    weights = np.asarray(weights, float)
    if seats <= 0 or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)

    def rounded(seats_per_weight: float) -> np.ndarray:
        return np.floor(weights * seats_per_weight + 0.5).astype(np.int64)

    low, high = 0.0, (seats + len(weights)) / weights.sum()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if rounded(middle).sum() <= seats else (low, middle)
    given = rounded(low * (1 - 1e-12))
    for _ in range(seats - int(given.sum())):  # equal quotients at the divisor, and what rounding left out
        given[np.argmax(weights / (2 * given + 1))] += 1
    return given


def source_targets(totals: DataFrame, most_repeats: int) -> DataFrame:
    """Add each source's ``target`` words to ``totals(source, source_size, ...)``, one row for each source.

    Sources by name, NULL last, weigh 1, 2, 3 and again 1, 2, 3; together they
    share all words.  No target exceeds ``most_repeats`` times its source's
    size; what such a source cannot take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "most", most_repeats * F.col("source_size")
    )
    # Sources reach their limit in the order of limit over weight.
    before = Window.orderBy(F.expr("most / weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    limited = weighed.withColumn(
        "full",
        F.expr("most / weight")
        <= (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
    )
    left = F.sum("source_size").over(everything) - F.sum(F.expr("if(full, most, 0)")).over(everything)
    weights = F.sum(F.expr("if(full, 0, weight)")).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / weights)
    return limited.withColumn("target", target.cast("double")).drop("weight", "most", "full")


def mix_sources(
    documents: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, most_repeats: int = 3
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken`` for each row of
    ``documents(doc_id, text, source)``; other columns are ignored.  NULL and
    empty texts have size 0 and are taken 0 times; a NULL source is a source.
    Rows that repeat an id are documents of their own.  The same rows and seed
    give the same mix.
    """
    sized = stored(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size")),
        "sizes",
    ).withColumn("size", F.col("size").cast("bigint"))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_DOCUMENTS).alias("shards")
    )
    targets = source_targets(totals, most_repeats)

    def to_sources(rows: pd.DataFrame) -> pd.DataFrame:
        rows["blocks"] = sainte_lague(rows["target"], round(rows["target"].sum() / block_words))
        return rows

    fields = "source string, source_size bigint, shards bigint, target double, blocks bigint"
    sources = stored(targets.groupBy().applyInPandas(to_sources, fields), "sources")

    of_source = sources.withColumnRenamed("source", "of_source")
    placed = sized.join(of_source, F.expr("source <=> of_source")).drop("of_source").withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards"))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))

    def to_shards(rows: pd.DataFrame) -> pd.DataFrame:
        rows["blocks"] = sainte_lague(rows["words"], int(rows["blocks"].iloc[0]))
        return rows

    quotas = shards.groupBy("source").applyInPandas(to_shards, "source string, shard bigint, words bigint, blocks bigint")
    quotas = quotas.select(
        F.col("source").alias("of_source"),
        F.col("shard").alias("of_shard"),
        "words",
        F.least(F.col("blocks") * block_words, F.col("words") * most_repeats).alias("quota"),
    )
    stream = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    placed = placed.withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    mixed = placed.join(quotas, F.expr("source <=> of_source AND shard = of_shard"))
    rest = F.expr("least(greatest(quota % words - (end - size), 0), size)")
    taken = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words")) * F.col("size") + rest).otherwise(0)
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` as ``mix`` takes them: one row for each time, the last one cut to the words that are left.

    Only the document at the end of a shard's quota is cut; its words are then
    joined by single spaces.  Ids must not repeat.
    """
    taken = mix.where("taken > 0").select(
        "doc_id", F.expr("explode(sequence(1, ceil(taken / size)))").alias("time"), "size", "taken"
    )
    # The documents' own columns stay inside one, whatever their names are.
    rows = documents.select(F.col("doc_id"), F.struct(*documents.columns).alias("given")).join(taken, "doc_id")
    left = F.expr("least(size, taken - (time - 1) * size)")
    words = F.filter(F.split("given.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    start = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    text = F.when(left == F.col("size"), F.col("given.text")).otherwise(start)
    return rows.select(*((text if c == "text" else F.col("given")[c]).alias(c) for c in documents.columns))
