"""A Merkle manifest of a dataset: one digest that changes with any document, and short proofs for each of them.

Digests are SHA-256 in lower-case hex.  A document's leaf is the digest of its
columns, each written as ``-`` if NULL and else as its length in bytes, a colon and
its value.  The leaves of a group, such as a language, stand in order of their ids;
each run of eight nodes becomes their common digest until one node remains.  The
groups' nodes, ordered by group, are put together in the same way to one root.

Trees are cut into aligned blocks of three levels.  A block is built by one task and
stored as one row, in van Emde Boas layout: the tree is split at half its height, the
upper part stands first and the lower parts follow, each laid out in the same way, so
that a path from leaf to root touches few stretches of memory whatever a stretch's
size.  The roots of blocks are the leaves of the blocks above them.

Results: rows with equal ids are ordered by their leaves.  Rows with a NULL id come
first.  Rows whose group is NULL form a group that comes first.  An empty table has
no groups and no root.  The manifest covers the columns it is given and no others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.storing import stored

WIDTH = 8
BLOCK_LEVELS = 3
BLOCK_LEAVES = WIDTH**BLOCK_LEVELS
_DIGEST = 32


def leaf_digest(columns: Sequence[str], **changed: Column) -> Column:
    """The leaf of a row: the digest of ``columns`` in order; ``changed`` gives other values for some."""
    parts = []
    for name in columns:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


# ------------------------------------------------------------- layout of a block
def node_places(levels: int) -> list[np.ndarray]:
    """Where a block of so many levels keeps its nodes: for each level, the leaves' first, one place for each node."""
    places = [np.zeros(WIDTH**depth, np.int64) for depth in range(levels + 1)]

    def lay(depth: int, node: int, height: int, start: int) -> None:
        """Place the tree of ``height`` rows of nodes below and with one node, from ``start`` on."""
        if height == 1:
            places[depth][node] = start
            return
        upper = height // 2
        lay(depth, node, upper, start)
        start += _nodes(upper)
        for n in range(WIDTH**upper):
            lay(depth + upper, node * WIDTH**upper + n, height - upper, start)
            start += _nodes(height - upper)

    lay(0, 0, levels + 1, 0)
    return places[::-1]


def _nodes(height: int) -> int:
    return (WIDTH**height - 1) // (WIDTH - 1)


def _digest(texts: Sequence[str]) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def built_block(leaves: Sequence[str], levels: int) -> bytes:
    """The nodes over some leaves, in their places; places without a node are zero."""
    places = node_places(levels)
    block = np.zeros((_nodes(levels + 1), _DIGEST), np.uint8)
    nodes = list(leaves)
    for level in range(levels + 1):
        block[places[level][: len(nodes)]] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, _DIGEST)
        nodes = [_digest(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
    return block.tobytes()


def siblings(block: bytes, levels: int, count: int) -> list[tuple[list[str], list[str]]]:
    """For each of a block's ``count`` leaves: per level the digests before and after its node in their run, joined."""
    places, nodes = node_places(levels), np.frombuffer(block, np.uint8).reshape(-1, _DIGEST)
    around: list[tuple[list[str], list[str]]] = [([], []) for _ in range(count)]
    for level in range(levels):
        digests = [nodes[place].tobytes().hex() for place in places[level][: -(-count // WIDTH**level)]]
        for leaf, (before, after) in enumerate(around):
            node = leaf // WIDTH**level
            run = node // WIDTH * WIDTH
            before.append("".join(digests[run:node]))
            after.append("".join(digests[node + 1 : run + WIDTH]))
    return around


def _levels(in_tier: int) -> int:
    """The levels of a block where its tree has so many nodes beside each other: no more than lead to one node."""
    return next(n for n in range(BLOCK_LEVELS + 1) if n == BLOCK_LEVELS or WIDTH**n >= in_tier)


# ----------------------------------------------------------------------- trees
def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` from 0 in the given order, and the ``total`` of rows there.

    Rows of all trees are sorted together and counted in runs of about equal
    size, so one tree may hold any share of them.
    """
    spread = rows.repartitionByRange("tree", *order).withColumn("run", F.spark_partition_id())
    runs = stored(spread, "sorted")
    sizes = runs.groupBy("run", "tree").agg(F.count(F.lit(1)).alias("size"))  # a row for each run and the trees in it
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "run", "tree", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"), F.sum("size").over(tree).alias("total")
    )
    in_run = F.row_number().over(Window.partitionBy("run", "tree").orderBy(*order)) - 1
    place = (F.col("start") + F.col("in_run")).alias("place")
    return runs.withColumn("in_run", in_run).join(starts, ["run", "tree"]).select(*rows.columns, place, "total")


@F.udf(T.BinaryType(), useArrow=True)
def _built(digests: list[str], in_tier: int) -> bytes:
    return built_block(digests, _levels(in_tier))


def _root() -> Column:
    return F.lower(F.hex(F.substring("nodes", 1, _DIGEST)))  # the layout starts with the root


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, those over the leaves first, then those over their roots and so on.

    ``leaves`` has ``tree, place, total, digest`` and an ``item`` that stays with
    its digest.  Each row of the result is a block: ``tree``, its number ``block``,
    ``in_tier`` nodes beside each other in the tree at its foot, ``digests`` and
    ``items`` of its leaves, and its ``nodes``.
    """
    tiers: list[DataFrame] = []
    rows = leaves.withColumnRenamed("total", "in_tier")
    while not tiers or tiers[-1].where(F.col("in_tier") > BLOCK_LEAVES).limit(1).count():
        if tiers:
            rows = tiers[-1].where(F.col("in_tier") > BLOCK_LEAVES).select(
                "tree",
                F.col("block").alias("place"),
                F.ceil(F.col("in_tier") / BLOCK_LEAVES).alias("in_tier"),
                _root().alias("digest"),
                F.lit(None).cast("string").alias("item"),
            )
        block = F.floor(F.col("place") / BLOCK_LEAVES).alias("block")
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "item")))
        blocks = rows.groupBy("tree", block, "in_tier").agg(members.alias("members")).select(
            "tree", "block", "in_tier", F.col("members.digest").alias("digests"), F.col("members.item").alias("items")
        )
        tiers.append(stored(blocks.withColumn("nodes", _built("digests", "in_tier")), f"tier{len(tiers)}"))
    return tiers


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, digest``: the root of each tree."""
    last = [tier.where(F.col("in_tier") <= BLOCK_LEAVES).select("tree", _root().alias("digest")) for tier in tiers]
    return reduce(DataFrame.unionByName, last)


_PATH = T.ArrayType(T.StringType())


@F.udf(T.ArrayType(T.StructType().add("before", _PATH).add("after", _PATH)), useArrow=True)
def _paths(nodes: bytes, in_tier: int, count: int, before: list[str], after: list[str]) -> list[dict]:
    """The digests beside the way from each leaf of a block to the root, given those beside the block's own way."""
    around = siblings(nodes, _levels(in_tier), count)
    return [{"before": [*b, *before], "after": [*a, *after]} for b, a in around]


def with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks over the leaves with the digests ``before`` and ``after`` each node on their way up.

    ``above`` has these for the root of each ``tree``.
    """
    ways = above.withColumn("block", F.lit(0).cast("bigint"))
    for n in range(len(tiers) - 1, 0, -1):
        # A tree's way starts at its topmost tier; those of lower trees wait for theirs.
        path = F.posexplode(_paths("nodes", "in_tier", F.size("digests"), "before", "after")).alias("n", "way")
        lower = tiers[n].join(ways, ["tree", "block"]).select("tree", "block", path)
        passed = lower.select("tree", "way.before", "way.after", (F.col("block") * BLOCK_LEAVES + F.col("n")).alias("block"))
        ways = passed.unionByName(ways.join(tiers[n].select("tree").distinct(), "tree", "left_anti"))
    return tiers[0].join(ways, ["tree", "block"])


# ------------------------------------------------------------------- the manifest
@F.udf(T.ArrayType(T.StructType().add("proof", "string").add("folded", "string")), useArrow=True)
def _folded(
    nodes: bytes, in_tier: int, claimed: list[str], before: list[str], after: list[str]
) -> list[dict]:
    """For each leaf of a block: the digest of all its siblings, and the root that they lead to from the claimed leaf."""
    results = []
    for digest, (own_before, own_after) in zip(claimed, siblings(nodes, _levels(in_tier), len(claimed)), strict=True):
        proof = hashlib.sha256()
        for left, right in zip([*own_before, *before], [*own_after, *after], strict=True):
            proof.update((left + right).encode())
            digest = _digest((left, digest, right))
        results.append({"proof": proof.hexdigest(), "folded": digest})
    return results


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's claimed leaf against it.

    ``rows`` has ``id``, ``group`` (text), ``leaf``, and ``claimed``, the leaf of
    the row as found now.  Returns ``id, leaf, subroot`` (the group's), ``root``,
    ``proof`` (the digest of the row's siblings on the way to the root) and
    ``folded``, the root that follows from the claimed leaf and these siblings.
    """
    # Text that is never NULL and sorts as the groups do, NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col("leaf").alias("digest"), F.struct("id", "claimed").alias("item"), F.col("id").alias("by_id"))
    # Stored, as sorting looks at its input twice and the leaves take a pass over all texts.
    of_groups = build_trees(numbered(stored(leaves, "leaves"), ["by_id", "digest"]).drop("by_id"))
    subroots = stored(tree_roots(of_groups), "subroots")
    heads = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    of_all = build_trees(numbered(heads, ["item"]))
    nothing = F.array().cast(_PATH)
    roots = tree_roots(of_all)  # one row, or none for an empty table
    top = with_paths(of_all, roots.select("tree", nothing.alias("before"), nothing.alias("after")))
    ways = top.select(
        F.explode(F.arrays_zip("items", _paths("nodes", "in_tier", F.size("digests"), "before", "after").alias("ways"))).alias("g")
    ).select(F.col("g.items").alias("tree"), "g.ways.before", "g.ways.after")
    ways = stored(ways, "ways")
    blocks = with_paths(of_groups, ways).withColumn("claimed", F.col("items.claimed"))
    checked = _folded("nodes", "in_tier", "claimed", "before", "after").alias("checks")
    each = F.explode(F.arrays_zip("digests", "items", "checks")).alias("r")
    proved = blocks.select("tree", "digests", "items", checked).select("tree", each)
    root = roots.first()
    return proved.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        F.col("r.items.id").alias("id"),
        F.col("r.digests").alias("leaf"),
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.col("r.checks.proof").alias("proof"),
        F.col("r.checks.folded").alias("folded"),
    )
