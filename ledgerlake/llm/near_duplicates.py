"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find grouping.

Each shingle gives one random permutation of the signature's positions and
offers its rank there, plus a random fraction, to each position; a position
keeps the least offer.  Ranks of one shingle never tie, which lowers the
variance against independent hashes, and once every position holds less than
the next rank no later offer can win, so long texts stop after a rank or two.

Texts with the same words are one text with several ids from the start.  Texts
that share a band of the signature are candidates.  In each bucket they are
first compared with the bucket's smallest id, and only texts that remain in
another group than it are compared with the rest, so a bucket full of copies
costs one comparison for each copy.  Links count when the full shingle sets
confirm them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import WordHashes, mixed, shingles, split_words

#: Bands and positions in each: at similarity 0.8 one pair in 1,000 shares none, at 0.85 one in 80,000.
BANDS, BAND_ROWS = 24, 6
#: Positions of the longer signatures that tell apart texts of one bucket; four bits of each are kept.
SKETCHED = 1024
_STEP = 0xD1342543DE82EF95
_FRACTION = np.uint64(48)
_ELEMENTS = 1 << 18


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` per cent or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of
    ``documents(doc_id, text)``; other columns are ignored.  ``component_id``
    is the smallest id that links reach, and that document is kept.  A text of
    fewer words than a shingle is one shingle.  NULL texts and texts without
    words have no shingles and stay alone, as do rows with a NULL id.  Rows
    that repeat an id take part as texts of their own and share its component.
    """
    signatures = stored(_signatures(documents, shingle_words), "signatures")
    texts = (
        signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "bands")).alias("one"))
        .select("content", F.col("one.doc_id").alias("id"), "one.bands")
    )
    texts = stored(texts, "texts")
    rows = texts.select("id", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader <> last")
    rows = stored(rows.join(shared.drop("last"), "key"), "buckets")
    sets = stored(_sets(documents, rows.select("id").distinct(), shingle_words), "sets")

    firsts = rows.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(_confirmed(firsts, sets, percent), "links")
    known = sets.join(texts.select("id", "bands"), "id")
    rest = _across_groups(rows, known, connected_components(links), percent)
    groups = connected_components(links.union(_confirmed(rest, sets, percent)))

    members = texts.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    # A document whose id repeats belongs to one component, the smallest of its rows'.
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    result = signatures.join(members, "content", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.expr("doc_id <=> component_id"))


def _signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets, contents = [], []
            for text in batch["text"].to_pylist():
                words = split_words(text, lower=True)
                sets.append(shingles(hashes.of(words), shingle_words))
                contents.append(xxhash.xxh3_128_digest(b" ".join(words)))
            counts = np.array([len(s) for s in sets], np.int64)
            signatures = superminhash(sets, BANDS * BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts),
                    pa.array(contents, pa.binary()),
                    _lists(band_keys(signatures)),
                ],
                ["doc_id", "n_shingles", "content", "bands"],
            )

    schema = "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(signed, schema)


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One signature of ``size`` (at most 256) positions for each set of 64-bit hashes."""
    result = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    lengths = np.array([len(s) for s in sets], np.int64)
    first = 0
    while first < len(sets):  # so many sets at once that their permutations fit in memory
        last = first + max(1, int(np.searchsorted(np.cumsum(lengths[first:]), _ELEMENTS, "right")))
        owner = np.repeat(np.arange(first, last), lengths[first:last])
        _offer(np.concatenate(sets[first:last]), owner, result)
        first = last
    return result


def _offer(elements: np.ndarray, owner: np.ndarray, result: np.ndarray) -> None:
    size = result.shape[1]
    flat = result.reshape(-1)
    order = None
    for rank in range(size):
        draw = mixed(elements + np.uint64((rank + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
        pick = rank + ((draw & np.uint64(0xFFFF)) % np.uint64(size - rank)).astype(np.int64)
        if order is None:
            place = pick
        else:  # the next step of each element's shuffle
            at = np.arange(len(elements))
            place = order[at, pick].astype(np.int64)
            order[at, pick] = order[at, rank]
        offer = (np.uint64(rank) << _FRACTION) | (draw >> np.uint64(16))
        np.minimum.at(flat, owner * size + place, offer)
        open_sets = result.max(axis=1) >= np.uint64(rank + 1) << _FRACTION
        going = open_sets[owner]
        if order is None:
            elements, owner, pick = elements[going], owner[going], pick[going]
            order = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        elif not going.all():
            elements, owner, order = elements[going], owner[going], order[going]
        if not len(elements):
            return


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal for equal bands at the same place."""
    parts = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Four bits of each of ``SKETCHED`` positions for each set, sixteen to a number."""
    seeds = np.arange(1, SKETCHED // 256 + 1, dtype=np.uint64) << np.uint64(40)
    parts = np.hstack([superminhash([mixed(s + seed) for s in sets], 256) for seed in seeds]) & np.uint64(15)
    parts = parts.reshape(len(sets), SKETCHED // 16, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    return np.bitwise_or.reduce(parts, axis=2)


def _lists(table: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(table.view(np.int64).ravel()))


def _may_be_similar(percent: int) -> str:
    """SQL condition that two sketches agree as those of similar texts do, less five standard deviations.

    An eighth of the positions, in generated code, decides most pairs; all of them decide the others.
    """
    equal = percent / 100 + (1 - percent / 100) / 16

    def most(positions: int) -> int:
        return math.ceil(positions * (1 - equal) + 5 * math.sqrt(positions * equal * (1 - equal)))

    def unequal(x: str) -> str:
        pairs = f"({x} | shiftrightunsigned({x}, 1))"
        return f"bit_count(({pairs} | shiftrightunsigned({pairs}, 2)) & {0x1111111111111111})"

    few = SKETCHED // 128
    some = " + ".join(unequal(f"(o.sketch[{i}] ^ r.sketch[{i}])") for i in range(few))
    every = f"aggregate(zip_with(o.sketch, r.sketch, (x, y) -> x ^ y), 0, (n, z) -> n + {unequal('z')})"
    return f"{some} <= {most(16 * few)} AND {every} <= {most(SKETCHED)}"


def _across_groups(rows: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of texts that share a bucket but no group yet and were not compared.

    In each bucket, the texts outside its leader's group meet the others; a
    pair counts in the first bucket that it shares.
    """
    labels = groups.select("id", "component")
    leaders = labels.select(F.col("id").alias("leader"), F.col("component").alias("main"))
    rows = rows.join(labels, "id", "left").join(leaders, "leader", "left")
    rows = rows.where("id <> leader").select(
        "key", "id", F.coalesce("component", "id").alias("label"), F.coalesce("main", "leader").alias("main")
    )
    several = rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    sizes = sets.select("id", "sketch", "bands", (F.octet_length("members") / 8).alias("n"))
    rows = stored(rows.join(several.select("key"), "key").join(sizes, "id"), "mixed")
    near = f"100 * least(o.n, r.n) >= {percent} * greatest(o.n, r.n) AND {_may_be_similar(percent)}"
    near += " AND array_intersect(o.bands, r.bands)[0] = o.key"
    pairs = (
        rows.where("label <> main")
        .alias("o")
        .join(rows.alias("r"), F.expr(f"o.key = r.key AND o.label <> r.label AND {near}"))
    )
    return pairs.select(F.expr("greatest(o.id, r.id)").alias("a"), F.expr("least(o.id, r.id)").alias("b")).distinct()


def _sets(documents: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, members, sketch)``: the sorted shingle hashes of each text, as bytes, and its sketch."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(ids, "id", "left_semi")

    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(hashes.of(split_words(t, lower=True)), shingle_words) for t in batch["text"].to_pylist()]
            members = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], members, _lists(sketches(sets))], ["id", "members", "sketch"]
            )

    return texts.mapInArrow(sets_of, "id bigint, members binary, sketch array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough, as links that span the same groups."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("of_b"))

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = UnionFind()
        for batch in batches:
            for a, b, x, y in zip(*(batch[c].to_pylist() for c in ("a", "b", "of_a", "of_b")), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)) or forest.root(a) == forest.root(b):
                    continue
                common = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    forest.join(a, b)
        found = [(node, forest.root(node)) for node in forest.parents if node != forest.root(node)]
        ends = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return pairs.join(left, "a").join(right, "b").mapInArrow(similar, "a bigint, b bigint")


class UnionFind:
    """Disjoint groups of one task's ids, each rooted at its smallest."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        parents = self.parents
        while (up := parents.get(node, node)) != node:
            parents[node] = parents.get(up, up)
            node = up
        return node

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.parents[b] = a
