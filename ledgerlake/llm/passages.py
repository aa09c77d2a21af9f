"""Passages of many words that documents with smaller ids hold too, found with sharded FM-indexes.

A window of consecutive words belongs to its anchor, the run of a few words in
it with the smallest hash, so equal windows of any two documents share one.
Neighbouring windows with one anchor form a segment.  Equal segments are one
text with its smallest document; that settles every other copy.  What is left
are segments that share an anchor but differ somewhere.

These are cut into pieces of fewer windows, by the anchor's place in the
window.  All windows of a piece share most of their words, which become the
piece's own anchor: equal windows still meet, while texts that have only a
short phrase in common part.  Equal pieces are settled as equal segments are.
A shard indexes the unlike pieces of its anchors, and each one's windows are
searched backwards for an occurrence in a smaller document.  Anchors with more
pieces than a shard should hold are cut again first, down to single windows,
which are either equal or apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.fm_index import FMIndex
from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import WordHashes, mixed, split_words

ANCHOR_WORDS = 8
SHARD_SEGMENTS = 4000
#: Pieces of anchors with more unlike ones than this are cut again before the search.
ANCHOR_SEGMENTS = 1000
_PARTS = "doc_id bigint, anchor bigint, content bigint, start bigint, windows bigint, offset bigint"
_ODD = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)


class Spans:
    """Hashes of any stretches of a text's words; equal stretches have equal ones wherever they begin."""

    def __init__(self, hashes: np.ndarray) -> None:
        # Sums of words times powers, divided by the first power, do not depend on where a stretch begins.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_ODD, len(hashes)), dtype=np.uint64)])
        self.inverse = _powers(pow(_ODD, -1, 1 << 64), len(hashes))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content, first window, number of windows and anchor's place in the first one, of a text's segments."""
    count = len(hashes) - window + 1
    if count < 1:
        return tuple(np.array([], t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    runs = np.zeros(len(hashes) - ANCHOR_WORDS + 1, np.uint64)
    for i in range(ANCHOR_WORDS):
        runs = runs * np.uint64(_ODD) + hashes[i : i + len(runs)]
    runs = mixed(runs)
    least, width, wanted = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64), 1, window - ANCHOR_WORDS + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:count], least[wanted - width : wanted - width + count])
    anchors = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    sizes = np.diff(np.append(first, count))
    content = Spans(hashes).of(first, first + sizes + window - 1)
    return runs[anchors[first]], content, first, sizes, anchors[first] - first


def pieces(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, ...]:
    """What ``segments`` returns, for parts of a text cut where the anchor's place passes a multiple of ``width``.

    A piece's anchor is the hash of the words that all windows with their
    anchor in the same ``width`` places have in common.
    """
    counts = np.clip(np.minimum(counts, len(hashes) - window + 1 - starts), 0, None)  # texts may repeat an id
    part = np.repeat(np.arange(len(starts)), counts)
    within = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    slots = (offsets[part] - within) // width
    first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(slots, prepend=-1) != 0))
    sizes = np.diff(np.append(first, len(part)))
    begin, offset, slot = (starts[part] + within)[first], (offsets[part] - within)[first], slots[first]
    spans, shared = Spans(hashes), begin + offset - slot * width
    anchor = mixed(spans.of(shared, shared - width + 1 + window) + slot.astype(np.uint64))
    return anchor, spans.of(begin, begin + sizes + window - 1), begin, sizes, offset


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for each row of ``documents(doc_id, text)``.

    A word is removed if any ``window`` consecutive words around it also occur
    in a document with a smaller id; the digest is that of the kept words,
    joined by spaces.  ``window`` is 8 to 63.  Other columns are ignored.  NULL
    texts have no words.  Rows with a NULL id lose nothing.  Rows that repeat an
    id lose the words at all positions found for that id.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            yield from _part_rows(batch["doc_id"], [segments(hashes.of(split_words(t)), window) for t in batch["text"].to_pylist()])

    parts = stored(texts.where("doc_id IS NOT NULL").mapInArrow(cut, _PARTS), "segments")
    found, unlike = _settled(parts, window)
    width = window - ANCHOR_WORDS + 1
    while True:
        width = -(-width // 4)
        copies, unlike = _settled(stored(_cut_again(texts, unlike, window, width), "pieces"), window)
        common = unlike.groupBy("anchor").count().where(F.col("count") > ANCHOR_SEGMENTS).select("anchor")
        common = stored(common, "common")
        rare = stored(unlike.join(common, "anchor", "left_anti"), "rare")
        found = found.union(copies).union(_searched(texts, rare, window))
        if common.isEmpty():
            break
        unlike = stored(unlike.join(common, "anchor", "left_semi"), "unlike")

    removed = found.groupBy(F.col("doc_id").alias("of_id"))
    removed = removed.agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    rows = texts.join(removed, F.col("doc_id") == F.col("of_id"), "left").select("doc_id", "text", "starts", "ends")
    return rows.mapInArrow(_kept, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def _part_rows(ids: pa.Array, found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """The parts of each id's text as one batch of ``_PARTS``."""
    owners = np.repeat(ids.to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
    if len(owners):
        columns = [np.concatenate(parts).view(np.int64) for parts in zip(*found, strict=True)]
        names = ["doc_id", "anchor", "content", "start", "windows", "offset"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (owners.astype(np.int64), *columns)], names)


def _settled(parts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, start, end`` of parts that a smaller document holds whole, and one of each text that shares an anchor."""
    distinct = parts.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    distinct = stored(distinct, "distinct")
    copied = distinct.where("first <> last").drop("last")
    copies = parts.join(copied, ["anchor", "content"]).where("doc_id <> first")
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))

    shared = distinct.groupBy("anchor").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    unlike = distinct.join(shared.where("low <> high").select("anchor"), "anchor")
    unlike = parts.join(unlike.drop("last"), ["anchor", "content"]).where("doc_id = first")
    return copies, stored(unlike.select("anchor", "doc_id", "start", "windows", "offset"), "unlike")


def _cut_again(texts: DataFrame, parts: DataFrame, window: int, width: int) -> DataFrame:
    """The ``pieces`` of ``parts``."""
    wanted = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "offset")).alias("parts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text, parts in zip(batch["text"].to_pylist(), batch["parts"], strict=True):
                places = [parts.values.field(i).to_numpy() for i in range(3)]
                found.append(pieces(hashes.of(split_words(text)), *places, window, width))
            yield from _part_rows(batch["doc_id"], found)

    return texts.join(wanted, "doc_id").mapInArrow(cut, _PARTS)


def _searched(texts: DataFrame, unlike: DataFrame, window: int) -> DataFrame:
    """``doc_id, start, end`` of the windows of ``unlike`` segments that smaller documents hold."""
    shards = max(1, -(-unlike.count() // SHARD_SEGMENTS))
    wanted = unlike.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("parts"))

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "parts")), strict=True):
                words = hashes.of(split_words(text)) | np.uint64(1)
                rows += [
                    (p["anchor"] % shards, doc_id, p["start"], words[p["start"] :][: p["windows"] + window - 1].tobytes())
                    for p in parts
                ]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["shard", "doc_id", "start", "words"]
            )

    rows = texts.join(wanted, "doc_id").mapInArrow(extracted, "shard bigint, doc_id bigint, start bigint, words binary")

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(w, np.uint64) for w in shard["words"]]
        lengths = np.array([len(p) for p in parts])
        words = np.concatenate([np.append(p, np.uint64(0)) for p in parts])
        owners = np.repeat(shard["doc_id"].to_numpy(), lengths + 1)
        counts = np.maximum(lengths - window + 1, 0)
        begins = np.cumsum(lengths + 1) - lengths - 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(begins, counts) + within
        found = FMIndex(words, owners).found_earlier(words, starts, window, owners[starts])
        places = (np.repeat(shard["start"].to_numpy(), counts) + within)[found]
        return pd.DataFrame({"doc_id": owners[starts[found]], "start": places, "end": places + window})

    return rows.groupBy("shard").applyInPandas(search, "doc_id bigint, start bigint, end bigint")


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, digests = [], [], []
        for text, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends")), strict=True):
            words = split_words(text)
            kept, removed = words, 0
            if starts:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, np.minimum(starts, len(words)), 1)
                np.add.at(edges, np.minimum(ends, len(words)), -1)
                stays = np.cumsum(edges[:-1]) == 0
                kept = [words[i] for i in np.flatnonzero(stays)]
                removed = len(words) - len(kept)
            sizes.append(len(words))
            gone.append(removed)
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256"],
        )
