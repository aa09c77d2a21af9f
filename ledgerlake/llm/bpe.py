"""Byte-pair encoding and decoding as streaming transducers.

A merge can change a token only if the bytes after it allow another merge, and
such an effect moves to the left only along merges of rising rank.  The
longest such chain bounds how many bytes after a token can matter: the merge
list's sufficient lookahead.  A long run of bytes is therefore encoded through
a window of a few lookaheads, emitting each token once so many bytes follow
it; memory does not grow with the text.  Short runs, which are most words, fit
in one window and are remembered.

Decoding turns ids into bytes and bytes into text with a decoder that keeps an
unfinished character until its last byte arrives.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space before a visible character always begins a new run, so texts may be cut there first.
WORD_STARTS = re.compile(r"(?= \S)")
#: Runs remembered since the last change of tables, and rows in memory at once.
_REMEMBERED, _ROWS = 1 << 18, 256
_KEPT = "_ledgerlake_encoder"
_DECODED_AT_ONCE = 1 << 14


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary with its merge list; ``definition`` is the text of its ``tokenizer.json`` file."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        symbols = byte_symbols()
        ids = {bytes(symbols[c] for c in token): i for token, i in content["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = [tuple(bytes(symbols[c] for c in part) for part in m) for m in merges]
        self.single = [ids[bytes([b])] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
        self.texts = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.lookahead = sufficient_lookahead(pairs)

    def merged(self, run: bytes) -> list[int]:
        """Tokens of a whole run of bytes: merge the pair of lowest rank, leftmost first, until none is left."""
        tokens = [self.single[b] for b in run]
        rank, never = self.ranks.get, len(self.joined)
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.joined[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
        return tokens

    def encode_run(self, run: bytes) -> Iterator[int]:
        """Tokens of a run of any length, each as soon as the bytes that follow can no longer change it."""
        window = 4 * self.lookahead
        if len(run) <= window:
            yield from self.merged(run)
            return
        start = 0
        while start < len(run):
            end = start + window
            for token in self.merged(run[start:end]):
                after = start + len(self.texts[token])
                if end < len(run) and after > end - self.lookahead:
                    break
                yield token
                start = after


def sufficient_lookahead(pairs: list[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token can decide whether the merge list ends it there.

    Let two inputs agree up to some byte.  Applying a merge of ``left`` and
    ``right`` can move the end of their common tokens back over a ``left``.  A
    later merge moves it further only if its ``right`` begins with that
    ``left``, so the furthest move is a longest path over the merges by rank.
    """
    furthest: dict[bytes, int] = {}
    for left, right in pairs:
        earlier = max((furthest.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        furthest[left] = max(furthest.get(left, 0), len(left) + earlier)
    return max((len(a) + len(b) for a, b in pairs), default=1) + max(furthest.values(), default=0)


class Encoder(dict):
    """Encodes texts to ids, packed as little-endian unsigned 32-bit numbers.

    Remembers short runs.  A full table makes way for a new one, which takes
    over the runs that are still in use.
    """

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.pairs = pairs
        self.runs = regex.compile(SPLIT).findall
        marks = "|".join(map(regex.escape, sorted(pairs.added, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None

    def __missing__(self, word: str) -> bytes:
        packed = self.earlier.pop(word, None)
        if packed is None:
            runs = self.runs(word)
            if len(runs) > 1:
                return b"".join(map(self.__getitem__, runs))
            tokens = list(self.pairs.encode_run(word.encode()))
            packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(word) <= 64:
            if len(self) >= _REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if not self.marks or not any(mark in text for mark in self.pairs.added):
            return self._without_marks(text)
        return b"".join(
            np.array([self.pairs.added[part]], "<u4").tobytes() if i % 2 else self._without_marks(part)
            for i, part in enumerate(self.marks.split(text))
        )

    def _without_marks(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD_STARTS.split(text)))


def shared_encoder(definition: str) -> Encoder:
    """The encoder of a process, which keeps its remembered words from one task to the next.

    It is kept among the process's modules, as each task gets new copies of this library's functions and globals.
    """
    kept = sys.modules.setdefault(_KEPT, ModuleType(_KEPT))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, Encoder(BytePairs(definition))
    return kept.encoder


def decode(packed: bytes, texts: dict[int, bytes]) -> str:
    """The text of packed ids; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
    ids = np.frombuffer(packed, "<u4")
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    parts = []
    for start in range(0, len(ids), _DECODED_AT_ONCE):
        some = ids[start : start + _DECODED_AT_ONCE].tolist()
        parts.append(decoder.decode(b"".join([texts.get(i, b"") for i in some])))
    return "".join(parts) + decoder.decode(b"", final=True)


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, token_ids`` for each row of ``documents(doc_id, text)``; other columns are ignored.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit numbers.  NULL
    and empty texts have none.  The vocabulary's added tokens are recognised
    where a text holds them.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(definition).encode
        for batch in in_parts(batches):
            ids = [encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(encoded, "doc_id bigint, token_ids binary")


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, token_ids, text`` for each row of ``encoded(doc_id, token_ids)``; NULL ids give an empty text."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = shared_encoder(definition).pairs.texts
        for batch in in_parts(batches):
            found = pa.array([decode(ids or b"", texts) for ids in batch["token_ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["token_ids"], found], ["doc_id", "token_ids", "text"]
            )

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(decoded, "doc_id bigint, token_ids binary, text string")
