"""Scoring texts with an n-gram model by deleted interpolation.

The probability of a token mixes the maximum-likelihood estimates of its
1-gram to n-gram and a smoothed base.  The weights depend on how often the
longest context occurred.  They are learned by expectation maximisation: part
of the training documents is held out, and the estimates from the others show
how well each order predicts it.

Documents are dealt into chunks.  A chunk asks for the counts of its distinct
n-grams, sorted and packed by range of hashes; each range adds up what all
chunks hold of it and answers each chunk in the order of its question.  So an
n-gram crosses the network once for each chunk that has it, not for each use,
and no task needs the model as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored
from ledgerlake.llm.words import WordHashes, mixed, split_words

CHUNK_CHARACTERS = 1 << 23
#: Contexts seen 0, 1, 2-3, 4-7, ... times have weights of their own.
BUCKETS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x1D8E4E27C47D124F)
_STEPS = 4  # of a power of two, for the ratios that the weights are learned from
_RANGE = 40


def score_texts(
    documents: DataFrame, order: int = 2, smoothing: float = 0.1, held_out_share: int = 10, rounds: int = 50
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``documents(doc_id, text, learn)``.

    The model learns from rows where ``learn`` is true; one in
    ``held_out_share`` of them teaches the weights.  Tokens are words in lower
    case (A-Z) and an end for each text; NULL texts are empty.  Scores are
    log10 probabilities: ``base_score`` of the smoothed 1-grams alone,
    ``score`` of the mixture.  ``n_known`` tokens occurred in the training
    texts.  Other columns are ignored.
    """
    rows = documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")
    )
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = -(-size // CHUNK_CHARACTERS) + 1
    # Texts that teach the weights have chunks of their own, so that only these are read again for it.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(held_out_share))
    teaches = F.col("learn") & (draw == 0)
    own = max(1, chunks // held_out_share)
    spread = F.xxhash64(F.lit(1), "doc_id", F.length("text"))
    chunk = F.when(teaches, F.pmod(spread, F.lit(own))).otherwise(F.lit(own) + F.pmod(spread, F.lit(chunks)))
    rows = rows.withColumn("chunk", chunk)

    def asked(chunk: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(chunk["text"], order)
        learned = np.repeat(chunk["learn"].to_numpy(bool), grams.sizes)
        keys, places = np.unique(np.concatenate(grams.keys), return_inverse=True)
        counts = np.bincount(places, np.tile(learned, order), len(keys)).astype(np.uint32)
        cuts = np.searchsorted(keys, _range_starts(chunks))
        return pd.DataFrame(
            {
                "chunk": chunk["chunk"].iloc[0],
                "part": np.arange(chunks),
                "teaches": bool(chunk["chunk"].iloc[0] < own),
                "keys": [_packed(k) for k in np.split(keys, cuts[1:])],
                "counts": [_packed(c) for c in np.split(counts, cuts[1:])],
            }
        )

    questions = rows.groupBy("chunk").applyInPandas(
        asked, "chunk bigint, part bigint, teaches boolean, keys binary, counts binary"
    )

    def answered(part: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpacked(k, np.uint64) for k in part["keys"]]
        counts = [_unpacked(c, np.uint32) for c in part["counts"]]
        every, places = np.unique(np.concatenate(keys), return_inverse=True)
        main = np.repeat(~part["teaches"].to_numpy(bool), [len(k) for k in keys])
        counts = np.concatenate(counts)
        total = np.bincount(places, counts, len(every)).astype(np.uint32)
        without = np.bincount(places, counts * main, len(every)).astype(np.uint32)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        kinds = every & np.uint64(3)
        single = (kinds == 1) & (total > 0)
        return pd.DataFrame(
            {
                "chunk": part["chunk"],
                "part": part["part"],
                "total": [_packed(total[p]) for p in np.split(places, ends)],
                "main": [_packed(without[p]) if t else b"" for p, t in zip(np.split(places, ends), part["teaches"], strict=True)],
                "tokens": int(total[single].sum()),
                "types": int(single.sum()),
                "main_tokens": int(without[single].sum()),
            }
        )

    fields = "chunk bigint, part bigint, total binary, main binary, tokens bigint, types bigint, main_tokens bigint"
    answers = stored(questions.groupBy("part").applyInPandas(answered, fields), "counts")
    sizes = answers.groupBy("part").agg(*(F.max(c).alias(c) for c in ("tokens", "types", "main_tokens")))
    tokens, types, main_tokens = (x or 0 for x in sizes.agg(F.sum("tokens"), F.sum("types"), F.sum("main_tokens")).first())

    def estimates(chunk: pd.DataFrame, answer: pd.DataFrame, column: str, all_tokens: int) -> tuple:
        """Each token's count, its context's bucket, and its estimates by order, the base first."""
        grams = Grams(chunk["text"], order)
        keys, places = np.unique(np.concatenate(grams.keys), return_inverse=True)
        counts = np.concatenate([_unpacked(c, np.uint32) for c in answer.sort_values("part")[column]])
        counts = counts[places].reshape(order, -1).astype(float)
        base = (counts[0] + smoothing) / (all_tokens + smoothing * (types + 1))
        parts, context = [base, counts[0] / max(all_tokens, 1)], np.full(len(base), float(all_tokens))
        for n in range(1, order):
            context = grams.context_counts(counts[n - 1], n)
            parts.append(np.divide(counts[n], context, out=np.zeros(len(base)), where=context > 0))
        bucket = np.minimum(np.frexp(context)[1], BUCKETS - 1)
        return grams, counts[0], bucket, np.stack(parts)

    def ratios(chunk: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        if not len(chunk):
            return pd.DataFrame({"code": [], "times": []})
        _, _, bucket, parts = estimates(chunk, answer, "main", main_tokens)
        with np.errstate(divide="ignore"):
            steps = np.clip(np.rint(np.log2(parts[1:] / parts[0]) * _STEPS), -_RANGE * _STEPS, _RANGE * _STEPS).astype(np.int64)
        code = bucket.astype(np.int64)
        for row in steps:
            code = code * (2 * _RANGE * _STEPS + 1) + row + _RANGE * _STEPS
        codes, times = np.unique(code, return_counts=True)
        return pd.DataFrame({"code": codes, "times": times})

    teachers = rows.where(F.col("chunk") < own).groupBy("chunk")
    learned = teachers.cogroup(answers.where(F.col("chunk") < own).groupBy("chunk")).applyInPandas(
        ratios, "code bigint, times bigint"
    )
    weights = mixture_weights(learned.groupBy("code").agg(F.sum("times").alias("times")).toPandas(), order, rounds)

    def scored(chunk: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        grams, counts, bucket, parts = estimates(chunk, answer, "total", tokens)
        mixture = np.einsum("ij,ji->i", weights[bucket], parts)
        return pd.DataFrame(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": grams.sizes,
                "n_known": grams.summed(counts > 0).astype(np.int64),
                "train_tokens": tokens,
                "base_score": grams.summed(np.log10(parts[0])),
                "score": grams.summed(np.log10(mixture)),
            }
        )

    result = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(scored, result)


class Grams:
    """Keys of the n-grams that end at each token of a chunk's texts; the last two bits tell their length."""

    def __init__(self, texts: pd.Series, order: int) -> None:
        hashes = WordHashes()
        tokens = [np.append(hashes.of(split_words(t, lower=True)), _END) for t in texts]
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate(tokens)
        self.keys, key = [], np.zeros(len(words), np.uint64)
        self.depth = np.arange(len(words)) - np.repeat(self.starts, self.sizes)
        for n in range(order):
            # Before its first word a text has the end of another one.
            back = np.where(self.depth >= n, np.roll(words, n), _END)
            key = mixed(key * _ODD + back)
            self.keys.append((key & ~np.uint64(3)) | np.uint64(n + 1))

    def context_counts(self, counts: np.ndarray, length: int) -> np.ndarray:
        """For each token, how often the ``length`` tokens before it occurred, given counts by last token."""
        before = np.roll(counts, 1)
        if len(self.starts):
            # Each text's first token follows an end, and so many ends there were as texts.
            before[self.starts] = counts[self.starts + self.sizes - 1] if length == 1 else 0
        return before

    def summed(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), self.starts)


def mixture_weights(ratios: pd.DataFrame, order: int, rounds: int) -> np.ndarray:
    """Weights of the base and each order for each bucket, by expectation maximisation over counted ratios."""
    base = 2 * _RANGE * _STEPS + 1
    code, times = ratios["code"].to_numpy(np.int64), ratios["times"].to_numpy(float)
    parts = [np.ones(len(code))]
    for _ in range(order):
        code, step = np.divmod(code, base)
        parts.insert(1, np.where(step > 0, 2.0 ** ((step - _RANGE * _STEPS) / _STEPS), 0.0))
    parts = np.stack(parts, axis=1)
    weights = np.full((BUCKETS, order + 1), 1 / (order + 1))
    for bucket in range(BUCKETS):
        own, often = parts[code == bucket], times[code == bucket]
        for _ in range(rounds if len(own) else 0):
            share = own * weights[bucket]
            share *= (often / share.sum(axis=1))[:, None]
            weights[bucket] = np.maximum(share.sum(axis=0) / often.sum(), 1e-6)
            weights[bucket] /= weights[bucket].sum()
    return weights


def _range_starts(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, of differences if the values rise, so that they compress."""
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if kind is np.uint64 else values
