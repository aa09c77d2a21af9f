"""Language identification with string kernels.

The kernel of two texts counts the character n-grams, of one to four
characters, that both hold, over the geometric mean of how many each holds.
Landmark texts span a Nyström approximation of that kernel, in which one
ridge regression for each language separates it from the others.  As the
kernel is a product of presence vectors, the landmarks' weights fold into one
matrix of n-grams by languages, and a batch of texts is scored by one product
of its presence vectors with that matrix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDERS = (1, 2, 3, 4)
_BITS = 17
_BINS = len(ORDERS) << _BITS
_SLICE = 1 << 14
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
UNDETERMINED = "und"


class Presence:
    """Which n-grams a text holds, as bins of a fixed table."""

    def __init__(self) -> None:
        self.seen = np.zeros(_BINS, bool)

    def of(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        key = np.zeros(len(points), np.uint32)
        for i, order in enumerate(ORDERS):
            if len(points) < order:
                break
            key = key[: len(points) - order + 1] + points[order - 1 :] * _MULTIPLIERS[i]
            self.seen[((key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BITS)) + (i << _BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


class LanguageModel:
    """Languages and the weight of each n-gram bin for each of them."""

    def __init__(self, languages: list[str], weights: np.ndarray) -> None:
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, held: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
        """Learn from labelled texts, each a row of ``held`` with a bit for each bin; evenly spaced ones are landmarks."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((_BINS, 0), np.float32))
        norms = np.sqrt(np.maximum(1, [np.bitwise_count(bits).sum() for bits in held])).astype(np.float32)
        texts = np.arange(len(held))
        chosen = np.unique(np.linspace(0, len(held) - 1, landmarks).astype(int))

        def vectors(of: np.ndarray, start: int) -> np.ndarray:
            """The texts' unit vectors of presence in the bins from ``start`` on, ``_SLICE`` of them."""
            return np.unpackbits(held[of, start // 8 : (start + _SLICE) // 8], axis=1) / norms[of, None]

        # Slices of the bins, summed up, keep the vectors of all texts out of memory.
        between = np.zeros((len(texts), len(chosen)))
        for start in range(0, _BINS, _SLICE):
            part = vectors(texts, start)
            between += part @ part[chosen].T
        wanted = np.array([[language == name for name in names] for language in languages], float)
        # The ridge penalises the functions' norm in the kernel's own space.
        left = between.T @ between + ridge * between[chosen] + 1e-6 * np.eye(len(chosen))
        factors = np.linalg.solve(left, between.T @ wanted).astype(np.float32)
        return cls(names, np.concatenate([vectors(chosen, start).T @ factors for start in range(0, _BINS, _SLICE)]))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        presence = Presence()
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and self.languages and regex.search(r"\p{L}", t)]
        for i in known:
            found = presence.of(texts[i])
            score = self.weights[found].sum(axis=0) / np.sqrt(len(found))
            best = int(score.argmax())
            names[i], scores[i] = self.languages[best], min(1.0, max(0.0, float(score[best])))
        return names, scores


def fit_languages(
    labelled: DataFrame, texts_per_language: int = 250, landmarks: int = 400, ridge: float = 0.1, seed: int = 0
) -> LanguageModel:
    """Learn from at most ``texts_per_language`` texts, seeded by id, of each language of ``labelled(doc_id, text, lang)``.

    Rows without a language or a text teach nothing.  Without any other rows
    the model knows no language.  Equal rows teach once, but each takes a place.

    The rows are chosen by id and hash alone.  Only the chosen texts are then
    read, and of each, whatever its length, the driver gets a bit for each bin.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    rows = rows.select("lang", F.xxhash64("doc_id", F.lit(seed)).alias("draw"), F.xxhash64("text").alias("content"), "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "content"))
    chosen = rows.drop("text").withColumn("place", place).where(F.col("place") <= texts_per_language)
    chosen = chosen.groupBy("lang", "draw", "content").agg(F.min("place").alias("place"))
    # At most texts_per_language short rows for each language, so the texts stay where they are.
    texts = rows.join(F.broadcast(chosen), ["lang", "draw", "content"]).select("lang", "place", "text")
    texts = texts.dropDuplicates(["lang", "place"])

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = Presence()
        for batch in batches:
            bits = []
            for text in batch["text"].to_pylist():
                held = np.zeros(_BINS, bool)
                held[presence.of(text)] = True
                bits.append(zlib.compress(np.packbits(held).tobytes(), 1))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["place"], pa.array(bits, pa.binary())], ["lang", "place", "bits"]
            )

    sample = texts.mapInArrow(present, "lang string, place int, bits binary").orderBy("place", "lang").collect()
    held = np.zeros((len(sample), _BINS // 8), np.uint8)
    for row, r in zip(held, sample, strict=True):
        row[:] = np.frombuffer(zlib.decompress(r.bits), np.uint8)
    return LanguageModel.fit(held, [r.lang for r in sample], landmarks, ridge)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``documents(doc_id, text)``; other columns are ignored.

    The score, 0 to 1, is the winning regression's value.  Texts that are NULL
    or hold no letter get ``und`` and 0; ties go to the language first by name.
    """

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")
