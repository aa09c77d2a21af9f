"""Whitening of embeddings: their leading components, each scaled to a variance of one.

Entries are first put on a grid of 1/256, which makes sums exact.  The mean and the
covariance are those of the distinct grid vectors, so that copies weigh nothing.
Tasks add up their own rows and only these sums meet.

The leading components come from FEAST's contour integration on the covariance
matrix, whose size depends on the vectors' length alone.  The inertia of shifted
matrices counts eigenvalues above a shift and so brackets those wanted.  Solves at
complex points on a circle around that interval project a few start vectors onto
their eigenvectors, Rayleigh-Ritz separates these, and the count shows that none is
missed.

Results: a vector that is NULL, empty or holds a NULL or non-finite entry takes no
part, nor does one of another length than most (of equally common lengths, the
longest counts).  Repeated rows give repeated results.  Components without variance
are left out, so there is no result when all vectors are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored

GRID = 256
# A component whose share of the variance is smaller than this is rounding noise.
LEAST_SHARE = 1e-12
_LONGEST = float(2**63)
_BATCH_ENTRIES = 1 << 20


# ------------------------------------------------------------------- components
def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its shifted elimination."""
    rest = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift), np.finfo(float).tiny)
    above = 0
    for n in range(len(rest)):
        pivot = rest[n, n]
        if abs(pivot) < least:
            pivot = -least  # as if the shift were a rounding error higher
        above += pivot > 0
        below = rest[n + 1 :, n]
        rest[n + 1 :, n + 1 :] -= np.outer(below, below / pivot)
    return above


def _next_interval(matrix: np.ndarray, found: int, high: float) -> tuple[float, float, int]:
    """An interval around the largest eigenvalues after the first ``found``, and how many it holds.

    All others lie farther from it than it is wide, unless rounding hides the gap.  None lies between
    ``high`` and the first ``found``.
    """
    low = -1.001 * np.abs(matrix).sum(axis=1).max()
    inside = len(matrix)
    while high - low > 1e-13:
        width = high - low
        if count_above(matrix, low - width) == inside and count_above(matrix, high + width) == found:
            break
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above > found:
            low, inside = middle, above
        else:
            high = middle
    return low, high, inside - found


def _project(matrix: np.ndarray, low: float, high: float, count: int, points: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors, of which there are ``count``."""
    size, width = len(matrix), high - low
    centre, radius = (low + high) / 2, 0.75 * width
    at, weights = np.polynomial.legendre.leggauss(points)
    angles = np.pi / 2 * (at + 1)  # the upper half circle; the lower one is its mirror image
    basis = np.random.default_rng(7).standard_normal((size, min(size, 2 * count + 8)))
    for _ in range(rounds):
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, weights, strict=True):
            step = radius * np.exp(1j * angle)
            projected += weight / 2 * (step * np.linalg.solve((centre + step) * np.eye(size) - matrix, basis)).real
        basis, _ = np.linalg.qr(projected)
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turns
        inside = np.flatnonzero(np.abs(values - centre) <= radius)[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if len(inside) == count and error < 1e-14 * max(size, 10):
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{len(inside)} of {count} components found, to within {error:.1e}")


def leading_components(matrix: np.ndarray, wanted: int, points: int = 8, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    wanted = min(wanted, size)
    scale = np.abs(matrix).sum(axis=1).max()
    if not scale:
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    matrix, high = matrix / scale, 1.001
    values, vectors = np.zeros(0), np.zeros((size, 0))
    while len(values) < wanted:
        low, upper, count = _next_interval(matrix, len(values), high)
        more, found = _project(matrix, low, upper, count, points, rounds)
        values, vectors, high = np.append(values, more), np.hstack([vectors, found]), low
    return values[:wanted] * scale, vectors[:, :wanted]


# ----------------------------------------------------------------------- on Spark
@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors tell: their number, sums, total variance, and the leading components."""

    count: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    components: np.ndarray
    identity_error: float


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` of the vectors that take part, with entries as whole multiples of the grid."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    valid = rows.where((F.size("x") > 0) & finite)
    lengths = valid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    same = valid.where(F.size("x") == (lengths["length"] if lengths else 0))
    return same.select("vec_id", F.transform("x", lambda c: F.floor(c * GRID).cast("bigint")).alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of a bounded number of entries, with their vectors as the rows of a matrix."""
    for whole in batches:
        rows = 1 if not whole.num_rows else max(_BATCH_ENTRIES * whole.num_rows // max(len(whole["x"].flatten()), 1), 1)
        for start in range(0, whole.num_rows, rows):
            batch = whole.slice(start, rows)
            yield batch, batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(rows: DataFrame, part: str) -> dict[int, np.ndarray]:
    """Add up arrays of numbers by ``row``; their number is bounded by the length of the vectors."""

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"].iloc[:1], "part": [np.sum(np.stack(group["part"].to_numpy()), axis=0)]})

    total = rows.groupBy("row").applyInPandas(added, f"row int, part array<{part}>")
    return {r["row"]: np.array(r["part"]) for r in total.collect()}


def _row_batch(parts: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    arrays = [pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(kind))]
    return pa.RecordBatch.from_arrays(arrays, names=["row", "part"])


def _products(fit: DataFrame, mean: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """The sum over all vectors of their products with themselves, centred and, if given, turned first."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, matrix in _matrices(batches):
            centred = matrix - mean
            centred = centred if turn is None else centred @ turn
            total = total + centred.T @ centred
        if not np.isscalar(total):
            yield _row_batch(total, pa.float64())

    rows = _total(fit.mapInArrow(partial, "row int, part array<double>"), "double")
    return np.stack([rows[n] for n in range(len(rows))])


def fit_whitening(x: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from the distinct vectors of ``grid_vectors``; None if there is none."""
    fit = stored(x.select("x").distinct(), "distinct")

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, matrix in _matrices(batches):
            total = total + np.append(matrix.sum(axis=0), len(matrix))
        if not np.isscalar(total):
            yield _row_batch(total[None, :], pa.int64())

    sums = _total(fit.mapInArrow(partial, "row int, part array<bigint>"), "bigint")
    if not sums:
        return None
    *totals, count = sums[0].tolist()
    mean = np.array([s / count for s in totals])
    covariance = _products(fit, mean) / count
    variance = float(np.trace(covariance))
    values, vectors = leading_components(covariance, components)
    kept = values > LEAST_SHARE * variance
    values, vectors = values[kept], vectors[:, kept]
    error = 0.0
    if len(values):
        error = float(np.abs(_products(fit, mean, vectors / np.sqrt(values)) / count - np.eye(len(values))).max())
    return Whitening(count, np.array(totals), variance, values, vectors, error)


def whiten(x: DataFrame, model: Whitening | None) -> DataFrame:
    """Each vector's value on each component: ``vec_id, component`` (from 1)``, deviation, whitened, explained``.

    ``deviation`` is the squared distance from the mean, in units of the grid times
    the number of distinct vectors, so that it is a whole number; NULL if it
    exceeds 64 bits.  ``explained`` is the component's share of the variance.
    """
    kind = x.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation bigint, whitened double, explained double"
    if model is None or not len(model.values):
        return x.sparkSession.createDataFrame([], schema)
    count, sums, number = model.count, model.sums, len(model.values)
    turn, explained = model.components / np.sqrt(model.values), model.values / model.variance

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches):
            apart = matrix * count - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < _LONGEST * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits)
            each = np.repeat(np.arange(len(matrix)), number)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(matrix))),
                    deviation.take(pa.array(each)),
                    pa.array(((matrix - sums / count) @ turn).ravel()),
                    pa.array(np.tile(explained, len(matrix))),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return x.mapInArrow(whitened, schema)
