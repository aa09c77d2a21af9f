"""Whitening against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, x int"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("kind", ["random", "one large", "equal", "tied", "flat", "zero", "close"])
def test_leading_components(size, kind):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((3 * size, size))
    matrix = {
        "random": rows.T @ rows,
        "one large": rows.T @ rows + 1e4 * np.outer(rows[0], rows[0]),
        "equal": 3.0 * np.eye(size),
        "tied": np.diag([7.0] * min(size, 5) + [1.0] * (size - min(size, 5))),
        "flat": np.outer(rows[0], rows[0]),
        "zero": np.zeros((size, size)),
        "close": np.diag(1 + 1e-9 * np.arange(size)),
    }[kind]
    values, vectors = whitening.leading_components(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    scale = max(np.abs(expected).max(), 1e-300)
    assert np.abs(values - expected).max() <= 1e-11 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10 or kind == "close"
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-11 * scale


def _check(rows, vectors):
    """Compare results with numpy for ``vec_id: embedding`` pairs that take part."""
    grid = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in vectors]
    distinct = np.unique(np.stack([x for _, x in grid]), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, turns = np.linalg.eigh(np.atleast_2d(np.cov(distinct.T, bias=True)))
    order = np.argsort(values)[::-1][:4]
    want = {}
    for i, x in grid:
        for c, k in enumerate(order, start=1):
            want[i, c] = (int(((n * x - sums) ** 2).sum()), (x - sums / n) @ turns[:, k] / np.sqrt(values[k]), values[k] / values.sum())
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((i, c) for i, _ in grid for c in range(1, len(order) + 1))
    signs = {}
    for r in sorted(rows, key=lambda r: -abs(r.whitened)):
        deviation, value, share = want[r.vec_id, r.component]
        sign = signs.setdefault(r.component, np.sign(value * r.whitened))
        assert r.deviation == deviation
        assert abs(sign * r.whitened - value) < 1e-8
        assert abs(r.explained - share) < 1e-10
    return n


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_given_embeddings(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    valid = [(r.vec_id, r.embedding) for r in table if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    rows = queries.whitened_embeddings(spark, data_dir).collect()
    assert {r.n for r in rows} == {_check(rows, valid)}
    assert all(r.identity_error < 1e-9 for r in rows)


def test_odd_vectors_take_no_part(spark):
    good = [(n, [float(np.sin(n * k)) for k in (1, 2, 3)]) for n in range(12)]
    copies = [(99, good[0][1]), (3, good[3][1])]
    bad = [(50, None), (51, []), (52, [1.0, None, 2.0]), (53, [float("nan")] * 3), (54, [float("inf"), 0.0, 0.0]), (55, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in good + copies + bad], SCHEMA)
    x = whitening.grid_vectors(vectors)
    model = whitening.fit_whitening(x)
    assert model.count == 12
    _check(whitening.whiten(x, model).collect(), good + copies)


def test_no_variance_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    for vectors in (same, same.limit(0)):
        x = whitening.grid_vectors(vectors)
        assert whitening.whiten(x, whitening.fit_whitening(x)).collect() == []


def test_deviations_beyond_64_bits_are_null(spark):
    vectors = spark.createDataFrame([(1, [1e7, 0.0], 0), (2, [0.0, 0.0], 0), (3, [0.0, 1.0], 0)], SCHEMA)
    x = whitening.grid_vectors(vectors)
    got = {r.vec_id: r.deviation for r in whitening.whiten(x, whitening.fit_whitening(x)).collect()}
    assert got[1] is None and got[2] == int(256 * 1e7) ** 2 + 256**2
