"""Whitened components against plain double-precision algebra, with clustered eigenvalues and odd rows."""

import math

import numpy as np
import pytest

from reelstats.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def _matrix(values, seed=1):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.geomspace(1e-9, 1e4, 40), [5.0] * 40, [3.0] * 10 + [3.0 + 1e-9] * 5 + [1.0, 0.5, 0, 0, 0],
    3 + 1e-8 * np.arange(30), [2.0], [0.0, 0.0]])
def test_eigenvectors_are_right_to_double_precision(values):
    matrix = _matrix(np.array(values))
    matrix = (matrix + matrix.T) / 2
    found, axes = refined_eigenvectors(matrix)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(axes.T @ axes - np.eye(len(axes))).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * size * len(axes)
    assert np.abs(found - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-13 * size * len(axes)


def test_components_of_odd_vectors(spark):
    rng = np.random.default_rng(3)
    good = rng.normal(size=(300, 12)) @ np.diag([9, 5, 4, 3, 2, 1, 1, 1, .5, .2, .1, .1])
    good[7] = good[8]
    rows = [(i, [float(c) for c in v], "x", 1) for i, v in enumerate(good.astype(np.float32))]
    bad = [None, [], [1.0], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    frame = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(bad)] + [rows[5], (None, *rows[6][1:])], SCHEMA)
    got = whiten(frame.repartition(5)).collect()
    kept = [*range(300), 5, 6]
    x = np.floor(1024 * good.astype(np.float32).astype(float)[kept]).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 8 * n and {r["n"] for r in got} == {n} and {r["component"] for r in got} == set(range(1, 9))
    want = centred @ axes / np.sqrt(values)
    by_key = {(r["vec_id"], r["component"]): r for r in got}
    for c in range(1, 9):
        turn = math.copysign(1, by_key[0, c]["whitened"] * want[0, c - 1])
        for i in range(300):
            r = by_key[i, c]
            assert abs(r["whitened"] * turn - want[i, c - 1]) < 1e-8
            assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total))
            assert math.isclose(r["explained"], values[c - 1] / values.sum(), rel_tol=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(3)], SCHEMA)
    rows = whiten(same).collect()
    assert len(rows) == 6
    assert {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in rows} == {(0, None, None, 0.0)}
    assert whiten(same.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "x", 1)], SCHEMA)).count() == 0
