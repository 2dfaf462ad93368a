"""Whitening against plain numpy in double precision, and its steps on hard matrices.  All vectors are made up for the tests."""

import math
import os

import numpy as np
import pytest

from tickframe.llm import queries, whitening
from tickframe.sources.tables import read_table


def check(rows, given, components=4):
    """Compare result rows with what numpy gives for ``given`` (id, vector or None)."""
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in given if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in kept}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    cov = centred.T @ centred / n
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = {}
    for r in rows:
        found.setdefault(r["vec_id"], []).append(r)
    assert sorted(found) == sorted({i for i, _ in kept})
    signs = {}
    for i, x in kept:
        own = sorted(found[i], key=lambda r: r["component"])
        assert [r["component"] for r in own] == list(range(1, min(components, len(cov)) + 1))
        for r in own:
            k = r["component"] - 1
            want = float((np.array(x, float) - (sums / n).astype(float)) @ vectors[:, k] / math.sqrt(values[k]))
            sign = signs.setdefault(k, 1 if want * r["whitened"] >= 0 else -1) if abs(want) > 1e-6 else signs.get(k, 1)
            assert abs(sign * r["whitened"] - want) < 1e-9
            assert r["n"] == n and r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
            assert abs(r["explained"] / (values[k] / np.trace(cov)) - 1) < 1e-9
            assert r["identity_error"] < 1e-9


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    given = list(enumerate([*vectors, *vectors[:50], None, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] * 6, [-0.0] * 6]))
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in given], "vec_id long, embedding array<float>, x string, n int")
    check(whitening.whitened(table).collect(), given)


def test_given_vectors_match_numpy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given = [(r["vec_id"], r["embedding"]) for r in read_table(spark, root, "embeddings").collect()]
    check(queries.whiten_vectors(spark, root).collect(), given)


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 50), np.repeat([5.0, 3.0, 1.0], 10), 1 + 1e-9 * np.arange(20), np.array([1e8, 1 + 1e-7, 1, 1e-3, 1e-3 + 1e-12]),
    np.concatenate([[100.0], 1 + 1e-5 * np.arange(30)])])
def test_eigenvectors_reach_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    found, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    size = values.max()
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])] * 3):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).count() == 0
    # One direction of variation gives one component; a vector of another length takes no part; a missing id stays missing.
    line = [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (None, [3.0, 3.0]), (4, [1.0])]
    got = whitening.whitened(spark.createDataFrame(line, schema)).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in got) == [(0, 1, 3), (1, 1, 3), (2, 1, 3)]


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(1 << 30, [0, 0], 1.0, np.ones(1), np.ones((2, 1)))
    assert model.deviations(np.array([[1 << 10, 0], [1, 1]])) == [None, 2 << 60]
