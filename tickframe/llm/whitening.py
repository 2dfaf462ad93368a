"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums up the covariance of the distinct vectors.  Its eigenvectors are
found in single precision first and then corrected in double precision by
Ogita-Aishima steps, which consist of matrix products alone; eigenvectors whose
eigenvalues lie too close together to be told apart that way are separated by
solving the small problem that they span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickframe.llm.storage import map_texts, saved

#: Steps of the embedding grid per unit.
GRID = 256
#: Eigenvalues below this part of the largest one are rounding errors of the covariance.
NEGLIGIBLE = 1e-12
#: Eigenvalues this near to each other, as part of the largest, are always told apart by solving their own problem.
NEAR = 1e-8
_LONG_MAX = (1 << 63) - 1


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Groups of two and more positions whose sorted values follow each other within ``gap``."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix in double precision."""
    matrix = np.asarray(matrix, np.float64)
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    a = matrix / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    unit, size, last = np.eye(len(a)), np.linalg.norm(a, 2), np.inf
    for _ in range(steps):
        residual = unit - vectors.T @ vectors
        product = vectors.T @ a @ vectors
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(residual))
        off = product - np.diag(values)
        gap = max(2 * (np.linalg.norm(off, 2) + size * np.linalg.norm(residual, 2)), NEAR * size)
        groups = _clusters(values, gap)
        apart = values[None, :] - values[:, None]
        together = unit > 0
        for group in groups:
            together[np.ix_(group, group)] = True
        correction = np.where(together, residual / 2, (product + values[None, :] * residual) / np.where(together, 1, apart))
        vectors = vectors + vectors @ correction
        for group in groups:
            basis = np.linalg.qr(vectors[:, group])[0]
            centre = values[group].mean()
            inner = basis.T @ (a @ basis - centre * basis)
            vectors[:, group] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        change = np.abs(correction).max(initial=0.0)
        if change > last / 2:
            break  # only rounding errors are left
        last = change
    vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What turns grid vectors into whitened components."""

    n: int
    sums: list[int]
    variance: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``."""
        return (x - np.array([s / self.n for s in self.sums])) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n * x - sums) ** 2`` of every row; None if it needs more than 64 bits."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest ** 2 * x.shape[1] <= _LONG_MAX else object
        exact = ((x.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()
        return [v if v <= _LONG_MAX else None for v in exact]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` with ``x`` the grid position of every usable vector.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do those whose length differs from that of most vectors.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID))
    placed = saved(vectors.where(finite).select("vec_id", x.alias("x")), "grid-vectors")
    usual = placed.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return placed.where(F.size("x") == (usual["length"] if usual else 0))


def _products(points: DataFrame, length: int, transformed) -> np.ndarray:
    """Sum over all rows of the outer product of ``transformed(x)`` with itself, a matrix of ``length`` rows."""

    def work(batches):
        total = np.zeros((length, length))
        for batch in batches:
            rows = transformed(_matrix(batch["x"]))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length * length, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = map_texts(points.select("x"), work, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(length * length)
    for cell, value in cells.collect():  # one row per pair of dimensions
        out[cell] = value
    return out.reshape(length, length)


def fit(points: DataFrame, components: int) -> tuple[Whitening | None, float | None]:
    """The whitening of the distinct ``x`` in ``points`` and the largest error of the covariance it leaves.

    Both are None where nothing varies.
    """
    distinct = saved(points.select("x").distinct(), "distinct-vectors")
    totals = (distinct.select(F.posexplode("x").alias("dimension", "value")).groupBy("dimension")
              .agg(F.count("*").alias("n"), F.sum("value").alias("total")).orderBy("dimension").collect())
    if not totals:
        return None, None
    n, sums = totals[0]["n"], [row["total"] for row in totals]
    mean = np.array([s / n for s in sums])
    covariance = _products(distinct, len(sums), lambda x: x - mean) / n
    values, vectors = refined_eigenvectors(covariance)
    used = values[:components] > NEGLIGIBLE * max(values[0], 0)
    model = Whitening(n, sums, float(np.trace(covariance)), values[:components][used], vectors[:, :components][:, used])
    if not used.any():
        return None, None
    left = _products(distinct, int(used.sum()), model.apply) / n
    return model, float(np.abs(left - np.eye(len(left))).max())


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every usable row of ``vectors``.

    ``vectors`` holds ``vec_id, embedding``.  Components are numbered from 1 by
    falling variance and fitted on the distinct vectors, ``n`` in number, after
    rounding down to a grid of 1/256.  ``deviation`` is ``n**2`` times the squared
    distance from the mean in grid steps, exact, and null beyond 64 bits.
    ``explained`` is the component's share of the variance, ``identity_error``
    how far the covariance of the result is from the identity.

    Rows with equal ids or vectors each get their own result.  There are no
    more components than directions in which the vectors vary, so none for a
    single vector or an empty table.
    """
    points = grid_vectors(vectors)
    model, error = fit(points, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    count, explained = len(model.values), model.values / model.variance

    def work(batches):
        for batch in batches:
            x = _matrix(batch["x"])
            rows = len(x)
            ids = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(ids), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, model.n)), pa.array(model.deviations(x), pa.int64()).take(ids),
                pa.array(model.apply(x).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_texts(points, work, schema)
