"""Whitening of embeddings with principal components to double precision.

The covariance matrix is never formed. Jacobi-Davidson needs only products of it
with a few vectors, each of which is one pass over the rows: every task centres
its vectors, multiplies, and sends on one small matrix.

Each round solves the problem within a small subspace (Rayleigh-Ritz), locks the
leading pairs whose residual is down to rounding error, and widens the subspace
by approximate solutions of the correction equation. Those come from a few steps
of MINRES, which run for all open pairs together and so share their passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.llm.tables import stored

COMPONENTS = 32
# Steps of MINRES for one correction, and the share of the residual at which it ends early.
INNER_STEPS = 6
INNER_SHARE = 0.05
# The subspace starts again from its best vectors at this many times the wanted components.
WIDEST = 4
ROUNDS = 200
# Directions with less than this share of the largest variance hold only rounding errors.
NEGLIGIBLE = 1e-11
SEED = 11

Product = Callable[[np.ndarray], np.ndarray]


def _norms(columns: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", columns, columns))


def _without(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The columns' part orthogonal to ``basis``; done twice, as once leaves rounding errors."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
    return columns


def _corrections(product: Product, values: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each pair, about the t orthogonal to ``known`` with (A - value) t = -residual there, by MINRES."""
    v = _without(-residuals, known)
    first = _norms(v)
    v = v / first
    before, width = np.zeros_like(v), np.zeros_like(first)
    older, old, solution = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    c_old = c = np.ones_like(first)
    s_old = s = np.zeros_like(first)
    left = first
    for _ in range(INNER_STEPS):
        w = _without(product(v) - v * values, known)
        along = np.einsum("ij,ij->j", v, w)
        w = w - v * along - before * width
        wider = _norms(w)
        turned = c * along - c_old * s * width
        scale = np.maximum(np.hypot(turned, wider), np.finfo(float).tiny)
        step = (v - older * (s_old * width) - old * (s * along + c_old * c * width)) / scale
        c_old, s_old, c, s = c, s, turned / scale, wider / scale
        solution = solution + step * (c * left)
        left = -s * left
        if np.all(np.abs(left) <= INNER_SHARE * first):
            break
        before, v, width = v, w / np.maximum(wider, np.finfo(float).tiny), wider
        older, old = old, step
    return solution


def _orthonormal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions that ``columns`` add to ``basis``."""
    columns = _without(columns / np.maximum(_norms(columns), np.finfo(float).tiny), basis)
    directions, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    added = _without(directions[:, sizes > 1e-10], basis)
    return np.linalg.qr(added)[0]


def leading_pairs(product: Product, dim: int, count: int, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the operator with a matrix. Residuals end at or below
    ``noise``, the rounding error of a product.
    """
    count = min(count, dim)
    start = np.random.default_rng(SEED).standard_normal((dim, count))
    basis = np.linalg.qr(start)[0]
    image = product(basis)
    locked, locked_values = np.zeros((dim, 0)), np.zeros(0)
    for _ in range(ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - locked.shape[1]
        residuals = _without(image[:, :wanted] - basis[:, :wanted] * values[:wanted], locked)
        open_pairs = _norms(residuals) > noise
        done = int(np.argmax(open_pairs)) if open_pairs.any() else wanted
        locked = np.hstack([locked, basis[:, :done]])
        locked_values = np.append(locked_values, values[:done])
        if done == wanted:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        basis, image, values = basis[:, done:], image[:, done:], values[done:]
        if basis.shape[1] + wanted > WIDEST * count:
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]
        still = np.flatnonzero(open_pairs[done:])
        known = np.hstack([locked, basis[:, : wanted - done]])
        found = _corrections(product, values[still], residuals[:, done:][:, still], known)
        added = _orthonormal(found, np.hstack([locked, basis]))
        if not added.shape[1]:  # the subspace holds everything; what is left is rounding error
            basis = _orthonormal(basis, locked)
            image = product(basis)
            noise *= 2
            continue
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise ArithmeticError(f"residuals stayed above {noise}")


@dataclass
class Whitening:
    """Principal components of ``n`` vectors with per-dimension sums ``sums``."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray  # one unit eigenvector a column
    values: np.ndarray  # variance along each, falling
    total: float  # variance along all dimensions together
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _centred(column: pa.Array, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers n * x - sums, and as doubles x - sums / n with a single rounding."""
    x = np.asarray(column.flatten()).reshape(len(column), len(sums))
    exact = n * x - sums
    return exact, exact / n


def _product_batches(n: int, sums: np.ndarray, columns: np.ndarray):
    """Sum over a task's vectors c of c (c' columns), then of their squared lengths, as (place, value)."""

    def run(batches):
        total, squares = np.zeros(columns.shape), 0.0
        for batch in batches:
            _, c = _centred(batch.column(0), n, sums)
            total += c.T @ (c @ columns)
            squares += np.einsum("ij,ij->", c, c)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size + 1)), pa.array(np.append(total, squares))],
                                         ["place", "value"])

    return run


def usable_vectors(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Rows of ``vectors`` whose vector can be whitened with the others.

    Leaves out null and empty vectors, those with null entries, and those of
    another length than most (of equals, the longer length stays).
    """
    whole = vectors.filter((F.size(vector_col) > 0) & ~F.exists(vector_col, lambda v: v.isNull()))
    sizes = whole.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.filter(F.size(vector_col) == (sizes["size"] if sizes else 0))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Fits the leading principal components of vectors of whole numbers (``array<bigint>``).

    ``vectors`` should be a stored table of ``usable_vectors``, since every step
    reads it. Sums are exact, and vectors are centred before they are
    multiplied, so large common offsets cost no digits. Repeated rows count each
    time. Directions without variance have no component; an empty table has none.
    """
    column = vectors.select(F.col(vector_col).alias("vector"))
    totals = (column.select(F.posexplode("vector").alias("pos", "x")).groupBy("pos")
              .agg(F.count("*").alias("n"), F.sum("x").alias("total")).orderBy("pos").collect())
    sums = np.array([row.total for row in totals], np.int64)
    dim = len(sums)
    if not dim:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n = totals[0].n

    def product(columns: np.ndarray) -> tuple[np.ndarray, float]:
        parts = column.mapInArrow(_product_batches(n, sums, columns), "place long, value double")
        added = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()
        value = added.column("value").to_numpy() / n
        return value[:-1].reshape(columns.shape), float(value[-1])

    total = product(np.zeros((dim, 1)))[1]
    if not total:
        return Whitening(n, sums, np.zeros((dim, 0)), np.zeros(0), 0.0, 0.0)
    values, found = leading_pairs(lambda columns: product(columns)[0], dim, components,
                                  8 * np.finfo(float).eps * total)
    kept = values > NEGLIGIBLE * values[0]
    values, found = values[kept], found[:, kept]
    spread = found.T @ product(found)[0] / np.sqrt(np.outer(values, values))
    return Whitening(n, sums, found, values, total, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "vector") -> DataFrame:
    """Adds ``whitened`` (array<double>) and ``deviation`` to every row of ``vectors``; no column of them may exist.

    ``whitened`` has one value for each component: the centred vector along it,
    over its standard deviation. ``deviation`` is the sum of squares of
    n * x - sums as an exact whole number, or null if it needs over 63 bits.
    """
    scaled = fitted.vectors / np.sqrt(fitted.values)
    place = vectors.columns.index(vector_col)

    def run(batches):
        for batch in batches:
            exact, c = _centred(batch.column(place), fitted.n, fitted.sums)
            about = np.einsum("ij,ij->i", exact.astype(float), exact.astype(float))
            squares = pa.array(np.einsum("ij,ij->i", exact, exact), mask=about > 9.2e18)
            whitened = (c @ scaled).ravel()
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(fitted.values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened)), squares],
                [*batch.schema.names, "whitened", "deviation"])

    added = F.lit(None)
    schema = vectors.withColumns({"whitened": added.cast("array<double>"), "deviation": added.cast("long")}).schema
    return vectors.mapInArrow(run, schema)


def whiten_table(vectors: DataFrame, vector_col: str = "vector",
                 components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """The usable rows of ``vectors``, whitened, and what was fitted to them."""
    held = stored(usable_vectors(vectors, vector_col))
    fitted = fit_whitening(held, vector_col, components)
    return whiten(held if fitted.n else held.limit(0), fitted, vector_col), fitted
