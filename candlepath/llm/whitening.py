"""Whitening of embedding vectors by their leading principal components.

Spark sums up the covariance from centred vectors, a matrix as large as one vector
squared.  Its leading eigenvalues and eigenvectors are found on the driver:
Householder reflections make it tridiagonal, bisection with Sturm counts finds the
eigenvalues, and inverse iteration the vectors.  These are sent to all tasks, which
project every vector.

Vector entries become whole numbers first, so counts, sums and centred values are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.session import read_table

COMPONENTS = 32
#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000
EPS = np.finfo(float).eps


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Whitening:
    """What projects a vector: count and sums of the fitted vectors, and their leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Exact deviations of whole-number vectors from the mean, times the count."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Projections on the components, each with variance 1 over the fitted vectors."""
        return self.scaled(x) / self.n @ self.vectors / np.sqrt(self.values)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            w = a[k + 1 :, k + 1 :] @ v
            w = 2 * (w - (v @ w) * v)
            a[k + 1 :, k + 1 :] -= np.outer(v, w) + np.outer(w, v)
            a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
        mirrors.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def _smaller(diagonal: np.ndarray, squares: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """Sturm counts: how many eigenvalues lie below each of several values."""
    count, q = np.zeros(len(at), np.int64), np.ones(len(at))
    for d, square in zip(diagonal, np.append(0.0, squares)):
        q = d - at - square / q
        q = np.where(np.abs(q) < least, -least, q)
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues of a tridiagonal matrix, falling, by bisection of all at once."""
    around = np.append(0.0, np.abs(off)) + np.append(np.abs(off), 0.0)
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    norm = max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny)
    low, high = low - 2 * EPS * norm, high + 2 * EPS * norm
    wanted = len(diagonal) - 1 - np.arange(k)  # eigenvalues below the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= EPS * np.abs(middle))).all():
            return middle
        below = _smaller(diagonal, off**2, middle, EPS**2 * norm) > wanted
        low, high = np.where(below, low, middle), np.where(below, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system, exchanging rows where that is more stable."""
    n, x = len(diagonal), b.tolist()
    main, upper, second = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * n
    for i, lower in enumerate(off.tolist()):
        if abs(lower) > abs(main[i]):
            factor = main[i] / lower
            main[i], upper[i], second[i], main[i + 1], upper[i + 1] = lower, main[i + 1], upper[i + 1], upper[i] - factor * main[i + 1], -factor * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = lower / (main[i] or least)
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        rest = x[i] - (upper[i] * x[i + 1] if i + 1 < n else 0) - (second[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = rest / (main[i] if abs(main[i]) > least else least)
    return np.array(x)


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix, falling, with unit eigenvectors in columns.

    Vectors of eigenvalues that lie close together are made orthogonal to each other in
    every iteration.
    """
    diagonal, off, mirrors = tridiagonal(a)
    values = leading_values(diagonal, off, k)
    norm = max(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0), np.finfo(float).tiny)
    vectors, start = np.zeros((len(a), k)), 0
    random = np.random.default_rng(0)
    for j in range(k):
        if j and values[j - 1] - values[j] > 1e-3 * norm:
            start = j
        x = random.normal(size=len(a))
        shift = values[j] - (j - start) * EPS * norm  # equal eigenvalues need different shifts
        for _ in range(5):
            x = _solve(diagonal - shift, off, x / np.linalg.norm(x), EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[:, start:j] @ (vectors[:, start:j].T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for i, v in reversed(list(enumerate(mirrors, 1))):
        vectors[i:] -= 2 * np.outer(v, v @ vectors[i:])
    return values, vectors


def _products(convert: Callable[[np.ndarray], np.ndarray]):
    """Sum of the outer products of converted vectors, a row of the matrix at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = convert(_matrix(batch.column("x")))
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["i", "products"])

    return run


def _add_rows(key: tuple, rows: pa.Table) -> pa.Table:
    return pa.table({"i": pa.array([key[0].as_py()], pa.int32()), "products": [_matrix(rows.column("products").combine_chunks()).sum(0)]})


def _covariance(rows: DataFrame, n: int, convert: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of converted vectors; only the summed matrix reaches the driver."""
    parts = rows.select("x").mapInArrow(_products(convert), "i int, products array<double>")
    summed = parts.groupBy("i").applyInArrow(_add_rows, "i int, products array<double>")
    return np.array([r.products for r in sorted(summed.collect())]) / n


def whole_numbers(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``row``, a struct of all other columns, and ``x``, the vector in whole numbers; incomplete vectors are dropped."""
    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_col]).alias("row")
    entry = F.transform(F.col(f"`{vector_col}`").cast("array<double>"), lambda c: F.when(F.abs(c) < float("inf"), F.floor(c * STEPS) + OFFSET))
    rows = vectors.select(others, entry.alias("x"))
    return rows.where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda c: c.isNull()))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors ``x``; None if there are none."""
    sums = rows.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.count("*").alias("n"), F.sum("c").alias("sum")).orderBy("i").collect()
    if not sums:
        return None
    n = sums[0].n
    if any(r.n != n for r in sums):
        raise ValueError("the vectors differ in length")
    fitted = Whitening(n, np.array([r.sum for r in sums]), np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    covariance = _covariance(rows, n, lambda x: fitted.scaled(x) / n)
    fitted.trace = float(covariance.trace())
    if not fitted.trace:
        return fitted
    values, vectors = leading_components(covariance, min(components, len(sums)))
    some = values > len(sums) * EPS * fitted.trace  # beyond these lies no variance, only rounding
    fitted.values, fitted.vectors = values[some], vectors[:, some]
    return fitted


def _project(fitted: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(fitted.sums)), np.int64)
            y = fitted.scaled(x)
            if (y.astype(float) ** 2).sum(1).max(initial=0) < 2**62:
                deviation = pc.cast(pa.array((y**2).sum(1)), pa.decimal128(38, 0))
            else:
                deviation = pa.array([sum(v * v for v in row) for row in y.tolist()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("row"), deviation, pa.array(list(fitted.apply(x)), pa.list_(pa.float64()))], names=["row", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None, float]:
    """Project vectors on their leading components, scaled to variance 1.

    Returns a table with ``row`` (a struct of the other columns), ``deviation`` (the
    squared distance from the mean, times the squared number of vectors, exact) and
    ``whitened``; the fitted components; and the largest error of the whitened
    vectors' covariance.  Vectors that are NULL, empty or hold NULL or non-finite
    entries are dropped; all others must have one length.  Repeated rows stay and count
    as often as they occur.  Equal eigenvalues have any orthogonal vectors of their
    space.  Components without variance are left out, so equal vectors, a single one
    or an empty table have none.
    """
    rows = whole_numbers(vectors, vector_col)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema), None, 0.0
    error = 0.0
    if len(fitted.values):
        error = float(np.abs(_covariance(rows, fitted.n, fitted.apply) - np.eye(len(fitted.values))).max())
    return rows.mapInArrow(_project(fitted), schema), fitted, error


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened vectors of the embeddings table, one row per vector and component, with the share of variance that it explains."""
    found, fitted, error = whiten(read_table(spark, root, "embeddings"))
    shares = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]) if fitted else F.array().cast("array<double>")
    parts = F.posexplode(F.arrays_zip(F.col("whitened").alias("whitened"), shares.alias("explained"))).alias("at", "part")
    return found.select("row.vec_id", F.col("deviation").cast("long").alias("deviation"), parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
        "part.whitened", "part.explained", F.lit(error).alias("identity_error"))
