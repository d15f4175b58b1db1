"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Spark adds up the vectors, and then the products of what is left of them once their mean is taken away. That
scatter matrix, whose size depends on the vectors' length alone, is decomposed on the driver: a pivoted
Cholesky factorisation gives a triangular factor, and one-sided Jacobi rotations make the factor's columns
orthogonal. Their squared norms are then the eigenvalues, and the columns at length one the components. The
matrix is never multiplied by itself, which keeps weak components accurate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.vectors import finite_vectors, is_finite, matrix, total

SWEEPS = 60


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns: components are the columns of ``components``, by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def weights(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def pivoted_cholesky(square: np.ndarray) -> np.ndarray:
    """A factor f with f @ f.T equal to a positive semidefinite matrix, triangular but for its rows' order.

    The row with most variance left comes next; columns end where only rounding errors are left.
    """
    size = len(square)
    order, left, factor = np.arange(size), np.diag(square).astype(float), np.zeros((size, size))
    noise = size * np.finfo(float).eps * left.max(initial=0.0)
    for k in range(size):
        pivot = k + int(np.argmax(left[k:]))
        if left[pivot] <= noise:
            factor = factor[:, :k]
            break
        for a in (order, left, factor):
            a[[k, pivot]] = a[[pivot, k]]
        factor[k, k] = np.sqrt(left[k])
        factor[k + 1:, k] = (square[order[k + 1:], order[k]] - factor[k + 1:, :k] @ factor[k, :k]) / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
    out = np.empty_like(factor)
    out[order] = factor
    return out


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, half of all columns with the other half at once."""
    size, width = factor.shape
    a = np.hstack([factor, np.zeros((size, width % 2))])
    seats = np.arange(a.shape[1])
    for _ in range(SWEEPS):
        widest = 0.0
        for _ in range(len(seats) - 1):
            i, j = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            p, q = a[:, i], a[:, j]
            pp, qq, pq = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            scale = np.sqrt(pp * qq)
            turn = np.abs(pq) > np.finfo(float).eps * scale
            widest = max(widest, float(np.max(np.abs(pq[turn]) / scale[turn], initial=0.0)))
            ratio = (qq - pp) / np.where(turn, 2 * pq, 1.0)
            tangent = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            a[:, i], a[:, j] = cosine * (p - tangent * q), cosine * (tangent * p + q)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if widest < size * np.finfo(float).eps:
            break
    return a[:, :width]


def fit_whitening(rows: DataFrame, vector: str, most: int = 8) -> Whitening | None:
    """The ``most`` strongest components of the vectors, or as many as they have; None if they have none.

    Vectors that :func:`finite_vectors` leaves out take no part. Equal vectors have no component.
    """
    rows, length = finite_vectors(rows, vector)
    if not length:
        return None
    sums = total(rows, vector, length, lambda m: np.append(m.sum(0), len(m)))
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    scatter = total(rows, vector, length, lambda m: (m - mean).T @ (m - mean))
    columns = orthogonal_columns(pivoted_cholesky(scatter / n))
    variances = (columns ** 2).sum(0)
    order = np.argsort(-variances, kind="stable")[:most]
    if not len(order):
        return None
    return Whitening(n, sums, variances[order], columns[:, order] / np.sqrt(variances[order]), float(np.trace(scatter)) / n)


def whiten(rows: DataFrame, vector: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """Add ``out``, a vector's whitened components, to the rows whose vectors the model fits.

    Other rows are left out, as are null and non-finite vectors. A column named ``out`` is replaced.
    """
    mean, weights, length = model.sums / model.n, model.weights, len(model.sums)
    rows = rows.drop(out).where(is_finite(vector) & (F.size(vector) == length))

    def project(batches):
        for batch in batches:
            z = (matrix(batch.column(vector), length) - mean) @ weights
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, z.ravel())], [*batch.schema.names, out])

    return rows.mapInArrow(project, T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
    mean, weights, length = model.sums / model.n, model.weights, len(model.sums)
    rows = rows.where(is_finite(vector) & (F.size(vector) == length))
    covariance = total(rows, vector, length, lambda m: ((m - mean) @ weights).T @ ((m - mean) @ weights)) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened_components(rows: DataFrame, key: str, vector: str, most: int = 8) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of vectors of whole numbers.

    One row for each vector and component, numbered from 1 by falling variance; ``explained`` is a component's
    share of all variance. ``deviation`` is the squared distance from the mean times n squared, an exact whole
    number; it is null where a long can't hold it. Vectors with a null or non-finite entry have no rows; equal
    vectors and an empty table give none at all. Repeated keys give repeated rows.
    """
    model = fit_whitening(rows, vector, most)
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return rows.select(key, *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", "))).where("false")
    sums = F.array(*(F.lit(int(s)) for s in model.sums))
    gaps = F.zip_with(vector, sums, lambda x, s: x.cast("long") * F.lit(model.n) - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: F.try_add(a, F.try_multiply(g, g)))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    out = whiten(rows.select(key, vector), vector, model).select(key, deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return out.select(key, (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                      F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(rows, vector, model)).alias("identity_error"))
