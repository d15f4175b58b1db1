"""Vectors as numpy matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that add up what the tasks over the vectors found, before the driver adds up theirs.
SUM_TASKS = 8


def is_finite(vector: str) -> Column:
    """The vector has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return (F.size(vector) > 0) & finite


def finite_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has no null and no non-finite entry, and the length of these vectors.

    If lengths differ, only vectors of the commonest length stay (the greatest of several). Empty vectors
    are left out.
    """
    known = rows.where(is_finite(vector))
    most = known.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (known.where(F.size(vector) == most["length"]), most["length"]) if most else (known, 0)


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)


def total(rows: DataFrame, vector: str, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(m)`` over all vectors, m being a matrix of some of them; at least one row is needed.

    Each task adds up its own vectors, a few tasks add up those sums, and the driver adds up theirs.
    """
    def add(batches: Iterator[pa.RecordBatch], value: Callable[[pa.Array], np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if batch.num_rows:
                more = value(batch.column(0))
                out = more if out is None else out + more
        if out is not None:
            yield pa.record_batch([pa.array([out.ravel()], pa.list_(pa.float64()))], ["sums"])

    sums = rows.select(vector).mapInArrow(lambda b: add(b, lambda column: part(matrix(column, length))), "sums array<double>")
    size = part(np.zeros((1, length))).shape
    few = sums.repartition(SUM_TASKS).mapInArrow(
        lambda b: add(b, lambda column: np.asarray(column.flatten()).reshape(len(column), -1).sum(0)), "sums array<double>")
    return np.sum([r.sums for r in few.collect()], axis=0).reshape(size)
