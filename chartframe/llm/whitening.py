"""Whitening of embedding vectors: components without correlation and of equal spread.

Tasks add up the vectors' sums, then the scatter around their mean. The scatter, a matrix
as wide as a vector is long, is split by a Cholesky factorisation with pivots; one-sided
Jacobi rotations make that factor's columns orthogonal. Their squared norms are the
eigenvalues, their directions the components. Working on the factor keeps small
eigenvalues exact that squares would drown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from chartframe.llm.common import map_rows


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == matrix`` (positive semidefinite), one column for each rank.

    Each step takes the row with the largest rest, so that columns fall in size and the
    factorisation ends where only rounding errors are left.
    """
    rest, factor = np.diag(matrix).astype(float), np.zeros(matrix.shape)
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0.0)
    for k in range(len(matrix)):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = column / np.sqrt(rest[pivot])
        rest = np.maximum(rest - factor[:, k] ** 2, 0.0)
        rest[pivot] = 0.0
    return factor


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``n`` columns (``n`` even) in rounds that name every column once, as in a tournament."""
    others = np.arange(1, n)
    for _ in range(n - 1):
        table = np.r_[0, others]
        yield table[: n // 2], table[: n // 2 - 1 : -1]
        others = np.roll(others, 1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns (one-sided Jacobi) until all are orthogonal."""
    columns = np.c_[factor, np.zeros((len(factor), factor.shape[1] % 2))]
    rounding = np.finfo(float).eps
    for _ in range(60):
        largest = 0.0
        for a, b in _rounds(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > rounding * np.sqrt(xx * yy)
            largest = max(largest, float((np.abs(xy[turn]) / np.sqrt(xx * yy)[turn]).max(initial=0.0)))
            half = (yy - xx) / (2 * np.where(turn, xy, 1.0))
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
        if largest < len(factor) * rounding:
            break
    return columns[:, : factor.shape[1]]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _add_up(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of what ``part`` makes of a batch: rows as long as a vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b["vector"], size)) for b in batches if b.num_rows)
        if np.ndim(total):
            row, place = np.indices(total.shape)
            yield pa.record_batch([row.ravel(), place.ravel(), total.ravel()], ["row", "place", "value"])

    sums = vectors.select("vector").mapInArrow(run, f"row long, place long, value {kind}")
    found = sums.groupBy("row", "place").agg(F.sum("value").alias("value")).orderBy("row", "place").toArrow()
    return np.asarray(found["value"]).reshape(-1, size)


@dataclass
class Whitening:
    """What whitening needs of the vectors: their number, sums, components and eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    #: Sum of all eigenvalues, those of other components included.
    total: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Find the ``components`` directions of largest spread of the column ``vector``.

    Vectors are arrays of equal length, without null or infinite entries; of another length
    than the first they stop the job. There are fewer components if the vectors spread in
    fewer directions, and no result for an empty table. Sums of whole numbers are exact.
    """
    n, size, shortest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if not n:
        return None
    if size != shortest:
        raise ValueError(f"vectors of {shortest} and of {size} entries have no common components")
    whole = vectors.schema["vector"].dataType.elementType == LongType()
    sums = _add_up(vectors, size, lambda rows: rows.sum(0, keepdims=True), "long" if whole else "double")[0]
    mean = sums / n

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    covariance = _add_up(vectors, size, scatter, "double") / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(0)
    best = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, sums, (columns[:, best] / np.sqrt(values[best])).T, values[best], float(np.trace(covariance)))


def with_whitened(vectors: DataFrame, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """Add each vector's whitened components, the one of largest spread first, as an array."""
    vectors = vectors.drop(name)
    size, mean = len(fitted.sums), fitted.sums / fitted.n
    turn = (fitted.components / np.sqrt(fitted.values)[:, None]).T

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = (_matrix(batch["row"].field("vector"), size) - mean) @ turn
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.record_batch([batch["row"], pa.ListArray.from_arrays(ends, found.ravel())], ["row", name])

    schema = StructType([StructField("row", vectors.schema), StructField(name, ArrayType(DoubleType()))])
    return map_rows(vectors.select(F.struct("*").alias("row")), schema, run).select("row.*", name)


def identity_error(whitened: DataFrame, components: int, name: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*(F.covar_pop(F.col(name)[i], F.col(name)[j]) for i, j in pairs)).first()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True)), default=0.0)
