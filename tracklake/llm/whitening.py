"""Whitening of embeddings stored as whole numbers, by an exact fit on the distinct vectors.

Sums over the distinct vectors are exact, and every vector is centred before it is multiplied, so a
common offset costs no precision. A pivoted Cholesky factorisation turns the covariance into a
triangular factor. One-sided Jacobi rotations make that factor's columns orthogonal: their squared
lengths are then the eigenvalues, and the columns themselves the components. Unlike methods that
work on the covariance, this keeps small eigenvalues right next to large ones.

Spark reads the vectors and adds up the sums; only matrices of one row and column for each
dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.session import work_dir

COMPONENTS = 16
# Vectors that are turned into a matrix at once.
BLOCK_ROWS = 4096


def is_finite(vector: str) -> Column:
    """Whether there is a vector and all its entries are numbers, neither null nor infinite."""
    c = F.col(vector).cast("array<double>")
    return F.coalesce(F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``f`` with independent columns and ``f @ f.T == matrix``, for a covariance matrix.

    With rows in pivot order it is triangular. What rounding leaves of a dimension's own variance
    counts as nothing, so a dimension that follows from others adds no column.
    """
    size = len(matrix)
    left, noise = matrix.diagonal().copy(), size**2 * np.finfo(float).eps * matrix.diagonal()
    columns = np.zeros((size, size))
    for k in range(size):
        left[left <= noise] = 0
        pivot = int(left.argmax())
        if left[pivot] == 0:
            return columns[:, :k]
        column = matrix[:, pivot] - columns[:, :k] @ columns[pivot, :k]
        column[left == 0] = 0
        column[pivot] = left[pivot]
        columns[:, k] = column / np.sqrt(left[pivot])
        left -= columns[:, k] ** 2
        left[pivot] = 0
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after one-sided Jacobi rotations, which leave ``f @ f.T`` as it is.

    Rounds pair every column with every other one, and the pairs of a round are rotated at once.
    """
    f = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    count = f.shape[1]
    if count < 2:
        return factor
    order, enough = np.arange(count), len(f) * np.finfo(float).eps
    for _ in range(60):
        worst = 0.0
        for _ in range(count - 1):
            a, b = order[: count // 2], order[count // 2 :][::-1]
            x, y = f[:, a], f[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            lengths = np.sqrt(xx * yy)
            skew = np.divide(np.abs(xy), lengths, out=np.zeros_like(xy), where=lengths > 0)
            worst = max(worst, skew.max())
            turn = skew > enough
            zeta = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, t)
            f[:, a], f[:, b] = c * (x - t * y), c * (y + t * x)
            order[1:] = np.roll(order[1:], 1)
        if worst <= enough:
            break
    return f[:, : factor.shape[1]]


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    f = orthogonal_columns(pivoted_cholesky(covariance))
    values = (f * f).sum(0)
    first = np.argsort(-values, kind="stable")[:most]
    return values[first], f[:, first] / np.sqrt(values[first])


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, size)


def _sum(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(matrix)`` over all vectors, taken in matrices of some rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(1, float if kind == "double" else np.int64)
        total = sum((measure(m) for _, m in _matrices(batches, size)), start=none)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("vector").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("place").collect()])


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row of
    ``vectors`` (``vec_id, vector``) and each of up to ``most`` components.

    ``vector`` is an array of whole numbers. Rows without one, with null entries or with another
    length than most rows have are left out. The fit counts equal vectors once; ``n`` is the number
    of distinct ones. ``deviation`` is the squared distance of ``n`` times the vector from the sum
    of all, exactly, or null beyond the range of a long. ``whitened`` is the centred vector along
    the component, in standard deviations, and ``explained`` the component's part of all variance.
    ``identity_error`` tells how far the whitened vectors' covariance is from the identity at most,
    measured on them. Directions without variance are no components, so an empty table, equal
    vectors or a single one give no rows. Repeated rows stay.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(
        F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    )
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = lengths["size"] if lengths else 0
    if not size:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == size)
    path = work_dir(spark, "distinct-vectors")
    rows.select("vector").distinct().write.parquet(path)
    fit = spark.read.parquet(path)

    n, *sums = _sum(fit, size, lambda m: np.append(len(m), m.sum(0)), "long").tolist()
    sums = np.array(sums)
    centred = lambda m: (m * n - sums) / n
    covariance = _sum(fit, size, lambda m: centred(m).T @ centred(m), "double").reshape(size, size) / n
    values, components = principal_components((covariance + covariance.T) / 2, most)
    count = len(values)
    if not count:
        return spark.createDataFrame([], schema)
    scaled, explained = components / np.sqrt(values), values / covariance.trace()

    def along(m: np.ndarray) -> np.ndarray:
        return centred(m) @ scaled

    identity = _sum(fit, size, lambda m: along(m).T @ along(m), "double").reshape(count, count) / n
    error = float(np.abs(identity - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, m in _matrices(batches, size):
            apart = m * n - sums
            too_far = (apart.astype(float) ** 2).sum(1) >= 2.0**63
            rows = len(m) * count
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(m)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(m)),
                "n": np.full(rows, n),
                "deviation": pa.array(np.repeat((apart**2).sum(1), count), mask=np.repeat(too_far, count)),
                "whitened": along(m).ravel(), "explained": np.tile(explained, len(m)), "identity_error": np.full(rows, error),
            })

    return rows.mapInArrow(project, schema)
