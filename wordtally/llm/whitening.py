"""Whitening of embeddings by spectral divide and conquer.

The covariance of the vectors comes from whole-number sums, so it is the same on every run.
Polar decompositions of the shifted covariance (QDWH) give projectors onto the parts of the
space above and below the shift, which are split again until single components are left. The
components are small enough to travel to every task, which projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.texts import ship_package
from wordtally.session import table_path

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
# Doubles hold every whole number up to here; entries beyond it count as this large.
LARGEST = float(1 << 53)
# Vectors handled at once: so few that sums of their entries fit a bigint.
ROWS = 512
EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: each eigenvalue becomes its sign.

    Dynamically weighted Halley steps, each by one QR decomposition, starting from the
    smallest singular value that doubles can tell from zero. Six steps reach full precision.
    """
    size = len(matrix)
    factor, least = matrix / np.linalg.norm(matrix), EPSILON
    for _ in range(12):
        square = least * least
        root = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        step = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        done = np.linalg.norm(step - factor) < np.cbrt(EPSILON) and 1 - least < 10 * EPSILON
        factor, least = (step + step.T) / 2, min(1.0, least * (a + b * square) / (1 + c * square))
        if done:
            break
    return factor


def split_space(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift; none if all eigenvalues are equal.

    A shift that meets an eigenvalue splits no subspace cleanly; then the next one is tried.
    """
    size, diagonal = len(matrix), np.diag(matrix)
    mean, scale = diagonal.mean(), np.linalg.norm(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= size * EPSILON * scale:
        return None
    start = np.random.default_rng(0).normal(size=(size, size))
    best = None
    for shift in (np.median(diagonal), mean, *(mean + spread / size * np.array([0.1, -0.1, 0.37, -0.37]))):
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = start[:, :rank]
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis)[0]
            basis = np.linalg.qr(basis, mode="complete")[0]
            left = np.linalg.norm(basis[:, :rank].T @ matrix @ basis[:, rank:])
            if best is None or left < best[0]:
                best = left, basis[:, :rank], basis[:, rank:]
            if left <= 10 * size * EPSILON * scale:
                break
    return best and best[1:]


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Only parts of the space that hold one of them are split. Eigenvalues that rounding can't
    tell from zero are left out.
    """
    found: list[np.ndarray] = []
    parts = [np.eye(len(covariance))]
    while parts and sum(part.shape[1] for part in found) < count:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        halves = split_space((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            found.append(basis)
        else:
            parts += [basis @ halves[1], basis @ halves[0]]
    vectors = np.hstack([np.empty((len(covariance), 0)), *found])
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > len(covariance) * EPSILON * np.trace(covariance)]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]) if len(order) else 1
    return values[order], vectors * signs


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(64 * x) + 1000000`` of every entry, as rows of a matrix; missing last entries are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), size))
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * matrix), -LARGEST, LARGEST - OFFSET).astype(np.int64) + OFFSET


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part["id"], whole_numbers(part["vector"], size)


def _sums(rows: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sums over all ``rows`` of the numbers that ``measure`` gives for a matrix of them.

    Each task adds up its own rows; the sums shuffled and returned are as many as a vector
    has entries, or pairs of entries.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix).astype(object if kind == "decimal(38,0)" else float)
                    for _, matrix in _matrices(batches, size))
        if not isinstance(total, int):
            values = pa.array(total, pa.decimal128(38, 0) if kind == "decimal(38,0)" else pa.float64())
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int64()), "value": values})

    totals = rows.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in totals.orderBy("place").collect()])


def _products(matrix: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns, exact for whole numbers."""
    if matrix.dtype == np.int64 and len(matrix) * float(np.abs(matrix).max(initial=0)) ** 2 >= LARGEST:
        return (matrix.astype(object).T @ matrix.astype(object)).ravel()
    product = matrix.astype(float).T @ matrix.astype(float)
    return product.astype(matrix.dtype).ravel()


def whiten(table: DataFrame, count: int = COMPONENTS, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    Entries count as ``floor(64 * x) + 1000000``; components are fitted to all vectors and
    numbered from 1 by falling variance. ``n`` is the number of vectors; ``deviation`` the
    exact squared distance from their sum, each vector taken ``n`` times (null beyond a
    bigint); ``explained`` the component's share of the variance; ``identity_error`` how far
    the covariance of the whitened vectors is from the identity. Rows take no part if the
    vector is null or an entry is null, infinite or not a number. Shorter vectors end in
    zeros. Repeated rows and null ids count like any other. Components without variance are
    left out, so equal vectors and empty tables give no rows.
    """
    ship_package()
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & finite).select(
        F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    n, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    schema = (f"{id} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not n or not size:
        return table.sparkSession.createDataFrame([], schema)

    totals = [int(value) for value in _sums(rows, size, lambda matrix: matrix.sum(axis=0), "decimal(38,0)")]
    # Centred on the nearest whole numbers first; the fractions left over are taken off exactly.
    centre = np.array([(2 * total + n) // (2 * n) for total in totals])
    left = [total - n * int(middle) for total, middle in zip(totals, centre)]
    products = _sums(rows, size, lambda matrix: _products(matrix - centre), "decimal(38,0)").reshape(size, size)
    covariance = np.array([[(n * int(products[i, j]) - left[i] * left[j]) / (n * n) for j in range(size)]
                           for i in range(size)])
    values, vectors = principal_components(covariance, count)
    if not len(values):
        return table.sparkSession.createDataFrame([], schema)
    weights, rest = vectors / np.sqrt(values), np.array(left)
    project = lambda matrix: (matrix - centre - rest / n) @ weights
    identity = _sums(rows, size, lambda matrix: _products(project(matrix)), "double").reshape(len(values), -1) / n
    error = float(np.abs(identity - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def deviations(matrix: np.ndarray) -> list[int | None]:
        distance = n * (matrix - centre).astype(float) - rest
        if (distance * distance).sum(axis=1).max(initial=0) < 2.0 ** 62:
            return ((n * (matrix - centre) - rest) ** 2).sum(axis=1).tolist()
        exact = ((n * (matrix - centre).astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _matrices(batches, size):
            parts = len(values)
            yield pa.record_batch({
                id: ids.take(np.repeat(np.arange(len(ids)), parts)),
                "component": np.tile(np.arange(1, parts + 1, dtype=np.int32), len(ids)),
                "n": np.full(len(ids) * parts, n),
                "deviation": pa.array(deviations(matrix), pa.int64()).take(np.repeat(np.arange(len(ids)), parts)),
                "whitened": project(matrix).ravel(),
                "explained": np.tile(explained, len(ids)),
                "identity_error": np.full(len(ids) * parts, error)})

    return rows.mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings on their first 32 components, each with unit variance."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
