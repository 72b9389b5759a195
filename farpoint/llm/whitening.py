"""Whiten embeddings: centred, projected on their leading components and scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Eigenvalues nearer than this share of the matrix's size are one cluster.
NEAR = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the symmetric matrix after Householder reflections, and their unit vectors."""
    a, reflectors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflectors.append(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, by bisection on the number of eigenvalues below a point."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    size = max(float(np.max(np.abs(diagonal) + around)), np.finfo(float).tiny)

    def below(points: np.ndarray) -> np.ndarray:
        pivot = diagonal[0] - points
        found = (pivot < 0).astype(int)
        for d, b in zip(diagonal[1:], beside, strict=True):
            pivot = np.where(pivot == 0, np.finfo(float).eps * size, pivot)
            pivot = d - points - b * b / pivot
            found += pivot < 0
        return found

    place = len(diagonal) - np.arange(count)
    low, high = np.full(count, -size), np.full(count, size * (1 + 1e-15))
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 1e-17 * size)):
            return middle
        up = below(middle) < place
        low, high = np.where(up, middle, low), np.where(up, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Each vector comes from inverse iteration on the tridiagonal form.  Those of
    near or equal eigenvalues are made orthogonal to each other at every step.
    """
    diagonal, beside, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    banded = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = np.abs(banded).sum(axis=0).max() or 1.0
    vectors = np.zeros((len(values), len(diagonal)))
    rng = np.random.default_rng(5)
    for i, value in enumerate(values):
        cluster = vectors[:i][np.abs(values[:i] - value) <= NEAR * size]
        # a shift beside the eigenvalue keeps the system solvable; equal ones get different shifts
        shifted = banded - (value + (1 + len(cluster)) * 4 * np.finfo(float).eps * size) * np.eye(len(diagonal))
        vector = rng.standard_normal(len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector -= cluster.T @ (cluster @ vector)
        vectors[i] = vector / np.linalg.norm(vector)
    for k in reversed(range(len(reflectors))):
        v = reflectors[k]
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ v, v)
    return values, vectors


def whiten(vectors: DataFrame, keep: list[str], vector: str = "embedding", components: int = 8) -> DataFrame:
    """Project vectors on the leading components of their covariance, scaled to unit variance.

    Entries c are taken as whole numbers, floor(1024 c) + 100000, so sums are exact.
    Rows without a vector, with a null or non-finite entry, or of another length than
    most (the longer of equally common ones) are left out; repeated rows count each.

    Returns for each row and component the ``keep`` columns and ``component`` (from 1,
    by falling variance), ``n`` (rows), ``deviation`` (sum over entries of (n x - sum)^2;
    null beyond 64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, the largest difference between the covariance of
    the ``whitened`` values and the identity, measured on them.  Components without
    variance have no rows, so equal vectors give none.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.struct(*[vectors[c] for c in keep]).alias("kept"), vectors[vector].cast("array<double>").alias("entries"))
    usable = F.col("entries").isNotNull() & F.forall("entries", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    source = source.where(usable & (F.size("entries") > 0))
    lengths = source.groupBy(F.size("entries").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    fields = [("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    schema = T.StructType([source.schema["kept"]]).add("out", T.StructType.fromDDL(", ".join(" ".join(f) for f in fields)))
    if lengths is None:
        return spark.createDataFrame([], schema).select("kept.*", "out.*")
    length, n = lengths
    source = source.where(F.size("entries") == length)
    body = source.select("entries")

    total = _summed(body, lambda x: x.sum(axis=0)[None, :], "long")[0]
    mean = total / n
    covariance = _summed(body, lambda x: (x - mean).T @ (x - mean)) / n
    values, directions = leading_components(covariance, components)
    real = values > 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    values, directions = values[real], directions[real]
    if not len(values):
        return spark.createDataFrame([], schema).select("kept.*", "out.*")
    k = len(values)
    explained = values / np.trace(covariance)
    projection = spark.sparkContext.broadcast(directions.T / np.sqrt(values))

    def projected(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ projection.value

    spread = _summed(body, lambda x: projected(x).T @ projected(x)) / n
    error = float(np.abs(spread - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, batch in _matrices(batches, 1):
            apart = n * x - total
            deviation = pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=np.repeat((apart.astype(float) ** 2).sum(axis=1) > 9.2e18, k))
            columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(k * len(x), n), deviation, projected(x).ravel(), np.tile(explained, len(x)), np.full(k * len(x), error)]
            out = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [f[0] for f in fields])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), out], ["kept", "out"])

    return source.mapInArrow(run, schema).select("kept.*", "out.*")


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The vectors of each batch as whole numbers, one row each."""
    for batch in batches:
        if batch.num_rows:
            entries = batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield np.floor(1024 * entries).astype(np.int64) + 100000, batch


def _summed(body: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of the matrices that ``part`` makes of them, of the size of the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x, _ in _matrices(batches, 0):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["line", "entries"])

    parts = body.mapInArrow(run, f"line int, entries array<{kind}>").select("line", F.posexplode("entries").alias("place", "entry"))
    cells = parts.groupBy("line", "place").agg(F.sum("entry").alias("entry")).toPandas().sort_values(["line", "place"])
    return cells["entry"].to_numpy().reshape(cells["line"].max() + 1, -1)
