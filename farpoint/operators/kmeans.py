"""Lloyd's k-means for many models at once, over one scan of the rows per step.

A model is a set of centres in the first columns of the points, such as one for
each number of clusters of a sweep.  A step assigns every row to its nearest
centre (squared Euclidean distance, ties to the lowest index) and moves each
centre to the mean of its rows; a centre with no rows stays.  The rows reach the
tasks once per step, in Arrow batches, whatever the number of models; only the
sums and counts of each task's clusters leave it, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import ship_package

#: Rows whose distances to all centres are held at a time.
ROWS = 4096


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each centre, in the centres' dimensions, added column by column."""
    total = (x[:, None, 0] - centres[None, :, 0]) ** 2
    for d in range(1, centres.shape[1]):
        total += (x[:, None, d] - centres[None, :, d]) ** 2
    return total


def nearest_index(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre for each row of ``x`` (ties to the lowest index)."""
    return squared_distances(x, centres).argmin(axis=1)


def matrices(batches: Iterator[pa.RecordBatch], first: int = 0) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The columns from ``first`` on of each bounded batch, as a matrix of doubles."""
    for batch in batches:
        for lo in range(0, batch.num_rows, ROWS):
            part = batch.slice(lo, ROWS)
            yield np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in part.columns[first:]]), part


def _cluster_sums(models: list[tuple[np.ndarray, np.ndarray | None]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each model's clusters: rows, rows that changed cluster since the step before, and sums."""
    totals: list[np.ndarray | None] = [None] * len(models)
    for x, _ in matrices(batches):
        for i, (centres, before) in enumerate(models):
            now = nearest_index(x, centres)
            changed = np.ones(len(x)) if before is None else now != nearest_index(x, before)
            part = np.column_stack([np.bincount(now, w, len(centres)) for w in (None, changed, *x.T)])
            totals[i] = part if totals[i] is None else totals[i] + part
    found = [(i, j, *line) for i, part in enumerate(totals) if part is not None for j, line in enumerate(part) if line[0]]
    if found:
        columns = list(zip(*found, strict=True))
        names = ["model", "cluster", "n", "changed", *[f"s{d}" for d in range(len(columns) - 4)]]
        kinds = [pa.int32(), pa.int32(), *[pa.float64()] * (len(columns) - 2)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def fit_models(points: DataFrame, start: dict[tuple, np.ndarray], max_steps: int = 60,
               tol: float | None = None) -> tuple[dict[tuple, np.ndarray], dict[tuple, np.ndarray]]:
    """Run every model from its start; returns the centres of its last assignment and those after its last move.

    ``points`` has the dimensions as its columns and should be cached.  A model
    stops after the first step that changes no row's cluster or, with ``tol``,
    that moves no centre further than this; and after ``max_steps`` steps.
    """
    spark = points.sparkSession
    ship_package(spark)
    now = {name: np.array(centres, float) for name, centres in start.items()}
    before: dict[tuple, np.ndarray] = {}
    active = list(now)
    sums = [f"s{d}" for d in range(len(points.columns))]
    schema = "model int, cluster int, n double, changed double, " + ", ".join(f"{s} double" for s in sums)
    for _ in range(max_steps):
        if not active:
            break
        shared = spark.sparkContext.broadcast([(now[m], None if tol is not None else before.get(m)) for m in active])
        parts = points.mapInArrow(lambda batches, s=shared: _cluster_sums(s.value, batches), schema)
        rows = parts.groupBy("model", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "changed", *sums)]).collect()
        shared.unpersist()
        changed = dict.fromkeys(active, 0.0)
        for m in active:
            before[m], now[m] = now[m], now[m].copy()
        for r in rows:
            m = active[r["model"]]
            now[m][r["cluster"]] = [r[s] / r["n"] for s in sums[: now[m].shape[1]]]
            changed[m] += r["changed"]
        if tol is None:
            active = [m for m in active if changed[m]]
        else:
            active = [m for m in active if np.sqrt(((now[m] - before[m]) ** 2).sum(axis=1)).max() > tol]
    return before, now


def label_models(points: DataFrame, key: str, used: dict[int, np.ndarray], final: dict[int, np.ndarray]) -> DataFrame:
    """Each row's cluster in each model: ``k`` (the model's name), ``key``, ``cluster`` and ``dist2``.

    ``cluster`` is the nearest of the ``used`` centres and ``dist2`` the squared
    distance to where that centre is in ``final``.  ``key`` is the first column of ``points``.
    """
    spark = points.sparkSession
    shared = spark.sparkContext.broadcast([(k, used[k], final[k]) for k in used])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, batch in matrices(batches, 1):
            for k, centres, moved in shared.value:
                cluster = nearest_index(x, centres)
                dist2 = squared_distances(x, moved)[np.arange(len(x)), cluster]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), k, np.int32)), batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(dist2)], ["k", key, "cluster", "dist2"])

    return points.mapInArrow(run, f"k int, `{key}` {points.schema[key].dataType.simpleString()}, cluster int, dist2 double")


def first_points(frame: DataFrame, dims: list[str], order: str, n: int) -> np.ndarray:
    """The points of the first ``n`` rows by ``order`` (a distributed top-n), as an n x d array."""
    rows = frame.select(order, *dims).orderBy(order).limit(n).collect()
    return np.array([[r[c] for c in dims] for r in rows], dtype=float).reshape(len(rows), len(dims))
