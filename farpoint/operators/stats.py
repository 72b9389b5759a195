"""Per-group moments and cross-products, computed as Spark aggregations.

Models (means, standard deviations, covariance matrices) are small: a few
numbers per group and feature.  They are aggregated on the cluster with
map-side partial aggregation, then collected to the driver, where the p x p
algebra happens.  Groups are never gathered into a single task, so a group
that holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.session import ship_package

GROUP = "_grp"


def group_key(df: DataFrame, by: list[str] | None) -> tuple[DataFrame, list[str]]:
    """``df`` with the group columns; a constant key when there is no grouping."""
    if by:
        return df, list(by)
    return df.withColumn(GROUP, F.lit(0)), [GROUP]


def key_of(row, by: list[str]) -> tuple:
    return tuple(row[c] for c in by)


def join_on_groups(df: DataFrame, model: DataFrame, by: list[str], n_model_rows: int) -> DataFrame:
    """Attach per-group model columns to every row; null group keys match each other.

    The model table has one row per group (or per group and centre).  Its row
    count is known because it was built on the driver, so it is broadcast when
    that count is at most ``BROADCAST_ROWS`` and the data side is never
    shuffled for it; beyond that the planner picks a shuffle join.
    """
    side = model
    for c in by:
        side = side.withColumnRenamed(c, f"_m_{c}")
    if n_model_rows <= BROADCAST_ROWS:
        side = F.broadcast(side)
    cond = None
    for c in by:
        e = df[c].eqNullSafe(side[f"_m_{c}"])
        cond = e if cond is None else cond & e
    return df.join(side, cond, "inner").drop(*[f"_m_{c}" for c in by])


BROADCAST_ROWS = 200_000


def model_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A model table built on the driver from collected, model-sized results."""
    return spark.createDataFrame(rows, schema)


@dataclass
class Moments:
    n: int
    mean: np.ndarray
    sd: np.ndarray  # sample standard deviation, nan when n < 2


def constant_safe_sd(c: str) -> Column:
    """The sample standard deviation; exactly 0 for a column that holds one value."""
    return F.when((F.min(c) == F.max(c)) & (F.count(c) > 1), F.lit(0.0)).otherwise(F.stddev_samp(c))


def moments(df: DataFrame, cols: list[str], by: list[str]) -> dict[tuple, Moments]:
    """Count, mean and sample sd of ``cols`` for every group, in one aggregation.

    A column whose least and greatest values are equal is constant: its sd is
    exactly 0, which merged partial results alone would miss by a rounding error.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"_m{i}"), constant_safe_sd(c).alias(f"_s{i}")]
    out = {}
    for r in df.groupBy(*by).agg(*aggs).collect():
        mean = np.array([r[f"_m{i}"] for i in range(len(cols))], dtype=float)
        sd = np.array([np.nan if r[f"_s{i}"] is None else r[f"_s{i}"] for i in range(len(cols))], dtype=float)
        out[key_of(r, by)] = Moments(r["_n"], mean, sd)
    return out


def centred_cross_products(df: DataFrame, cols: list[str], by: list[str], centres: dict[tuple, np.ndarray],
                           spark: SparkSession) -> dict[tuple, np.ndarray]:
    """Sum over rows of (x - c)(x - c)^T per group, with c the group's mean from a first pass.

    Subtracting the mean before multiplying keeps the result exact for columns
    whose mean dwarfs their spread (ids, epoch seconds), where the one-pass
    formula loses every significant digit.  A task multiplies its rows as matrices
    and returns one p x p sum per group.
    """
    ship_package(spark)
    p, groups = len(cols), list(centres)
    rows = [{**dict(zip(by, k)), "_at": i} for i, k in enumerate(groups)]
    schema = ", ".join([f"{c} {df.schema[c].dataType.simpleString()}" for c in by] + ["_at int"])
    numbered = join_on_groups(df.select(*by, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]), model_frame(spark, rows, schema), by, len(rows))
    means = spark.sparkContext.broadcast(np.array([centres[k] for k in groups], float).reshape(len(groups), p))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column(0).to_numpy()
            order = np.argsort(at, kind="stable")
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])[order] - means.value[at[order]]
            found, first = np.unique(at[order], return_index=True)
            for g, part in zip(found.tolist(), np.split(x, first[1:])):
                # a missing value counts as a deviation of 0
                part = np.where(np.isnan(part), 0.0, part)
                sums[g] = sums.get(g, 0.0) + part.T @ part
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))], ["_at", "products"])

    def total(table: pa.Table) -> pa.Table:
        added = np.sum([np.array(line) for line in table["products"].to_pylist()], axis=0)
        return pa.table([table["_at"][:1], pa.array([added], pa.list_(pa.float64()))], ["_at", "products"])

    kind = "_at int, products array<double>"
    parts = numbered.select("_at", *[f"_x{i}" for i in range(p)]).mapInArrow(products, kind)
    found = parts.groupBy("_at").applyInArrow(total, kind).collect()
    means.unpersist()
    return {groups[r["_at"]]: np.array(r["products"]).reshape(p, p) for r in found}


def sign_fixed(vectors: np.ndarray, tie: float = 1e-9) -> np.ndarray:
    """Each row flipped so that its largest-magnitude entry is positive (the first among near ties)."""
    out = vectors.copy()
    for r in range(out.shape[0]):
        a = np.abs(out[r])
        idx = int(np.argmax(a >= a.max() - tie))
        if out[r, idx] < 0:
            out[r] = -out[r]
    return out


def eigen_desc(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in decreasing order and the matching unit eigenvectors as rows, signs fixed."""
    w, v = np.linalg.eigh(cov)
    order = np.argsort(-w, kind="stable")
    return w[order], sign_fixed(v[:, order].T)


def dot(cols: list[Column], weights) -> Column:
    """Sum of column x weight, with weights given as numbers or columns."""
    expr = None
    for c, w in zip(cols, weights):
        term = c * (w if isinstance(w, Column) else F.lit(float(w)))
        expr = term if expr is None else expr + term
    return expr
