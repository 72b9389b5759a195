"""Scale, project, cluster and score: the anomaly detector.

The fit is, for every group of rows (one batch, one landed hour, one
micro-batch, or the whole table):

1. divide each feature by its sample standard deviation, without centring
   (a constant column becomes 0);
2. project the scaled rows on the top ``n`` unit eigenvectors of their centred
   sample covariance, without subtracting the mean; each eigenvector is signed
   so that its largest-magnitude entry is positive;
3. run Lloyd's k-means on the projections;
4. score each row by its squared Euclidean distance (``umbral``) to the nearest
   final centre (``cluster``, 0-based, ties to the lowest index).

Every pass over the data is a Spark aggregation or projection.  Only model
sized results (moments, a p x p covariance, k centres per group) reach the
driver, and they return to the executors as a broadcast model table joined on
the group key, so a hot group is spread over many tasks like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators.stats import (BROADCAST_ROWS, GROUP, centred_cross_products, eigen_desc, group_key,
                                      join_on_groups, key_of, model_frame, moments)


@dataclass
class GroupModel:
    """The fitted model of one group: scaling, projection and centres."""

    n_rows: int
    sd: np.ndarray
    loadings: np.ndarray | None = None      # n x p, unit rows, signs fixed
    eigenvalues: np.ndarray | None = None
    centres: np.ndarray | None = None       # k' x n, k' <= k
    steps: int = 0


@dataclass
class DetectorModel:
    """Per-group models keyed by the group-key tuple."""

    by: list[str]
    features: list[str]
    n_components: int
    groups: dict[tuple, GroupModel] = field(default_factory=dict)

    def single(self) -> GroupModel:
        return next(iter(self.groups.values()))


def validate(k: int, n: int, p: int) -> None:
    """Reject parameters that cannot give a clustering: k >= 2 and 1 <= n <= p."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    if not 1 <= n <= p:
        raise ValueError(f"n must lie in 1..{p}, got {n}")


def pc_names(n: int) -> list[str]:
    return [f"pc{j + 1}" for j in range(n)]


def _attach(df: DataFrame, by: list[str], rows: list[dict], schema: str, single: bool) -> DataFrame:
    """Model columns on every row: literals for a single model, else a join on the group key."""
    if single:
        row = rows[0]
        return df.withColumns({c: F.lit(v) for c, v in row.items() if c not in by})
    return join_on_groups(df, model_frame(df.sparkSession, rows, schema), by, len(rows))


def _key_schema(df: DataFrame, by: list[str]) -> list[str]:
    return [f"{c} {df.schema[c].dataType.simpleString()}" for c in by]


def fit_projection(df: DataFrame, features: list[str], by: list[str] | None, n: int) -> tuple[DataFrame, DetectorModel]:
    """Fit scale and PCA per group; returns the frame with its group key and the model."""
    spark = df.sparkSession
    df, keys = group_key(df, by)
    model = DetectorModel(keys, list(features), n)
    mom = moments(df, features, keys)
    cross = centred_cross_products(df, features, keys, {k: m.mean for k, m in mom.items()}, spark)
    for k, m in mom.items():
        sd = m.sd
        gm = GroupModel(m.n, sd)
        if m.n >= 2:
            ok = np.isfinite(sd) & (sd > 0)
            scale = np.where(ok, sd, 1.0)
            cov = cross[k] / (m.n - 1) / np.outer(scale, scale)
            cov[~ok, :] = 0.0
            cov[:, ~ok] = 0.0
            w, v = eigen_desc(cov)
            gm.eigenvalues, gm.loadings = w, v[:n]
        model.groups[k] = gm
    return df, model


def scaled_columns(features: list[str], sd: list) -> list[Column]:
    """x / sd per feature, 0 where sd is 0 or undefined; sd given as numbers or columns."""
    out = []
    for c, s in zip(features, sd):
        s = s if isinstance(s, Column) else F.lit(float(s))
        out.append(F.when(s > 0, F.col(c) / s).otherwise(F.lit(0.0)))
    return out


def project(df: DataFrame, model: DetectorModel) -> DataFrame:
    """Add ``pc1..pcn`` (uncentred projections of the scaled rows); null for groups with one row."""
    by, feats, n = model.by, model.features, model.n_components
    p = len(feats)
    rows = []
    for k, gm in model.groups.items():
        r = dict(zip(by, k))
        for i in range(p):
            r[f"_sd{i}"] = float(gm.sd[i]) if np.isfinite(gm.sd[i]) else 0.0
        for j in range(n):
            for i in range(p):
                r[f"_e{j}_{i}"] = None if gm.loadings is None else float(gm.loadings[j, i])
        rows.append(r)
    schema = ", ".join(_key_schema(df, by) + [f"_sd{i} double" for i in range(p)]
                       + [f"_e{j}_{i} double" for j in range(n) for i in range(p)])
    single = by == [GROUP] and len(rows) == 1
    with_model = _attach(df, by, rows, schema, single)
    s = scaled_columns(feats, [F.col(f"_sd{i}") for i in range(p)])
    pcs = {}
    for j in range(n):
        expr = None
        for i in range(p):
            term = s[i] * F.col(f"_e{j}_{i}")
            expr = term if expr is None else expr + term
        pcs[f"pc{j + 1}"] = expr
    helper = [f"_sd{i}" for i in range(p)] + [f"_e{j}_{i}" for j in range(n) for i in range(p)]
    return with_model.withColumns(pcs).drop(*helper)


# --- k-means -----------------------------------------------------------------

def _centre_rows(df: DataFrame, by: list[str], centres: dict[tuple, np.ndarray], dims: int, kmax: int):
    rows = []
    for k, c in centres.items():
        r = dict(zip(by, k))
        for j in range(kmax):
            for d in range(dims):
                r[f"_c{j}_{d}"] = float(c[j, d]) if j < len(c) else None
        rows.append(r)
    schema = ", ".join(_key_schema(df, by) + [f"_c{j}_{d} double" for j in range(kmax) for d in range(dims)])
    return rows, schema


def nearest_centre(dims: list[str], kmax: int) -> Column:
    """struct(dist2, cluster) of the nearest of the ``_c{j}_{d}`` centre columns; ties to the lowest index."""
    cands = []
    for j in range(kmax):
        dist = None
        for d, name in enumerate(dims):
            diff = F.col(name) - F.col(f"_c{j}_{d}")
            dist = diff * diff if dist is None else dist + diff * diff
        cands.append(F.when(F.col(f"_c{j}_0").isNotNull(),
                            F.struct(dist.alias("dist2"), F.lit(j).alias("cluster"))))
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign(points: DataFrame, by: list[str], dims: list[str], centres: dict[tuple, np.ndarray]) -> DataFrame:
    """Add ``cluster`` and ``dist2`` against per-group centres; rows of groups with no centres get nulls."""
    if not centres:
        return points.withColumns({"cluster": F.lit(None).cast("int"), "dist2": F.lit(None).cast("double")})
    kmax = max(len(c) for c in centres.values())
    rows, schema = _centre_rows(points, by, centres, len(dims), kmax)
    helper = [f"_c{j}_{d}" for j in range(kmax) for d in range(len(dims))]
    if by == [GROUP] and len(rows) == 1:
        # One model: its k x n centres are a handful of literals, cheaper than a broadcast per step.
        joined = _attach(points, by, rows, schema, True)
    else:
        side = model_frame(points.sparkSession, rows, schema)
        for c in by:
            side = side.withColumnRenamed(c, f"_m_{c}")
        side = F.broadcast(side) if len(rows) <= BROADCAST_ROWS else side
        cond = None
        for c in by:
            e = points[c].eqNullSafe(side[f"_m_{c}"])
            cond = e if cond is None else cond & e
        joined = points.join(side, cond, "left").drop(*[f"_m_{c}" for c in by])
    best = nearest_centre(dims, kmax)
    return (joined.withColumn("_best", best)
            .withColumns({"cluster": F.col("_best.cluster"), "dist2": F.col("_best.dist2")})
            .drop("_best", *helper))


def lloyd(points: DataFrame, by: list[str], dims: list[str], init: dict[tuple, np.ndarray],
          max_iter: int = 60, tol: float | None = 1e-5) -> tuple[dict[tuple, np.ndarray], dict[tuple, int]]:
    """Lloyd's k-means per group from the given starts.

    A step assigns every row to its nearest centre and moves each centre to the
    mean of its rows; a centre with no rows stays.  A group stops after the
    first step in which no centre moves more than ``tol`` (``tol=None``: never
    early), or after ``max_iter`` steps.  Each step is one aggregation; groups
    that have stopped are no longer scanned.
    """
    centres = {k: np.array(v, dtype=float) for k, v in init.items() if len(v)}
    steps = {k: 0 for k in centres}
    active = set(centres)
    for _ in range(max_iter):
        if not active:
            break
        cur = {k: centres[k] for k in active}
        labelled = assign(points, by, dims, cur).where(F.col("cluster").isNotNull())
        sums = labelled.groupBy(*by, "cluster").agg(*[F.avg(d).alias(d) for d in dims]).collect()
        new = {k: v.copy() for k, v in cur.items()}
        for r in sums:
            new[key_of(r, by)][r["cluster"]] = [r[d] for d in dims]
        for k in list(active):
            moved = float(np.max(np.sqrt(((new[k] - cur[k]) ** 2).sum(axis=1))))
            centres[k] = new[k]
            steps[k] += 1
            if tol is not None and moved <= tol:
                active.discard(k)
    return centres, steps


def first_rows_start(points: DataFrame, by: list[str], dims: list[str], order: str, k: int,
                     distinct: bool) -> dict[tuple, np.ndarray]:
    """Start centres per group: the points of the k rows with the smallest ``order``.

    With ``distinct=True`` repeated points count once (ordered by their smallest
    key), so a group with fewer than k distinct points gets that many centres.
    The per-group limit runs before the shuffle (window group limit), so only k
    rows per group and partition move.
    """
    src = points.where(F.col(dims[0]).isNotNull())
    if distinct:
        src = src.groupBy(*by, *dims).agg(F.min(order).alias(order))
    w = Window.partitionBy(*by).orderBy(F.col(order), *[F.col(d) for d in dims])
    top = src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    out: dict[tuple, list] = {}
    for r in top.orderBy(*by, "_rn").collect():
        out.setdefault(key_of(r, by), []).append([r[d] for d in dims])
    return {kk: np.array(v, dtype=float) for kk, v in out.items()}


def first_keys_start(points: DataFrame, by: list[str], dims: list[str], key: str, first: list[str],
                     k: int) -> dict[tuple, np.ndarray]:
    """Start centres per group: of the k smallest distinct keys, the point of each one's first row by ``first``.

    Both steps reduce their rows before the shuffle, so a key that is repeated
    millions of times, or a crowded group, costs no task more than others.
    """
    rows = points.where(F.col(dims[0]).isNotNull()).groupBy(*by, key)
    one = rows.agg(F.min_by(F.struct(*dims), F.struct(*first)).alias("_p")).select(*by, key, "_p.*")
    return first_rows_start(one, by, dims, key, k, distinct=False)


def fit_score(df: DataFrame, features: list[str], key: str, k: int = 4, n: int = 2, by: list[str] | None = None,
              max_iter: int = 60, tol: float | None = 1e-5, distinct_start: bool = True,
              keep: list[str] | None = None, first: list[str] | None = None) -> tuple[DataFrame, DetectorModel]:
    """Fit the detector per group and score the same rows.

    k-means starts from the first distinct points by key or, with ``first``,
    from the k smallest distinct keys, each at its first row by these columns,
    so that the same rows always give the same scores.

    Returns rows with ``keep`` columns (default: all input columns), the group
    columns, ``pc1..pcn``, ``cluster`` and ``umbral``, plus the fitted model.
    Groups with a single row get null ``cluster`` and ``umbral``.
    """
    validate(k, n, len(features))
    keep = list(df.columns if keep is None else keep)
    base, model = fit_projection(df, features, by, n)
    keys = model.by
    dims = pc_names(n)
    cols = list(dict.fromkeys([*keep, *[c for c in keys if c != GROUP]]))
    projected = project(base, model).select(*cols, *([GROUP] if GROUP in keys else []), *dims)
    points = projected.select(*dict.fromkeys([*keys, key, *(first or [])]), *dims).persist()
    try:
        fit_groups = {g for g, gm in model.groups.items() if gm.n_rows >= 2}
        start = (first_keys_start(points, keys, dims, key, first, k) if first
                 else first_rows_start(points, keys, dims, key, k, distinct_start))
        start = {g: c for g, c in start.items() if g in fit_groups}
        centres, steps = lloyd(points, keys, dims, start, max_iter, tol)
    finally:
        points.unpersist()
    for g, c in centres.items():
        model.groups[g].centres = c
        model.groups[g].steps = steps[g]
    scored = assign(projected, keys, dims, centres).withColumnRenamed("dist2", "umbral")
    if GROUP in keys:
        scored = scored.drop(GROUP)
    return scored, model


def centres_frame(spark: SparkSession, model: DetectorModel, key_types: dict[str, str] | None = None) -> DataFrame:
    """One row per group and centre: group columns, ``cluster`` and ``c1..cn``."""
    by = [c for c in model.by if c != GROUP]
    n = model.n_components
    rows = []
    for g, gm in model.groups.items():
        if gm.centres is None:
            continue
        kv = dict(zip(model.by, g))
        for j, c in enumerate(gm.centres):
            rows.append({**{b: kv[b] for b in by}, "cluster": j, **{f"c{d + 1}": float(c[d]) for d in range(n)}})
    key_types = key_types or {}
    schema = ", ".join([f"{b} {key_types.get(b, 'bigint')}" for b in by] + ["cluster int"]
                       + [f"c{d + 1} double" for d in range(n)])
    return spark.createDataFrame(rows, schema)
