"""Feature profiling: per-column statistics, z-scoring and principal components.

Each statistic is one aggregation over the table with every column computed in
the same pass; results are turned into one row per feature with ``inline``
over an array of structs, which stays on the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.operators.selection import values_at_ranks
from farpoint.operators.stats import centred_cross_products, constant_safe_sd, eigen_desc, GROUP, moments


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null among ``cols``."""
    return df.dropna(subset=cols)


def per_feature(df: DataFrame, cols: list[str], stats: dict[str, callable]) -> DataFrame:
    """One row per feature (``feature`` = column name) with each named statistic, from one aggregation."""
    aggs = [fn(F.col(c)).alias(f"{name}__{i}") for i, c in enumerate(cols) for name, fn in stats.items()]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{name}__{i}").cast("double").alias(name) for name in stats])
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def column_variance(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample variance (divisor n - 1) of each column; null with fewer than two rows."""
    return per_feature(df, cols, {"variance": F.var_samp})


def column_mean_sd(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and sample standard deviation of each column."""
    return per_feature(df, cols, {"mean": F.avg, "sd": constant_safe_sd})


def zscore(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns and each of ``cols`` as (x - mean) / sample sd; 0 where the sd is 0 or undefined."""
    m = moments(df.withColumn(GROUP, F.lit(0)), cols, [GROUP]).get((0,))
    if m is None:
        return df.select(*keep, *[F.lit(None).cast("double").alias(c) for c in cols])
    out = []
    for i, c in enumerate(cols):
        sd = m.sd[i]
        if np.isfinite(sd) and sd > 0:
            out.append(((F.col(c) - F.lit(float(m.mean[i]))) / F.lit(float(sd))).alias(c))
        else:
            out.append(F.lit(0.0).alias(c))
    return df.select(*keep, *out)


def column_summary(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Minimum, quartiles, median, mean and maximum of each column.

    ``exact=True`` interpolates linearly between order statistics at position
    1 + (n - 1)p, which :mod:`~farpoint.operators.selection` finds without
    gathering a column.  ``exact=False`` needs one pass only: by the
    Greenwald-Khanna sketch of ``percentile_approx``, each quantile is a value
    of the column whose rank is within n / ``accuracy`` of the exact one.
    """
    ps = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    names = ["feature", "min_value", "q1", "median", "mean", "q3", "max_value"]
    if not exact:
        sketched = {name: lambda c, p=p: F.percentile_approx(c, F.lit(p), F.lit(accuracy)) for name, p in ps.items()}
        return per_feature(df, cols, {"min_value": F.min, "mean": F.avg, "max_value": F.max, **sketched}).select(*names)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])))
    place = {name: 1 + (F.col("size") - 1) * p for name, p in ps.items()}
    found = values_at_ranks(long, ["feature"], "x", {name: (p, F.floor(place[name])) for name, p in ps.items()})

    def quantile(name: str) -> Column:
        beyond = place[name] - F.floor(place[name])
        between = F.when(beyond > 0, F.col("value") + beyond * (F.col("following") - F.col("value"))).otherwise(F.col("value"))
        return F.max(F.when(F.col("name") == name, between)).alias(name)

    quantiles = found.groupBy("feature").agg(*[quantile(name) for name in ps])
    return per_feature(df, cols, {"min_value": F.min, "mean": F.avg, "max_value": F.max}).join(quantiles, "feature", "left").select(*names)


def covariance_eigen(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues (decreasing), unit eigenvectors (rows, signs fixed) and the mean of ``cols``.

    The sample covariance is aggregated on Spark in two passes (mean, then
    centred cross-products); only the p x p matrix reaches the driver.
    """
    keyed = df.withColumn(GROUP, F.lit(0))
    m = moments(keyed, cols, [GROUP])[(0,)]
    cross = centred_cross_products(keyed, cols, [GROUP], {(0,): m.mean}, df.sparkSession)[(0,)]
    cov = cross / max(m.n - 1, 1)
    w, v = eigen_desc(cov)
    return w, v, m.mean


def pca_variance(df: DataFrame, cols: list[str]) -> DataFrame:
    """Scree data: per component its sd, variance (eigenvalue, negatives as 0), share and cumulative share."""
    w, _, _ = covariance_eigen(df, cols)
    w = np.clip(w, 0.0, None)
    total = w.sum()
    share = w / total if total > 0 else np.zeros_like(w)
    cum = np.cumsum(share)
    rows = [(j + 1, float(np.sqrt(w[j])), float(w[j]), float(share[j]), float(cum[j])) for j in range(len(w))]
    return df.sparkSession.createDataFrame(rows, "component int, sd double, variance double, share double, cumulative double")


def pca_loadings(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rotation matrix in long form: loading of each feature on each component (1-based)."""
    _, v, _ = covariance_eigen(df, cols)
    rows = [(j + 1, c, float(v[j, i])) for j in range(v.shape[0]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "component int, feature string, loading double")


def project_centred(df: DataFrame, cols: list[str], vectors: np.ndarray, mean: np.ndarray,
                    names: list[str]) -> list[Column]:
    """Columns (r - mean) . e for each eigenvector row e, named by ``names``."""
    out = []
    for name, e in zip(names, vectors):
        expr = None
        for i, c in enumerate(cols):
            term = (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(e[i]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(name))
    return out
