"""Scatter matrices of a labelled table and the discriminant directions they define.

W (within-cluster) and B (between-cluster) scatter come from per-cluster
moments and centred cross-products aggregated on Spark; only p x p matrices
reach the driver.  Discriminant directions solve B d = lambda W d through the
Cholesky factor of W.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.stats import GROUP, centred_cross_products, moments, sign_fixed


@dataclass
class Scatter:
    n: int
    k: int
    within: np.ndarray
    between: np.ndarray
    total: np.ndarray
    means: dict            # cluster -> mean vector
    sizes: dict            # cluster -> row count


def scatter_matrices(df: DataFrame, cols: list[str], cluster: str, by: list[str] | None = None) -> dict[tuple, Scatter]:
    """W, B and T = W + B for every model key in ``by`` (one labelling per key)."""
    by = list(by or [])
    keyed = df if by else df.withColumn(GROUP, F.lit(0))
    keys = by or [GROUP]
    per_cluster = moments(keyed, cols, [*keys, cluster])
    cross = centred_cross_products(keyed, cols, [*keys, cluster], {k: m.mean for k, m in per_cluster.items()},
                                   df.sparkSession)
    out: dict[tuple, Scatter] = {}
    grouped: dict[tuple, list] = {}
    for k, m in per_cluster.items():
        grouped.setdefault(k[:-1], []).append((k[-1], m, cross[k]))
    for model, parts in grouped.items():
        n = sum(m.n for _, m, _ in parts)
        overall = sum(m.n * m.mean for _, m, _ in parts) / n
        w = sum(c for _, _, c in parts)
        b = sum(m.n * np.outer(m.mean - overall, m.mean - overall) for _, m, _ in parts)
        out[model] = Scatter(n, len(parts), w, b, w + b, {c: m.mean for c, m, _ in parts},
                             {c: m.n for c, m, _ in parts})
    return out


def discriminant_directions(sc: Scatter, n_dirs: int = 2) -> np.ndarray | None:
    """Rows d with B d = lambda W d for the largest lambdas, scaled so d'(W / (n - k))d = 1.

    Each is signed so that its largest-magnitude entry is positive.  None when W
    is singular.
    """
    try:
        chol = np.linalg.cholesky(sc.within)
    except np.linalg.LinAlgError:
        return None
    if np.linalg.cond(sc.within) > 1e12:
        return None
    inv = np.linalg.inv(chol)
    m = inv @ sc.between @ inv.T
    w, u = np.linalg.eigh((m + m.T) / 2)
    order = np.argsort(-w, kind="stable")[:n_dirs]
    d = (inv.T @ u[:, order]).T * np.sqrt(sc.n - sc.k)
    return sign_fixed(d)
