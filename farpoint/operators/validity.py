"""Cluster validity indices for a sweep of labellings, and their decision rules.

Inputs are a frame of rows (key and p features) and labels ``(k, key,
cluster)`` for every k of the sweep plus its neighbours (k = 1 is one cluster,
and the largest k + 1 is labelled by the same rule).  Per-cluster moments and
centred cross-products are aggregated on Spark for all k in one pass; pair
indices compare all pairs of the bounded frame inside the tasks, once for all k.
Only per-k and per-cluster summaries (bounded by the sweep) reach the driver.

Definitions follow Charrad et al., "NbClust", Journal of Statistical Software
61(6), 2014, where they are standard; ccc follows Sarle (1983) and sdbw
Halkidi and Vazirgiannis (2001).  W, B and T = W + B are the within, between
and total scatter matrices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distance import squared_sql
from farpoint.operators.nearest import centre_table
from farpoint.operators.ranking import global_rank
from farpoint.operators.stats import centred_cross_products, moments
from farpoint.operators.tiles import Frame, bounded_frame, tiles
from farpoint.session import ship_package


@dataclass
class ClusterStats:
    n: int
    mean: np.ndarray
    cross: np.ndarray      # sum of (x - mean)(x - mean)^T over the cluster's rows

    @property
    def sse(self) -> float:
        return float(np.trace(self.cross))


def cluster_stats(labelled: DataFrame, cols: list[str]) -> dict[int, dict[int, ClusterStats]]:
    """Per k and cluster: row count, mean and centred cross-products (two aggregations for all k)."""
    spark = labelled.sparkSession
    mom = moments(labelled, cols, ["k", "cluster"])
    cross = centred_cross_products(labelled, cols, ["k", "cluster"], {g: m.mean for g, m in mom.items()}, spark)
    out: dict[int, dict[int, ClusterStats]] = {}
    for (k, c), m in mom.items():
        out.setdefault(k, {})[c] = ClusterStats(m.n, m.mean, cross[(k, c)])
    return out


def _scatter(stats: dict[int, ClusterStats]) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    n = sum(s.n for s in stats.values())
    overall = sum(s.n * s.mean for s in stats.values()) / n
    w = sum(s.cross for s in stats.values())
    b = sum(s.n * np.outer(s.mean - overall, s.mean - overall) for s in stats.values())
    return w, b, n, overall


def _div(a, b):
    return None if b == 0 or b is None or a is None or not np.isfinite(b) else float(a / b)


def variance_indices(stats: dict[int, dict[int, ClusterStats]], ks: list[int], p: int) -> list[tuple]:
    """ch, kl, hartigan, ball, tracew, ratkowsky per k (needs k - 1 and k + 1 labellings)."""
    trw = {k: float(np.trace(_scatter(s)[0])) for k, s in stats.items()}
    out = []
    for k in ks:
        w, b, n, _ = _scatter(stats[k])
        t = w + b
        tw, tb = float(np.trace(w)), float(np.trace(b))
        ch = _div(tb / (k - 1), tw / (n - k)) if n > k else None

        def dk(j):
            if j - 1 not in trw or j not in trw:
                return None
            return (j - 1) ** (2 / p) * trw[j - 1] - j ** (2 / p) * trw[j]
        d0, d1 = dk(k), dk(k + 1)
        kl = abs(d0 / d1) if d0 is not None and d1 not in (None, 0) else None
        hart = (trw[k] / trw[k + 1] - 1) * (n - k - 1) if trw.get(k + 1) else None
        diag_t = np.diag(t)
        # a feature without spread would divide by zero
        ratk = float(np.mean(np.sqrt(np.clip(np.diag(b), 0, None) / diag_t)) / math.sqrt(k)) if (diag_t > 0).all() else None
        out += [(k, "ch", ch), (k, "kl", kl), (k, "hartigan", hart), (k, "ball", tw / k), (k, "tracew", tw),
                (k, "ratkowsky", ratk)]
    return out


def _logdet(m: np.ndarray):
    sign, val = np.linalg.slogdet(m)
    return val if sign > 0 else None


def ccc(w: np.ndarray, t: np.ndarray, n: int, k: int) -> float | None:
    """Cubic clustering criterion (Sarle 1983): observed R^2 against that expected for a uniform box.

    The box's edges are the spreads along the principal axes.  Only the axes
    longer than a cluster's cube (fewer than k of them) are divided between the
    clusters, so the cube's edge is taken again from their volume alone.
    """
    p = t.shape[0]
    r2 = 1 - np.trace(w) / np.trace(t)
    eig = np.clip(np.linalg.eigvalsh(t / (n - 1))[::-1], 0, None)
    eig = eig[eig > 0]
    if len(eig) == 0 or k < 2:
        return None
    s = np.sqrt(eig)
    u = s / (np.prod(s) / k) ** (1 / len(s))
    pstar = int(min(np.sum(u >= 1), k - 1))
    if 0 < pstar < len(s):
        u = s / (np.prod(s[:pstar]) / k) ** (1 / pstar)
    else:
        pstar = len(s)
    sum1 = float(np.sum(1 / (n + u[:pstar])))
    sum2 = float(np.sum(u[pstar:] ** 2 / (n + u[pstar:])))
    er2 = 1 - ((sum1 + sum2) / float(np.sum(u ** 2))) * ((n - k) ** 2 / n) * (1 + 4 / n)
    if r2 >= 1 or er2 >= 1:
        return None
    return float(math.log((1 - er2) / (1 - r2)) * math.sqrt(n * pstar / 2) / (0.001 + er2) ** 1.2)


def scatter_indices(stats: dict[int, dict[int, ClusterStats]], ks: list[int]) -> list[tuple]:
    """scott, marriot, trcovw, friedman, rubin and ccc per k; null where W is singular."""
    out = []
    for k in ks:
        w, b, n, _ = _scatter(stats[k])
        t = w + b
        lw, lt = _logdet(w), _logdet(t)
        scott = n * (lt - lw) if lw is not None and lt is not None else None
        marriot = k * k * math.exp(lw) if lw is not None else None
        trcovw = float(np.trace(np.cov(w)))
        try:
            friedman = float(np.trace(np.linalg.solve(w, b))) if lw is not None else None
        except np.linalg.LinAlgError:
            friedman = None
        rubin = math.exp(lt - lw) if lw is not None and lt is not None else None
        out += [(k, "scott", scott), (k, "marriot", marriot), (k, "trcovw", trcovw), (k, "friedman", friedman),
                (k, "rubin", rubin), (k, "ccc", ccc(w, t, n, k))]
    return out


def split_indices(stats: dict[int, dict[int, ClusterStats]], parents: DataFrame, ks: list[int],
                  p: int) -> tuple[list[tuple], dict[int, int]]:
    """duda, pseudot2 and beale: the two clusters at k + 1 that share a parent at k, against their union.

    ``parents`` holds ``k, child, parent, n`` counts of rows labelled ``child``
    at k + 1 and ``parent`` at k.  A child's parent is the cluster holding most
    of its rows (ties to the lowest index); the children are the pair with the
    same parent and the largest joint size (ties to the lowest indices).
    Also returns the union's row count m per k.
    """
    counts: dict[int, dict[int, list]] = {}
    for r in parents.collect():
        counts.setdefault(r["k"], {}).setdefault(r["child"], []).append((r["n"], r["parent"]))
    out, sizes = [], {}
    for k in ks:
        child_stats = stats.get(k + 1, {})
        parent_of = {ch: min(v, key=lambda t: (-t[0], t[1]))[1] for ch, v in counts.get(k, {}).items()}
        best = None
        for a in sorted(parent_of):
            for b in sorted(parent_of):
                if a < b and parent_of[a] == parent_of[b]:
                    size = child_stats[a].n + child_stats[b].n
                    if best is None or size > best[0]:
                        best = (size, a, b)
        if best is None:
            out += [(k, "duda", None), (k, "pseudot2", None), (k, "beale", None)]
            continue
        _, a, b = best
        sa, sb = child_stats[a], child_stats[b]
        m = sa.n + sb.n
        sizes[k] = m
        gap = sa.mean - sb.mean
        j2 = sa.sse + sb.sse
        j1 = j2 + sa.n * sb.n / m * float(gap @ gap)
        duda = _div(j2, j1)
        pseudot2 = _div((m - 2) * (j1 - j2), j2)
        denom = ((m - 1) / (m - 2)) * 2 ** (2 / p) - 1 if m > 2 else 0
        beale = _div(_div(j1 - j2, j2), denom) if j2 else None
        out += [(k, "duda", duda), (k, "pseudot2", pseudot2), (k, "beale", beale)]
    return out, sizes


def centroid_indices(labelled: DataFrame, stats: dict[int, dict[int, ClusterStats]], cols: list[str],
                     ks: list[int], kmax: int) -> list[tuple]:
    """db, sdindex, sdbw and dindex per k.

    dindex and the densities of sdbw need a pass over the rows against the
    centroids, done in Spark for all k at once; the rest uses cluster moments.
    """
    spark = labelled.sparkSession
    cents = {k: {c: s.mean for c, s in stats[k].items()} for k in stats}
    sigma_x = np.diag(_scatter(stats[1])[0]) / max(_scatter(stats[1])[2], 1) if 1 in stats else None

    def scat(k):
        norms = [np.linalg.norm(np.diag(s.cross) / s.n) for s in stats[k].values()]
        return float(np.mean(norms) / np.linalg.norm(sigma_x)) if sigma_x is not None else None

    def dis(k):
        c = np.array([cents[k][j] for j in sorted(cents[k])])
        d = np.sqrt(((c[:, None] - c[None]) ** 2).sum(-1))
        off = d[~np.eye(len(c), dtype=bool)]
        if len(off) == 0 or off.min() == 0:
            return None
        return float(off.max() / off.min() * np.sum(1 / d.sum(axis=1)))

    # dindex: mean unsquared distance of each row to its own centroid.
    # by cluster number, with a stand-in where a cluster is empty and no row asks for its centre
    tab = centre_table(spark, ["k"], {"k": "int"}, {(k,): [cents[k].get(c, np.zeros(len(cols))) for c in range(max(cents[k]) + 1)] for k in ks})
    xs = [f"_x{i}" for i in range(len(cols))]
    cs = [f"_c{i}" for i in range(len(cols))]
    base = labelled.where(F.col("k").isin(ks)).select("k", "cluster", *[F.col(c).alias(x) for c, x in zip(cols, xs)])
    own = base.join(tab, "k").select("k", "cluster", *xs, F.col("_cen")[F.col("cluster")].alias("_v"))
    own = own.select("k", *xs, *[F.col("_v")[i].alias(c) for i, c in enumerate(cs)])
    dind = {r["k"]: r["d"] for r in own.groupBy("k").agg(F.avg(F.expr(f"sqrt({squared_sql(tuple(xs), tuple(cs))})"))
                                                       .alias("d")).collect()}
    # sdbw densities: each row against its own centroid, the other centroid and their midpoint.
    stdev = {k: math.sqrt(sum(np.linalg.norm(np.diag(s.cross) / s.n) for s in stats[k].values())) / k for k in ks}
    pair_rows = []
    for k in ks:
        cl = sorted(cents[k])
        for i in cl:
            for j in cl:
                if i != j:
                    pair_rows.append((k, i, j, [float(v) for v in cents[k][i]], [float(v) for v in cents[k][j]],
                                      [float(v) for v in (cents[k][i] + cents[k][j]) / 2], stdev[k]))
    pairs = F.broadcast(spark.createDataFrame(
        pair_rows, "k int, cluster int, other int, _ci array<double>, _cj array<double>, _u array<double>, _sd double"))
    near = base.join(pairs, ["k", "cluster"])
    within = {}
    for name in ("_ci", "_cj", "_u"):
        ref = [F.col(name)[i] for i in range(len(cols))]
        acc = None
        for x, r in zip(xs, ref):
            term = (F.col(x) - r) * (F.col(x) - r)
            acc = term if acc is None else acc + term
        within[name] = (F.sqrt(acc) <= F.col("_sd")).cast("int")
    dens = (near.select("k", F.least("cluster", "other").alias("i"), F.greatest("cluster", "other").alias("j"),
                        F.when(F.col("cluster") < F.col("other"), within["_ci"]).otherwise(within["_cj"]).alias("di"),
                        F.when(F.col("cluster") < F.col("other"), within["_cj"]).otherwise(within["_ci"]).alias("dj"),
                        within["_u"].alias("du"))
            .groupBy("k", "i", "j").agg(F.sum("di").alias("di"), F.sum("dj").alias("dj"), F.sum("du").alias("du"))
            .collect())
    dens_bw: dict[int, list] = {}
    for r in dens:
        top = max(r["di"], r["dj"])
        dens_bw.setdefault(r["k"], []).append(r["du"] / top if top > 0 else 0.0)
    dis_max = dis(kmax) if kmax in cents else None
    out = []
    for k in ks:
        radius = {c: math.sqrt(s.sse / s.n) for c, s in stats[k].items()}
        cl = sorted(cents[k])
        worst = []
        for i in cl:
            ratios = [(radius[i] + radius[j]) / np.linalg.norm(cents[k][i] - cents[k][j])
                      for j in cl if j != i and np.linalg.norm(cents[k][i] - cents[k][j]) > 0]
            if ratios:
                worst.append(max(ratios))
        db = float(np.mean(worst)) if worst else None
        sc, dk = scat(k), dis(k)
        sdindex = dis_max * sc + dk if None not in (dis_max, sc, dk) else None
        bw = dens_bw.get(k)
        sdbw = sc + float(np.sum(bw)) / (k * (k - 1)) * 2 if sc is not None and bw is not None else None
        out += [(k, "db", db), (k, "sdindex", sdindex), (k, "sdbw", sdbw), (k, "dindex", dind.get(k))]
    return out


def _pair_sums(held: Frame, labels: dict[int, np.ndarray]) -> dict[int, tuple]:
    """For each labelling: distances summed by both clusters (each pair twice), their squares, least between, most within."""
    shared = held.rows.sparkSession.sparkContext.broadcast(labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, distances, _ in tiles(held, batches):
            apart = places[:, None] != np.arange(distances.shape[1])
            for k, clusters in shared.value.items():
                member = (clusters[:, None] == np.arange(clusters.max() + 1)).astype(float)
                same = clusters[places][:, None] == clusters
                least, most = np.where(same, np.inf, distances).min(), np.where(same & apart, distances, -np.inf).max()
                sums = member[places].T @ (distances @ member)
                columns = [pa.array([k], pa.int32()), pa.array([sums.ravel()], pa.list_(pa.float64())), *[pa.array([float(v)]) for v in ((distances**2).sum(), least, most)]]
                yield pa.RecordBatch.from_arrays(columns, ["k", "sums", "squares", "least", "most"])

    found: dict[int, tuple] = {}
    for r in held.rows.mapInArrow(run, "k int, sums array<double>, squares double, least double, most double").toLocalIterator():
        sums, squares, least, most = found.get(r["k"], (0.0, 0.0, np.inf, -np.inf))
        found[r["k"]] = (sums + np.array(r["sums"]), squares + r["squares"], min(least, r["least"]), max(most, r["most"]))
    shared.unpersist()
    return {k: (sums.reshape(math.isqrt(len(sums)), -1), *rest) for k, (sums, *rest) in found.items()}


def _pair_distances(held: Frame) -> DataFrame:
    """The distance of every unordered pair of the frame's rows: ``dist``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, distances, _ in tiles(held, batches):
            yield pa.RecordBatch.from_arrays([pa.array(distances[places[:, None] < np.arange(distances.shape[1])])], ["dist"])

    return held.rows.mapInArrow(run, "dist double")


def _correlation(n: float, x: float, xx: float, y: float, yy: float, xy: float) -> float | None:
    """Pearson's correlation from sums; None if either side has no spread."""
    if not n:
        return None
    spreads = [squares - total**2 / n for total, squares in ((x, xx), (y, yy))]
    # sums of equal values differ from no spread by rounding only
    if spreads[0] <= 1e-12 * xx or spreads[1] <= 1e-12 * yy:
        return None
    return float((xy - x * y / n) / math.sqrt(spreads[0] * spreads[1]))


def pair_indices(frame: DataFrame, key: str, cols: list[str], labels: DataFrame, stats: dict[int, dict[int, ClusterStats]],
                 ks: list[int], silhouettes: dict[int, float]) -> list[tuple]:
    """cindex, dunn, mcclain, ptbiserial, frey, hubert and silhouette per k.

    ``labels`` holds ``k, key, cluster`` for ks and k + 1.  The tasks compare
    all pairs of the bounded frame once for all labellings and return their
    sums; cindex's extreme sums come from one global sort of the distances.
    """
    all_k = sorted({*ks, *[k + 1 for k in ks]} & set(stats))
    ship_package(frame.sparkSession)
    held = bounded_frame(frame, key, cols)
    try:
        wide = labels.where(F.col("k").isin(all_k)).select("k", key, "cluster").toPandas().pivot(index=key, columns="k", values="cluster").loc[held.keys]
        per = {}
        for k, (sums, squares, least, most) in _pair_sums(held, {int(k): wide[k].to_numpy(int) for k in wide}).items():
            sizes = np.bincount(wide[k].to_numpy(int), minlength=len(sums)).astype(float)
            gaps = np.zeros(sums.shape)
            for i, si in stats[k].items():
                for j, sj in stats[k].items():
                    gaps[i, j] = np.linalg.norm(si.mean - sj.mean)
            n, nw = len(held.keys) * (len(held.keys) - 1) / 2, float((sizes * (sizes - 1)).sum() / 2)
            total, sw = sums.sum() / 2, np.trace(sums) / 2
            nb, sb, couples = n - nw, total - sw, np.outer(sizes, sizes) / 2
            per[k] = {"nw": nw, "sw": sw if nw else None, "nb": nb, "sb": sb if nb else None,
                      "min_b": least if nb else None, "max_w": most if nw else None,
                      "ptbiserial": _correlation(n, total, squares / 2, nb, nb, sb),
                      "hubert": _correlation(n, total, squares / 2, (couples * gaps).sum(), (couples * gaps**2).sum(), (sums * gaps).sum() / 2)}
        n_pairs = len(held.keys) * (len(held.keys) - 1) // 2
        pairs = _pair_distances(held)
        ranked = global_rank(pairs, [F.col("dist").asc()], "rank")
    finally:
        held.close()
    cuts = []
    for k in ks:
        nw = int(per[k]["nw"]) if k in per else 0
        cuts += [F.sum(F.when(F.col("rank") <= nw, F.col("dist")).otherwise(0.0)).alias(f"smin_{k}"),
                 F.sum(F.when(F.col("rank") > n_pairs - nw, F.col("dist")).otherwise(0.0)).alias(f"smax_{k}")]
    extremes = ranked.agg(*cuts).first() if cuts else None
    out = []
    for k in ks:
        r = per.get(k)
        if r is None:
            continue
        smin, smax = extremes[f"smin_{k}"], extremes[f"smax_{k}"]
        cindex = _div(r["sw"] - smin, smax - smin) if r["sw"] is not None else None
        dunn = _div(r["min_b"], r["max_w"]) if r["min_b"] is not None and r["max_w"] else None
        mean_w = _div(r["sw"], r["nw"]) if r["sw"] is not None else None
        mean_b = _div(r["sb"], r["nb"]) if r["sb"] is not None else None
        mcclain = _div(mean_w, mean_b) if mean_w is not None and mean_b else None
        r1 = per.get(k + 1)
        frey = None
        if r1 is not None and None not in (mean_w, mean_b) and r1["nw"] and r1["nb"]:
            frey = _div(r1["sb"] / r1["nb"] - mean_b, r1["sw"] / r1["nw"] - mean_w)
        out += [(k, "cindex", cindex), (k, "dunn", dunn), (k, "mcclain", mcclain), (k, "ptbiserial", r["ptbiserial"]),
                (k, "frey", frey), (k, "hubert", r["hubert"]), (k, "silhouette", silhouettes.get(k))]
    return out


# --- decision rules -------------------------------------------------------------

def _f_survival(x: float, d1: float, d2: float) -> float:
    """P(F > x) for the F distribution, through the regularised incomplete beta function."""
    if x <= 0:
        return 1.0
    return _betainc(d2 / 2, d1 / 2, d2 / (d2 + d1 * x))


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b), by its continued fraction (Lentz's method)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log(1 - x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 300):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            f *= c * d
        if abs(c * d - 1.0) < 1e-12:
            break
    return front * f / a


MAXIMUM = ("ch", "kl", "ratkowsky", "ccc", "dunn", "ptbiserial", "silhouette")
MINIMUM = ("db", "sdindex", "sdbw", "cindex", "mcclain")


def choose_k(values: dict[str, dict[int, float]], p: int, split_sizes: dict[int, int]) -> list[tuple]:
    """Each index's own rule applied to its values per k: ``(index_name, k, value)`` for indices that vote."""
    out = []

    def pick(name, score, better):
        cand = {k: v for k, v in score.items() if v is not None and np.isfinite(v)}
        if cand:
            k = better(cand)
            out.append((name, int(k), float(values[name].get(k)) if values[name].get(k) is not None else None))

    def step(v, k, sign=1):
        return None if v.get(k) is None or v.get(k - 1) is None else sign * (v[k] - v[k - 1])

    def second(v, k):
        if None in (v.get(k - 1), v.get(k), v.get(k + 1)):
            return None
        return (v[k + 1] - v[k]) - (v[k] - v[k - 1])

    def first_max(c):
        return min(c, key=lambda k: (-c[k], k))

    def first_min(c):
        return min(c, key=lambda k: (c[k], k))

    for name in MAXIMUM:
        if name in values:
            pick(name, values[name], first_max)
    for name in MINIMUM:
        if name in values:
            pick(name, values[name], first_min)
    for name, sign in (("hartigan", -1), ("ball", -1), ("trcovw", -1), ("scott", 1), ("friedman", 1)):
        if name in values:
            v = values[name]
            pick(name, {k: step(v, k, sign) for k in v}, first_max)
    for name in ("tracew", "marriot"):
        if name in values:
            v = values[name]
            pick(name, {k: second(v, k) for k in v}, first_max)
    if "rubin" in values:
        v = values["rubin"]
        pick("rubin", {k: second(v, k) for k in v}, first_min)
    if "frey" in values:
        # the last k before the ratio drops below 1
        known = sorted(k for k, x in values["frey"].items() if x is not None)
        drop = next((i for i, k in enumerate(known) if values["frey"][k] < 1), 0)
        if drop:
            out.append(("frey", known[drop - 1], values["frey"][known[drop - 1]]))
    z = 3.2
    for name in ("duda", "pseudot2", "beale"):
        if name not in values:
            continue
        for k in sorted(values[name]):
            x, m = values[name][k], split_sizes.get(k)
            if x is None or not m or m <= 2:
                continue
            crit = 1 - 2 / (math.pi * p) - z * math.sqrt(2 * (1 - 8 / (math.pi ** 2 * p)) / (m * p))
            ok = (name == "duda" and x >= crit) or \
                 (name == "pseudot2" and crit > 0 and x <= (m - 2) * (1 - crit) / crit) or \
                 (name == "beale" and _f_survival(x, p, (m - 2) * p) >= 0.1)
            if ok:
                out.append((name, k, x))
                break
    return out
