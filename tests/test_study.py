"""The choice-of-k study: profiling against SQL, clustering and silhouettes against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from farpoint.operators import validity
from farpoint.operators.medoids import pam
from farpoint.operators.pairs import pair_distances
from farpoint.operators.silhouette import _distance_sums, sampled_silhouette, silhouette_rows
from farpoint.plans import study
from farpoint.schema import FEATURES
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (study.select_features, study.SELECT_FEATURES_SQL),
    (study.first_rows, study.FIRST_ROWS_SQL),
    (study.column_variance, study.COLUMN_VARIANCE_SQL),
    (study.column_mean_sd, study.COLUMN_MEAN_SD_SQL),
    (study.zscore, study.ZSCORE_SQL),
    (study.column_summary, study.COLUMN_SUMMARY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, sf, query, sql):
    root = os.path.join(data_dir, sf)
    if not os.path.isdir(root):
        pytest.skip(f"no {sf} tables under {data_dir}")
    assert_same_rows(query(spark, root), duck(root), sql)


def numpy_frame(spark, root):
    h = study.history(spark, root).toPandas().dropna(subset=FEATURES)
    x = h[FEATURES].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    order = np.argsort(h["row_no"].to_numpy())
    return h["row_no"].to_numpy()[order][:5000], z[order][:5000]


def kmeans_brute(z, k):
    c, prev = z[:k].copy(), None
    for _ in range(60):
        lab = ((z[:, None] - c[None]) ** 2).sum(-1).argmin(1)
        for j in range(k):
            if (lab == j).any():
                c[j] = z[lab == j].mean(0)
        if prev is not None and (prev == lab).all():
            break
        prev = lab
    return lab


def pam_brute(d, k):
    med = [int(np.argmin(d.sum(0)))]
    while len(med) < k:
        near = d[:, med].min(1)
        gain = np.maximum(0, near[:, None] - d).sum(0)
        gain[med] = -1
        med.append(int(np.argmax(gain)))
    while True:
        cost = d[:, med].min(1).sum()
        best = (0.0, None, None)
        for m in range(k):
            for c in range(len(d)):
                if c not in med:
                    trial = list(med)
                    trial[m] = c
                    delta = d[:, trial].min(1).sum() - cost
                    if delta < best[0] - 1e-12:
                        best = (delta, m, c)
        if best[1] is None or best[0] >= -1e-9 * cost:
            return sorted(med)
        med[best[1]] = best[2]


def widths_brute(d, lab):
    out = np.zeros(len(lab))
    for i in range(len(lab)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in np.unique(lab) if c != lab[i])
        out[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return out


@pytest.fixture(scope="module")
def small(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rn, z = numpy_frame(spark, root)
    return root, rn, z, np.sqrt(((z[:, None] - z[None]) ** 2).sum(-1))


def test_kmeans_sweep_matches_brute_force(spark, small):
    root, rn, z, _ = small
    got = study.kmeans_sweep(spark, root).toPandas()
    for k in (2, 3, 5, 9):
        g = got[got["k"] == k].set_index("row_no").loc[rn]
        assert (g["cluster"].to_numpy() == kmeans_brute(z, k)).all()


def test_kmedoids_and_silhouette_sweep(spark, small):
    root, rn, z, d = small
    km = study.kmedoids(spark, root).toPandas().set_index("row_no").loc[rn]
    med = pam_brute(d, 4)
    assert sorted(km[km["is_medoid"]].index) == sorted(rn[med])
    assert (km["cluster"].to_numpy() == d[:, med].argmin(1)).all()
    sweep = study.silhouette_sweep(spark, root).toPandas().set_index("k")
    for k in (2, 3, 6):
        lab = d[:, pam_brute(d, k)].argmin(1)
        assert sweep.loc[k, "avg_width"] == pytest.approx(widths_brute(d, lab).mean(), abs=1e-9)
    best = study.choose_by_silhouette(study.silhouette_sweep(spark, root)).first()
    assert best["k"] == int(sweep["avg_width"].idxmax())


def test_pairwise_distances(spark, small):
    root, rn, _, d = small
    got = study.pairwise_distances(spark, root).toPandas()
    n = len(rn)
    assert len(got) == n * (n - 1) // 2 and (got["row_a"] < got["row_b"]).all()
    pos = {r: i for i, r in enumerate(rn)}
    worst = max(abs(d[pos[a], pos[b]] - x) for a, b, x in got.itertuples(index=False))
    assert worst < 1e-12


def test_grouped_pairs_stay_in_group(spark):
    # Made-up rows in two groups, one of them with a single row.
    df = spark.createDataFrame([("g1", 1, 0.0), ("g1", 2, 3.0), ("g1", 3, 4.0), ("g2", 4, 1.0)],
                               "g string, id long, x double")
    got = sorted((r["g"], r["a_key"], r["b_key"], r["dist"])
                 for r in pair_distances(df, "id", ["x"], by=["g"], ordered=True, block_rows=1).collect())
    assert got == [("g1", 1, 2, 3.0), ("g1", 1, 3, 4.0), ("g1", 2, 1, 3.0), ("g1", 2, 3, 1.0),
                   ("g1", 3, 1, 4.0), ("g1", 3, 2, 1.0)]


def test_pam_on_made_up_points(spark):
    # Made-up points: three tight groups on a line; PAM must pick one medoid per group.
    xs = [0.0, 0.1, 0.2, 10.0, 10.1, 10.2, 20.0, 20.1, 20.2]
    df = spark.createDataFrame([(i, x, 0.0) for i, x in enumerate(xs)], "id long, x double, y double")
    labels, medoids = pam(df, "id", ["x", "y"], [3])
    assert medoids[3] == [1, 4, 7]
    assert sorted((r["id"], r["cluster"]) for r in labels.collect()) == [(i, i // 3) for i in range(9)]


def test_sampled_silhouette_is_exact_when_sample_holds_all(spark, small):
    root, rn, z, d = small
    df = spark.createDataFrame([(int(r), int(i % 3), *map(float, z[i])) for i, r in enumerate(rn)],
                               "row_no long, cluster int, " + ", ".join(f"{v} double" for v in FEATURES))
    lab = np.arange(len(rn)) % 3
    got = {r["cluster"]: r["mean_width"] for r in sampled_silhouette(df, "row_no", "cluster", FEATURES, 5000).collect()}
    exact = widths_brute(d, lab)
    assert got[None] == pytest.approx(exact.mean(), abs=1e-9)
    for c in range(3):
        assert got[c] == pytest.approx(exact[lab == c].mean(), abs=1e-9)


def test_plane_and_discriminant(spark, small):
    root, rn, z, _ = small
    plane = study.cluster_plane(spark, root).toPandas()
    assert plane["share"].nunique() == 1 and 0 < plane["share"].iloc[0] <= 1
    assert abs(plane["x"].mean()) < 1e-9 and abs(plane["y"].mean()) < 1e-9
    disc = study.discriminant_coords(spark, root)
    assert disc.columns == ["row_no", "cluster", "dc1", "dc2"]


def test_validity_indices_shape(spark, small):
    root = small[0]
    var = study.validity_variance(spark, root).toPandas()
    assert set(var["index_name"]) == {"ch", "kl", "hartigan", "ball", "tracew", "ratkowsky"}
    assert sorted(var["k"].unique()) == list(range(2, 21))
    tw = var[var["index_name"] == "tracew"].set_index("k")["value"]
    assert (tw.diff().dropna() <= 1e-9).mean() > 0.5


def test_silhouettes_of_a_crowded_group_need_no_pairs(spark):
    x = np.random.default_rng(3).normal(size=(90, 2))
    rows = [("b" if i < 60 else "none", i, i % 3 if i < 60 else 7, float(x[i, 0]), float(x[i, 1])) for i in range(90)]
    frame = spark.createDataFrame(rows, "g string, id bigint, cluster int, x double, y double")
    got = {r.id: r for r in silhouette_rows(frame, ["g"], "id", ["x", "y"], block_rows=16).collect()}
    assert len(got) == 90 and all(got[i].width is None and got[i].neighbour is None for i in range(60, 90))
    d = np.sqrt(((x[:60, None] - x[None, :60]) ** 2).sum(-1))
    for i in range(60):
        means = [d[i, c:60:3].sum() / (20 - (c == i % 3)) for c in range(3)]
        b, near = min((m, c) for c, m in enumerate(means) if c != i % 3)
        assert got[i].neighbour == near and got[i].width == pytest.approx((b - means[i % 3]) / max(b, means[i % 3]), abs=1e-12)
    # a row has a sum for each block and cluster: 4 x 3 and 2 x 1, where it has some 59 and 29 pairs
    assert _distance_sums(frame, ["g"], "id", ["x", "y"], 16).count() <= 60 * 12 + 30 * 2


def test_pair_indices_compare_pairs_inside_the_tasks(spark):
    x = np.random.default_rng(8).normal(size=(30, 2)) + np.repeat([[0, 0], [4, 0], [0, 7]], 10, axis=0)
    frame = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "id long, x double, y double")
    own = {2: np.minimum(np.arange(30) // 10, 1), 3: np.arange(30) // 10}
    labels = spark.createDataFrame([(k, i, int(c)) for k, found in own.items() for i, c in enumerate(found)], "k int, id long, cluster int")
    stats = validity.cluster_stats(frame.join(labels, "id"), ["x", "y"])
    got = {(k, name): v for k, name, v in validity.pair_indices(frame, "id", ["x", "y"], labels, stats, [2, 3], {})}
    i, j = np.triu_indices(30, 1)
    d = np.sqrt(((x[i] - x[j]) ** 2).sum(1))
    for k, c in own.items():
        apart, centres = c[i] != c[j], np.array([x[c == n].mean(0) for n in range(k)])
        gaps, nw = np.linalg.norm(centres[c[i]] - centres[c[j]], axis=1), (~apart).sum()
        least, most = np.sort(d)[:nw].sum(), np.sort(d)[-nw:].sum()
        expected = {"dunn": d[apart].min() / d[~apart].max(), "mcclain": d[~apart].mean() / d[apart].mean(), "ptbiserial": np.corrcoef(d, apart)[0, 1],
                    "hubert": np.corrcoef(d, gaps)[0, 1], "cindex": (d[~apart].sum() - least) / (most - least)}
        assert {name: got[k, name] for name in expected} == pytest.approx(expected, rel=1e-9)
