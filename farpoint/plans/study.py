"""The choice-of-k study over the history extract.

The study profiles the extract's 28 anonymised features, z-scores them over
the whole table, takes the first 5,000 rows in line order as the study frame,
clusters it with k-means and k-medoids for every k from 2 to 20, scores each
labelling with validity indices and silhouette widths, and picks k.

Every function takes ``(spark, root)`` where ``root`` holds ``card_history``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import profiling, validity
from farpoint.operators.discriminant import discriminant_directions, scatter_matrices
from farpoint.operators.detector import fit_projection, pc_names, project
from farpoint.operators.kmeans import first_points, fit_models, label_models
from farpoint.operators.lookalikes import nearest_candidates
from farpoint.operators.medoids import pam
from farpoint.operators.pairs import pair_distances
from farpoint.operators.quality import ranking_quality
from farpoint.operators.silhouette import frame_silhouettes, sampled_silhouette, silhouette_rows
from farpoint.operators.stats import dot
from farpoint.schema import FEATURES
from farpoint.session import run_dir, shared_dir, table

STUDY_ROWS = 5000
SWEEP = list(range(2, 21))


def history(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "card_history")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The 28 anonymised features of every history row, keyed by line number."""
    return history(spark, root).select("row_no", *FEATURES)


def first_rows(spark: SparkSession, root: str, n: int = STUDY_ROWS) -> DataFrame:
    """The first ``n`` history rows in line order, all columns unchanged (a distributed top-n)."""
    return history(spark, root).orderBy("row_no").limit(n)


def complete_history(spark: SparkSession, root: str) -> DataFrame:
    return profiling.complete_rows(history(spark, root), FEATURES)


def fraud_lookalikes(spark: SparkSession, root: str, count: int = 10) -> DataFrame:
    """For each known fraud, the other transactions most like it: the first places to look for unreported fraud."""
    out = f"{run_dir(spark, 'lookalikes')}/rows"
    profiling.zscore(complete_history(spark, root), FEATURES, ["row_no", "class"]).write.parquet(out)
    rows, fraud = spark.read.parquet(out), F.coalesce(F.col("class") == 1, F.lit(False))
    near = nearest_candidates(rows.where(fraud), rows.where(~fraud), "row_no", FEATURES, count)
    return near.select(F.col("chosen").alias("fraud_row_no"), "rank", F.col("candidate").alias("row_no"), "distance")


def column_variance(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of each feature over the complete history rows."""
    return profiling.column_variance(complete_history(spark, root), FEATURES)


def column_mean_sd(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample sd of each feature over the complete history rows."""
    return profiling.column_mean_sd(complete_history(spark, root), FEATURES)


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Each feature of the complete history rows centred on its mean and divided by its sample sd."""
    return profiling.zscore(complete_history(spark, root), FEATURES, ["row_no"])


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Six-number summary of each z-scored feature, with exact interpolated quartiles."""
    return profiling.column_summary(zscore(spark, root), FEATURES, exact=True)


def column_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Six-number summary with sketched quartiles, for tables too large to sort per column."""
    return profiling.column_summary(zscore(spark, root), FEATURES, exact=False)


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Scree data of the z-scored features."""
    return profiling.pca_variance(zscore(spark, root), FEATURES)


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings of every feature on every principal component of the z-scored features."""
    return profiling.pca_loadings(zscore(spark, root), FEATURES)


def study_frame(spark: SparkSession, root: str, n: int = STUDY_ROWS) -> DataFrame:
    """The first ``n`` z-scored rows by line order, z-scored over the whole table.

    Checkpointed to the shared folder: the iterative steps that follow reread
    it many times, and a lost executor recovers it from there.
    """
    shared_dir(spark)
    return zscore(spark, root).orderBy("row_no").limit(n).checkpoint(eager=True)


def kmeans_labels(frame: DataFrame, ks: list[int], max_steps: int = 60) -> DataFrame:
    """k-means labels of the frame for each k: ``k, row_no, cluster, dist2``.

    Each k starts from the first k rows by line number; all k advance in the
    same pass over the rows, one aggregation per step.
    """
    start = first_points(frame, FEATURES, "row_no", max(ks))
    points = frame.select("row_no", *FEATURES).persist()
    try:
        used, final = fit_models(points.select(*FEATURES), {k: start[:k] for k in ks}, max_steps)
        return label_models(points, "row_no", used, final).checkpoint(eager=True)
    finally:
        points.unpersist()


def kmeans_full_space(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """k-means on all 28 z-scored features of the study frame, no PCA: row_no, cluster, dist2."""
    return kmeans_labels(study_frame(spark, root), [k]).select("row_no", "cluster", "dist2")


def study_cluster_means(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Row count and mean z-scored feature per k-means cluster of the study frame."""
    frame = study_frame(spark, root)
    labels = kmeans_labels(frame, [k]).select("row_no", "cluster")
    return (frame.join(labels, "row_no")
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURES]))


def kmeans_sweep(spark: SparkSession, root: str) -> DataFrame:
    """One k-means labelling of the study frame for each k from 2 to 20: k, row_no, cluster."""
    return kmeans_labels(study_frame(spark, root), SWEEP).select("k", "row_no", "cluster")


def pairwise_distances(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance between every unordered pair of study rows: row_a < row_b."""
    pairs = pair_distances(study_frame(spark, root), "row_no", FEATURES, ordered=False)
    return pairs.select(F.col("a_key").alias("row_a"), F.col("b_key").alias("row_b"), "dist")


def medoid_labels(frame: DataFrame, ks: list[int]) -> DataFrame:
    """k-medoids labels of the frame for each k: ``k, row_no, cluster, dist, is_medoid``."""
    labels, _ = pam(frame, "row_no", FEATURES, ks)
    return labels


def kmedoids(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k-medoids (PAM) partition of the study frame: row_no, cluster, dist, is_medoid."""
    return medoid_labels(study_frame(spark, root), [k]).select("row_no", "cluster", "dist", "is_medoid")


def mean_widths(frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean silhouette width per k of ``labels`` (``k, row_no, cluster``) over the frame."""
    rows = frame_silhouettes(frame, "row_no", FEATURES, labels)
    return rows.groupBy("k").agg(F.avg(F.coalesce("width", F.lit(0.0))).alias("avg_width"))


def silhouette_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette width of the k-medoids partition of the study frame for k = 2..20."""
    frame = study_frame(spark, root)
    return mean_widths(frame, medoid_labels(frame, SWEEP)).select(F.col("k").cast("int"), "avg_width")


def choose_by_silhouette(sweep: DataFrame) -> DataFrame:
    """The k with the largest mean width, the smallest such k on a tie."""
    return sweep.orderBy(F.desc("avg_width"), F.asc("k")).limit(1).select(F.col("k").cast("int"), "avg_width")


def best_k_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """The number of clusters with the largest mean silhouette width of the k-medoids sweep."""
    return choose_by_silhouette(silhouette_sweep(spark, root))


def study_labels_best_k(spark: SparkSession, root: str) -> DataFrame:
    """Study rows labelled at the chosen k by k-medoids and by k-means."""
    frame = study_frame(spark, root)
    pam_all = medoid_labels(frame, SWEEP)
    k = choose_by_silhouette(mean_widths(frame, pam_all)).first()["k"]
    pam_l = pam_all.where(F.col("k") == k).select("row_no", F.col("cluster").alias("pam_cluster"))
    km_l = kmeans_labels(frame, [k]).select("row_no", F.col("cluster").alias("kmeans_cluster"))
    return pam_l.join(km_l, "row_no").select("row_no", F.lit(k).cast("int").alias("k"), "pam_cluster",
                                             "kmeans_cluster")


def cluster_plane(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Study rows with their k-means cluster on the frame's first two principal components."""
    frame = study_frame(spark, root)
    w, v, mean = profiling.covariance_eigen(frame, FEATURES)
    w = np.clip(w, 0.0, None)
    share = float((w[0] + w[1]) / w.sum()) if w.sum() > 0 else 0.0
    labels = kmeans_labels(frame, [k]).select("row_no", "cluster")
    xy = profiling.project_centred(frame, FEATURES, v[:2], mean, ["x", "y"])
    return (frame.select("row_no", *xy).join(labels, "row_no")
            .select("row_no", "cluster", "x", "y", F.lit(share).alias("share")))


def discriminant_coords(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Study rows on the two directions that best separate their k-means clusters."""
    frame = study_frame(spark, root)
    labels = kmeans_labels(frame, [k]).select("row_no", "cluster")
    labelled = frame.join(labels, "row_no")
    sc = scatter_matrices(labelled, FEATURES, "cluster")[(0,)]
    dirs = discriminant_directions(sc, 2)
    if dirs is None:
        return spark.createDataFrame([], "row_no bigint, cluster int, dc1 double, dc2 double")
    dc = [dot([F.col(c) for c in FEATURES], d).alias(name) for d, name in zip(dirs, ["dc1", "dc2"])]
    return labelled.select("row_no", "cluster", *dc)


# --- validity indices ----------------------------------------------------------------

INDEX_SCHEMA = "k int, index_name string, value double"
PARENT_K = SWEEP + [SWEEP[-1] + 1]


def sweep_labels(frame: DataFrame) -> DataFrame:
    """k-means labels for k = 1 (one cluster), the sweep, and the k after it: ``k, row_no, cluster``."""
    labels = kmeans_labels(frame, PARENT_K).select("k", "row_no", "cluster")
    one = frame.select(F.lit(1).cast("int").alias("k"), "row_no", F.lit(0).cast("int").alias("cluster"))
    return labels.unionByName(one)


def _labelled(spark: SparkSession, root: str):
    frame = study_frame(spark, root)
    labels = sweep_labels(frame).checkpoint(eager=True)
    labelled = frame.join(labels, "row_no")
    return frame, labels, labelled, validity.cluster_stats(labelled, FEATURES)


def _index_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    clean = [(int(k), n, None if v is None or not np.isfinite(v) else float(v)) for k, n, v in rows]
    return spark.createDataFrame(clean, INDEX_SCHEMA)


def _parents(labels: DataFrame) -> DataFrame:
    at_k = labels.select("k", "row_no", F.col("cluster").alias("parent"))
    at_next = labels.select((F.col("k") - 1).alias("k"), "row_no", F.col("cluster").alias("child"))
    return at_next.join(at_k, ["k", "row_no"]).groupBy("k", "child", "parent").agg(F.count(F.lit(1)).alias("n"))


def validity_variance(spark: SparkSession, root: str) -> DataFrame:
    """ch, kl, hartigan, ball, tracew and ratkowsky of each k-means labelling of the study frame."""
    _, _, _, stats = _labelled(spark, root)
    return _index_frame(spark, validity.variance_indices(stats, SWEEP, len(FEATURES)))


def validity_scatter(spark: SparkSession, root: str) -> DataFrame:
    """scott, marriot, trcovw, friedman, rubin and ccc of each k-means labelling of the study frame."""
    _, _, _, stats = _labelled(spark, root)
    return _index_frame(spark, validity.scatter_indices(stats, SWEEP))


def validity_centroid(spark: SparkSession, root: str) -> DataFrame:
    """db, sdindex, sdbw and dindex of each k-means labelling of the study frame."""
    _, _, labelled, stats = _labelled(spark, root)
    return _index_frame(spark, validity.centroid_indices(labelled, stats, FEATURES, SWEEP, SWEEP[-1]))


def validity_split(spark: SparkSession, root: str) -> DataFrame:
    """duda, pseudot2 and beale: each labelling against the split it makes at k + 1."""
    _, labels, _, stats = _labelled(spark, root)
    rows, _ = validity.split_indices(stats, _parents(labels), SWEEP, len(FEATURES))
    return _index_frame(spark, rows)


def _pair_index_rows(frame: DataFrame, labels: DataFrame, stats) -> list[tuple]:
    sweep_only = labels.where(F.col("k").isin(SWEEP))
    widths = {r["k"]: r["avg_width"] for r in mean_widths(frame, sweep_only).collect()}
    return validity.pair_indices(frame, "row_no", FEATURES, labels.where(F.col("k") > 1), stats, SWEEP, widths)


def validity_pairwise(spark: SparkSession, root: str) -> DataFrame:
    """cindex, dunn, mcclain, ptbiserial, frey, hubert and silhouette of each k-means labelling."""
    frame, labels, _, stats = _labelled(spark, root)
    return _index_frame(spark, _pair_index_rows(frame, labels, stats))


def all_indices(spark: SparkSession, root: str, with_labels: bool = False):
    """Every validity index of the k-means sweep and the union sizes of the split test (and the labels)."""
    frame, labels, labelled, stats = _labelled(spark, root)
    p = len(FEATURES)
    split_rows, sizes = validity.split_indices(stats, _parents(labels), SWEEP, p)
    rows = (validity.variance_indices(stats, SWEEP, p) + validity.scatter_indices(stats, SWEEP)
            + validity.centroid_indices(labelled, stats, FEATURES, SWEEP, SWEEP[-1]) + split_rows
            + _pair_index_rows(frame, labels, stats))
    return (rows, sizes, labels) if with_labels else (rows, sizes)


def best_k_from(spark: SparkSession, rows: list[tuple], sizes: dict[int, int]) -> DataFrame:
    values: dict[str, dict[int, float]] = {}
    for k, name, v in rows:
        values.setdefault(name, {})[k] = v
    chosen = validity.choose_k(values, len(FEATURES), sizes)
    return spark.createDataFrame([(n, int(k), None if v is None else float(v)) for n, k, v in chosen],
                                 "index_name string, k int, value double")


def best_k_per_index(spark: SparkSession, root: str) -> DataFrame:
    """The number of clusters each validity index chooses by its own rule."""
    rows, sizes = all_indices(spark, root)
    return best_k_from(spark, rows, sizes)


def best_k_votes(spark: SparkSession, root: str) -> DataFrame:
    """How many validity indices chose each number of clusters."""
    return best_k_per_index(spark, root).groupBy("k").agg(F.count(F.lit(1)).alias("votes"))


def silhouette_widths(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette width of every stored row within its own scoring batch (raw features, exact).

    Each batch is its own clustering, and rows without a batch form one; a crowded
    batch is spread over many tasks.
    """
    snap = table(spark, root, "scored_snapshot").where(F.col("cluster").isNotNull()).dropna(subset=FEATURES)
    # a join by batch would lose the rows without one
    snap = snap.select(F.coalesce(F.col("batch_id").cast("string"), F.lit("none")).alias("batch"), "id", "cluster", *FEATURES)
    rows = silhouette_rows(snap, ["batch"], "id", FEATURES)
    return rows.select("id", F.col("batch").try_cast("bigint").alias("batch_id"), "cluster", "neighbour", "width")


def study_silhouette_widths(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette width of every study row in the k-medoids partition at the chosen number of clusters."""
    frame = study_frame(spark, root)
    medoids = medoid_labels(frame, SWEEP)
    widths = frame_silhouettes(frame, "row_no", FEATURES, medoids)
    k = choose_by_silhouette(widths.groupBy("k").agg(F.avg("width").alias("avg_width"))).first()["k"]
    return widths.where(F.col("k") == k).select("row_no", "k", "cluster", "neighbour", "width")


def detector_quality_sweep(spark: SparkSession, root: str, ks: list[int] = SWEEP, components: int = 5) -> DataFrame:
    """How well each number of clusters and components ranks the known frauds of the history: k, n, auc, best.

    The label is never a feature.  k-means starts from the first k rows that
    differ in their features; all settings share each scan of the rows.
    """
    features = [*FEATURES, "amount"]
    rows = history(spark, root).select("row_no", *features, F.col("class").alias("label")).dropna(subset=[*features, "label"])
    placed, model = fit_projection(rows, features, None, components)
    dims = pc_names(components)
    points = project(placed, model).persist()
    try:
        # two hashes stand for a row's features, so that few bytes are shuffled
        same = points.groupBy(F.xxhash64(*features).alias("a"), F.xxhash64(F.lit(1), *features).alias("b"))
        first = [r[0] for r in same.agg(F.min("row_no").alias("row_no")).orderBy("row_no").select("row_no").limit(max(ks)).collect()]
        start = first_points(points.where(F.col("row_no").isin(first)), dims, "row_no", max(ks))
        settings = {(k, n): start[:k, :n] for k in ks for n in range(1, components + 1) if len(start)}
        _, centres = fit_models(points.select(*dims), settings, tol=1e-5)
        quality = ranking_quality(points, "row_no", "label", dims, centres)
    finally:
        points.unpersist()
    found = [(k, n, quality.get((k, n))) for k in ks for n in range(1, components + 1)]
    most = max((auc for *_, auc in found if auc is not None), default=None)
    best = next(((k, n) for k, n, auc in found if auc is not None and auc >= most - 1e-6), None)
    return spark.createDataFrame([(k, n, auc, (k, n) == best) for k, n, auc in found], "k int, n int, auc double, best boolean")


def silhouette_sampled(spark: SparkSession, root: str, per_cluster: int = 4000) -> DataFrame:
    """Estimated mean silhouette width of the whole z-scored history per fixed-centre cluster, and overall."""
    from farpoint.plans.scoring import history_fixed_scores
    labelled = zscore(spark, root).join(history_fixed_scores(spark, root).select("row_no", "cluster"), "row_no")
    return sampled_silhouette(labelled, "row_no", "cluster", FEATURES, per_cluster)


def choose_k_study(spark: SparkSession, root: str) -> DataFrame:
    """The whole study: profile, z-score, both sweeps, indices and votes, then labels at the chosen k.

    Intermediate results are written under one run folder; the returned frame
    is the study frame labelled at the k of the largest mean silhouette width.
    """
    out = run_dir(spark, "study")
    column_variance(spark, root).write.parquet(f"{out}/variance")
    column_mean_sd(spark, root).write.parquet(f"{out}/mean_sd")
    column_summary(spark, root).write.parquet(f"{out}/summary")
    pca_variance(spark, root).write.parquet(f"{out}/scree")
    frame = study_frame(spark, root)
    pam_all = medoid_labels(frame, SWEEP)
    sweep = mean_widths(frame, pam_all)
    sweep.write.parquet(f"{out}/silhouette_sweep")
    rows, sizes, km_all = all_indices(spark, root, with_labels=True)
    _index_frame(spark, rows).write.parquet(f"{out}/indices")
    best = best_k_from(spark, rows, sizes)
    best.write.parquet(f"{out}/best_k")
    best.groupBy("k").agg(F.count(F.lit(1)).alias("votes")).write.parquet(f"{out}/votes")
    k = choose_by_silhouette(sweep).first()["k"]
    pam_l = pam_all.where(F.col("k") == k).select("row_no", F.col("cluster").alias("pam_cluster"))
    km_l = km_all.where(F.col("k") == k).select("row_no", F.col("cluster").alias("kmeans_cluster"))
    labels = pam_l.join(km_l, "row_no").select("row_no", F.lit(k).cast("int").alias("k"), "pam_cluster",
                                               "kmeans_cluster")
    labels.write.parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


# Reference SQL for the profiling queries (features are v1..v28; rows with a null feature are left out).
_V = [f"v{i}" for i in range(1, 29)]
_COMPLETE = "SELECT * FROM card_history WHERE " + " AND ".join(f"{v} IS NOT NULL" for v in _V)

SELECT_FEATURES_SQL = "SELECT row_no, " + ", ".join(_V) + " FROM card_history"

FIRST_ROWS_SQL = "SELECT * FROM card_history ORDER BY row_no LIMIT 5000"

COLUMN_VARIANCE_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS feature, var_samp({v}) AS variance FROM ({_COMPLETE})" for v in _V)

COLUMN_MEAN_SD_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS feature, avg({v}) AS mean, stddev_samp({v}) AS sd FROM ({_COMPLETE})" for v in _V)

ZSCORE_SQL = (
    "SELECT row_no, " + ", ".join(
        f"CASE WHEN stddev_samp({v}) OVER () > 0 THEN ({v} - avg({v}) OVER ()) / stddev_samp({v}) OVER () "
        f"ELSE 0.0 END AS {v}" for v in _V)
    + f" FROM ({_COMPLETE})"
)

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS feature, min({v}) AS min_value, quantile_cont({v}, 0.25) AS q1, "
    f"quantile_cont({v}, 0.5) AS median, avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, "
    f"max({v}) AS max_value FROM ({ZSCORE_SQL})" for v in _V)
