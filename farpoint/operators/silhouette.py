"""Silhouette widths on plain (unsquared) Euclidean distance.

For a row in cluster A: a = mean distance to the other rows of A, b = the
smallest mean distance to the rows of another cluster (that cluster is the
neighbour, ties to the lowest index), width = (b - a) / max(a, b); 0 when A
has one row or max(a, b) = 0, null when there is no other cluster.

``silhouette_rows`` is exact for groups of any size: it compares the rows of a
group block by block inside the tasks, so only sums leave them.
``frame_silhouettes`` gives the same widths for a bounded frame, whose pairs
are compared inside the tasks.
``sampled_silhouette`` estimates the per-cluster mean width of a table too
large for all pairs: each row is compared with a bounded reference sample of
every cluster (the whole cluster when it is smaller than the sample), so the
work per row is bounded and the result is exact for small clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farpoint.operators.kmeans import squared_distances
from farpoint.operators.tiles import TILE, bounded_frame, tiles
from farpoint.session import ship_package

#: Rows of a group that a task compares with as many others: some 4 MB for 28 features.
BLOCK = 16384


def silhouette_rows(rows: DataFrame, by: list[str], key: str, cols: list[str], block_rows: int = BLOCK) -> DataFrame:
    """Per row of ``rows``: ``by..., key, cluster, a, b, neighbour, width``, each group of ``by`` its own clustering.

    Rows with equal keys are not compared.
    """
    sums = _distance_sums(rows, by, key, cols, block_rows)
    sums = sums.groupBy(*by, key, "cluster", "other").agg(F.sum("s").alias("s"), F.sum("m").alias("m"))
    # a cluster without another row has no mean
    mean, own = F.try_divide("s", "m"), F.col("other") == F.col("cluster")
    per = sums.groupBy(*by, key, "cluster").agg(
        F.max(F.when(own, mean)).alias("a"),
        F.min(F.when(~own & (F.col("m") > 0), F.struct(mean.alias("mean"), F.col("other")))).alias("_nb"))
    b = F.col("_nb.mean")
    a = F.col("a")
    width = (F.when(F.col("_nb").isNull(), F.lit(None).cast("double"))
             .when(a.isNull(), F.lit(0.0))
             .when(F.greatest(a, b) == 0, F.lit(0.0))
             .otherwise((b - a) / F.greatest(a, b)))
    return per.select(*by, key, "cluster", "a", b.alias("b"), F.col("_nb.other").alias("neighbour"), width.alias("width"))


def _distance_sums(rows: DataFrame, by: list[str], key: str, cols: list[str], block_rows: int) -> DataFrame:
    """Sum ``s`` of the distances from each row to the ``m`` rows of each ``other`` cluster in a block of its group.

    A group is cut into blocks by its keys.  A task compares two blocks at a time
    and returns the sums only, so no pair is stored or shuffled.
    """
    ship_package(rows.sparkSession)
    sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
    sized = rows.select(*by, key, F.col("cluster").cast("int").alias("cluster"), *[F.col(c).cast("double").alias(c) for c in cols]).join(sizes, by)
    own, all_blocks = F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"), F.sequence(F.lit(0), F.col("_blocks") - 1)
    # a row is scored against every block, and every block's rows are scored against its own
    scored = F.transform(all_blocks, lambda i: F.struct(own.alias("_a"), i.alias("_b")))
    compared = F.transform(all_blocks, lambda i: F.struct(i.alias("_a"), own.alias("_b")))
    placed = sized.withColumn("_own", own).select("*", F.inline(F.array_union(scored, compared))).drop("_blocks")
    kinds = {f.name: f.dataType.simpleString() for f in placed.schema}
    names = [*by, key]

    def sums(table: pa.Table) -> pa.Table:
        place = {c: table[c].to_numpy() for c in ("_a", "_b", "_own", "cluster")}
        left, right = (np.flatnonzero(place["_own"] == place[side]) for side in ("_a", "_b"))
        x = np.column_stack([table[c].to_numpy() for c in cols])
        clusters, numbers = np.unique(place["cluster"][right], return_inverse=True)
        member = (numbers[:, None] == np.arange(len(clusters))).astype(float)
        keys = np.unique(table[key].to_numpy(), return_inverse=True)[1]
        height, s, m = max(1, TILE // max(len(right), 1)), [], []
        for lo in range(0, len(left), height):
            part = left[lo : lo + height]
            distances, differ = np.sqrt(squared_distances(x[part], x[right])), keys[part][:, None] != keys[right]
            s.append(np.where(differ, distances, 0) @ member)
            m.append(differ @ member)
        found = table.select([*names, "cluster"]).take(np.repeat(left, len(clusters)))
        return (found.append_column("other", pa.array(np.tile(clusters, len(left))))
                .append_column("s", pa.array(np.concatenate(s).ravel() if s else np.zeros(0)))
                .append_column("m", pa.array((np.concatenate(m).ravel() if m else np.zeros(0)).astype(np.int64))))

    schema = ", ".join([f"`{c}` {kinds[c]}" for c in names] + ["cluster int, other int, s double, m bigint"])
    return placed.groupBy(*by, "_a", "_b").applyInArrow(sums, schema)


def frame_silhouettes(frame: DataFrame, key: str, cols: list[str], labels: DataFrame) -> DataFrame:
    """Exact widths of a bounded frame's rows under several labellings: ``k, key, cluster, neighbour, width``.

    ``labels`` has one row per ``k`` and ``key``, with clusters numbered from 0.
    Each task compares its rows with the whole frame once for all labellings.
    """
    spark = frame.sparkSession
    ship_package(spark)
    held = bounded_frame(frame, key, cols)
    wide = labels.select("k", key, "cluster").toPandas().pivot(index=key, columns="k", values="cluster").loc[held.keys]
    shared = spark.sparkContext.broadcast([(int(k), wide[k].to_numpy(int)) for k in wide])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, distances, keys in tiles(held, batches):
            for k, clusters in shared.value:
                own, neighbour, width = _exact_widths(places, distances, clusters)
                columns = [np.full(len(places), k, np.int32), keys, own.astype(np.int32), neighbour, width]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["k", key, "cluster", "neighbour", "width"])

    kind = held.rows.schema[key].dataType.simpleString()
    try:
        return held.rows.mapInArrow(run, f"k int, `{key}` {kind}, cluster int, neighbour int, width double").checkpoint(eager=True)
    finally:
        held.close()


def _exact_widths(places: np.ndarray, distances: np.ndarray, clusters: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Own cluster, neighbour and width of the rows at ``places``; the latter are null if there is one cluster only."""
    sizes = np.bincount(clusters)
    own, row = clusters[places], np.arange(len(places))
    sums = distances @ (clusters[:, None] == np.arange(len(sizes))).astype(float)
    alone = sizes[own] == 1
    a = sums[row, own] / np.maximum(sizes[own] - 1, 1)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
    means[row, own] = np.inf
    b = means.min(axis=1)
    most = np.maximum(a, b)
    none = ~np.isfinite(b)
    width = np.where(alone | (most == 0) | none, 0.0, (np.where(none, 0, b) - a) / np.where((most == 0) | none, 1.0, most))
    return own, pa.array(means.argmin(axis=1).astype(np.int32), mask=none), pa.array(width, mask=none)


def reference_sample(df: DataFrame, key: str, cluster: str, per_cluster: int, seed: int = 17) -> DataFrame:
    """Up to ``per_cluster`` rows of every cluster, chosen by a hash of the key.

    The smallest hashes win, so the sample is uniform, repeatable and taken
    with a per-cluster limit applied before the shuffle.  Its size is bounded
    by ``per_cluster`` times the number of clusters.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    w = Window.partitionBy(cluster).orderBy(h, F.col(key))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_cluster).drop("_rn")


MAX_SAMPLE_ROWS = 200_000


def _chunk_widths(x: np.ndarray, keys: np.ndarray, own: np.ndarray, sample) -> np.ndarray:
    """Estimated widths of a chunk of rows against the reference sample."""
    sk, sl, sx, s_norm, groups = sample
    d2 = (x * x).sum(axis=1)[:, None] + s_norm[None, :] - 2.0 * (x @ sx.T)
    d = np.sqrt(np.clip(d2, 0.0, None))
    not_self = keys[:, None] != sk[None, :]
    means = np.full((len(x), len(groups)), np.nan)
    for g, (_, cols_idx) in enumerate(groups):
        mask = not_self[:, cols_idx]
        cnt = mask.sum(axis=1)
        tot = np.where(mask, d[:, cols_idx], 0.0).sum(axis=1)
        means[:, g] = np.where(cnt > 0, tot / np.maximum(cnt, 1), np.nan)
    labels = np.array([lab for lab, _ in groups])
    is_own = own[:, None] == labels[None, :]
    a = np.where(is_own, means, np.nan)
    a = np.where(is_own.any(axis=1), np.nanmax(np.where(np.isnan(a), -np.inf, a), axis=1), np.nan)
    a = np.where(np.isinf(a), np.nan, a)
    other = np.where(is_own, np.inf, np.where(np.isnan(means), np.inf, means))
    b = other.min(axis=1)
    b = np.where(np.isinf(b), np.nan, b)
    m = np.fmax(a, b)
    w = np.where(np.isnan(a), 0.0, (b - a) / np.where(m > 0, m, 1.0))
    w = np.where(m == 0, 0.0, w)
    return np.where(np.isnan(b), np.nan, w)


def sampled_silhouette(df: DataFrame, key: str, cluster: str, cols: list[str], per_cluster: int = 4000,
                       chunk_rows: int = 512) -> DataFrame:
    """Estimated mean width per cluster plus one row (null cluster) for all rows: cluster, n_rows, mean_width.

    Rows are scored in Arrow batches against the broadcast sample, ``chunk_rows``
    at a time: per row, the mean distance to each cluster's sample (the row
    itself left out), then the width.  Spark averages the widths per cluster.
    The sample is at most ``per_cluster`` rows per cluster, and fewer where that
    would exceed ``MAX_SAMPLE_ROWS`` in all, so it can be broadcast.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_clusters = df.select(cluster).distinct().count()
    per_cluster = max(1, min(per_cluster, MAX_SAMPLE_ROWS // max(1, n_clusters)))
    sample = reference_sample(df.select(key, cluster, *cols), key, cluster, per_cluster).collect()
    sk = np.array([r[key] for r in sample])
    sl = np.array([r[cluster] for r in sample])
    sx = np.array([[r[c] for c in cols] for r in sample], dtype=float).reshape(len(sample), len(cols))
    groups = [(lab, np.flatnonzero(sl == lab)) for lab in np.unique(sl)]
    bc = spark.sparkContext.broadcast((sk, sl, sx, (sx * sx).sum(axis=1), groups))

    def widths(batches):
        ref = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            keys = pdf[key].to_numpy()
            own = pdf[cluster].to_numpy()
            w = np.concatenate([_chunk_widths(x[i:i + chunk_rows], keys[i:i + chunk_rows], own[i:i + chunk_rows], ref)
                                for i in range(0, len(pdf), chunk_rows)]) if len(pdf) else np.array([])
            yield pd.DataFrame({cluster: own, "width": w})

    scored = df.select(key, cluster, *cols).mapInPandas(widths, f"{cluster} int, width double")
    per = scored.groupBy(cluster).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("width").alias("mean_width"))
    total = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("width").alias("mean_width")).select(
        F.lit(None).cast("int").alias(cluster), "n_rows", "mean_width")
    return per.unionByName(total)
