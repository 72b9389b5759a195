"""The detector: scaling, projection, k-means and scores, against golden values and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.operators.detector import fit_score
from farpoint.plans import jobs
from farpoint.session import table


def transactions_from_events(spark, sf_dir):
    """A 32-column transaction table derived from events and embeddings (a fixed, documented mapping)."""
    ev, emb = table(spark, sf_dir, "events"), table(spark, sf_dir, "embeddings")
    n = emb.count()
    return ev.join(emb, F.col("vec_id") == F.col("event_id") % n).select(
        F.col("event_id").alias("id"),
        F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'2024-01-01 00:00:00', ts)").alias("time"),
        *[F.col("embedding")[i].cast("double").alias(f"v{i + 1}") for i in range(28)],
        F.col("value").alias("amount"), F.expr("cast(event_type = 'error' and value > 150 as int)").alias("class"))


def numpy_detector(x: np.ndarray, k: int, steps: int):
    sd = x.std(axis=0, ddof=1)
    s = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    w, v = np.linalg.eigh(np.cov(s, rowvar=False))
    e = v[:, np.argsort(-w)[:2]].T
    for r in range(2):
        i = int(np.argmax(np.abs(e[r]) >= np.abs(e[r]).max() - 1e-9))
        if e[r, i] < 0:
            e[r] = -e[r]
    p = s @ e.T
    c = p[:k].copy()
    for _ in range(steps):
        lab = ((p[:, None] - c[None]) ** 2).sum(-1).argmin(1)
        for j in range(k):
            if (lab == j).any():
                c[j] = p[lab == j].mean(0)
    d = ((p[:, None] - c[None]) ** 2).sum(-1)
    return p, d.argmin(1), d.min(1)


def test_four_points(spark):
    # Four made-up points in two obvious groups; their scores were derived by hand.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0), (3, 10.0, 10.0), (4, 10.0, 14.0)],
                               "id long, x double, y double")
    scored, _ = fit_score(df, ["x", "y"], "id", k=2, n=2)
    got = {r["id"]: (r["cluster"], r["umbral"]) for r in scored.collect()}
    assert got[1][0] == got[2][0] != got[3][0] == got[4][0]
    assert got[1][1] == pytest.approx(3 / 83) and got[2][1] == pytest.approx(3 / 83)
    assert got[3][1] == pytest.approx(3 / 38) and got[4][1] == pytest.approx(3 / 38)


def test_small_groups(spark):
    # Made-up groups: one row alone, two rows, and three identical rows.
    rows = [("a", 1, 1.0, 2.0), ("b", 2, 1.0, 2.0), ("b", 3, 4.0, 1.0),
            ("c", 4, 1.0, 1.0), ("c", 5, 1.0, 1.0), ("c", 6, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, id long, x double, y double")
    scored, model = fit_score(df, ["x", "y"], "id", k=4, n=2, by=["g"])
    got = {r["id"]: (r["cluster"], r["umbral"]) for r in scored.collect()}
    assert got[1] == (None, None)
    assert got[2][1] == pytest.approx(0.0) and got[3][1] == pytest.approx(0.0) and got[2][0] != got[3][0]
    assert {got[i][0] for i in (4, 5, 6)} == {0}
    assert len(model.groups[("b",)].centres) == 2 and len(model.groups[("c",)].centres) == 1


def test_hourly_fit_equals_single_hour_fit(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    hourly = jobs.hourly_landed_scoring(spark, root).where("day = '26-03-02' AND hour = '14'")
    single = jobs.batch_scoring_job(spark, root, day="26-03-02", hour="14")
    lines = hourly.collect()
    once = {i for i in {r["id"] for r in lines} if sum(r["id"] == i for r in lines) == 1}
    h = {r["id"]: (r["cluster"], r["umbral"]) for r in lines}
    s = {r["id"]: (r["cluster"], r["umbral"]) for r in single.collect()}
    assert set(s) == set(h)
    assert len(once) > 10
    for i in once:
        c, u = s[i]
        assert h[i][0] == c and h[i][1] == pytest.approx(u, abs=1e-9)


def test_validation_rejects_bad_parameters(spark, data_dir):
    with pytest.raises(ValueError):
        jobs.batch_scoring_job(spark, os.path.join(data_dir, "sf0.001"), k=1)
    with pytest.raises(ValueError):
        jobs.batch_scoring_job(spark, os.path.join(data_dir, "sf0.001"), n=33)


def test_cross_products_per_group(spark):
    import numpy as np

    from farpoint.operators.stats import centred_cross_products

    x = np.random.default_rng(1).normal(size=(40, 3)) + 1e9
    rows = [(None if i % 2 else "even", *map(float, line)) for i, line in enumerate(x)]
    frame = spark.createDataFrame(rows, "g string, a double, b double, c double").repartition(5)
    groups = {(None,): x[1::2], ("even",): x[::2]}
    found = centred_cross_products(frame, ["a", "b", "c"], ["g"], {k: v.mean(axis=0) for k, v in groups.items()}, spark)
    assert found.keys() == groups.keys()
    for k, v in groups.items():
        d = v - v.mean(axis=0)
        assert np.allclose(found[k], d.T @ d)
