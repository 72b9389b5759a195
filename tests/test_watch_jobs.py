"""History, alerts, learned probabilities, feature shifts, lookalikes and compaction, against plain Python on the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farpoint.operators import lookalikes
from farpoint.operators import feature_shift as feature_shift_module
from farpoint.operators.feature_shift import feature_shift
from farpoint.operators.fraud_model import fraud_probability, learn_fraud
from farpoint.operators.saved_model import load_model, score_by_model
from farpoint.operators.versions import transaction_versions
from farpoint.plans import ingest, reporting, streams, study, watch
from farpoint.plans.streams import MODEL_FEATURES
from farpoint.schema import FEATURES, LINE_ID_COLUMNS, TX_COLUMNS
from farpoint.session import run_dir
from farpoint.sources.compaction import compact_archive, read_compacted
from farpoint.streaming import alerts, history
from farpoint.streaming.source import TopicSource, read_messages
from tests.test_streaming import msg, run, tx, write_capture

ORDER = ["msg_ts", "msg_partition", "msg_offset"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def messages(spark, root):
    return reporting.valid_card_tx(spark, root).toPandas().sort_values(ORDER, ignore_index=True)


@pytest.fixture(scope="module")
def archived(spark, root):
    return watch.parse_transactions(watch.card_tx_lines(spark, root), "body", on_error="quarantine").toPandas()


def versions_of(rows: pd.DataFrame) -> list[tuple]:
    """id, version, start, end and amount of each version."""
    found = []
    for key, sent in rows.sort_values(ORDER).groupby("id"):
        kept, before = [], None
        for r in sent.to_dict("records"):
            fields = [r[c] for c in TX_COLUMNS]
            if fields != before:
                kept.append((r["msg_ts"], r["amount"]))
            before = fields
        ends = [k[0] for k in kept[1:]] + [None]
        found += [(key, i + 1, start, end, amount) for i, ((start, amount), end) in enumerate(zip(kept, ends))]
    return found


def as_versions(frame) -> list[tuple]:
    rows = frame.select("id", "version", "valid_from", "valid_to", "amount").toPandas().sort_values(["id", "version"])
    return [(r.id, r.version, r.valid_from, None if pd.isna(r.valid_to) else r.valid_to, r.amount) for r in rows.itertuples()]


def test_history_holds_every_version(spark, root, messages):
    found = streams.transaction_history_job(spark, root)
    assert found.columns == ["id", "version", "valid_from", "valid_to", *TX_COLUMNS[1:]]
    assert as_versions(found) == versions_of(messages)


def test_one_id_may_fill_many_slices(spark):
    # made-up messages: one id in most of them, few different amounts, so that equal neighbours are common
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 2)
    rows = [(rng.choice([3, 3, 3, 3, 1, 4]), 0, *[0.0] * 28, float(rng.randrange(2)), 0, start + dt.timedelta(seconds=rng.randrange(900)), 0, i)
            for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, time long, " + ", ".join(f"{v} double" for v in FEATURES)
                                  + ", amount double, class int, msg_ts timestamp, msg_partition int, msg_offset long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = as_versions(transaction_versions(frame))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == versions_of(frame.toPandas())


def test_history_takes_late_messages_after_a_restart(spark):
    out = run_dir(spark, "test-history")
    # made-up messages: the late one parts two equal ones, so one version becomes three
    write_capture(spark, f"{out}/capture", [[msg(0, tx(1, 5.0), 0), msg(1, tx(2, 1.0), 0)], [msg(2, tx(1, 5.0), 9), msg(3, "x", 9)]])
    source = TopicSource("capture", path=f"{out}/capture/part-*", topics=["card-tx"], max_per_trigger=1)
    run(history.keep_history(read_messages(spark, source), out, f"{out}/ck", range_bits=1))
    assert [v[:2] for v in as_versions(history.read_history(spark, out))] == [(1, 1), (2, 1)]
    write_capture(spark, f"{out}/capture", [[msg(4, tx(1, 6.0), 4)]], first=2)
    run(history.keep_history(read_messages(spark, source), out, f"{out}/ck", range_bits=1))
    found = as_versions(history.read_history(spark, out))
    assert [(v[0], v[1], v[4]) for v in found] == [(1, 1, 5.0), (1, 2, 6.0), (1, 3, 5.0), (2, 1, 1.0)]


def test_alerts_are_the_first_scores_above_the_cutoff(spark, root, messages, archived):
    found = watch.fraud_alert_job(spark, root).toPandas().sort_values("id", ignore_index=True)
    out = run_dir(spark, "test-alerts")
    streams.train_model(spark, f"{root}/landed_lines.parquet", out, percent=99)
    model, cutoff = load_model(spark, f"{out}/model", MODEL_FEATURES, 2)
    trained = score_by_model(spark.createDataFrame(archived), model).toPandas().umbral.sort_values()
    assert cutoff == pytest.approx(trained.iloc[-(-len(trained) * 99 // 100) - 1], abs=1e-9)
    scored = score_by_model(spark.createDataFrame(messages), model).toPandas().sort_values(ORDER)
    high = scored[scored.umbral > cutoff + 1e-6]
    first, counts = high.drop_duplicates("id").sort_values("id"), high.groupby("id").size()
    assert len(found) and found.id.tolist() == first.id.tolist() and found.n_suspicious.tolist() == counts.tolist()
    assert found.alert_ts.tolist() == first.msg_ts.tolist() and found.cutoff.nunique() == 1
    assert np.allclose(found.umbral, first.umbral)


def test_a_repeated_batch_counts_once(spark):
    moment = dt.datetime(2026, 3, 2)
    suspicious = spark.createDataFrame([(7, moment, 0, i, 1.0, 0, 9.0) for i in range(3)],
                                       "id long, msg_ts timestamp, msg_partition int, msg_offset long, amount double, class int, umbral double")
    stored = spark.createDataFrame([], alerts.ALERTS_SCHEMA)
    for batch, n in ((0, 3), (1, 6), (1, 6), (2, 9)):
        rows = alerts.merge_alerts(stored, suspicious, batch).collect()
        stored = spark.createDataFrame(rows, alerts.ALERTS_SCHEMA)
        assert [(r.id, r.msg_offset, r.n_suspicious) for r in rows] == [(7, 0, n)]


def newton(x, y, penalty=0.005):
    """Bias and weights with the least penalised loss."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))

    def loss(w):
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + w @ ridge @ w / 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
    return w


def test_fraud_probabilities_minimise_the_loss(spark, root, messages, archived):
    found = watch.learned_fraud_scoring_job(spark, root).toPandas().sort_values(["msg_partition", "msg_offset"])
    rows = messages.sort_values(["msg_partition", "msg_offset"])
    mean, sd = archived[MODEL_FEATURES].mean(), archived[MODEL_FEATURES].std()
    w = newton(((archived[MODEL_FEATURES] - mean) / sd).to_numpy(), (archived["class"] == 1).to_numpy(float))
    expected = 1 / (1 + np.exp(-(w[0] + ((rows[MODEL_FEATURES] - mean) / sd).to_numpy() @ w[1:])))
    assert found.id.tolist() == rows.id.tolist()
    assert np.allclose(found.fraud_prob, expected, rtol=0.005, atol=5e-7)


@pytest.mark.parametrize(("classes", "expected"), [([], None), ([1], 1.0), ([1, 1], 1.0), ([0, 0, None], 0.0)])
def test_probability_of_one_kind_of_rows(spark, classes, expected):
    rows = spark.createDataFrame([(float(i), c) for i, c in enumerate(classes)], "a double, class int")
    later = spark.createDataFrame([(5.0,)], "a double")
    assert later.select(fraud_probability(learn_fraud(rows, ["a"]))).first()[0] == expected


def shift(a, b):
    """The largest difference of the shares up to any value."""
    at = np.unique(np.r_[a, b])
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_feature_shift_of_every_hour(spark, root, messages, archived):
    found = watch.feature_drift_report(spark, root).toPandas()
    hours = messages.groupby(messages.msg_ts.dt.floor("h"))
    assert len(found) == len(hours) * len(MODEL_FEATURES)
    got = found.set_index(["hour_start", "feature"])
    for hour, rows in hours:
        for f in MODEL_FEATURES:
            assert got.loc[(hour, f), "n_messages"] == len(rows)
            assert got.loc[(hour, f), "distance"] == pytest.approx(shift(archived[f].to_numpy(), rows[f].to_numpy()), abs=1e-12)


def test_feature_shift_at_its_limits(spark):
    rows = spark.createDataFrame([(0, -0.0), (0, 1.0), (1, 5.0), (1, 5.0)], "hour int, a double")
    earlier = spark.createDataFrame([(0.0,), (1.0,)], "a double")

    def distances(before):
        return {r.part: r.distance for r in feature_shift(before, rows, F.col("hour"), ["a"]).collect()}

    assert distances(earlier) == {0: 0.0, 1: 1.0}
    assert distances(earlier.limit(0)) == {0: None, 1: None}


def test_feature_shift_over_slices_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(feature_shift_module, "SLICE", 40)
    rng = np.random.default_rng(5)
    # the values are made up: few different ones in a, all different in b
    before, rows = (pd.DataFrame({"hour": rng.integers(0, 3, n), "a": rng.integers(0, 4, n) / 2, "b": rng.normal(size=n)}) for n in (300, 200))
    found = feature_shift(spark.createDataFrame(before), spark.createDataFrame(rows), F.col("hour"), ["a", "b"]).collect()
    assert len(found) == 6
    for r in found:
        own = rows[rows.hour == r.part]
        assert r.n_rows == len(own)
        assert r.distance == pytest.approx(shift(before[r.feature].to_numpy(), own[r.feature].to_numpy()), abs=1e-12)


def test_lookalikes_are_the_nearest_rows(spark, root):
    found = study.fraud_lookalikes(spark, root).toPandas().sort_values(["fraud_row_no", "rank"], ignore_index=True)
    rows = study.history(spark, root).toPandas().dropna(subset=FEATURES).sort_values("row_no", ignore_index=True)
    z = ((rows[FEATURES] - rows[FEATURES].mean()) / rows[FEATURES].std()).to_numpy()
    fraud = (rows["class"] == 1).to_numpy()
    keys, expected = rows.row_no.to_numpy(), []
    for i in np.flatnonzero(fraud):
        d = np.sqrt(((z[~fraud] - z[i]) ** 2).sum(1)).round(8)
        nearest = np.lexsort((keys[~fraud], d))[:10]
        expected += [(keys[i], n + 1, keys[~fraud][j], d[j]) for n, j in enumerate(nearest)]
    assert [tuple(r)[:3] for r in found.itertuples(index=False)] == [e[:3] for e in expected]
    assert np.allclose(found.distance, [e[3] for e in expected], atol=1e-7)


def test_lookalikes_in_blocks_with_ties_and_few_candidates(spark):
    points = spark.createDataFrame([(i, float(i % 3)) for i in range(40, 0, -1)], "k long, a double").repartition(5)
    chosen = spark.createDataFrame([(100 + i, float(i % 3)) for i in range(5)], "k long, a double")
    found = lookalikes.nearest_candidates(chosen, points, "k", ["a"], 4, block=2).orderBy("chosen", "rank").collect()
    assert [r.candidate for r in found] == [3, 6, 9, 12, 1, 4, 7, 10, 2, 5, 8, 11, 3, 6, 9, 12, 1, 4, 7, 10]
    few = lookalikes.nearest_candidates(chosen, points.where("k < 3"), "k", ["a"], 4).where("chosen = 101").orderBy("rank")
    assert [(r.rank, r.candidate) for r in few.collect()] == [(1, 1), (2, 2)]
    assert lookalikes.nearest_candidates(chosen.limit(0), points, "k", ["a"]).isEmpty()


def test_compacted_archive_has_each_transaction_once(spark, root):
    found = ingest.archive_compaction_job(spark, root).toPandas()
    lines = ingest.parse_landed_lines(spark, root).toPandas()
    places = lines.sort_values(["day", "hour"]).groupby(["topic", *TX_COLUMNS], as_index=False, dropna=False)
    expected = places.agg(n_lines=("id", "size"), first_day=("day", "first"), first_hour=("hour", "first"))
    expected.insert(1, "event_hour", expected.time // 3600)
    order = ["topic", *TX_COLUMNS]
    pd.testing.assert_frame_equal(found.sort_values(order, ignore_index=True), expected.sort_values(order, ignore_index=True), check_dtype=False)


def test_compacting_again_changes_nothing(spark):
    # made-up lines: the same transaction in two files, another before the first hour, and one that is broken
    early = tx(2, 1.0).replace("2,102,", "2,-1,", 1)
    bodies = [("a", 0, tx(1, 0.1)), ("b", 0, tx(1, 0.1).replace("0.10,0", "0.1,0")), ("b", 1, early), ("b", 2, "1,2")]
    lines = spark.createDataFrame([("t", "26-03-02", "09", *b) for b in bodies], ", ".join(f"{c} string" for c in LINE_ID_COLUMNS[:4]) + ", line_no int, body string")
    out, seen = run_dir(spark, "test-compact"), []
    for _ in range(2):
        compact_archive(lines, out)
        seen.append([(r.id, r.event_hour, r.n_lines) for r in read_compacted(spark, out).orderBy("id").collect()])
    assert seen == [[(1, 0, 2), (2, -1, 1)]] * 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
