"""Jobs on the text archive, saved models, arrival hours and backfills, against NumPy on the same rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farpoint.operators import selection
from farpoint.operators.detector import fit_score
from farpoint.operators.saved_model import load_model, save_model, score_by_model
from farpoint.plans import jobs as batch_jobs
from farpoint.plans import reporting, streams
from farpoint.schema import FEATURES, KEYED_COLUMNS, MESSAGE_COLUMNS, TX_COLUMNS
from farpoint.session import run_dir, table
from farpoint.sources.keyed import KeyedTable
from farpoint.sources.landing import body_as_line, line_as_body
from farpoint.streaming import drift, jobs
from farpoint.streaming.source import TopicSource, read_messages
from tests.test_streaming import msg, run, tx, write_capture


def project(x, n, model=None):
    """Rows on the first components after scaling, by the deviations and components of ``model`` or their own."""
    if model is None:
        deviation = np.where(np.ptp(x, axis=0) == 0, 0, x.std(0, ddof=1))
        scaled = np.divide(x, deviation, out=np.zeros_like(x), where=deviation > 0)
        values, vectors = np.linalg.eigh(np.cov(scaled.T))
        vectors = vectors[:, np.argsort(-values, kind="stable")[:n]]
        vectors *= np.sign(vectors[np.abs(vectors).argmax(0), range(n)])
        model = deviation, vectors
    deviation, vectors = model
    return np.divide(x, deviation, out=np.zeros_like(x), where=deviation > 0) @ vectors, model


def lloyd(points, centres):
    centres = centres.copy()
    for _ in range(60):
        label = ((points[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        moved = np.array([points[label == j].mean(0) if (label == j).any() else c for j, c in enumerate(centres)])
        step, centres = np.linalg.norm(moved - centres, axis=1).max(), moved
        if step <= 1e-5:
            break
    return centres


def scores(points, centres):
    distances = ((points[:, None] - centres[None]) ** 2).sum(-1)
    return distances.argmin(1), distances.min(1)


def first_of_smallest(rows: pd.DataFrame, order: list[str], k: int = 4) -> np.ndarray:
    """Positions of the first row of each of the k smallest ids."""
    ordered = rows.reset_index(drop=True).sort_values(["id", *order]).drop_duplicates("id")
    return ordered.index.to_numpy()[:k]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def valid_messages(spark, root):
    return reporting.valid_card_tx(spark, root).toPandas()


@pytest.fixture(scope="module")
def capture(spark, root):
    """The card messages of the test table in three files, one delivered late and with repeats."""
    folder = f"{run_dir(spark, 'test-capture')}/capture"
    messages = table(spark, root, "topic_messages").select(*MESSAGE_COLUMNS)
    parts = [messages.where(F.pmod("msg_offset", F.lit(3)) == i) for i in range(3)]
    write_capture(spark, folder, [p.collect() for p in (parts[0], parts[2].union(parts[0].limit(9)), parts[1])])
    return folder


def source(folder, files=1):
    return TopicSource("capture", path=f"{folder}/part-*", topics=["card-tx"], max_per_trigger=files)


def test_any_body_is_one_line_and_comes_back(spark):
    # made-up bodies of the characters that matter to the archive
    bodies = ["".join(p) for n in range(5) for p in itertools.product("\\n\n\r\x1e", repeat=n)]
    frame = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", body_as_line(F.col("body")).alias("line"))
    found = frame.select("body", "line", line_as_body(F.col("line")).alias("again")).collect()
    assert all(r.body == r.again and "\n" not in r.line and "\r" not in r.line for r in found)
    assert len({r.line for r in found}) == len(set(bodies))


def test_archived_bodies_are_scored_once_each_after_a_restart(spark):
    out = run_dir(spark, "test-archive")
    # made-up messages: one body with a line break and a record separator, one delivered twice, and a late file
    odd = "1,2\n" + tx(90, 1.0) + "\x1e"
    first = [msg(i, tx(i, 5.0 * i), 1) for i in range(6)] + [msg(6, odd, 2), msg(1, tx(1, 5.0), 1)]
    write_capture(spark, f"{out}/capture", [first])
    for more in (None, [msg(7, tx(7, 3.0), 3), msg(8, tx(7, 3.0), 90), msg(2, tx(2, 10.0), 1)]):
        if more:
            write_capture(spark, f"{out}/capture", [more], first=1)
        run(jobs.land_hourly(read_messages(spark, source(f"{out}/capture")), f"{out}/archive", f"{out}/ck", trigger={"availableNow": True}))
    found = batch_jobs.score_archive(spark, f"{out}/archive", f"{out}/scores").toPandas()
    assert sorted(found[found.hour == "10"]["id"]) == [0, 1, 2, 3, 4, 5, 7]
    assert found[found.hour == "10"].umbral.ge(0).all()
    assert found[found.hour == "11"][["id", "cluster", "umbral"]].isna().to_numpy().tolist() == [[False, True, True]]
    assert [r.body for r in spark.read.parquet(f"{out}/scores/quarantine").collect()] == [odd]


def test_hours_of_the_archive_are_scored_on_their_own(spark, root):
    found = streams.archive_scoring_job(spark, root)
    expected = table(spark, root, "topic_messages").dropDuplicates(["msg_topic", "msg_partition", "msg_offset"])
    parsed = batch_jobs.valid_and_invalid(expected, "msg_value", ["msg_topic"])[1]
    assert found.count() == parsed.count()
    assert found.where("umbral < 0").isEmpty()


def test_one_saved_model_scores_every_batch_alike(spark, root, capture, valid_messages):
    out = run_dir(spark, "test-model")
    streams.train_model(spark, f"{root}/landed_lines.parquet", out)
    found = []
    for i, files in enumerate((1, 3)):
        run(jobs.score_by_saved_model(read_messages(spark, source(capture, files)), f"{out}/model", streams.MODEL_FEATURES, 2, f"{out}/{i}", f"{out}/{i}/ck"))
        found.append(jobs.read_batches(spark, f"{out}/{i}/scores", jobs.MODEL_SCORES_SCHEMA).toPandas().sort_values(["msg_partition", "msg_offset"]))
    assert found[0].batch_id.nunique() == 3 and found[1].batch_id.nunique() == 1

    lines = batch_jobs.read_landing(spark, f"{root}/landed_lines.parquet").where("topic = 'card-tx'")
    place = ["day", "hour", "file_name", "line_no"]
    trained = batch_jobs.valid_and_invalid(lines, "body", place)[1].toPandas()
    points, model = project(trained[streams.MODEL_FEATURES].to_numpy(float), 2)
    centres = lloyd(points, points[first_of_smallest(trained, place)])
    rows = valid_messages.sort_values(["msg_partition", "msg_offset"])
    cluster, umbral = scores(project(rows[streams.MODEL_FEATURES].to_numpy(float), 2, model)[0], centres)
    for scored in found:
        assert scored.id.tolist() == rows.id.tolist() and scored.cluster.tolist() == cluster.tolist()
        assert np.allclose(scored.umbral, umbral, atol=1e-6)


@pytest.mark.parametrize("rows", [0, 1])
def test_a_model_of_too_few_rows_gives_no_scores(spark, tmp_path, rows):
    few = spark.createDataFrame([(1, 2.0, 3.0)][:rows], "id long, a double, b double")
    save_model(spark, fit_score(few, ["a", "b"], "id", 2, 1)[1], str(tmp_path / "model"))
    model, cutoff = load_model(spark, str(tmp_path / "model"), ["a", "b"], 1)
    later = spark.createDataFrame([(5, 1.0, 1.0)], "id long, a double, b double")
    assert tuple(score_by_model(later, model).first()) == (5, 1.0, 1.0, None, None) and cutoff is None


def test_drift_does_not_depend_on_how_the_stream_is_cut(spark, capture, valid_messages):
    found = []
    for files in (1, 3):
        out = run_dir(spark, "test-drift")
        run(drift.follow_centres(read_messages(spark, source(capture, files)), out, f"{out}/ck"))
        found.append(drift.centre_shifts(spark, out).toPandas().sort_values("batch_start"))
    expected, before = [], None
    for hour, rows in valid_messages.groupby(valid_messages.msg_ts.dt.floor("h")):
        if len(rows) < 2:
            continue
        points, _ = project(rows[TX_COLUMNS].to_numpy(float), 2)
        label, _ = scores(points, lloyd(points, points[first_of_smallest(rows, jobs.ORDER)]))
        centres = rows.groupby(label)[FEATURES].mean().to_numpy()
        shift = None if before is None else np.linalg.norm(centres[:, None] - before[None], axis=2).min(1)
        expected.append((hour, len(rows), len(centres), np.nan if shift is None else shift.mean(), np.nan if shift is None else shift.max()))
        before = centres
    hours, *numbers = zip(*expected, strict=True)
    for got in found:
        assert got.batch_start.tolist() == list(hours)
        assert np.allclose(got.drop(columns="batch_start").to_numpy(float), np.array(numbers, float).T, equal_nan=True)


def test_recall_counts_frauds_in_the_top_share(spark):
    rng = np.random.default_rng(3)
    rows = [(h, int(rng.random() < 0.1), float(s)) for h, n in (("a", 950), ("b", 40), ("c", 1)) for s in rng.integers(0, 60, n)]
    rows += [("d", 1, None)]
    found = batch_jobs.fraud_recall(spark.createDataFrame(rows, "hour string, class int, umbral double"), ["hour"]).collect()
    for hour in "abcd":
        mine = [r for r in rows if r[0] == hour]
        hits = sum(c == 1 and s is not None and sum(o[2] is not None and o[2] > s + 1e-6 for o in mine) < len(mine) / 100 for _, c, s in mine)
        assert (hour, len(mine), sum(r[1] for r in mine), hits) in {tuple(r) for r in found}


def test_recall_of_every_landed_hour(spark, root):
    found = batch_jobs.hourly_fraud_recall(spark, root).toPandas()
    lines = table(spark, root, "landed_lines").where("topic = 'card-tx'")
    valid = batch_jobs.valid_and_invalid(lines, "body", ["day", "hour", "file_name", "line_no"])[1].toPandas()
    assert len(found) == valid.groupby(["day", "hour"]).ngroups
    for (day, hour), rows in valid.groupby(["day", "hour"]):
        got = found[(found.day == day) & (found.hour == hour)].iloc[0]
        fraud = (rows["class"] == 1).to_numpy()
        recalls = []
        for features in (TX_COLUMNS, [c for c in TX_COLUMNS if c != "class"]):
            hits = 0
            if len(rows) > 1:
                points, _ = project(rows[features].to_numpy(float), 2)
                umbral = scores(points, lloyd(points, points[first_of_smallest(rows, ["file_name", "line_no"])]))[1]
                hits = sum((umbral > u + 1e-6).sum() < len(rows) / 100 for u in umbral[fraud])
            recalls.append(hits / fraud.sum() if fraud.any() else np.nan)
        assert (got.n_lines, got.n_fraud) == (len(rows), fraud.sum())
        assert np.allclose([got.recall, got.recall_unlabelled], recalls, equal_nan=True)


@pytest.mark.parametrize("small", [0, 20000])
def test_ranks_of_large_groups(spark, monkeypatch, small):
    monkeypatch.setattr(selection, "SMALL", small)
    rng = np.random.default_rng(1)
    groups = {"even": rng.random(30000), "tied": rng.integers(0, 3, 30000).astype(float), "one": np.array([4.0]), None: rng.normal(size=2500)}
    rows = spark.createDataFrame(pd.DataFrame([(g, v) for g, values in groups.items() for v in values], columns=["g", "v"]), "g string, v double")
    places = {"middle": (0.5, F.floor((F.col("size") + 1) / 2)), "top": (0.99, F.ceil(F.col("size") * 0.99)), "last": (1.0, F.col("size"))}
    found = {(r.g, r.name): (r.value, r.following) for r in selection.values_at_ranks(rows, ["g"], "v", places).collect()}
    for group, values in groups.items():
        ordered, n = np.sort(values), len(values)
        for name, rank in (("middle", (n + 1) // 2), ("top", int(np.ceil(n * 0.99))), ("last", n)):
            assert found[group, name] == (ordered[rank - 1], ordered[rank] if rank < n else None)


def test_backfill_adds_each_missed_id_once(spark, root, valid_messages):
    found = batch_jobs.missed_message_backfill(spark, root).toPandas().set_index("id")
    stored = table(spark, root, "scored_snapshot").toPandas().set_index("id")
    latest = valid_messages.sort_values(jobs.ORDER).drop_duplicates("id", keep="last").sort_values("id")
    missed = latest[~latest.id.isin(stored.index)]
    assert sorted(found.index) == sorted([*stored.index, *missed.id]) and len(missed)
    pd.testing.assert_frame_equal(found.loc[stored.index, stored.columns], stored, check_dtype=False)
    points, _ = project(missed[TX_COLUMNS].to_numpy(float), 2)
    cluster, umbral = scores(points, lloyd(points, points[:4]))
    added = found.loc[missed.id]
    assert added.cluster.tolist() == cluster.tolist() and np.allclose(added.umbral, umbral)
    assert set(added.batch_id) == {stored.batch_id.max() + 1}


def test_a_second_backfill_changes_nothing(spark, root):
    keyed = KeyedTable(spark, f"{run_dir(spark, 'test-backfill')}/scored")
    keyed.replace(table(spark, root, "scored_snapshot").select(*KEYED_COLUMNS))
    messages = reporting.valid_card_tx(spark, root)
    first = batch_jobs.backfill_missed(keyed, messages)
    second = batch_jobs.backfill_missed(keyed, messages)
    assert len(keyed._manifests()) == 2
    assert first.exceptAll(second.select(*first.columns)).isEmpty() and first.count() == second.count()


def share_of_pairs(umbral, fraud):
    apart = umbral[fraud][:, None] - umbral[~fraud][None]
    return (np.count_nonzero(apart > 1e-9) + np.count_nonzero(np.abs(apart) <= 1e-9) / 2) / apart.size
