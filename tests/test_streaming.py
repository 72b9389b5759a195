"""Streaming jobs on small made-up message captures split into several micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np

from farpoint.schema import MESSAGE_SCHEMA
from farpoint.session import run_dir
from farpoint.sources.keyed import KeyedTable
from farpoint.streaming import jobs
from farpoint.streaming.source import TopicSource, read_messages, with_offsets, within

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def tx(i: int, amount: float) -> str:
    return ",".join([str(i), str(100 + i), *[f"{(i * 7 + j) % 11 - 5}.25" for j in range(28)], f"{amount:.2f}", "0"])


def msg(offset: int, value: str | None, minutes: int, key: str | None = "k", partition: int = 0):
    return (key, value, "card-tx", partition, offset, BASE + dt.timedelta(minutes=minutes))


# Made-up captures: three files, one micro-batch each.  Id 1 is sent again later with a new
# amount, and once more in the last file with an earlier broker time (a late re-send).  Offset 2
# is delivered twice, offset 5 is deleted and offset 6 is broken.
BATCHES = [
    [msg(0, tx(1, 10.0), 0), msg(1, tx(2, 20.0), 1, key=None), msg(2, tx(3, 30.0), 2, key="a,b"),
     msg(2, tx(3, 30.0), 2, key="a,b")],
    [msg(3, tx(1, 11.0), 70), msg(4, tx(4, 40.0) + "\r", 71), msg(5, None, 72), msg(6, "1,2,x", 73)],
    [msg(7, tx(1, 9.0), 5), msg(8, tx(5, 50.0), 130, partition=1)],
]


def write_capture(spark, folder: str, batches, first: int = 0) -> None:
    for n, rows in enumerate(batches, start=first):
        path = f"{folder}/part-{n}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            stamp = time.time() - 100 + n * 10
            os.utime(os.path.join(path, f), (stamp, stamp))


def source(folder: str) -> TopicSource:
    return TopicSource("capture", path=f"{folder}/part-*", topics=["card-tx"], max_per_trigger=1)


def run(query):
    query.processAllAvailable()
    query.stop()


def test_upsert_survives_restart(spark):
    root = run_dir(spark, "test-stream")
    cap = f"{root}/capture"
    write_capture(spark, cap, BATCHES[:2])
    table, ck = f"{root}/table", f"{root}/ck"
    run(jobs.upsert_stream(read_messages(spark, source(cap)), table, ck, trigger={"availableNow": True}))
    write_capture(spark, cap, BATCHES[2:], first=2)
    run(jobs.upsert_stream(read_messages(spark, source(cap)), table, ck, trigger={"availableNow": True}))
    got = {r["id"]: r["amount"] for r in KeyedTable(spark, table).read().collect()}
    assert got == {1: 11.0, 2: 20.0, 3: 30.0, 4: 40.0, 5: 50.0}


def test_landing_keeps_bodies_exactly(spark):
    root = run_dir(spark, "test-landing")
    cap = f"{root}/capture"
    # Made-up bodies with a carriage return, a line break and surrounding spaces inside them.
    odd = [msg(0, " a,b \r", 0), msg(1, "x\ny", 61), msg(2, None, 62), msg(2, None, 62)]
    write_capture(spark, cap, [odd])
    src = TopicSource("capture", path=f"{cap}/part-*", topics=[])
    run(jobs.land_hourly(read_messages(spark, src), f"{root}/landed", f"{root}/ck", trigger={"availableNow": True}))
    got = sorted((r["topic"], r["day"], r["hour"], r["body"]) for r in jobs.read_text_landing(spark, f"{root}/landed").collect())
    assert got == [("card-tx", "26-03-02", "10", " a,b \r"), ("card-tx", "26-03-02", "11", "x\ny")]


def test_scoring_stream_batches(spark):
    root = run_dir(spark, "test-scoring")
    cap = f"{root}/capture"
    write_capture(spark, cap, BATCHES)
    job = jobs.ScoringStream(spark, f"{root}/out", k=4, n=2, range_bits=1)
    run(job.start(read_messages(spark, source(cap)), f"{root}/ck", trigger={"availableNow": True}))
    scores = job.scores().collect()
    by_batch = {}
    for r in scores:
        by_batch.setdefault(r["batch_id"], []).append(r)
    assert sorted(len(v) for v in by_batch.values()) == [2, 2, 3]
    for rows in by_batch.values():
        assert all(r["umbral"] is not None and r["umbral"] >= 0 for r in rows)
    stored = {r["id"]: r for r in job.stored().collect()}
    assert sorted(stored) == [1, 2, 3, 4, 5] and stored[1]["amount"] == 11.0
    reports = job.reports().collect()
    assert sorted(r["rank"] for r in reports if r["report"] == "order") == [1, 2, 3, 4, 5]
    assert os.path.isdir(f"{root}/out/reports/order") and os.path.isdir(f"{root}/out/reports/real_fraud")
    scatter = job.scatter().collect()
    assert {r["batch_id"] for r in scatter if r["grp"] == 0} == set(by_batch)


def test_one_row_batch_gets_null_scores(spark):
    root = run_dir(spark, "test-one-row")
    cap = f"{root}/capture"
    write_capture(spark, cap, [[msg(0, tx(9, 1.0), 0)]])
    job = jobs.ScoringStream(spark, f"{root}/out", range_bits=1)
    run(job.start(read_messages(spark, source(cap)), f"{root}/ck", trigger={"availableNow": True}))
    rows = job.scores().collect()
    assert len(rows) == 1 and rows[0]["cluster"] is None and rows[0]["umbral"] is None
    scatter = job.scatter().collect()
    assert len(scatter) == 1 and scatter[0]["grp"] is None


def test_spans_of_offsets():
    rng = np.random.default_rng(2)
    seen, held = np.zeros(0, np.int64), set()
    for _ in range(40):
        offsets = np.unique(rng.integers(0, 200, 12))
        assert within(seen, offsets).tolist() == [o in held for o in offsets.tolist()]
        seen = with_offsets(seen, offsets[~within(seen, offsets)])
        held |= set(offsets.tolist())
        assert [o for a, b in zip(seen[::2], seen[1::2], strict=True) for o in range(a, b)] == sorted(held)
        assert (np.diff(seen) > 0).all()


def test_state_stays_flat_with_late_and_repeated_messages(spark):
    root = run_dir(spark, "test-flat-state")
    cap = f"{root}/capture"
    late = [o for o in range(0, 900, 7)]
    parts = [[o for o in range(900) if o % 7], late + late, list(range(900, 1800)) + late, list(range(1800))]
    write_capture(spark, cap, [[msg(o, f"v{o}", 1, partition=p) for o in part for p in (0, 1)] for part in parts])
    query = jobs.subscribe(read_messages(spark, source(cap)), f"{root}/out", f"{root}/ck", trigger={"availableNow": True})
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    found = spark.read.parquet(f"{root}/out").select("msg_partition", "msg_offset", "msg_value").collect()
    assert sorted(map(tuple, found)) == [(p, o, f"v{o}") for p in (0, 1) for o in range(1800)]


def test_subscribe_delivers_each_message_once(spark):
    root = run_dir(spark, "test-subscribe")
    cap = f"{root}/capture"
    write_capture(spark, cap, BATCHES)
    run(jobs.subscribe(read_messages(spark, source(cap)), f"{root}/out", f"{root}/ck", trigger={"availableNow": True}))
    got = spark.read.parquet(f"{root}/out").select("msg_partition", "msg_offset").collect()
    assert sorted(map(tuple, got)) == [(0, o) for o in range(8)] + [(1, 8)]
