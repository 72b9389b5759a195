"""Reports, the keyed table and the CSV sink, against reference SQL and golden cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farpoint.operators.ranking import global_rank
from farpoint.plans import ingest, reporting
from farpoint.schema import KEYED_COLUMNS
from farpoint.session import run_dir
from farpoint.sources.csv import read_csv_report, read_reports, write_csv_report
from farpoint.sources.keyed import KeyedTable
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    (reporting.ranked_report, reporting.RANKED_REPORT_SQL),
    (reporting.known_fraud_report, reporting.KNOWN_FRAUD_REPORT_SQL),
    (reporting.known_fraud_ranked, reporting.KNOWN_FRAUD_RANKED_SQL),
    (reporting.cluster_means, reporting.CLUSTER_MEANS_SQL),
    (reporting.cluster_fraud_profile, reporting.CLUSTER_FRAUD_PROFILE_SQL),
    (reporting.csv_report_sink, reporting.CSV_REPORT_SINK_SQL),
    (reporting.keyed_table_replace, reporting.KEYED_TABLE_REPLACE_SQL),
    (reporting.batch_report_job, reporting.BATCH_REPORT_JOB_SQL),
    (ingest.concat_messages, ingest.MESSAGE_CONCAT_SQL),
    (ingest.scan_one_landed_hour, ingest.LANDING_HOUR_SCAN_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, sf, query, sql):
    root = os.path.join(data_dir, sf)
    if not os.path.isdir(root):
        pytest.skip(f"no {sf} tables under {data_dir}")
    assert_same_rows(query(spark, root), duck(root), sql)


def test_ranked_report_is_in_rank_order(spark, data_dir):
    rows = reporting.ranked_report(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["umbral"] is not None, r["umbral"] or 0.0, r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_global_rank_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("s"))
    got = global_rank(df, [F.col("s"), F.col("id")]).collect()
    expected = sorted(((r["s"], r["id"]) for r in df.collect()))
    assert [(r["s"], r["id"]) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, 5001))


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, ts long")


def test_upsert_golden_and_idempotent(spark):
    t = KeyedTable(spark, f"{run_dir(spark, 'test-keyed')}/t", range_bits=1)
    t.replace(_table(spark, [(1, "a", 0), (2, "b", 0)]))
    updates = _table(spark, [(2, "c", 1), (3, "d", 1)])
    t.upsert(updates)
    first = sorted((r["id"], r["v"]) for r in t.read().collect())
    assert first == [(1, "a"), (2, "c"), (3, "d")]
    t.upsert(updates)
    assert sorted((r["id"], r["v"]) for r in t.read().collect()) == first
    t.replace(updates)
    assert sorted((r["id"], r["v"]) for r in t.read().collect()) == [(2, "c"), (3, "d")]


def test_upsert_latest_wins_across_batches(spark):
    t = KeyedTable(spark, f"{run_dir(spark, 'test-keyed')}/t", range_bits=1)
    t.upsert(_table(spark, [(1, "new", 5), (1, "old", 2)]), order=["ts"])
    t.upsert(_table(spark, [(1, "late", 3), (2, "x", 1)]), order=["ts"])
    assert sorted((r["id"], r["v"]) for r in t.read().collect()) == [(1, "new"), (2, "x")]


def test_upsert_query_row_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = reporting.keyed_table_upsert(spark, root)
    assert got.columns == KEYED_COLUMNS
    ids = reporting.scored(spark, root).select("id").union(reporting.valid_card_tx(spark, root).select("id"))
    assert got.count() == ids.distinct().count() == got.select("id").distinct().count()


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame([(1, 0.1, 1, None, 1.2345e-5), (2, 250000.75, 0, 3, None), (3, None, None, 1, 1 / 3)],
                               "id long, amount double, class int, cluster int, umbral double").repartition(3)
    path = f"{run_dir(spark, 'test-csv')}/r"
    write_csv_report(df, path)
    write_csv_report(df, path)
    back = read_csv_report(spark, path, reporting.REPORT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    for part in [p for p in os.listdir(path) if p.endswith(".csv")]:
        with open(os.path.join(path, part)) as fh:
            assert fh.readline().strip() == "id,amount,class,cluster,umbral"


def test_report_typed_overflow_is_null(spark):
    df = spark.createDataFrame([(1, 1.5, 1, 200, 100000.5), (2, 2.0, 0, 3, 0.123456789012345678)],
                               "id long, amount double, class int, cluster int, umbral double")
    from farpoint.operators.reports import report_typed
    rows = {r["id"]: r for r in report_typed(df).collect()}
    assert rows[1]["cluster"] is None and rows[1]["umbral"] is None and rows[1]["umbral_double"] == 100000.5
    assert rows[2]["cluster"] == 3 and str(rows[2]["umbral"]) == "0.123456789012346"


def test_report_folders_read_back_in_their_written_order(spark):
    # made-up scores with ties and empty ones, in part files that are read in many blocks
    rows = spark.range(5000).select("id", F.lit(1.5).alias("amount"), (F.col("id") % 50 == 0).cast("int").alias("class"),
                                    F.lit(0).alias("cluster"), F.when(F.col("id") % 9 > 0, F.col("id") % 7 / 3).alias("umbral"))
    out = run_dir(spark, "test-reports")
    reporting.write_reports(rows, out, view="made_up")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_reports(spark, out).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    ranked = sorted((r for r in found if r.report == "order"), key=lambda r: r["rank"])
    expected = sorted(rows.collect(), key=lambda r: (r.umbral is not None, r.umbral or 0, r.id))
    assert [tuple(r)[2:] for r in ranked] == [tuple(r) for r in expected]
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    assert sorted(r.id for r in found if r.report == "real_fraud") == list(range(0, 5000, 50))
