"""Physical plan checks: no Python on the scoring path, filters pushed down, partitions pruned."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farpoint.operators.detector import fit_score
from farpoint.operators.parsing import parse_transactions
from farpoint.session import run_dir, table
from farpoint.sources.landing import landing_hour_scan


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_projection_has_no_python_and_no_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = table(spark, root, "scored_snapshot").select("id", "v1", "v2", "v3").dropna()
    scored, _ = fit_score(df, ["v1", "v2", "v3"], "id", k=3, n=2)
    plan = plan_of(scored)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_parsing_stays_in_the_jvm(spark, data_dir):
    lines = table(spark, os.path.join(data_dir, "sf0.001"), "landed_lines")
    plan = plan_of(parse_transactions(lines, "body", ["file_name"], on_error="quarantine"))
    assert "Python" not in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_hour_scan_pushes_filters(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "landed_lines.parquet")
    plan = plan_of(landing_hour_scan(spark, path, "card-tx", "26-03-03", "09"))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(day), IsNotNull(hour), EqualTo(topic,card-tx)" in plan


def test_hour_scan_prunes_partitions(spark, data_dir):
    root = f"{run_dir(spark, 'test-landing-tree')}/landing"
    lines = table(spark, os.path.join(data_dir, "sf0.001"), "landed_lines")
    lines.write.partitionBy("topic", "day", "hour").parquet(root)
    df = landing_hour_scan(spark, root, "card-tx", "26-03-03", "09")
    plan = plan_of(df)
    assert "PartitionFilters" in plan and "hour" in plan
    expected = lines.where((F.col("day") == "26-03-03") & (F.col("hour") == "09") & (F.col("topic") == "card-tx"))
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, expected.select("file_name", "line_no", "body").collect()))
