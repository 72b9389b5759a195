"""Edge cases of the scoring package: constant columns, empty clusters, exact numbers, ties, keyed writes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.parse import cast_time_int
from farpoint.operators import medoids, stats, validity
from farpoint.operators.detector import fit_score
from farpoint.plans import reporting
from farpoint.sources.keyed import KeyedTable


def test_constant_columns_have_no_spread(spark):
    rows = spark.range(343).repartition(7).selectExpr("id", "3.3D a", "86399.7D b", "123456789.0D c", "id % 10 + 0D d")
    framed, by = stats.group_key(rows, None)
    (found,) = stats.moments(framed, ["a", "b", "c", "d"], by).values()
    assert found.sd[:3].tolist() == [0, 0, 0] and found.sd[3] > 2
    scored, _ = fit_score(rows, ["a", "d", "id"], "id", 2, 1)
    assert scored.agg(F.max("umbral")).first()[0] < 10


@pytest.mark.parametrize(("text", "value"), [("1e-30", None), ("187.0000000000000000001", None), ("1.87e+02", 187), ("100e-2", 1), ("150e-2", None), ("0.0", 0), ("9223372036854775808", None), ("1e99999999999", None)])
def test_only_whole_numbers_are_times(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(cast_time_int(F.col("t"))).first()[0] == value


def test_medoids_tie_over_many_repeated_rows(spark):
    """More rows tie for the best place than any fixed list of candidates would hold."""
    rows = [(i, 1.0 if i < 150 else 9.0) for i in range(270)]
    frame = spark.createDataFrame(rows[::-1], "row_no long, a double")
    _, found = medoids.pam(frame, "row_no", ["a"], [2])
    assert found == {2: [0, 150]}


def test_frey_chooses_the_last_k_before_the_drop():
    assert validity.choose_k({"frey": {2: 3.0, 3: 2.0, 4: 0.5, 5: 2.0}}, 2, {}) == [("frey", 3, 2.0)]
    assert validity.choose_k({"frey": {2: 0.5, 3: 2.0}}, 2, {}) == []


def test_centres_of_a_labelling_with_an_empty_cluster(spark):
    rows = [(3, c, float(10 * c + i % 2), float(i)) for c in (0, 2) for i in range(6)]
    labelled = spark.createDataFrame(rows, "k int, cluster int, a double, b double")
    found = validity.centroid_indices(labelled, validity.cluster_stats(labelled, ["a", "b"]), ["a", "b"], [3], 3)
    x = np.array([r[2:] for r in rows]).reshape(2, 6, 2)
    assert dict((name, value) for _, name, value in found)["dindex"] == pytest.approx(np.linalg.norm(x - x.mean(1, keepdims=True), axis=2).mean())


def test_keyed_table_refuses_bad_writes(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.StringType())])
    keyed = KeyedTable(spark, str(tmp_path / "keyed"), range_bits=1)
    keyed.create()
    keyed.create()
    assert keyed.read(schema).count() == 0
    keyed.insert(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], schema), schema)
    for bad in ([(None, "a")], [(3, "a"), (3, "b")]):
        with pytest.raises(ValueError):
            keyed.insert(spark.createDataFrame(bad, schema), schema)
    with pytest.raises(ValueError, match="columns differ"):
        keyed.insert(spark.createDataFrame([(3, 1)], "id long, x int"), schema)
    keyed.insert(spark.createDataFrame([], schema), schema)
    assert sorted(map(tuple, keyed.read(schema).select("id", "x").collect())) == [(1, "a"), (2, None)]
    with pytest.raises(RuntimeError):
        keyed._publish(keyed.current_manifest(), 1)


def test_keyed_table_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    keyed = KeyedTable(spark, str(tmp_path / "keyed"), range_bits=4)
    keyed.replace(spark.range(-20, 60).withColumn("x", F.lit("old")))
    before = {r["key_range"]: r["folder"] for r in keyed.current_manifest().collect()}
    keyed.upsert(spark.createDataFrame([(-17, "new"), (33, "new"), (100, "new")], "id long, x string"))
    after = {r["key_range"]: r["folder"] for r in keyed.current_manifest().collect()}
    assert sorted(before) == [-2, -1, 0, 1, 2, 3] and set(after) - set(before) == {6}
    assert {number for number in before if before[number] != after[number]} == {-2, 2}
    assert {r.id for r in keyed.read().where("x = 'new'").collect()} == {-17, 33, 100}
    assert keyed.read().count() == 81


def test_latest_message_of_each_stored_id(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = reporting.attach_scores_latest(spark, root)
    assert found.agg(F.sum("n_messages")).first()[0] == reporting.attach_scores(spark, root).count()
    assert found.count() == found.select("id").distinct().count() > 0


def test_cubic_criterion_of_separate_and_uniform_points():
    rng = np.random.default_rng(0)
    apart = np.vstack([rng.normal(c, 0.1, (50, 3)) for c in ((0, 0, 0), (5, 0, 0))])
    def value(x, labels):
        t = (x - x.mean(0)).T @ (x - x.mean(0))
        w = sum((x[labels == j] - x[labels == j].mean(0)).T @ (x[labels == j] - x[labels == j].mean(0)) for j in (0, 1))
        return validity.ccc(w, t, len(x), 2)
    halves = np.repeat([0, 1], 50)
    assert value(apart, halves) > 5 > value(rng.uniform(size=(100, 3)), halves)
