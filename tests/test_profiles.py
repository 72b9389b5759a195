"""Queries without reference SQL, checked against their laws or a brute-force computation."""

from __future__ import annotations

import os
import re

import numpy as np

from farpoint.plans import ingest, study
from farpoint.schema import FEATURES, TX_COLUMNS


def test_approx_summary_ranks_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    z = study.zscore(spark, root).toPandas()
    n = len(z)
    got = study.column_summary_approx(spark, root).toPandas().set_index("feature")
    for f in FEATURES:
        values = np.sort(z[f].to_numpy())
        row = got.loc[f]
        assert row["min_value"] == values[0] and row["max_value"] == values[-1]
        assert abs(row["mean"] - values.mean()) <= 1e-9 * max(1.0, abs(values.mean())) + 1e-9
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = np.flatnonzero(values == row[name]) + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1
        assert row["min_value"] <= row["q1"] <= row["median"] <= row["q3"] <= row["max_value"]


def brute_type(text):
    if text is None or text == "":
        return None
    if re.fullmatch(r"[+-]?[0-9]+", text):
        v = int(text)
        if -2 ** 31 <= v < 2 ** 31:
            return 0
        if -2 ** 63 <= v < 2 ** 63:
            return 1
        return 2
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return 2
    return 3


def test_inferred_types_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    bodies = [r["body"] for r in ingest.landed_lines(spark, root).select("body").collect()]
    widest = [None] * len(TX_COLUMNS)
    for body in bodies:
        fields = body.split(",")
        for i in range(len(TX_COLUMNS)):
            t = brute_type(fields[i]) if i < len(fields) else None
            if t is not None:
                widest[i] = t if widest[i] is None else max(widest[i], t)
    names = ["INT", "BIGINT", "DOUBLE", "STRING"]
    expected = [names[3 if t is None else t] for t in widest]
    got = ingest.infer_landed_types(spark, root).orderBy("position").collect()
    assert [r["name"] for r in got] == TX_COLUMNS
    assert [r["inferred_type"] for r in got] == expected
