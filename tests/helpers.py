"""Comparison helpers: run reference SQL on DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "is_finite"):
        return round(float(v), digits) + 0.0
    return v


def rows_of(values, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in values), key=repr)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6) -> None:
    """Same columns in the same order, and the same multiset of rows after rounding doubles."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp = rows_of(expected.fetchall(), digits)
    assert spark_df.columns == names
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    assert len(got) == len(exp)
    assert got == exp
