"""The centres of many models as one small table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.stats import BROADCAST_ROWS


def centre_table(spark, by: list[str], types: dict[str, str], centres: dict[tuple, list], name: str = "_cen") -> DataFrame:
    """One row per model: the model key and its centres as ``array<array<double>>``."""
    rows = [(*k, [[float(v) for v in c] for c in cs]) for k, cs in centres.items()]
    schema = ", ".join([f"{c} {types[c]}" for c in by] + [f"{name} array<array<double>>"])
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= BROADCAST_ROWS else df
