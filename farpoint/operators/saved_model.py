"""A fitted detector kept as a table, to score later rows without fitting again.

The table has one row per number of the model: the standard deviation of each
feature, its loading on each component, the coordinates of each centre and, if
one was chosen, the score above which a row is an alert.  Rows of any later
batch are scored by the same numbers, so their scores can be compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.detector import DetectorModel, GroupModel, assign, pc_names, project
from farpoint.operators.selection import values_at_ranks
from farpoint.operators.stats import GROUP

MODEL_SCHEMA = "part string, number int, name string, value double"


def save_model(spark: SparkSession, model: DetectorModel, path: str, cutoff: float | None = None) -> None:
    """Write a model that was fitted without groups; one fitted on no rows gives an empty table."""
    rows: list[tuple] = []
    for fitted in model.groups.values():
        dims = pc_names(model.n_components)
        rows += [("deviation", 0, f, float(v)) for f, v in zip(model.features, fitted.sd)]
        for part, names, matrix in (("loading", model.features, fitted.loadings), ("centre", dims, fitted.centres)):
            rows += [(part, i, name, float(v)) for i, line in enumerate([] if matrix is None else matrix)
                     for name, v in zip(names, line)]
    if cutoff is not None:
        rows.append(("cutoff", 0, None, float(cutoff)))
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str, features: list[str], n: int) -> tuple[DetectorModel, float | None]:
    """The stored model of ``features`` with ``n`` components, and its cut-off."""
    held = {(r["part"], r["number"], r["name"]): r["value"] for r in spark.read.parquet(path).collect()}

    def matrix(part: str, names: list[str]) -> np.ndarray | None:
        count = len({number for kind, number, _ in held if kind == part})
        return np.array([[held[part, i, name] for name in names] for i in range(count)]) if count else None

    model = DetectorModel([GROUP], list(features), n)
    deviations = matrix("deviation", features)
    if deviations is not None:
        model.groups[(0,)] = GroupModel(0, deviations[0], matrix("loading", features), None, matrix("centre", pc_names(n)))
    return model, held.get(("cutoff", 0, None))


def score_by_model(rows: DataFrame, model: DetectorModel) -> DataFrame:
    """Add ``cluster`` and ``umbral``, the nearest stored centre and the squared distance to it.

    Both are null if the model was fitted on fewer than two rows.
    """
    fitted = model.groups.get((0,))
    if fitted is None or fitted.centres is None:
        return rows.withColumns({"cluster": F.lit(None).cast("int"), "umbral": F.lit(None).cast("double")})
    dims = pc_names(model.n_components)
    placed = project(rows.withColumn(GROUP, F.lit(0)), model)
    return assign(placed, [GROUP], dims, {(0,): fitted.centres}).withColumnRenamed("dist2", "umbral").drop(GROUP, *dims)


def score_of_share(scored: DataFrame, percent: int) -> float | None:
    """The least ``umbral`` that ``percent`` of the scored rows don't exceed; None without scores."""
    rank = F.ceil(F.col("size") * percent / 100)
    found = values_at_ranks(scored.select("umbral"), [], "umbral", {"cutoff": (percent / 100, rank)}).first()
    return None if found is None else found["value"]
