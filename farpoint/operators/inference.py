"""Type inference for headerless delimited lines, as a distributed aggregation.

Each non-empty field is classified (INT < BIGINT < DOUBLE < STRING) and the
widest class per position is kept, in one aggregation whose partial results
are combined map-side.  Columns are named by position only after inference,
so adding a line can only widen a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.parse import DECIMAL_PATTERN, INTEGER_PATTERN, _literal_split_pattern

TYPE_ORDER = ["INT", "BIGINT", "DOUBLE", "STRING"]


def field_type_rank(text) -> F.Column:
    """0 INT, 1 BIGINT, 2 DOUBLE, 3 STRING for a non-empty field; null for an empty or missing one."""
    is_int = text.rlike(INTEGER_PATTERN)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("int"))
        .when(is_int & text.try_cast("int").isNotNull(), F.lit(0))
        .when(is_int & text.try_cast("bigint").isNotNull(), F.lit(1))
        .when(text.rlike(DECIMAL_PATTERN), F.lit(2))
        .otherwise(F.lit(3))
    )


def infer_line_types(df: DataFrame, line_col: str, names: list[str], sep: str = ",") -> DataFrame:
    """``(position, name, inferred_type)`` for each of ``names``, inferred from every line.

    Fields are split at the delimiter and not trimmed; extra fields are ignored
    and missing ones count as empty.  A column with no non-empty field is STRING.
    """
    parts = F.split(F.col(line_col), _literal_split_pattern(sep), -1)
    ranks = df.select(*[field_type_rank(F.try_element_at(parts, F.lit(i + 1))).alias(f"r{i}") for i in range(len(names))])
    widest = ranks.agg(*[F.max(f"r{i}").alias(f"r{i}") for i in range(len(names))])
    type_names = F.array(*[F.lit(t) for t in TYPE_ORDER])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("name"),
                 F.coalesce(F.col(f"r{i}"), F.lit(3)).alias("rank"))
        for i, n in enumerate(names)
    ])
    return (widest.select(F.inline(rows))
            .select(F.col("position").cast("int"), "name",
                    F.element_at(type_names, F.col("rank") + 1).alias("inferred_type")))


def apply_inferred_types(df: DataFrame, line_col: str, types: dict[str, str], sep: str = ",") -> DataFrame:
    """Split lines and cast each position to its inferred type, naming columns by position."""
    parts = F.split(F.col(line_col), _literal_split_pattern(sep), -1)
    cols = []
    for i, (name, kind) in enumerate(types.items()):
        text = F.try_element_at(parts, F.lit(i + 1))
        text = F.when(text != "", text)
        cols.append((text if kind == "STRING" else text.try_cast(kind.lower())).alias(name))
    return df.select(*cols)
