"""Parse DataFrames of delimited transaction lines into typed transactions.

One pass computes a struct of typed fields plus a failure reason per line; the
valid rows and the quarantined rows are two projections of that same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.parse import clean_fields, failure_reason, typed_values
from farpoint.schema import TX_COLUMNS

ON_ERROR = ("fail", "quarantine")


def parse_lines(df: DataFrame, line_col: str, keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """``keep`` columns, the line as ``_line``, the 32 typed fields and ``reason`` (null for a valid line).

    The cleaned field array and then the typed values are bound once per line (a
    one-element ``transform`` acts as a let-binding): every field reads the first
    binding, and the reason reads both.  A filter on ``reason`` that Spark pushes below this
    projection therefore still splits each line once, not once per field.
    """
    keep = list(keep or [])
    line = F.col(line_col)

    def per_line(fields):
        typed = F.transform(F.array(F.struct(*typed_values(fields))), lambda found: checked(fields, found))
        return F.element_at(typed, 1)

    def checked(fields, found):
        values = [found[c] for c in TX_COLUMNS]
        return F.struct(*[v.alias(c) for v, c in zip(values, TX_COLUMNS)], failure_reason(line, fields, values).alias("reason"))

    bound = F.element_at(F.transform(F.array(clean_fields(line, sep)), per_line), 1)
    return df.select(*keep, line.alias("_line"), bound.alias("_p")).select(
        *keep, "_line", *[F.col(f"_p.{c}").alias(c) for c in TX_COLUMNS], F.col("_p.reason").alias("reason"))


def parse_transactions(df: DataFrame, line_col: str, keep: list[str] | None = None, sep: str = ",",
                       on_error: str = "fail") -> DataFrame:
    """The valid lines of ``df[line_col]`` as ``keep`` columns followed by the 32 typed fields.

    ``on_error="fail"`` (the default) stops the job at the first invalid line
    with its reason; ``"quarantine"`` drops invalid lines here, and
    :func:`quarantine` returns them.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    keep = list(keep or [])
    parsed = parse_lines(df, line_col, keep, sep)
    if on_error == "fail":
        parsed = parsed.where(
            F.when(F.col("reason").isNull(), F.lit(True))
            .otherwise(F.raise_error(F.concat(F.lit("invalid transaction line: "), F.col("reason"))))
        )
    else:
        parsed = parsed.where(F.col("reason").isNull())
    return parsed.select(*keep, *TX_COLUMNS)


def valid_and_invalid(df: DataFrame, line_col: str, keep: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both halves of one parse: the cached parse, its valid rows and its quarantined lines with their reason.

    The caller releases the first frame when it has used the others.
    """
    parsed = parse_lines(df, line_col, keep)
    bad = F.col("reason").isNotNull()
    parsed = parsed.withColumn("_line", F.when(bad, F.col("_line"))).persist()
    return (parsed, parsed.where(~bad).select(*keep, *TX_COLUMNS),
            parsed.where(bad).select(*keep, F.col("_line").alias(line_col), "reason"))


def quarantine(df: DataFrame, line_col: str, keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """The invalid lines of ``df[line_col]`` with ``keep`` columns, the line and the first reason it fails."""
    keep = list(keep or [])
    out = parse_lines(df, line_col, keep, sep).select(*keep, F.col("_line").alias(line_col), "reason")
    return out.where(F.col("reason").isNotNull())
