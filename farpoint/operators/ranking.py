"""A global 1-based rank without gathering the table into one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Instead the rows are range-sorted across all partitions, tagged with
``monotonically_increasing_id`` (partition index in the high bits, position
in the low bits), and checkpointed so that the sort is sampled only once.  A
tiny per-partition count gives each partition its starting offset; the rank
is that offset plus the row's position.  The offsets table has one row per
partition, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.session import shared_dir

_LOW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", total_name: str | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with a gap-free 1-based ``name`` column, in rank order.

    With ``total_name`` the total row count, known from the partition counts,
    is added as a constant column.
    """
    shared_dir(df.sparkSession)
    sorted_ = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = sorted_.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], total))
        total += r["_n"]
    spark = df.sparkSession
    off = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long"))
    pos = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    ranked = sorted_.join(off, part == off["_part"], "inner")
    ranked = ranked.withColumn(name, F.col("_offset") + pos + 1).drop("_mid", "_part", "_offset")
    if total_name:
        ranked = ranked.withColumn(total_name, F.lit(total).cast("bigint"))
    return ranked


def score_order(score: str = "umbral", key: str = "id") -> list[Column]:
    """Ascending score with empty scores first, ties broken by key: the most anomalous rows come last."""
    return [F.col(score).asc_nulls_first(), F.col(key).asc()]
