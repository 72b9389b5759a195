"""Pairs of rows for distance-based operators, as a blocked equi-join.

Rows are hashed into blocks of about ``block_rows`` rows.    A small table of
block pairs is joined to both sides, so every task handles one bounded pair
of blocks whatever the data size, and no task holds a whole group.  The work
is quadratic in the rows it is given by definition of these operators
(medoids, silhouettes, pair-based indices), so they are applied to bounded
frames or to one group of bounded size at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.distance import array_squared_sql
from farpoint.operators.stats import BROADCAST_ROWS
from farpoint.session import shared_dir


def _blocked(frame: DataFrame, key: str, by: list[str], block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows tagged with a block number, and the block count of each group, both materialised.

    Both sides of the pair join then read the same stored rows, and the plans
    stay small: without it, self-joins of a long lineage make the optimizer's
    constraint inference grow without bound.
    """
    shared_dir(frame.sparkSession)
    if by:
        sizes = (frame.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int"))
                 .drop("_n").checkpoint(eager=True))
        side = F.broadcast(sizes) if sizes.count() <= BROADCAST_ROWS else sizes
        tagged = frame.join(side, by)
    else:
        nb = max(1, math.ceil(frame.count() / block_rows))
        sizes = frame.sparkSession.createDataFrame([(nb,)], "_nb int")
        tagged = frame.withColumn("_nb", F.lit(nb))
    tagged = tagged.withColumn("_blk", F.pmod(F.xxhash64(F.col(key)), F.col("_nb")).cast("int")).drop("_nb")
    return tagged.checkpoint(eager=True), sizes


def pair_distances(frame: DataFrame, key: str, cols: list[str], by: list[str] | None = None, ordered: bool = False,
                   block_rows: int = 512) -> DataFrame:
    """``(group..., a_key, b_key, dist)``: Euclidean distance over ``cols`` for pairs of rows of the same group.

    ``ordered=True`` gives every ordered pair of distinct rows (a, b), a != b.
    ``ordered=False`` gives every unordered pair once, with ``a_key < b_key``.
    Each side carries its features as one array column, which keeps the
    self-join's plan small.
    """
    by = list(by or [])
    packed = frame.select(*by, key, F.array(*[F.col(c).cast("double") for c in cols]).alias("_x"))
    tagged, sizes = _blocked(packed, key, by, block_rows)
    bp = sizes.select(*by, F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_ba"), "_nb")
    bp = bp.select(*by, "_ba", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_bb"))
    if not ordered:
        bp = bp.where(F.col("_ba") <= F.col("_bb"))
    left = tagged.select(*by, F.col("_blk").alias("_ba"), F.col(key).alias("a_key"), F.col("_x").alias("_xa"))
    right = tagged.select(*by, F.col("_blk").alias("_bb"), F.col(key).alias("b_key"), F.col("_x").alias("_xb"))
    joined = left.join(F.broadcast(bp), [*by, "_ba"]).join(right, [*by, "_bb"])
    if ordered:
        joined = joined.where(F.col("a_key") != F.col("b_key"))
        first, second = F.col("a_key"), F.col("b_key")
    else:
        joined = joined.where((F.col("_ba") < F.col("_bb")) | (F.col("a_key") < F.col("b_key")))
        first = F.least("a_key", "b_key")
        second = F.greatest("a_key", "b_key")
    dist = F.expr(f"sqrt({array_squared_sql('_xa', '_xb', len(cols))})")
    return joined.select(*by, first.alias("a_key"), second.alias("b_key"), dist.alias("dist"))
