"""Exact order statistics of large groups, without sorting a group in one task.

A sketch first brackets each wanted rank between two values.  A second pass
counts the values below the bracket and those inside it by value, which leaves
a small share of the group to put in order: about one value in 500, and a value
that repeats is one row however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranks of the sketch are right within 1 / ACCURACY of a group's size.
ACCURACY = 10000
#: The bracket on each side of a rank, as a share of the group.
MARGIN = 0.001
#: Groups of up to this many values are not bracketed.
SMALL = 20000


def values_at_ranks(rows: DataFrame, by: list[str], value: str, ranks: dict[str, tuple[float, Column]]) -> DataFrame:
    """The values at wanted ranks of each group of ``rows``: ``by``, ``size``, ``name``, ``value`` and ``following``.

    ``ranks`` gives for each name the share of the group around which the rank
    lies, and the rank itself, from 1, in terms of the column ``size`` (the
    number of values).  ``following`` is the value one rank further, null after
    the last.  Nulls don't count, and a group without values has no rows.
    """
    marks = [min(max(share + side, 0.0), 1.0) for share, _ in ranks.values() for side in (-MARGIN, MARGIN)]
    sizes = rows.groupBy(*by).agg(
        F.count(value).alias("size"), F.min(value).alias("least"), F.max(value).alias("most"),
        F.percentile_approx(value, F.array(*[F.lit(m) for m in marks]), F.lit(ACCURACY)).alias("marks")).where("size > 0")
    few = F.col("size") <= SMALL
    wanted = [F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank"),
                       F.when(few, F.col("least")).otherwise(F.col("marks")[2 * i]).alias("low"),
                       F.when(few, F.col("most")).otherwise(F.col("marks")[2 * i + 1]).alias("high"))
              for i, (name, (_, rank)) in enumerate(ranks.items())]
    brackets = sizes.select(*[F.col(c).alias(f"_{c}") for c in by], "size", F.inline(F.array(*wanted)))
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    # all values below a bracket are counted as one null
    inside = rows.join(brackets, same & (F.col(value) <= F.col("high"))).withColumn("value", F.when(F.col(value) >= F.col("low"), F.col(value)))
    keys = [*by, "size", "name", "rank"]
    counted = inside.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("value")))
    places = counted.withColumn("upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("value")))

    found = places.groupBy(*keys).agg(at(F.col("rank")).alias("value"), at(F.col("rank") + 1).alias("following"))
    sure = F.coalesce("value", F.raise_error(F.lit("the sketch missed a rank")).cast("double"))
    return found.select(*by, "size", "name", sure.alias("value"), "following")
