"""How far the distribution of each feature has moved from that of earlier rows.

The distance is the largest difference between the two shares of rows up to any
value (the Kolmogorov-Smirnov distance), exact for groups of any size.

The values of a feature are put in order in slices of bounded size, one to a
task.  A slice gives for each part of the later rows its count and the places
where the difference, counted from the slice's start, is largest and smallest;
what lies before the slice only shifts them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.kmeans import matrices
from farpoint.session import shared_dir, ship_package

#: Values that a slice holds, equal ones of a batch counted once.
SLICE = 1 << 20
VALUES = "feature int, value double, part bigint, n bigint"
#: Per slice and part: its rows and the earlier ones, and both counts at the two extremes.
EXTREMES = "slice int, feature int, part bigint, n bigint, upto_high bigint, earlier_high bigint, upto_low bigint, earlier_low bigint"


def _record(schema: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in schema.split(", ")])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature's values with their part (null for earlier rows), equal ones of a batch counted once."""
    for x, batch in matrices(batches, 1):
        part = batch.column(0)
        groups, codes = np.unique(part.fill_null(0).to_numpy(zero_copy_only=False), return_inverse=True)
        codes = np.where(part.is_null().to_numpy(zero_copy_only=False), -1, codes)
        for feature, values in enumerate(x.T + 0.0):
            order = np.lexsort((values, codes))
            v, c = values[order], codes[order]
            first = np.flatnonzero(np.append(True, (v[1:] != v[:-1]) | (c[1:] != c[:-1])))
            parts = pa.array(groups[c[first]], mask=c[first] < 0)
            yield _record(VALUES, [np.full(len(first), feature, np.int32), v[first], parts, np.diff(np.append(first, len(v)))])


def _extremes(batches: Iterator[pa.RecordBatch], sizes: dict[int | None, int]) -> Iterator[pa.RecordBatch]:
    """The counts of a slice's parts, and where their shares differ most from the earlier rows'."""
    held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if held is None or not held.num_rows:
        return
    number = held["slice"][0].as_py()
    feature, value, n = (held[c].to_numpy() for c in ("feature", "value", "n"))
    before, part = held["part"].is_null().to_numpy(), held["part"].combine_chunks().fill_null(0).to_numpy()
    for f in np.unique(feature):
        old = np.flatnonzero((feature == f) & before)
        old = old[np.argsort(value[old])]
        reached = np.append(0, np.cumsum(n[old]))
        new = np.flatnonzero((feature == f) & ~before)
        new = new[np.lexsort((value[new], part[new]))]
        edges = np.flatnonzero(np.append(True, part[new][1:] != part[new][:-1])) if len(new) else []
        found = [(number, f, None, reached[-1], 0, 0, 0, 0)]
        for rows in np.split(new, edges[1:]) if len(new) else []:
            # between two values of the part its share stays, so the extremes lie at its values or just below them
            values, first = np.unique(value[rows], return_index=True)
            upto = np.cumsum(n[rows])[np.append(first[1:], len(rows)) - 1]
            ours = np.concatenate([upto, np.append(0, upto[:-1])])
            theirs = np.concatenate([reached[np.searchsorted(value[old], values, side)] for side in ("right", "left")])
            name = int(part[rows[0]])
            gap = ours / sizes[name] - theirs / max(sizes.get(None, 0), 1)
            high, low = gap.argmax(), gap.argmin()
            found.append((number, f, name, upto[-1], ours[high], theirs[high], ours[low], theirs[low]))
        columns = list(zip(*found, strict=True))
        yield _record(EXTREMES, [np.array(columns[0], np.int32), np.array(columns[1], np.int32), pa.array(columns[2], pa.int64()),
                                 *[np.array(c, np.int64) for c in columns[3:]]])


def feature_shift(earlier: DataFrame, later: DataFrame, part: Column, features: list[str]) -> DataFrame:
    """``part, feature, n_rows, distance`` for each part of ``later``, a whole number that is never null.

    ``distance`` lies between 0 (equal distributions) and 1 (ranges that don't
    overlap), and is null without earlier rows.
    """
    spark = earlier.sparkSession
    shared_dir(spark)
    ship_package(spark)
    values = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    # a null part stands for the earlier rows
    both = earlier.select(F.lit(None).cast("bigint").alias("part"), *values).unionByName(later.select(part.cast("bigint").alias("part"), *values)).checkpoint()
    sizes = {r["part"]: r["count"] for r in both.groupBy("part").count().collect()}
    slices = max(1, math.ceil(sum(sizes.values()) * len(features) / SLICE))
    ordered = both.mapInArrow(_counted, VALUES).repartitionByRange(slices, "feature", "value")
    found = ordered.withColumn("slice", F.spark_partition_id()).mapInArrow(lambda batches: _extremes(batches, sizes), EXTREMES)

    is_earlier, slices_before = F.col("part").isNull(), (Window.unboundedPreceding, -1)
    feature, own = Window.partitionBy("feature").orderBy("slice"), Window.partitionBy("feature", "part").orderBy("slice")
    before = F.coalesce(F.sum("n").over(own.rangeBetween(*slices_before)), F.lit(0))
    before_earlier = F.coalesce(F.sum(F.when(is_earlier, F.col("n"))).over(feature.rangeBetween(*slices_before)), F.lit(0))
    placed = found.withColumns({"before": before, "before_earlier": before_earlier})
    counts = spark.createDataFrame([(p, n) for p, n in sizes.items() if p is not None], "part bigint, n_rows bigint")

    def gap(at: str) -> Column:
        share = (F.col("before") + F.col(f"upto_{at}")) / F.col("n_rows")
        return F.abs(share - F.try_divide(F.col("before_earlier") + F.col(f"earlier_{at}"), F.lit(sizes.get(None, 0))))

    names = F.array(*[F.lit(f) for f in features])
    return placed.where(~is_earlier).join(counts, "part").groupBy("part", names[F.col("feature")].alias("feature")).agg(
        F.max("n_rows").alias("n_rows"), F.max(F.greatest(gap("high"), gap("low"))).alias("distance"))
